"""Preparing text for language-model training: filtering, deduplication, tokenizing and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and handle
edge cases consistently:

- Null text is treated as empty, text is never truncated, and an empty input produces an empty
  result with the usual schema.
- Other columns are never read. Columns that an operator adds to its input overwrite those of the
  same name, and all others are preserved.
- Row-level operators return every row as is. Cross-document operators first apply
  `corpus.deduplicate_by_doc_id`: rows with a null `doc_id` are dropped, and rows with the same
  `doc_id` count as one document.
"""
