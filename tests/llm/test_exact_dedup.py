import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries, queries_sql
from ebbline.llm.exact_dedup import (
    ENTRY_BYTES,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    get_texts_by_id,
    add_conflicting_columns,
    make_edge_case_documents,
    table,
)
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_sorted_rows,
    run_duckdb_sql,
)

# A third of the rows are duplicates of one text.
SKEWED_DOCUMENTS = [
    (i, "Same text" if i % 3 == 0 else f"text {i % 700:04}") for i in range(1_500)
]


def reference_exact_dedup(documents):
    groups = defaultdict(list)
    for doc_id, text in get_texts_by_id(documents).items():
        groups[text.encode().lower()].append(doc_id)
    return sorted(
        (doc_id, doc_ids[-1], len(doc_ids), hashlib.sha256(text).hexdigest())
        for text, doc_ids in groups.items()
        for doc_id in doc_ids
    )


def collect_duplicate_groups(df):
    return collect_sorted_rows(df, "doc_id", "keep_id", "group_size", "text_sha256")


def test_grouping_lowercases_only_ascii_and_handles_edge_cases(spark):
    documents = [
        *make_edge_case_documents(),
        *enumerate(["Éa", "ÉA", "éa", "Éa ", "K", "K"]),
    ]
    result_df = find_exact_duplicates(add_conflicting_columns(table(spark, documents)))
    assert collect_duplicate_groups(result_df) == reference_exact_dedup(documents)
    assert collect_sorted_rows(result_df.filter("NOT kept"), "doc_id", "keep_id") == [
        (-7, -6),
        (0, 1),
    ]


@pytest.mark.parametrize("key_bits", [2, 10])
def test_hash_collisions_are_resolved_by_chaining_and_byte_comparison(
    spark, tmp_path, key_bits
):
    docs = table(spark, SKEWED_DOCUMENTS)
    HashIndex.build(docs, str(tmp_path / "index"), key_bits=key_bits)
    index = HashIndex.open(spark, str(tmp_path / "index"))
    assert collect_duplicate_groups(index.entries) == reference_exact_dedup(
        SKEWED_DOCUMENTS
    )
    links = collect_sorted_rows(index.entries.filter("doc_id = keep_id"), "key", "link")
    assert len(set(links)) == len(links) and max(link for _, link in links) > 1

    incoming_docs = table(
        spark, [(1, "SAME TEXT"), (2, "new"), (3, "Text 0001"), (4, None)]
    )
    assert collect_sorted_rows(index.find(incoming_docs, docs)) == [
        (1, 1_497),
        (3, 701),
    ]


def test_directory_doubles_until_no_bucket_overflows(spark, tmp_path):
    docs = table(spark, [(i, f"{i:08}") for i in range(2_000)])
    index = HashIndex.build(
        docs, str(tmp_path / "index"), bucket_bytes=20 * (8 + ENTRY_BYTES)
    )
    assert index.entries.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20
    slot_counts = collect_sorted_rows(
        index.directory.groupBy("bucket", "local_depth").count()
    )
    assert all(count == 2 ** (index.depth - depth) for _, depth, count in slot_counts)
    assert sum(count for *_, count in slot_counts) == 2**index.depth
    assert len({depth for _, depth, _ in slot_counts}) > 1


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = add_conflicting_columns(
        table(spark, [(1, "a"), (2, "A"), (3, "b"), (3, "b")])
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "KEPT") == [
        (2, "A", "mine"),
        (3, "b", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(find_exact_duplicates(table(spark, []))) == []


def test_report_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_same_rows(
        queries.exact_copies(spark, data_dir),
        run_duckdb_sql(queries_sql.EXACT_COPIES, data_dir),
    )
