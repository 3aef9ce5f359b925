"""Feature encoding and model training, validation and tuning with `pyspark.ml`.

These modules share column naming conventions: `features` is the encoded feature vector, `label` is
the prediction target, `row_id` is a stable hash of the row key, and `fold` is the row's validation
fold.
"""
