"""Predefined analyses over a data directory, each a function of `(spark, data_dir)`.

The directory holds one Parquet table per name in `ebbline.sources.schemas`. Plans write their
artifacts to the application's shared directory. Each `<name>_sql` module contains the DuckDB
reference queries that the tests use to validate the plans in `<name>`.
"""
