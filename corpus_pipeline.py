"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels`
tables. Every stage except the last returns the retained documents with their input columns,
regardless of column names. Texts are never truncated, and empty input produces empty output.

Run as a script to write one row per sequence: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.corpus import read_documents
from ebbline.llm.exact_dedup import drop_exact_duplicates
from ebbline.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from ebbline.llm.packing import assemble_sequences, pack_documents
from ebbline.llm.passage_dedup import remove_repeated_passages
from ebbline.llm.shuffles import lean_steps
from ebbline.llm.toxicity import drop_toxic, train_toxicity
from ebbline.session import build_session
from ebbline.sources.tables import read_table
from ebbline.workspace import new_scratch_path, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`.

    Each row is scored independently, including duplicates. Null and empty texts are assigned the
    classifier's prior.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, train_toxicity(training_docs, labels))


def filter_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the newest.

    Null and empty texts are treated as equal. Rows with a null id are dropped, and only one row is
    kept per id.
    """
    return drop_exact_duplicates(docs)


def filter_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, 0.8 similarity threshold).

    Texts with no words, including nulls, are all kept. Ids are handled as in `filter_exact_copies`.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document with them.

    Documents that lose all their words are dropped, and `n_chars` is updated for shortened ones.
    Null and empty texts are unchanged. Ids are handled as in `filter_exact_copies`.
    """
    wrapped_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = remove_repeated_passages(wrapped_docs, min_words=50)
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids, each positioned in a 2,048-token sequence.

    A null or empty text yields only the end token. Ids are handled as in `filter_exact_copies`.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", filter_exact_copies),
    ("near_dedup", filter_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), lean_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
