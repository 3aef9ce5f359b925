"""Report queries that run the corpus operators on the tables in a data directory.

Texts and ids are reduced to digests, so results are cheap to store and to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.corpus import read_documents
from ebbline.llm.exact_dedup import find_exact_duplicates
from ebbline.llm.manifest import (
    DEFAULT_FIELDS,
    build_manifest,
    folded_root,
    leaf_digest,
    proof_digest,
)
from ebbline.llm.mentions import IDENTIFIER_KINDS
from ebbline.llm.near_dedup import SimilarityConfig, find_near_duplicates
from ebbline.llm.packing import place_pieces, tokenize_into_pieces
from ebbline.llm.passage_dedup import remove_repeated_passages
from ebbline.llm.personal_data import find_personal_data
from ebbline.llm.sentence_pieces import encode_texts
from ebbline.llm.suffix_dedup import count_repeated_bytes, remove_repeated_bytes
from ebbline.llm.token_counts import count_tokens_by_section
from ebbline.llm.top_k import quantize_vector, top_k_search
from ebbline.llm.toxicity import train_toxicity
from ebbline.sources.tables import read_table

_SPAN_FIELDS_SQL = "s.kind, string(s.start), string(s.end)"


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 400-byte substrings that repeat in the corpus.

    This also removes first occurrences and misses most 50-word passages, so `n_copied` also reports
    the bytes in later copies of 256 bytes or more, which training data deduplication would remove.
    """
    docs = _read_texts(spark, data_dir)
    duplicate_counts = count_repeated_bytes(docs, min_bytes=256).toDF(
        "doc_id", "n_copied"
    )
    report = remove_repeated_bytes(docs, min_bytes=400, keep_first=False).selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return report.join(duplicate_counts.hint("merge"), "doc_id", "left").fillna(
        0, "n_copied"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` labels."""
    docs = _read_texts(spark, data_dir)
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_texts(_read_texts(spark, data_dir), round_trip=True).selectExpr(
        *("doc_id", "n_tokens"),
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's opening sentence, paragraphs and line breaks."""
    return count_tokens_by_section(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return their positions."""
    pieces = tokenize_into_pieces(_read_texts(spark, data_dir))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with the same text, ignoring ASCII case."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with word-bigram similarity of 0.8 or more."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the word 13-grams found in an earlier document."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir), min_words=13)
    single_spaced = F.trim(F.regexp_replace("kept_text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize_vector("embedding").alias("vector"))
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', {_SPAN_FIELDS_SQL})), ',')"
        )

    annotated = find_personal_data(_read_texts(spark, data_dir)).documents
    counts = (
        f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in IDENTIFIER_KINDS
    )
    return annotated.withColumn("base", F.expr("filter(spans, s -> s.by_rule)")).select(
        "doc_id",
        *map(F.expr, counts),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.expr("bigint(size(spans)) AS n_spans"),
    )


def received_text_audit(docs: DataFrame) -> DataFrame:
    """Build a manifest for `docs` and verify each `received_text` against its Merkle root."""
    received_leaf = leaf_digest(
        ["received_text" if name == "text" else name for name in DEFAULT_FIELDS]
    )
    changed_leaf = F.when(
        ~F.col("received_text").eqNullSafe(F.col("text")), received_leaf
    )
    manifest = build_manifest(docs, carry=[changed_leaf.alias("changed_leaf")])
    return manifest.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias(
            "folded_root"
        ),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
