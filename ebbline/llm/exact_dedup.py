"""Exact deduplication with an extendible hash index on shared storage, using only built-ins.

The leading bits of a text's 64-bit key select a *directory* slot, which points to a *bucket* (a
range of keys). While a bucket overflows, the directory doubles and that bucket splits in two; every
other bucket is then referenced by twice as many slots. The task that processes a bucket sorts it by
key and content. Hash collisions are resolved by chaining: each distinct text with the same key is
one `link` of a *chain*. Equality is never decided by hash alone.

Bucket splits cannot separate copies of the same text. A hot key with too many bytes for one task is
therefore salted (the `lane` column), and one representative per salt and link is compared across
salts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.llm.corpus import (
    fold_ascii_case,
    text_or_empty,
    deduplicate_by_doc_id,
    exclude_documents,
)
from ebbline.llm.shuffles import lean_steps
from ebbline.operators.joins import join_lookup
from ebbline.session import get_shuffle_partitions
from ebbline.workspace import materialize, new_scratch_path

# The directory and the list of salts are broadcast. Each is capped at about 2^MAX_DEPTH rows;
# beyond that, buckets grow instead.
MAX_DEPTH = 20
BUCKETS_PER_PARTITION = 4
SALTS_PER_BUCKET = 4
# Per-entry overhead added to the text size, so that large numbers of empty texts are split too.
ENTRY_BYTES = 64


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index of texts, compared ignoring ASCII case.

    `directory` maps each `slot` to its `bucket` and `local_depth`. `entries` has one row per
    `doc_id` with its `bucket`, `key`, `link` (position in the collision chain) and `text_sha256`,
    plus the `keep_id` and `group_size` of its duplicate group.
    """

    directory: DataFrame
    entries: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, bucket_bytes: int = 1 << 26, key_bits: int = 64
    ) -> "HashIndex":
        """Build an index in the new folder `path`. Document ids must be unique.

        Fewer `key_bits` give longer collision chains. Neither it nor `bucket_bytes` affects results.
        """
        spark = docs.sparkSession
        keyed_docs = _with_hash_key(docs, key_bits)
        with lean_steps(spark):
            size = F.sum(F.length("content") + ENTRY_BYTES)
            key_sizes = materialize(keyed_docs.groupBy("key").agg(size.alias("bytes")))
            total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
            target_bucket_bytes = total_bytes // (
                BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
            )
            capacity = max(
                min(bucket_bytes, target_bucket_bytes),
                SALTS_PER_BUCKET * total_bytes >> MAX_DEPTH,
            )
            bytes_per_salt = max(capacity // SALTS_PER_BUCKET, ENTRY_BYTES)

            is_small_key = F.col("bytes") <= bytes_per_salt
            directory, depth = _grow_directory(
                key_sizes.filter(is_small_key), bytes_per_salt * SALTS_PER_BUCKET
            )
            num_salts = F.ceil(F.col("bytes") / bytes_per_salt).alias("lanes")
            hot_keys = F.broadcast(
                key_sizes.filter(~is_small_key).select("key", num_salts)
            )
            bucketed_docs = _with_bucket(keyed_docs, directory, depth).join(
                hot_keys, "key", "left"
            )
            _merge_salted_groups(
                materialize(_group_within_buckets(bucketed_docs))
            ).write.parquet(f"{path}/entries")
            # Write the directory last so that a partially built index cannot be opened.
            directory.withColumn("key_bits", F.lit(key_bits)).write.parquet(
                f"{path}/directory"
            )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        """Load an existing index from `path`."""
        directory = spark.read.parquet(f"{path}/directory")
        depth, key_bits = directory.agg(F.max("local_depth"), F.max("key_bits")).first()
        entries = spark.read.parquet(f"{path}/entries")
        return cls(directory.drop("key_bits"), entries, depth, key_bits)

    def find(self, new_docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return the `doc_id` of each new document found in the index, with its match's `keep_id`.

        The index does not store texts, so candidate matches are read from `indexed_docs`.
        """
        keyed_docs = _with_hash_key(deduplicate_by_doc_id(new_docs), self.key_bits)
        probes = materialize(_with_bucket(keyed_docs, self.directory, self.depth))
        probe_keys = probes.select("bucket", "key").distinct()
        candidates = self.entries.filter("doc_id = keep_id").join(
            probe_keys, ["bucket", "key"]
        )
        candidate_texts = candidates.join(
            deduplicate_by_doc_id(indexed_docs).select("doc_id", "text"), "doc_id"
        )
        lookup = candidate_texts.select(
            "bucket", "key", _normalized_content(), "keep_id"
        )
        return join_lookup(probes, lookup, ["bucket", "key", "content"]).select(
            "doc_id", "keep_id"
        )


def find_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII case.

    Returns `doc_id`, `keep_id` (the largest id in the group), `group_size`, `kept` and the
    `text_sha256` of the lowercased text. Null and empty texts form one group. The input is first
    deduplicated by `doc_id`, dropping null ids. If `index_path` is given, the index is persisted
    there for later lookups.
    """
    return _build_duplicate_groups(deduplicate_by_doc_id(docs), index_path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as `kept`."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, _build_duplicate_groups(docs, None).filter("NOT kept")
    )


def _build_duplicate_groups(docs: DataFrame, index_path: str | None) -> DataFrame:
    index = HashIndex.build(
        docs, index_path or new_scratch_path(docs.sparkSession, "index")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return index.entries.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def _normalized_content() -> Column:
    return fold_ascii_case(text_or_empty()).cast("binary").alias("content")


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    key = F.shiftleft(F.xxhash64("content"), 64 - key_bits)
    return docs.select("doc_id", _normalized_content()).withColumn("key", key)


def _directory_slot(depth: int) -> Column:
    """Return the leading `depth` bits of `key`. Shifts twice because a shift by 64 is a no-op."""
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - depth).alias(
        "slot"
    )


def _grow_directory(key_sizes: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Split buckets over `capacity` bytes, up to `MAX_DEPTH`; return the directory and its depth."""
    max_depth_slots = key_sizes.groupBy(_directory_slot(MAX_DEPTH)).agg(
        F.min("key"), F.sum("bytes")
    )
    range_sizes = materialize(max_depth_slots.drop("slot").toDF("key", "bytes"))
    total_bytes = range_sizes.agg(F.sum("bytes")).first()[0] or 0
    # Skip smaller depths, at which even the average bucket would overflow.
    depth = min(max((total_bytes // capacity).bit_length() - 1, 0), MAX_DEPTH)
    slots = key_sizes.sparkSession.range(1 << depth, numPartitions=1)
    directory = slots.select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while depth < MAX_DEPTH:
        slot_sizes = range_sizes.groupBy(_directory_slot(depth)).agg(
            F.sum("bytes").alias("bytes")
        )
        overflowing_slots = slot_sizes.filter(F.col("bytes") > capacity)
        if overflowing_slots.isEmpty():
            break
        doubled_directory = directory.join(
            F.broadcast(overflowing_slots), "slot", "left"
        ).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(bytes IS NOT NULL) AS local_depth",
        )
        directory = materialize(doubled_directory)
        depth = depth + 1
    first_slot = F.expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    return directory.withColumn("bucket", first_slot), depth


def _with_bucket(keyed_docs: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    buckets = F.broadcast(directory.select("slot", "bucket"))
    return (
        keyed_docs.select("*", _directory_slot(depth))
        .join(buckets, "slot", "left")
        .drop("slot")
    )


def _group_within_buckets(bucketed_docs: DataFrame) -> DataFrame:
    """Group duplicates per bucket and salt. Salted keys retain one `content` per salt and link."""
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("lanes", F.lit(1)))
    partitioned = bucketed_docs.withColumn("lane", salt).repartition("bucket", "lane")
    chain_window = Window.partitionBy("key", "bucket", "lane").orderBy("content")
    duplicate_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    keep_id = F.max("doc_id").over(duplicate_window)
    is_salt_representative = F.col("lanes").isNotNull() & (
        F.col("doc_id") == F.col("keep_id")
    )
    entries = partitioned.withColumns(
        {
            "link": F.dense_rank().over(chain_window),
            "keep_id": keep_id,
            "size": F.count("*").over(duplicate_window),
        }
    )
    return entries.select(
        *("bucket", "key", "link", "doc_id", "keep_id"),
        F.col("size").alias("group_size"),
        F.sha2("content", 256).alias("text_sha256"),
        F.when(is_salt_representative, F.col("content")).alias("content"),
    )


def _merge_salted_groups(entries: DataFrame) -> DataFrame:
    """Replace the per-salt `link`, `keep_id` and `group_size` with their values across all salts."""
    representatives = entries.filter("content IS NOT NULL")
    groups = representatives.groupBy("key", "content").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.collect_list("keep_id").alias("speakers"),
    )
    chain_window = Window.partitionBy("key").orderBy("content")
    group_lookup = groups.withColumn("link", F.row_number().over(chain_window)).select(
        F.struct("link", "keep_id", "group_size").alias("overall"),
        F.explode("speakers").alias("keep_id"),
    )
    joined = entries.drop("content").join(F.broadcast(group_lookup), "keep_id", "left")
    merged_columns = ("link", "keep_id", "group_size")
    merged = joined.withColumns(
        {name: F.coalesce(f"overall.{name}", name) for name in merged_columns}
    )
    return merged.drop("overall")
