"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

Two documents are candidates if all registers of a band match, which puts them in the same *bucket*.
A candidate pair is dropped if a likelihood-ratio test on all registers rules out the threshold, and
is otherwise verified on the full shingle sets. Groups are the connected components of the links.

Candidate pairs are never enumerated, since one bucket may hold a third of the corpus. Instead,
documents whose buckets have the same minimum `doc_id` are partitioned into *cells* of bounded size.
A task compares a cell's own documents (*hosts*) with each other and with documents replicated from
other cells (*guests*). It skips pairs that are already connected and returns only a spanning forest.

1. The first pass replicates each bucket's pivot (its minimum `doc_id`) to all cells of the bucket.
   This fully connects groups of true duplicates in linear work.
2. If a bucket still spans several components, the second pass replicates every document outside the
   largest one to all cells of the bucket, in batches of bounded size. This covers every candidate
   pair that could merge two components. When the replication factor is high, as with pages from one
   template, an exact filter first prunes documents with too many private shingles to reach the
   threshold.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import to_binary_array
from ebbline.llm.components import connected_components
from ebbline.llm.corpus import text_bytes, deduplicate_by_doc_id, exclude_documents
from ebbline.llm.private_shingles import count_private_shingles
from ebbline.llm.set_sketch import estimate_jaccard, sketch_sets
from ebbline.llm.shingles import build_shingle_sets
from ebbline.llm.shuffles import lean_steps, hint_shuffle_hash, with_group_aggregates
from ebbline.llm.tasks import iter_bounded_slices
from ebbline.operators.joins import salted_join
from ebbline.workspace import materialize

# A pair at the threshold exceeds this log-likelihood ratio less than once in e^15 = 3 million.
MAX_LOG_LIKELIHOOD_RATIO = 15.0
PROBES_PER_BATCH = 256
# Counting a document's private shingles costs about as much as replicating it to this many cells.
SHINGLE_COUNT_COST = 2

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    A pair with similarity s shares no band with probability (1 - s^`band_registers`)^`bands`. With
    the defaults, that is 3 in a million at 0.8 and 2 in a billion at 0.85; a lower `threshold` needs
    shorter bands. `cell_shingles` bounds memory per task and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_registers: int = 6
    cell_shingles: int = 1 << 16

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def is_reached(self, shared: int | Column, union: int | Column) -> bool | Column:
        """Check `shared / union >= threshold`, using integers so that the boundary is exact."""
        threshold = Fraction(self.threshold).limit_denominator()
        return threshold.denominator * shared >= threshold.numerator * union


class _CellMember(NamedTuple):
    cell: int
    guest: bool
    component_id: int
    n_shingles: int
    bytes: bytes


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity at or above the threshold.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and
    `kept`, which is true for the document with that id. See `build_shingle_sets` for short texts.
    Texts without words, including nulls, match nothing. Rows with a null `doc_id` are dropped, and
    the rest are deduplicated by `doc_id`.
    """
    return _build_duplicate_groups(deduplicate_by_doc_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per duplicate group: the one that `find_near_duplicates` marks as `kept`."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, _build_duplicate_groups(docs, similarity).filter("NOT kept")
    )


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", text_bytes())
    with lean_steps(docs.sparkSession):
        sketches = materialize(
            texts.mapInArrow(
                partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
            )
        )
        buckets = materialize(_find_candidate_buckets(sketches, similarity))
        host_cells = materialize(_assign_cells(buckets, similarity))
        # Shuffle only the texts to the cells: recomputing sketches there is cheaper than a join.
        candidates = materialize(
            texts.join(hint_shuffle_hash(host_cells.drop("cell")), "doc_id")
        )

        def find_verified_links(
            assignments: DataFrame, hosts_have_met: bool
        ) -> DataFrame:
            assigned_docs = salted_join(
                materialize(assignments), candidates, ["doc_id"]
            ).drop("doc_id")
            cells = assigned_docs.repartition("cell").sortWithinPartitions(
                "cell", "guest"
            )
            link_partition = partial(
                _link_cells, similarity=similarity, hosts_have_met=hosts_have_met
            )
            return materialize(
                cells.mapInArrow(link_partition, "node bigint, root bigint")
            )

        links = find_verified_links(
            _build_first_pass_assignments(buckets, host_cells), hosts_have_met=False
        )
        roots = connected_components(links)
        members = buckets.filter("doc_id != pivot").select("bucket", "doc_id")
        unresolved = _find_unresolved_buckets(
            members.join(_with_component(host_cells, roots), "doc_id")
        )
        if _estimate_replication_factor(unresolved) > SHINGLE_COUNT_COST:
            unresolved = _find_unresolved_buckets(
                _prune_candidates(unresolved, candidates, similarity)
            )
        if not unresolved.isEmpty():
            new_links = find_verified_links(
                _in_parties(_build_second_pass_assignments(unresolved)),
                hosts_have_met=True,
            )
            roots = (
                roots
                if new_links.isEmpty()
                else connected_components(roots.union(new_links))
            )
    groups = _with_component(sketches.drop("registers"), roots)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each non-singleton `bucket`, with its minimum `doc_id` as `pivot`."""
    band_bytes = 2 * similarity.band_registers
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    bucket = F.explode(F.array(*band_hashes)).alias("bucket")
    banded = sketches.filter("n_shingles > 0").select("doc_id", "n_shingles", bucket)
    return with_group_aggregates(
        banded, "bucket", "members > 1", pivot=F.min("doc_id")
    ).drop("members")


def _assign_cells(buckets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each candidate to one `cell` as a host."""
    min_pivots = buckets.groupBy("doc_id", "n_shingles").agg(
        F.min("pivot").alias("family")
    )
    n_cells = F.ceil(
        F.sum(F.col("n_shingles") + similarity.registers) / similarity.cell_shingles
    )
    with_cell_counts = with_group_aggregates(
        materialize(min_pivots), "family", cells=n_cells
    )
    cell = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "cells"))
    return with_cell_counts.select("doc_id", "n_shingles", cell.alias("cell"))


def _build_first_pass_assignments(
    buckets: DataFrame, host_cells: DataFrame
) -> DataFrame:
    """Assign candidates to their own cells and replicate each pivot to its bucket's other cells."""
    pivots = buckets.join(host_cells, "doc_id").selectExpr(
        "pivot AS doc_id", "cell", "true AS guest"
    )
    assignments = host_cells.selectExpr("doc_id", "cell", "false AS guest").union(
        pivots
    )
    deduplicated = assignments.groupBy("doc_id", "cell").agg(
        F.min("guest").alias("guest")
    )
    return deduplicated.withColumn("component_id", F.col("doc_id"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning several components and cells, with the `largest` component."""
    members = materialize(members)
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.expr("max(struct(size, component_id)).component_id AS largest"),
        F.expr("count(*) > 1 AND min(low) < max(high) AS divided"),
    )
    unresolved = materialize(buckets.filter("divided").drop("divided"))
    return materialize(salted_join(members, unresolved, ["bucket"]))


def _estimate_replication_factor(unresolved: DataFrame) -> float:
    """Estimate the replicas per row in `_build_second_pass_assignments` without generating them."""
    n_replicas = F.expr(
        "count_if(component_id != largest) * (count(DISTINCT cell) - 1D) AS visits"
    )
    buckets = unresolved.groupBy("bucket").agg(
        n_replicas, F.count("*").alias("members")
    )
    return buckets.agg(F.sum("visits") / F.sum("members")).first()[0] or 0.0


def _prune_candidates(
    unresolved: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity reaches the threshold.

    The bound assumes that all non-private shingles are shared with the bucket member that has the
    fewest private shingles.
    """
    docs = candidates.join(
        unresolved.select("doc_id", "component_id").distinct(), "doc_id"
    )
    private_counts = count_private_shingles(docs, similarity.shingle_words)
    with_counts = materialize(
        unresolved.join(private_counts, "doc_id", "left").fillna(0, "n_private")
    )
    with_bucket_min = with_group_aggregates(
        with_counts, "bucket", fewest=F.min("n_private")
    )
    upper_bound = F.expr("n_shingles - n_private"), F.expr("n_shingles + fewest")
    return with_bucket_min.filter(similarity.is_reached(*upper_bound)).select(
        unresolved.drop("largest").columns
    )


def _build_second_pass_assignments(unresolved: DataFrame) -> DataFrame:
    """Assign the members of unresolved buckets to cells for the second pass.

    Every member stays in its own cell. Members outside the largest component are also replicated
    to the bucket's other cells.
    """
    outside_largest = unresolved.filter("component_id != largest").withColumnRenamed(
        "cell", "home"
    )
    cells = unresolved.select("bucket", "cell").distinct()
    replicas = salted_join(outside_largest, cells, ["bucket"]).filter("cell != home")
    hosts = unresolved.selectExpr("doc_id", "component_id", "cell", "false AS guest")
    guests = replicas.selectExpr("doc_id", "component_id", "cell", "true AS guest")
    return materialize(hosts.union(guests).distinct())


def _in_parties(assignments: DataFrame) -> DataFrame:
    """Salt each cell by splitting its guests into batches and replicating its hosts to each batch."""
    n_batches = F.ceil(F.count_if("guest") / PROBES_PER_BATCH)
    cells_with_guests = with_group_aggregates(
        assignments, "cell", "parties > 0", parties=n_batches
    )
    salts_sql = (
        "IF(guest, array(pmod(xxhash64(doc_id), parties)), sequence(0L, parties - 1))"
    )
    salted = cells_with_guests.withColumn("party", F.expr(f"explode({salts_sql})"))
    return salted.withColumn("cell", F.xxhash64("cell", "party")).select(
        *assignments.columns
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_slices(batches, 1 << 18):
        sets = build_shingle_sets(batch["bytes"], similarity.shingle_words)
        sketches = sketch_sets(
            sets.hashes[sets.ids], sets.offsets, similarity.registers
        )
        offsets = np.arange(len(batch) + 1) * sketches[0].nbytes
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(sets.offsets),
                "registers": to_binary_array(sketches.ravel().view(np.uint8), offsets),
            }
        )


def _link_cells(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    hosts_have_met: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield links between components. Input must be sorted by cell, with hosts before guests."""
    members = (
        _CellMember(**row)
        for batch in iter_bounded_slices(batches)
        for row in batch.to_pylist()
    )
    links = (
        link
        for _, cell in itertools.groupby(members, lambda member: member.cell)
        for batch_idx, batch_members in enumerate(
            _iter_comparison_batches(cell, similarity)
        )
        for link in _find_spanning_links(
            batch_members, hosts_have_met or batch_idx > 0, similarity
        )
    )
    for chunk in itertools.batched(links, 10_000):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), names=["node", "root"])


def _iter_comparison_batches(
    cell: Iterable[_CellMember], similarity: SimilarityConfig
) -> Iterator[list[_CellMember]]:
    """Yield all hosts of a cell together with each size-bounded batch of its guests."""
    hosts, guests, batch_size = [], [], 0
    for member in cell:
        if batch_size >= similarity.cell_shingles:
            yield hosts + guests
            guests, batch_size = [], 0
        (guests if member.guest else hosts).append(member)
        batch_size += member.guest * (member.n_shingles + similarity.registers)
    yield hosts + guests


def _find_spanning_links(
    members: list[_CellMember], hosts_have_met: bool, similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    """Return (node, root) links for the components merged within one comparison batch.

    Guests are compared with all hosts. Each host is also compared with the preceding hosts, unless
    `hosts_have_met` indicates that those pairs were already checked.
    """
    initial_components = np.array([member.component_id for member in members])
    if np.all(initial_components == initial_components[0]):
        return set()
    sets = build_shingle_sets(
        pa.array([member.bytes for member in members]), similarity.shingle_words
    )
    sketches = sketch_sets(sets.hashes[sets.ids], sets.offsets, similarity.registers)
    sizes = np.diff(sets.offsets)
    n_hosts = sum(not member.guest for member in members)

    components = initial_components.copy()
    in_probe_set = np.zeros(len(sets.hashes), bool)
    for probe in range(n_hosts if hosts_have_met else 1, len(members)):
        unconnected = np.flatnonzero(
            components[: min(probe, n_hosts)] != components[probe]
        )
        in_probe_set[sets.of(probe)] = True
        candidates = _filter_likely_matches(
            probe, unconnected, sketches, sizes, similarity
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            shared = np.count_nonzero(in_probe_set[sets.of(candidate)])
            if similarity.is_reached(shared, sizes[probe] + sizes[candidate] - shared):
                low, high = sorted(components[[probe, candidate]])
                components[components == high] = low
                candidates = candidates[components[candidates] != low]
        in_probe_set[sets.of(probe)] = False
    changed = initial_components != components
    return set(zip(initial_components[changed].tolist(), components[changed].tolist()))


def _filter_likely_matches(
    probe: int,
    candidates: np.ndarray,
    sketches: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return candidates that share a band with `probe` and pass the likelihood test, most similar first."""
    bands = sketches.view(f"S{2 * similarity.band_registers}")
    candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
    if not len(candidates):
        return candidates
    estimates, log_likelihood_ratios = estimate_jaccard(
        sketches[probe],
        sizes[probe],
        sketches[candidates],
        sizes[candidates],
        similarity.threshold,
    )
    order = np.argsort(-estimates)
    return candidates[order[log_likelihood_ratios[order] <= MAX_LOG_LIKELIHOOD_RATIO]]
