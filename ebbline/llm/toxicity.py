"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012), with logistic loss. N-gram counts are binarized, so an insult has
the same weight in long and short texts. Each feature value is the log ratio of the n-gram's
frequency in toxic versus clean texts, so individually informative n-grams are regularized less.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.learning.learners import Logistic
from ebbline.learning.steps import FittedStep
from ebbline.llm import arrays
from ebbline.llm.corpus import text_bytes, deduplicate_by_doc_id
from ebbline.llm.shuffles import lean_steps
from ebbline.llm.tasks import (
    ColumnDict,
    WorkerSingleton,
    iter_bounded_slices,
    with_text_results,
)
from ebbline.workspace import materialize

NGRAM_SIZES = range(3, 8)
HASH_BITS = 22
# G-test critical value at p = 0.0001.
MIN_TEST_STATISTIC = 15.1
# Even small differences are significant in a large sample, so also require a minimum effect size.
MIN_LOG_RATIO = math.log(2)
# The training sample size is capped, so a fixed number of tasks is sufficient.
TRAINING_TASKS = 12

_COUNT_PARTITIONS = 256
_CHUNK_SIZE = 1 << 15


@dataclass(eq=False)
class ToxicityModel(FittedStep):
    """Adds `score`, the probability that the full `text` is toxic, and a `predicted` label.

    `predicted` is 1 when `score` >= 0.5. Rows are scored independently, and null or empty texts are
    scored from the `intercept` alone. `slots` holds the hashed n-gram feature indices, and
    `weights` holds their coefficients multiplied by their log-count ratios.
    """

    slots: list[int]
    weights: list[float]
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slots_and_weights = (np.array(self.slots, np.int64), np.array(self.weights))
        table = WorkerSingleton(dataset.sparkSession, _FeatureTable, slots_and_weights)
        intercept = self.intercept

        def score_batch(batch: pa.RecordBatch) -> ColumnDict:
            rows, _, weights = table.get().look_up(batch["bytes"])
            log_odds = np.bincount(rows, weights, len(batch)) + intercept
            probability = np.exp(-np.logaddexp(0, -log_odds))
            return {
                "score": probability,
                "predicted": (probability >= 0.5).astype(np.int32),
            }

        return with_text_results(dataset, score_batch, "score double, predicted int")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    c: float = 1.0,
    min_evidence: float = MIN_TEST_STATISTIC,
    min_ratio: float = MIN_LOG_RATIO,
    tolerance: float = 1e-3,
) -> ToxicityModel:
    """Train a toxicity classifier on the `docs` whose `doc_id` has a 0 or 1 in `labels.toxic`.

    At most `max_training_rows` labels are sampled by a hash of `doc_id`, each with its full text.
    Null labels are ignored, a document with conflicting labels counts as toxic, and rows with the
    same `doc_id` count as one document.

    The features are all n-grams whose G statistic exceeds `min_evidence` and whose absolute
    log-count ratio exceeds `min_ratio`. If none qualify, e.g. when a class is missing, all texts
    get the same score, which is below 0.5 if there are no labels. A smaller `c` means stronger
    regularization. Training stops once twenty iterations reduce the loss by less than `tolerance`
    times the initial loss.
    """
    with lean_steps(docs.sparkSession):
        sampled_labels = F.broadcast(_sample_labels(labels, max_training_rows))
        labelled = (
            deduplicate_by_doc_id(docs)
            .select("doc_id", text_bytes())
            .join(sampled_labels, "doc_id")
        )
        sample = materialize(labelled.repartition(TRAINING_TASKS).drop("doc_id"))
        slots, ratios = _select_informative_ngrams(
            materialize(_count_ngrams(sample)), min_evidence, min_ratio
        )
        if not len(slots):
            n_toxic, n_clean = sample.selectExpr(
                "count_if(label = 1)", "count_if(label = 0)"
            ).first()
            return ToxicityModel([], [], math.log((n_toxic + 0.5) / (n_clean + 1)))
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = materialize(
            sample.mapInArrow(partial(_vectorize, (slots, ratios)), schema)
        )
    model = Logistic(c, tolerance=tolerance).fit(vectors)
    weights = model.coefficients.toArray() * ratios
    return ToxicityModel(slots.tolist(), weights.tolist(), model.intercept)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that the model predicts to be toxic and return the rest unchanged."""
    scored = model.transform(docs.select(F.struct("*").alias("row"), "text"))
    return scored.filter("predicted = 0").select("row.*")


class _FeatureTable:
    """A lookup table from sorted hash slots to feature values."""

    def __init__(self, slots_and_values: tuple[np.ndarray, np.ndarray]):
        self._slots, self._values = slots_and_values
        self._wanted = np.zeros(1 << HASH_BITS, bool)
        self._wanted[self._slots] = True

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, table position and value of each feature found in each text."""
        rows, slots = _hash_ngrams(texts, self._wanted)
        positions = np.searchsorted(self._slots, slots)
        return rows, positions, self._values[positions]


def _hash_ngrams(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams and return the sorted, distinct (row, slot) pairs.

    Texts are lowercased and padded with a space at each end. Whitespace runs collapse to one space.
    """
    padded = (b" " + b" ".join(text.split()) + b" " for text in texts.to_pylist())
    normalized = [text.decode(errors="replace").lower() for text in padded]
    characters = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(normalized)) << HASH_BITS, [len(text) for text in normalized]
    )
    pairs_by_chunk = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(characters), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE + NGRAM_SIZES[-1] - 1)
        code_points = characters[chunk].astype(np.uint64)
        chunk_rows = rows[chunk]
        hashes, pairs = arrays.mix_hashes(code_points), []
        for size in range(2, NGRAM_SIZES.stop):
            hashes = arrays.mix_hashes(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                slots = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
                is_valid = chunk_rows[: len(slots)] == chunk_rows[size - 1 :]
                if slot_mask is not None:
                    is_valid &= slot_mask[slots]
                pairs.append((chunk_rows[: len(slots)] | slots)[is_valid])
        pairs_by_chunk.append(arrays.distinct(np.concatenate(pairs)))
    packed_pairs = arrays.distinct(np.concatenate(pairs_by_chunk))
    return packed_pairs >> HASH_BITS, packed_pairs & (1 << HASH_BITS) - 1


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    doc_labels = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    # Downsample first so the task that applies the limit does not get far more rows than it keeps.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    downsampled = doc_labels.filter(
        sample_key < 2 * max_rows / max(doc_labels.count(), 1)
    )
    return downsampled.orderBy(sample_key).limit(max_rows)


def _count_ngrams(sample: DataFrame) -> DataFrame:
    """Return the `clean` and `toxic` document frequencies of each observed `slot`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << HASH_BITS, np.int32)
        for batch in iter_bounded_slices(batches, 2 * _CHUNK_SIZE):
            rows, slots = _hash_ngrams(batch["bytes"])
            np.add.at(counts, 2 * slots + batch["label"].to_numpy()[rows], np.int32(1))
        for part, part_counts in enumerate(counts.reshape(_COUNT_PARTITIONS, -1)):
            if part_counts.any():
                yield pa.record_batch(
                    {"part": [part], "counts": [part_counts.tobytes()]}
                )

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(serialized.as_buffer(), np.int32)
            for serialized in partials["counts"]
        )
        clean, toxic = total[0::2], total[1::2]
        nonzero = np.flatnonzero(clean + toxic)
        slot_offset = partials["part"][0].as_py() * len(clean)
        return pa.table(
            {
                "slot": slot_offset + nonzero,
                "clean": clean[nonzero],
                "toxic": toxic[nonzero],
            }
        )

    partial_counts = sample.mapInArrow(count_partition, "part bigint, counts binary")
    return partial_counts.groupBy("part").applyInArrow(
        merge_counts, "slot bigint, clean int, toxic int"
    )


def _select_informative_ngrams(
    counts: DataFrame, min_evidence: float, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots whose counts differ significantly by class, and their log-count ratios.

    A long text has thousands of rare n-grams, whose noisy ratios would otherwise accumulate.
    """
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (n_clean and n_toxic):
        return np.zeros(0, np.int64), np.zeros(0)
    priors = {
        "clean": n_clean / (n_clean + n_toxic),
        "toxic": n_toxic / (n_clean + n_toxic),
    }
    g_statistic = sum(
        F.expr(f"2 * {label} * ln(greatest({label}, 1) / (clean + toxic) / {prior!r}D)")
        for label, prior in priors.items()
    )
    # Smooth with one pseudo-count, split by the priors, so rare n-grams are not biased to a class.
    ratio = F.log1p(F.col("toxic") / priors["toxic"]) - F.log1p(
        F.col("clean") / priors["clean"]
    )
    scored = counts.select("slot", ratio.alias("ratio"), g_statistic.alias("evidence"))
    informative = scored.filter(
        (F.col("evidence") > min_evidence) & (F.abs("ratio") > min_ratio)
    )
    # Safe to collect: the row count is bounded by the size of the hash space.
    selected = informative.drop("evidence").toArrow().sort_by("slot")
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _vectorize(
    slots_and_ratios: tuple[np.ndarray, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = _FeatureTable(slots_and_ratios)
    for batch in iter_bounded_slices(batches):
        rows, positions, values = table.look_up(batch["bytes"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        sparse_fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(slots_and_ratios[0]), np.int32),
            "indices": arrays.to_list_array(positions.astype(np.int32), offsets),
            "values": arrays.to_list_array(values, offsets),
        }
        features = pa.record_batch(sparse_fields).to_struct_array()
        yield pa.record_batch({"label": batch["label"], "features": features})
