"""Online LDA (Hoffman, Blei and Bach, 2010), vectorized over blocks of short documents.

Uses the same updates as MLlib's online optimizer. MLlib iterates on one document at a time, which
is mostly overhead for a thirty-term document. Here all documents in a block iterate together, and
tasks sum their expected counts by term and topic. Only that model-sized sum is collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.learning.trees.binning import quantize
from ebbline.learning.vectors import stored_entries, get_vector_size
from ebbline.operators.blocks import Block, Blocks

# As in MLlib: a document has converged once the mean change in its weights is below this tolerance,
# and topics are initialized from a Gamma distribution with this shape and mean 1.
TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100
# Approximate number of terms per block, and the multiple that document lengths are padded to.
_BLOCK_TERMS, _PADDING = 4_096, 8
# Multiples of this value sum exactly, so results do not depend on task completion order.
_COUNT_RESOLUTION = 2.0**-20


def fit_topics(documents: DataFrame, lda: LDA) -> np.ndarray:
    """Fit a term-topic matrix to the term counts in `features`, using the parameters of `lda`.

    Each document is assigned to one mini-batch, and mini-batches are processed round-robin.
    """
    n_batches, [prior] = round(1 / lda.getSubsamplingRate()), lda.getDocConcentration()
    shape = get_vector_size(documents), lda.getK()
    topics = np.random.default_rng(lda.getSeed()).gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, shape
    )

    def to_blocks(_: int, batch: pa.RecordBatch) -> Iterator[Block]:
        for batch_id in np.unique(batch_ids := batch["turn"].to_numpy()):
            for _, terms, counts in _iter_padded_batches(
                batch["features"].filter(batch_ids == batch_id)
            ):
                yield {"turn": batch_id, "terms": terms, "counts": counts}

    batch_id = F.pmod(F.xxhash64("features"), n_batches).alias("turn")
    blocks = Blocks.of(
        [documents.select(F.unwrap_udt("features").alias("features"), batch_id)],
        to_blocks,
    )
    for iteration in range(lda.getMaxIter()):
        state = iteration % n_batches, _term_weights(topics), prior
        learning_rate = (
            lda.getLearningOffset() + iteration + 1
        ) ** -lda.getLearningDecay()
        for expected_counts in blocks.aggregate(
            state, _compute_expected_counts
        ).values():
            topics += learning_rate * (
                n_batches * expected_counts + 1 / lda.getK() - topics
            )
    blocks.release()
    return topics


def topic_distribution(topics: np.ndarray, prior: float) -> Column:
    """Infer each row's distribution over the fitted `topics` from the term counts in `features`."""
    weights = _term_weights(topics)

    def infer(vectors: pa.Array) -> pa.Array:
        mixtures = np.ones((len(vectors), weights.shape[1]))
        for doc_indices, terms, counts in _iter_padded_batches(vectors):
            mixtures[doc_indices] = _infer_topic_mixtures(weights[terms], counts, prior)
        mixtures /= mixtures.sum(axis=1, keepdims=True)
        offsets = np.arange(len(mixtures) + 1, dtype=np.int32) * mixtures.shape[1]
        return pa.ListArray.from_arrays(offsets, mixtures.ravel())

    return F.arrow_udf(infer, "array<double>")(F.unwrap_udt("features"))


def _iter_padded_batches(
    vectors: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, terms, counts) for padded batches of similar-length documents."""
    row_indices, terms, counts = stored_entries(vectors)
    lengths = np.bincount(row_indices, minlength=len(vectors))
    offsets = np.cumsum(lengths) - lengths
    widths = lengths + -lengths % _PADDING
    for width in np.unique(widths[widths > 0]):
        bucket = np.flatnonzero(widths == width)
        batch_size = max(_BLOCK_TERMS // width, 1)
        for doc_indices in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            is_term = np.arange(width) < lengths[doc_indices, None]
            entries = offsets[doc_indices, None] + np.arange(width) * is_term
            yield doc_indices, terms[entries].astype("i4"), (
                counts[entries] * is_term
            ).astype("f4")


def _compute_expected_counts(
    state: tuple[int, np.ndarray, float], blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    batch_id, weights, prior = state
    for block in blocks:
        if block["turn"] == batch_id:
            expected, terms = weights[block["terms"]], block["terms"].ravel().astype(
                np.intp
            )
            expected *= _exp_digamma(
                _infer_topic_mixtures(expected, block["counts"], prior)
            )[:, None]
            expected *= (block["counts"] / expected.sum(axis=2))[:, :, None]
            by_topic = expected.reshape(len(terms), -1).T
            sums = np.column_stack(
                [np.bincount(terms, counts, len(weights)) for counts in by_topic]
            )
            yield 0, quantize(sums, _COUNT_RESOLUTION)


def _infer_topic_mixtures(
    weights: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Infer each document's topic weights from `weights` of shape (document, term, topic).

    Each result is recorded as soon as that document converges, so it is independent of the others.
    """
    result, gamma = np.ones((2, len(weights), weights.shape[2]))
    doc_indices, is_active = np.arange(len(weights)), np.ones(len(weights), bool)
    while len(doc_indices):
        topic_weights = _exp_digamma(gamma)
        ratios = counts / (weights @ topic_weights[:, :, None])[:, :, 0]
        prev_gamma, gamma = (
            gamma,
            (ratios[:, None] @ weights)[:, 0] * topic_weights + prior,
        )
        converged = is_active & (
            np.abs(gamma - prev_gamma).sum(axis=1) <= TOLERANCE * topic_weights.shape[1]
        )
        if converged.any():
            result[doc_indices[converged]] = gamma[converged]
            is_active &= ~converged
            if 4 * np.count_nonzero(is_active) <= 3 * len(doc_indices):
                remaining = (
                    array[is_active]
                    for array in (doc_indices, weights, counts, gamma, is_active)
                )
                doc_indices, weights, counts, gamma, is_active = remaining
    return result


def _term_weights(topics: np.ndarray) -> np.ndarray:
    return np.maximum(_exp_digamma(topics) / _exp_digamma(topics.sum(axis=0)), 1e-100)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to six digits using the asymptotic series at x + 3."""
    inverse, product = 1 / (x + 3), x * (x + 2)
    inverse_sq = inverse * inverse
    series = inverse * 0.5 + inverse_sq * (
        1 / 12 - inverse_sq * (1 / 120 - inverse_sq * (1 / 252))
    )
    return (x + 3) * np.exp(-series - (3 * product + 2) / (product * (x + 1)))
