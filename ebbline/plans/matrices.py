"""Plans for the tall matrix X of complete, finite embeddings and the wide song play matrix."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions import vectors
from ebbline.functions.events import SONG_PAGE
from ebbline.operators import linalg
from ebbline.operators.neighbours.approximate import find_approximate_neighbours
from ebbline.operators.neighbours.lists import majority_vote
from ebbline.operators.reshape import transform_vector
from ebbline.operators.sparse_spectrum import compute_sparse_svd
from ebbline.plans.event_log import read_events
from ebbline.sources.tables import read_table, create_small_df

EMBEDDING_DIM = 64
# Unit vector entries below this magnitude are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-9


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of X, with one row for the dot product of each column pair."""
    entries = np.ndenumerate(_compute_gram_matrix(_matrix(spark, data_dir)).matrix)
    return create_small_df(
        spark,
        [(i, j, value) for (i, j), value in entries],
        "i int, j int, value double",
    )


def gram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gram matrix's column standard deviations, norms, rank and sanity checks."""
    summary = linalg.summarize_gram_matrix(
        _compute_gram_matrix(_matrix(spark, data_dir))
    )
    matrix_stats = (
        summary.spectral_norm,
        summary.frobenius_norm,
        summary.rank,
        summary.is_symmetric,
        summary.is_semidefinite,
    )
    return create_small_df(
        spark,
        [(j, std, *matrix_stats) for j, std in enumerate(summary.column_std)],
        "j int, column_std double, spectral_norm double, frobenius_norm double, matrix_rank int,"
        " is_symmetric boolean, is_semidefinite boolean",
    )


def singular_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all singular values of X and the eigenvalues of its second-moment matrix."""
    gram = _compute_gram_matrix(_matrix(spark, data_dir))
    values = linalg.compute_singular_values(gram) if gram.n_rows else []
    return create_small_df(
        spark,
        [
            (i, value, value**2 / gram.n_rows, gram.n_rows)
            for i, value in enumerate(values, 1)
        ],
        "position int, singular_value double, eigenvalue double, n_rows bigint",
    )


def power_iteration_trace(
    spark: SparkSession,
    data_dir: str,
    n_iter: int = 100,
    start: Sequence[float] | None = None,
) -> DataFrame:
    """Return the leading right singular vector and singular value after each power iteration."""
    trace = linalg.power_iteration(
        _compute_gram_matrix(_matrix(spark, data_dir)), n_iter, start
    )
    return create_small_df(
        spark,
        [
            (i, j, v, estimate.sigma)
            for i, estimate in enumerate(trace, 1)
            for j, v in enumerate(estimate.v)
        ],
        "iteration int, j int, v double, sigma double",
    )


def deflated_components(
    spark: SparkSession, data_dir: str, n_iter: int = 200
) -> DataFrame:
    """Compute the two leading singular triplets, indexing `v` by column and `u` by `vec_id`."""
    matrix_df = _matrix(spark, data_dir)
    components = list(
        enumerate(
            linalg.compute_deflated_components(
                _compute_gram_matrix(matrix_df), (n_iter, n_iter)
            ),
            1,
        )
    )
    right_vectors_df = create_small_df(
        spark,
        [
            (c, "v", j, value, component.sigma)
            for c, component in components
            for j, value in enumerate(component.v)
        ],
        "component int, side string, entry bigint, value double, sigma double",
    )
    if not components:
        return right_vectors_df
    left_vector_structs = (
        F.struct(
            F.lit(c),
            F.lit("u"),
            "vec_id",
            component.u(F.col("embedding")),
            F.lit(component.sigma),
        )
        for c, component in components
    )
    return right_vectors_df.union(
        matrix_df.select(F.inline(F.array(*left_vector_structs)))
    )


def ridge_coefficients(
    spark: SparkSession, data_dir: str, penalty: float = 1e-5
) -> DataFrame:
    """Return the coefficients of a ridge regression of the label on X, without an intercept."""
    coefficients = linalg.fit_ridge(
        _matrix(spark, data_dir),
        F.col("embedding"),
        F.col("label"),
        EMBEDDING_DIM,
        penalty,
    )
    return create_small_df(spark, enumerate(coefficients), "j int, coefficient double")


def row_vector_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference adjacent entry pairs, clip and centre each vector, then explode it into rows."""
    embeddings_df = linalg.filter_finite_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )
    transforms = [vectors.subtract_next_from_even, vectors.clip_negatives]
    clipped_df = transform_vector(embeddings_df, "embedding", transforms, "clipped")
    centred_df = transform_vector(
        clipped_df, "clipped", [vectors.centred], "final"
    ).select(
        "vec_id",
        "final",
        vectors.vector_mean(F.col("clipped")).alias("row_mean"),
        vectors.dot(F.col("final"), F.col("embedding")).alias("dot_original"),
    )
    entries_df = centred_df.select("*", vectors.entries("final", "j", "value"))
    reversed_expr = "element_at(final, -j - 1) AS reversed_value"
    return entries_df.selectExpr(
        "vec_id", "j", "value", reversed_expr, "row_mean", "dot_original"
    )


def strided_column_centring(
    spark: SparkSession,
    data_dir: str,
    start: int | None = None,
    stop: int | None = None,
    step: int = 3,
    shift: Sequence[float] | None = None,
) -> DataFrame:
    """Return columns `[start:stop:step]` of X, reindexed as `j`, before and after adding `shift`.

    `shift` defaults to the negated column means, which centres the columns.
    """
    n_columns = len(range(EMBEDDING_DIM)[start:stop:step])
    if shift is not None and len(shift) != n_columns:
        raise ValueError(
            f"The slice keeps {n_columns} columns, but the vector has {len(shift)}."
        )
    slice_vector = partial(vectors.strided, start=start, stop=stop, step=step)
    sliced_df = transform_vector(
        _matrix(spark, data_dir), "embedding", [slice_vector], "sliced"
    )
    if shift is None:
        means = dict(
            sliced_df.select(F.posexplode("sliced")).groupBy("pos").avg("col").collect()
        )
        shift = [-means.get(j, 0.0) for j in range(n_columns)]
    shift = [float(entry) for entry in shift]
    shifted_df = sliced_df.withColumn(
        "moved", vectors.add_vector(F.col("sliced"), shift)
    )
    return shifted_df.select(
        "*", F.posexplode("sliced").alias("j", "sliced_value")
    ).select(
        *("vec_id", "j", "sliced_value"),
        F.get(F.lit(shift).cast("array<double>"), "j").alias("shift"),
        F.get("moved", "j").alias("value"),
    )


def thinned_centred_vectors(
    spark: SparkSession, data_dir: str, step: int = 2
) -> DataFrame:
    """Return every `step`-th column of X, mean-centred and reindexed as `j`."""
    return strided_column_centring(spark, data_dir, step=step).select(
        "vec_id", "j", "value"
    )


def play_matrix_components(
    spark: SparkSession,
    data_dir: str,
    n_iter: int = 200,
    start: DataFrame | None = None,
) -> DataFrame:
    """Compute the two leading singular triplets of the user-song play matrix, indexed by `entry`.

    `start` sets the initial `value` for songs, keyed by `column`; by default all start at 1.
    """
    plays_df = read_events(spark, data_dir).filter(F.col("page") == SONG_PAGE)
    entries_df = plays_df.selectExpr(
        "string(user_id) AS row", "song AS column", "1 AS value"
    )
    components_df = create_small_df(
        spark,
        [],
        "component int, side string, entry string, value double, sigma double",
    )
    value = F.expr(f"IF(abs(value) < {ZERO_TOLERANCE}, 0D, value)")
    for component_id, (sigma, u, v) in enumerate(
        compute_sparse_svd(entries_df, (n_iter, n_iter), start), 1
    ):
        for side, vector_df, key in (("u", u, "row"), ("v", v, "column")):
            components_df = components_df.union(
                vector_df.select(
                    F.lit(component_id), F.lit(side), key, value, F.lit(sigma)
                )
            )
    return components_df


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each labelled vector's approximate nearest neighbours and their majority-vote label."""
    labelled_df = _matrix(spark, data_dir).filter("label IS NOT NULL")
    points_df = labelled_df.selectExpr("vec_id AS id", "embedding AS vector", "label")
    return points_df.join(find_approximate_neighbours(points_df, k), "id").select(
        F.col("id").alias("vec_id"),
        "label",
        F.col("neighbours.id").alias("neighbour_ids"),
        F.expr(
            "transform(neighbours, found -> sqrt(found.squared_distance)) AS distances"
        ),
        majority_vote(F.col("neighbours.label"))["label"].alias("prediction"),
    )


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.filter_finite_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIM
    )


def _compute_gram_matrix(matrix_df: DataFrame) -> linalg.GramMatrix:
    return linalg.compute_gram_matrix(matrix_df, "embedding", EMBEDDING_DIM)
