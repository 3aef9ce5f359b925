import itertools
import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from ebbline.llm import queries, queries_sql
from ebbline.llm.top_k import VerticalBlock, quantize_vector, top_k_search
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_sorted_rows,
    run_duckdb_sql,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(vectors, query_ids, k, measure):
    def score(a, b):
        pairs = itertools.zip_longest(a, b, fillvalue=0)
        return sum(
            x * y if measure == "inner_product" else -((x - y) ** 2) for x, y in pairs
        )

    expected = []
    for query_id in query_ids:
        candidates = [
            (-score(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("measure", ["inner_product", "euclidean"])
def test_blocked_search_with_ties_and_edge_cases_matches_brute_force(spark, measure):
    random_vectors = np.random.default_rng(0).integers(-9, 10, (1_500, 19)).tolist()
    vectors = {
        vec_id: random_vectors[0] if vec_id % 3 == 0 else vector
        for vec_id, vector in enumerate(random_vectors)
    }
    vectors |= {
        20: [0] * 19,
        40: [],
        80: [7, 7],
        100: [2**29 + 1, 3],
        101: [2**29 + 1, 4],
    }
    null_and_duplicate_rows = [
        (None, [1]),
        (-20, None),
        (-40, [1, None]),
        (80, [1]),
        (80, [7, 7]),
    ]
    vectors_df = add_conflicting_columns(
        create_small_df(
            spark, [*vectors.items(), *null_and_duplicate_rows], VECTORS_SCHEMA
        )
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 4, measure, block_rows=700
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        vectors, range(0, 1_500, 20), 4, measure
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = {1: [1, 2], 2: [3, 4], 3: [-1, 0]}
    vectors_df = create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = top_k_search(vectors_df, vectors_df, block_rows=1)
    assert collect_sorted_rows(result_df) == reference_top_k(
        vectors, vectors, 10, "inner_product"
    )
    assert collect_sorted_rows(top_k_search(vectors_df, vectors_df.limit(0))) == []
    assert collect_sorted_rows(top_k_search(vectors_df.limit(0), vectors_df)) == []


def test_large_scores_are_exact_and_long_overflow_raises(spark):
    vectors = {1: [2**55 + 1, 1], 2: [3, 4], 3: [3, 5], 4: [2**55, 0]}
    vectors_df = create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = top_k_search(vectors_df.filter("vec_id = 2"), vectors_df)
    assert collect_sorted_rows(result_df) == reference_top_k(
        vectors, [2], 10, "inner_product"
    )
    with pytest.raises(PythonException, match="does not fit"):
        top_k_search(vectors_df, vectors_df).collect()


def test_bounds_prune_most_candidates_but_retain_top_k():
    vectors = np.random.default_rng(1).integers(-99, 100, (4_000, 64))
    block = VerticalBlock(vectors, np.zeros(len(vectors)))
    candidate_pairs = set(zip(*block.contenders(vectors[:8], 5)))
    top_k_ids = np.argsort(-vectors[:8] @ vectors.T, axis=1)[:, :5]
    assert candidate_pairs >= {
        (query_id, vec_id) for query_id in range(8) for vec_id in top_k_ids[query_id]
    }
    assert len(candidate_pairs) < 8 * 40


def test_quantization_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    embeddings_df = create_small_df(
        spark, enumerate(embeddings), "id bigint, embedding array<double>"
    )
    actual = collect_sorted_rows(
        embeddings_df.select("id", quantize_vector("embedding"))
    )
    assert [vector for _, vector in actual] == [[512, -1], [], None, None, None, None]


def test_report_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.1")
    expected = run_duckdb_sql(queries_sql.BEST_INNER_PRODUCTS, data_dir)
    assert_same_rows(queries.best_inner_products(spark, data_dir), expected)


def test_quantization_clamps_components_to_long_range(spark):
    df = spark.createDataFrame([([1e20, -1e20, -0.001],)], "x array<double>")
    assert df.select(quantize_vector("x")).first()[0] == [2**63 - 1, -(2**63), -2]
