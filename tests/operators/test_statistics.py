import math

import numpy as np
import pytest

from ebbline.operators import (
    associations,
    distributions,
    frequencies,
    profiling,
    quantiles,
)
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows


def test_group_stats_match_numpy_across_partitions(as_if_large, spark):
    values = np.random.default_rng(0).normal(1e6, 3, 501).round(1)
    rows = [*(("a", x) for x in values), ("a", math.nan), ("one", 2.0), ("none", None)]
    stats_df = quantiles.group_stats(
        create_small_df(spark, rows, "g string, x double"), "x", ["g"]
    )
    large_group, null_group, singleton_group = collect_sorted_rows(
        stats_df, "g", "n", "mean", "std", "min", "q1", "median", "q3", "max"
    )
    expected = [
        501,
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert large_group[1:] == pytest.approx(expected, rel=1e-10)
    assert null_group == ("none", 0, *[None] * 7)
    assert singleton_group == ("one", 1, 2.0, None, *[2.0] * 5)


def test_box_stats_bounds_whiskers_by_fences_and_quartiles(spark):
    rows = [
        *(("fence", x) for x in (1, 2, 3, 4, 7)),
        *(("box", x) for x in (0, 0, 0, 100)),
    ]
    stats_df = quantiles.box_stats(
        create_small_df(spark, rows, "g string, x int"), "x", ["g"]
    )
    assert collect_sorted_rows(stats_df) == [
        ("box", 4, 0, 0, 25, 0, 25, 1),
        ("fence", 5, 2, 3, 4, 1, 7, 0),
    ]


def test_trim_to_quantile_includes_boundary_value(spark):
    df = spark.range(101).toDF("x")
    # In double precision, 0.57 * 100 is slightly less than 57.
    assert quantiles.trim_to_quantile(df, df, "x", 0.57).count() == 58


def test_histogram_handles_constant_and_all_null_columns(spark):
    df = create_small_df(spark, [(3.0,), (3.0,), (math.inf,), (None,)], "x double")
    assert collect_sorted_rows(distributions.histogram(df, "x", 2)) == [
        (0, 2.5, 3.0, 0, 0.0),
        (1, 3.0, 3.5, 2, 2.0),
    ]
    assert distributions.histogram(df.filter("x IS NULL"), "x").isEmpty()


def test_kde_integrates_to_one_and_skips_constant_groups(spark):
    rows = [
        ("flat", 1.0),
        ("flat", 1.0),
        *(("spread", float(x)) for x in (1, 1, 2, 5, 9)),
    ]
    kde_df = distributions.gaussian_kde(
        create_small_df(spark, rows, "g string, v double"), "v", ["g"]
    )
    groups, xs, densities = zip(*collect_sorted_rows(kde_df, "g", "x", "density"))
    assert groups == ("spread",) * 200
    assert np.trapezoid(densities, xs) == pytest.approx(1, abs=0.002)


def test_correlation_is_null_for_constant_or_all_null_columns(spark):
    df = create_small_df(
        spark,
        [(1, 0.1, None), (2, 0.1, None), (4, 0.1, None)],
        "x int, flat double, none double",
    )
    correlations_df = associations.correlation_matrix(df, df.columns).filter(
        "column_a = 'x'"
    )
    assert collect_sorted_rows(correlations_df, "column_b", "n", "r") == [
        ("flat", 3, None),
        ("none", 0, None),
        ("x", 3, 1.0),
    ]


def test_association_is_one_for_equivalent_columns_and_zero_for_constants(spark):
    df = create_small_df(
        spark,
        [(0, "a", "k"), (9, " b", "k"), (9, "b", "k"), (None, None, "k")],
        "x int, y string, z string",
    )
    scores = collect_sorted_rows(associations.column_associations(df, df.columns))
    assert scores == [("x", "y", 8.0, 1.0), ("x", "z", 0.0, 0.0), ("y", "z", 0.0, 0.0)]


def test_crosstab_handles_multiple_category_chunks(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "CATEGORIES_PER_CHUNK", 2)
    df = spark.range(10).selectExpr("id % 2 AS a", "id AS b")
    expected = [(a, b, int(b % 2 == a)) for a in range(2) for b in range(10)]
    assert collect_sorted_rows(frequencies.crosstab(df, "a", "b")) == expected


def test_frequency_encode_applies_training_frequencies_to_new_data(spark):
    train_df = create_small_df(
        spark, [("a",), ("a",), ("a",), ("b",), (None,)], "v string"
    )
    test_df = create_small_df(spark, [("a",), ("c",), (None,)], "v string")
    encoded_df = frequencies.frequency_encode(
        test_df, "v", frequencies.compute_category_frequencies(train_df, "v")
    )
    assert collect_sorted_rows(encoded_df) == [(None, 0.0), ("a", 0.75), ("c", 0.0)]


def test_profile_breaks_ties_by_smallest_value_and_keeps_empty_columns(spark):
    df = create_small_df(spark, [(10, None), (9, None)], "number bigint, word string")
    assert collect_sorted_rows(profiling.profile_table(df)) == [
        ("number", "bigint", 2, 0, 2, 1, "9"),
        ("word", "string", 2, 2, 0, 0, None),
    ]
    assert collect_sorted_rows(profiling.profile_table(df.limit(0)), "n_rows") == [
        (0,),
        (0,),
    ]


def test_cardinality_percentage_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr("'k' AS one", "string(id % 3) AS three")
    assert collect_sorted_rows(profiling.cardinality_report(df), "pct_unique") == [
        (0.12,),
        (0.38,),
    ]


def test_approximate_cardinality_counts_empty_string(spark):
    df = spark.range(60_000).selectExpr(
        "id % 30000 AS many", "'' AS blank", "string(NULL) AS none"
    )
    blank_stats, high_cardinality_stats, null_stats = collect_sorted_rows(
        profiling.approximate_cardinality(df, df.columns)
    )
    assert (blank_stats, null_stats) == (("blank", 60_000, 1), ("none", 0, 0))
    assert high_cardinality_stats[2] == pytest.approx(30_000, rel=0.03)


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(50_000).selectExpr("id AS x", "double('nan') AS none")
    estimates = collect_sorted_rows(
        profiling.approximate_quantiles(df, df.columns, [50, 99])
    )
    assert estimates[:2] == [("none", 50, 0, None), ("none", 99, 0, None)]
    assert [value for *_, value in estimates[2:]] == pytest.approx(
        [25_000, 49_500], abs=12
    )


def test_pair_density_skips_nulls_and_includes_last_bin_edge(spark):
    rows = [(0.0, 0.0), (1.0, 10.0), (2.0, 10.0), (0.5, 4.0), (9.0, None)]
    density_df = distributions.pair_density(
        create_small_df(spark, rows, "x double, y double"), "xy", bins=2
    )
    assert collect_sorted_rows(density_df) == [("x", "y", 0, 0, 2), ("x", "y", 1, 1, 2)]
