from collections import Counter

import pytest

from ebbline.operators import sampling
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    return spark.range(103, numPartitions=2).selectExpr(
        "id", "id % 25 AS user_id", "int(id % 4 = 0) AS label"
    )


def test_sample_depends_on_seed_but_not_partitioning(rows):
    sample = collect_sorted_rows(sampling.sample_rows(rows, 10, ["id"]))
    assert len(set(sample)) == 10
    assert sample == collect_sorted_rows(
        sampling.sample_rows(rows.repartition(5), 10, ["id"])
    )
    assert sample != collect_sorted_rows(sampling.sample_rows(rows, 10, ["id"], seed=1))


def test_sampled_users_keep_all_rows_and_user_count_rounds_half_to_even(rows):
    sample = collect_sorted_rows(sampling.sample_users(rows, 0.1, min_rows=102))
    user_ids = {user_id for _, user_id, _ in sample}
    assert len(user_ids) == 2
    assert sample == [row for row in collect_sorted_rows(rows) if row[1] in user_ids]
    assert sampling.sample_users(rows, 0.1, min_rows=103) is rows


@pytest.mark.parametrize(("n", "held_out"), [(15, 3), (16, 4)])
def test_holdout_size_is_exact_fraction_rounded_up(spark, n, held_out):
    assert (
        sampling.random_split(spark.range(n), ["id"]).filter("side = 'test'").count()
        == held_out
    )


def test_groups_do_not_leak_across_splits_or_folds(rows):
    splits = set(
        collect_sorted_rows(sampling.group_split(rows, "user_id"), "user_id", "side")
    )
    assert Counter(split for _, split in splits) == {"train": 20, "test": 5}
    folds = set(
        collect_sorted_rows(
            sampling.assign_group_folds(rows, "user_id"), "user_id", "fold"
        )
    )
    assert Counter(fold for _, fold in folds) == dict.fromkeys(range(5), 5)


def test_stratified_folds_are_balanced_within_each_class(rows):
    counts = Counter(
        collect_sorted_rows(
            sampling.assign_folds(rows, ["id"], stratify=["label"]), "label", "fold"
        )
    )
    for label in (0, 1):
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_partition_count_grows_sublinearly_with_table_size(rows):
    sizes = 40_000, 400_000, 4_000_000
    repartitioned_dfs = (
        sampling.repartition_deterministically(rows, "id", size, 12_000)
        for size in sizes
    )
    assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [4, 8, 12]
