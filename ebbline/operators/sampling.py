"""Reproducible samples, holdout splits and folds of exact size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import quoted
from ebbline.functions.draws import DEFAULT_SEED, uniform_draw
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import running_aggregates
from ebbline.workspace import materialize

# Draws are uniform, so equal-width blocks of [0, 1) are balanced without sampling range bounds.
_NUM_RANDOM_BLOCKS = 16_384

_MAX_PARTITION_ROWS = 350_000


def sample_rows(
    df: DataFrame, n: int, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n` rows without replacement. `keys` must uniquely identify a row."""
    with_random = df.withColumn("_draw", uniform_draw(keys, "sample", seed))
    return with_random.orderBy("_draw", *keys).limit(n).drop("_draw")


def sample_users(
    events: DataFrame,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    min_rows: int = 100_000,
    user_key: str = "user_id",
) -> DataFrame:
    """Sample a `fraction` of the users, keeping each sampled user's full event history.

    The number of users is rounded half to even. Input of at most `min_rows` rows is not sampled.
    """
    users = materialize(events.groupBy(user_key).count())
    n_users, n_rows = users.agg(F.count("*"), F.sum("count")).first()
    if (n_rows or 0) <= min_rows:
        return events
    sample_size = round(Fraction(str(fraction)) * n_users)
    sampled_users = _add_random_rank(users, [user_key], "sample", seed).filter(
        F.col("_place") <= sample_size
    )
    sampled_events = join_lookup(
        events, sampled_users.select(user_key), [user_key], "left_semi"
    )
    return sampled_events.select(*map(quoted, events.columns))


def random_split(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `side`: 'test' for a `test_size` fraction of rows (rounded up), 'train' for the rest."""
    split_label = F.expr(
        f"IF(_place <= ceil(_place_overall * {test_size!r}BD), 'test', 'train')"
    )
    ranked = _add_random_rank(df, keys, "split", seed)
    return ranked.withColumn("side", split_label).drop("_place", "_place_overall")


def group_split(
    df: DataFrame, group_key: str, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply `random_split` to whole groups, so that no group appears in both train and test."""
    group_splits = random_split(
        df.select(group_key).distinct(), [group_key], test_size, seed
    )
    return join_lookup(df, group_splits, [group_key])


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int = 5,
    stratify: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 0-based `fold`. Within each `stratify` class, fold sizes differ by at most one."""
    fold = F.expr(f"int((_place - 1) % {n_folds})")
    ranked = _add_random_rank(df, keys, "fold", seed, stratify)
    return ranked.withColumn("fold", fold).drop("_place", "_place_overall")


def assign_group_folds(
    df: DataFrame, group_key: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply `assign_folds` to whole groups, so that no group spans two folds."""
    group_folds = assign_folds(
        df.select(group_key).distinct(), [group_key], n_folds, seed=seed
    )
    return join_lookup(df.drop("fold"), group_folds, [group_key])


def repartition_deterministically(
    df: DataFrame, key: str, n_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition and sort so that the layout depends only on `key` and the row count.

    MLlib samples by partition and position, so this makes training reproducible. In each pass every
    partition sends aggregates the size of the model, which itself grows with the row count. Beyond
    a few partitions of `rows_per_task`, doubling the rows therefore adds only one partition, until
    partitions reach `_MAX_PARTITION_ROWS`.
    """
    linear_partitions = n_rows // rows_per_task
    n_partitions = max(
        min(linear_partitions, linear_partitions.bit_length() + 1),
        n_rows // _MAX_PARTITION_ROWS,
    )
    return df.repartition(n_partitions + 1, key).sortWithinPartitions(key)


def _add_random_rank(
    df: DataFrame, keys: Sequence[str], salt: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a random 1-based rank per group (`_place`) and the group size (`_place_overall`)."""
    with_random = df.withColumn("_draw", uniform_draw(keys, salt, seed))
    block_id = F.expr(f"int(_draw * {_NUM_RANDOM_BLOCKS})")
    ranked = running_aggregates(
        with_random, ["_draw", *keys], {"_place": ("sum", "1L")}, by, block_id
    )
    return ranked.drop("_draw")
