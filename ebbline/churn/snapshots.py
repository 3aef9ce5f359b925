"""Generate per-user snapshots (cutoff timestamps) for training and scoring."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.churn.events import is_cancellation
from ebbline.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, midnight_micros
from ebbline.functions.draws import DEFAULT_SEED, uniform_draw
from ebbline.workspace import materialize


@dataclass(frozen=True)
class SnapshotPolicy:
    """Configuration for sampling training snapshots from each user's history.

    Churned users are sampled shortly before cancelling (positive) and long before (negative).
    Retained users are sampled both while active and after their last event: users are often
    inactive for weeks at scoring time, so the model must learn that inactivity alone is not churn.
    """

    positive_days: Sequence[int] = (1, 3, 7)
    negative_days: Sequence[int] = (30, 60)
    active_draws: int = 2
    min_active_seconds: int = 3_600
    dormant_draws: int = 3
    max_dormant_days: int = 44
    seed: int = DEFAULT_SEED


def compute_user_spans(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute `first_ts`, `last_ts`, `churn_ts` (first cancellation) and `aggregates` per user."""
    return events.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(F.when(is_cancellation(), F.col("ts"))).alias("churn_ts"),
        *aggregates,
    )


def churner_snapshots(
    spans: DataFrame, policy: SnapshotPolicy = SnapshotPolicy()
) -> DataFrame:
    """Build snapshots `n` days before churn, keeping only those after the user's first event."""
    offset_days = F.lit([*policy.positive_days, *policy.negative_days])
    offsets = spans.filter("churn_ts IS NOT NULL").withColumn(
        "n", F.explode(offset_days)
    )
    cutoff = F.expr(f"unix_micros(churn_ts) - n * {MICROS_PER_DAY}")
    target = F.col("n").isin(list(policy.positive_days)).cast("int")
    return _build_snapshots(offsets, "churn", cutoff, target).filter(
        "cutoff_ts > first_ts"
    )


def active_snapshots(
    spans: DataFrame, policy: SnapshotPolicy = SnapshotPolicy()
) -> DataFrame:
    """Sample cutoffs within each retained user's history; very short spans use only `last_ts`."""
    span = "(unix_micros(last_ts) - unix_micros(first_ts))"
    is_long = f"{span} > {policy.min_active_seconds * MICROS_PER_SECOND}"
    draws = _generate_random_draws(
        spans, f"IF({is_long}, {policy.active_draws}, 1)", "active", policy.seed
    )
    offset = f"floor(draw * ({span} DIV {MICROS_PER_SECOND})) * {MICROS_PER_SECOND}"
    cutoff = F.expr(f"unix_micros(first_ts) + IF({is_long}, {offset}, {span})")
    return _build_snapshots(draws, "active", cutoff, F.lit(0))


def dormancy_snapshots(
    spans: DataFrame, policy: SnapshotPolicy = SnapshotPolicy()
) -> DataFrame:
    """Sample cutoffs a random number of whole days after each retained user's last event."""
    draws = _generate_random_draws(
        spans, str(policy.dormant_draws), "dormant", policy.seed
    )
    offset_days = f"(1 + floor(draw * {policy.max_dormant_days}))"
    cutoff = F.expr(f"unix_micros(last_ts) + {offset_days} * {MICROS_PER_DAY}")
    return _build_snapshots(draws, "dormant", cutoff, F.lit(0))


def filter_before_date(snapshots: DataFrame, end_date: dt.date | None) -> DataFrame:
    """Keep snapshots strictly before `end_date` (UTC), if given, for time-based validation."""
    if end_date is None:
        return snapshots
    return snapshots.filter(F.unix_micros("cutoff_ts") < midnight_micros(end_date))


def training_snapshots(
    events: DataFrame,
    policy: SnapshotPolicy = SnapshotPolicy(),
    end_date: dt.date | None = None,
) -> DataFrame:
    """Build all labelled snapshots, keyed by `user_id`, `kind` and `n`. Cutoffs may repeat."""
    spans = materialize(compute_user_spans(events))
    snapshots = (
        churner_snapshots(spans, policy)
        .unionByName(active_snapshots(spans, policy))
        .unionByName(dormancy_snapshots(spans, policy))
    )
    return filter_before_date(snapshots, end_date).select(
        "user_id", "kind", "n", "cutoff_ts", "target"
    )


def scoring_snapshots(events: DataFrame) -> DataFrame:
    """Build one snapshot per user at the log's latest timestamp, so features reflect inactivity."""
    max_ts = events.agg(F.max("ts")).scalar()
    return events.select("user_id").distinct().withColumn("cutoff_ts", max_ts)


def _generate_random_draws(
    spans: DataFrame, count_sql: str, salt: str, seed: int
) -> DataFrame:
    """Generate `count_sql` rows per retained user, each with an index `n` and a uniform `draw`."""
    retained_users = spans.filter(f"churn_ts IS NULL AND {count_sql} > 0")
    numbered = retained_users.withColumn(
        "n", F.expr(f"explode(sequence(1, {count_sql}))")
    )
    return numbered.withColumn("draw", uniform_draw(["user_id", "n"], salt, seed))


def _build_snapshots(
    df: DataFrame, kind: str, cutoff_micros: Column, target: Column
) -> DataFrame:
    columns = {
        "kind": F.lit(kind),
        "cutoff_ts": F.timestamp_micros(cutoff_micros),
        "target": target,
    }
    return df.withColumns(columns).drop("draw")
