"""Resampling and alignment of fixed-frequency time series."""

import datetime as dt
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.dates import MICROS_PER_DAY, midnight_micros, periods_since_epoch
from ebbline.operators.joins import join_lookup
from ebbline.operators.missing import nan_to_null
from ebbline.operators.selection import filter_date_range


def resample_mean(
    df: DataFrame,
    time: str,
    value: str,
    by: Sequence[str] = (),
    every: dt.timedelta = dt.timedelta(days=1),
    span: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Resample each series to a count `n` and `mean` per `period_start`, including empty periods.

    An empty period has `n` 0 and a null mean. A series runs from its first to its last period, or
    over all days of `span` if it has at least one row in that range.
    """
    period_micros = every // dt.timedelta(microseconds=1)
    filtered = (
        df.dropna(subset=time) if span is None else filter_date_range(df, time, *span)
    )
    period_stats = (
        nan_to_null(filtered, [value])
        .groupBy(*by, periods_since_epoch(time, period_micros).alias("period"))
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"))
    )

    # Each observed period fills the gap after it; the first also fills any leading gap.
    period = first_period = last_period = F.col("period")
    if span is not None:
        first_period = F.lit(midnight_micros(span[0]) // period_micros)
        last_period = F.lit(
            (midnight_micros(span[1]) + MICROS_PER_DAY - 1) // period_micros
        )
    series_window = Window.partitionBy(*by).orderBy("period")
    with_ranges = period_stats.withColumns(
        {
            "start": F.when(
                F.lag(period).over(series_window).isNull(), first_period
            ).otherwise(period),
            "end": F.coalesce(F.lead(period).over(series_window) - 1, last_period),
        }
    )
    return with_ranges.withColumn("slot", F.explode(F.sequence("start", "end"))).select(
        *by,
        F.expr(f"timestamp_micros(slot * {period_micros}) AS period_start"),
        F.expr("IF(slot = period, n, 0) AS n"),
        F.expr("IF(slot = period, mean, NULL) AS mean"),
    )


def align_series(
    panel: DataFrame,
    reference: DataFrame,
    on: str,
    how: Literal["left", "full"] = "full",
) -> DataFrame:
    """Join a `reference` series, with one row per period, to every series in `panel`.

    A 'full' join also keeps the periods that appear only in `reference`.
    """
    aligned = join_lookup(panel, reference, [on], "left")
    if how == "left":
        return aligned
    unmatched = reference.join(panel.select(on).distinct(), on, "left_anti")
    return aligned.unionByName(unmatched, allowMissingColumns=True)
