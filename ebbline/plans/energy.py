"""Plans that ingest household power readings and join them with weather data."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.dates import utc_date
from ebbline.operators.series import align_series, resample_mean
from ebbline.sources.meters import (
    parse_power_lines,
    parse_weather_lines,
    filter_power_data_lines,
)
from ebbline.sources.tables import read_table, write_table
from ebbline.workspace import new_scratch_path

logger = logging.getLogger(__name__)

HEATING_SEASON = (dt.date(2007, 1, 1), dt.date(2007, 4, 30))


def write_power_readings(lines_df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write parsed meter readings to `path` and return them with the count of incomplete lines."""
    readings_df = write_table(parse_power_lines(lines_df), path)
    return readings_df, filter_power_data_lines(lines_df).count() - readings_df.count()


def join_daily_power_and_temperature(
    power_lines_df: DataFrame,
    weather_lines_df: DataFrame,
    date_range: tuple[dt.date, dt.date],
) -> DataFrame:
    """Join each meter's mean power with the mean temperature for every day in `date_range`."""
    readings_df = parse_power_lines(power_lines_df)
    daily_df = resample_mean(
        readings_df, "reading_ts", "global_active_power", ["meter_id"], span=date_range
    )
    weather_df = parse_weather_lines(weather_lines_df).filter(
        F.col("day").between(*date_range)
    )
    temperatures_df = weather_df.groupBy("day").agg(
        F.avg("temperature_c").alias("temperature_c")
    )
    power_df = daily_df.withColumn("day", utc_date("period_start"))
    return align_series(power_df, temperatures_df, "day", "left").selectExpr(
        "meter_id", "day", "n AS readings", "mean AS mean_power", "temperature_c"
    )


def power_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and write the meter readings, dropping incomplete lines."""
    lines_df = read_table(spark, data_dir, "power_lines")
    readings_df, dropped_count = write_power_readings(
        lines_df, new_scratch_path(spark, "readings")
    )
    logger.info("Dropped %d incomplete meter lines.", dropped_count)
    return readings_df


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather station's daily temperatures into degrees Celsius."""
    return parse_weather_lines(read_table(spark, data_dir, "weather_lines"))


def daily_power_and_temperature(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[dt.date, dt.date] = HEATING_SEASON,
) -> DataFrame:
    """Return each household's daily mean power joined with that day's temperature."""
    raw_dfs = (
        read_table(spark, data_dir, name) for name in ("power_lines", "weather_lines")
    )
    return join_daily_power_and_temperature(*raw_dfs, date_range)
