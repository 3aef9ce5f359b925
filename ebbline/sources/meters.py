"""Readers and parsers for household power meter and weather station files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.dates import parse_date, parse_timestamp
from ebbline.functions.numeric import INTEGER_PATTERN, parse_number
from ebbline.operators.missing import drop_incomplete
from ebbline.operators.selection import with_columns_no_pushdown
from ebbline.sources.text_files import read_lines

READING_TIME_FORMAT = "d/M/yyyy H:mm:ss"
HEADER_OR_BLANK_PATTERN = r"\A\s*(Date *;|\z)"

# The station reports dates without separators and temperatures in tenths of a degree.
WEATHER_DATE_FORMAT = "yyyyMMdd"
MISSING_TEMPERATURE = -9999
TENTHS_PER_DEGREE = 10


def read_power_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file per meter as `line_id`, `meter_id` and `line`.

    `meter_id` is the first number in the file name, or a hash of the name if it has no number.
    """
    file_number = F.regexp_extract("file_name", r"^[^.0-9]*([0-9]+)", 1).try_cast(
        "bigint"
    )
    meter_id = F.coalesce(file_number, F.xxhash64("file_name"))
    return read_lines(spark, path).select("line_id", meter_id.alias("meter_id"), "line")


def filter_power_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines, leaving those expected to contain a reading."""
    return lines.filter(~F.col("line").rlike(HEADER_OR_BLANK_PATTERN))


def parse_power_lines(lines: DataFrame) -> DataFrame:
    """Parse readings from 'date;time;kilowatts;...' lines in a batch or streaming DataFrame.

    Lines are dropped if any of their first three fields is invalid.
    """
    fields = F.split("line", ";", 4)
    date, time, power = (F.trim(F.get(fields, position)) for position in range(3))
    parsed = {
        "reading_ts": parse_timestamp([date, time], READING_TIME_FORMAT),
        "global_active_power": parse_number(power),
    }
    readings = drop_incomplete(with_columns_no_pushdown(lines, parsed), list(parsed))
    return readings.select("line_id", "meter_id", *parsed)


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Parse `day` and `temperature_c` from 'station,sensor,date,temperature,... # comment' lines.

    Lines without a valid date are dropped; missing or invalid temperatures become null.
    """
    fields = F.split(F.substring_index("line", "#", 1), ",", 5)
    tenths = parse_number(F.get(fields, 3), INTEGER_PATTERN)
    parsed = {
        "day": parse_date(F.trim(F.get(fields, 2)), WEATHER_DATE_FORMAT),
        "temperature_c": F.nullif(tenths, F.lit(MISSING_TEMPERATURE))
        / TENTHS_PER_DEGREE,
    }
    return (
        with_columns_no_pushdown(lines, parsed)
        .dropna(subset="day")
        .select("line_id", *parsed)
    )
