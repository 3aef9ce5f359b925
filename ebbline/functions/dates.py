"""Date and timestamp functions. Days are always 24 hours long and all times are UTC."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from ebbline.functions.columns import ColumnOrName, as_column
from ebbline.functions.numeric import INTEGER_PATTERN

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Regex for each datetime format token. Longer tokens must be substituted first.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-9]{2}",
    "ss": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
    "H": "[0-9]{1,2}",
}
_TIMEZONE_SUFFIX_PATTERN = r":[0-9.]+ *(Z|UTC|[+-][0-9:]+) *\z"


def as_timestamp(column: ColumnOrName, data_type: DataType) -> Column:
    """Convert epoch milliseconds, a string or a naive datetime to a timestamp; null if invalid."""
    value = as_column(column)
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, NumericType):
        return F.timestamp_millis(value.try_cast("bigint"))
    since_epoch = value.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    utc_ts = F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))
    if not isinstance(data_type, StringType):
        return utc_ts
    return (
        F.when(
            value.rlike(INTEGER_PATTERN), F.timestamp_millis(value.try_cast("bigint"))
        )
        .when(value.rlike(_TIMEZONE_SUFFIX_PATTERN), value.try_cast("timestamp"))
        .otherwise(utc_ts)
    )


def parse_timestamp(columns: Sequence[ColumnOrName], fmt: str) -> Column:
    """Join `columns` with spaces and parse them as a UTC timestamp in the numeric format `fmt`.

    Return null if the string does not match the format or is not a valid date or time.
    """
    pattern = fmt.replace(".", r"\.")
    for token, token_regex in _FIELD_PATTERNS.items():
        pattern = pattern.replace(token, token_regex)
    text = F.concat_ws(" ", *(as_column(column).cast("string") for column in columns))
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))
    return F.when(text.rlike(rf"\A{pattern}\z"), parsed)


def parse_date(column: ColumnOrName, fmt: str) -> Column:
    """Parse a date in the numeric format `fmt`, returning null if it is invalid."""
    epoch_micros = F.unix_micros(parse_timestamp([column], fmt))
    return F.date_from_unix_date((epoch_micros / MICROS_PER_DAY).cast("int"))


def periods_since_epoch(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to `timestamp`, rounded down."""
    micros = F.unix_micros(as_column(timestamp))
    return ((micros - F.pmod(micros, F.lit(period_micros))) / period_micros).cast(
        "bigint"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def midnight_micros(date: dt.date) -> int:
    """Return midnight UTC on `date` as epoch microseconds."""
    return (date - dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the time from `start` to `end` in fractional days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY


def seasonality_features(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract `hour`, `dayofweek` (Monday is 0) and `is_weekend` from a timestamp."""
    weekday = F.weekday(utc_date(timestamp))
    return {
        "hour": F.pmod(periods_since_epoch(timestamp, MICROS_PER_HOUR), F.lit(24)).cast(
            "int"
        ),
        "dayofweek": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
    }


def calendar_features(
    column: ColumnOrName, holidays: Sequence[dt.date] = ()
) -> dict[str, Column]:
    """Extract calendar features (ISO weeks, Monday is weekday 1). All are null for a null date."""
    date = as_column(column)
    return {
        "day": F.dayofmonth(date),
        "weekday": F.weekday(date) + 1,
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
        "is_weekend": (F.weekday(date) >= 5).cast("int"),
        "is_holiday": F.when(date.isNotNull(), date.isin(list(holidays)).cast("int")),
    }
