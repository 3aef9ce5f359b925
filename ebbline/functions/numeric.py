"""Safe numeric parsing and arithmetic that return null or zero where plain SQL would fail."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName, as_column, quoted

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def parse_number(column: ColumnOrName, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse a string as a finite double, or null. Unlike a cast, reject 'NaN', '1d' and '0x1p3'."""
    text = as_column(column)
    return F.when(text.rlike(pattern), finite_or_null(text.try_cast("double")))


def parse_or_fail(name: str, dtype: str) -> Column:
    """Cast a string column to `dtype`. Malformed values fail the job regardless of ANSI mode."""
    text = as_column(name)
    error = F.raise_error(
        F.concat(F.lit(f"Malformed {dtype} in the column {name}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(text.try_cast(dtype), error)).alias(name)


def indicator_columns(
    column: ColumnOrName, values: Mapping[str, object]
) -> dict[str, Column]:
    """Build an indicator for each name in `values`: 1 if the column equals its value, else 0."""
    source = as_column(column)
    return {
        name: source.eqNullSafe(value).cast("int") for name, value in values.items()
    }


def smoothed_ratio(
    numerator: str,
    denominator: str,
    eps: float = 0.0,
    log: bool = False,
    cap: float | None = None,
) -> Column:
    """Compute `numerator / (denominator + eps)` from two SQL expressions, or 0 if undefined.

    If `log` is set, return ln(1 + ratio). `cap` sets an upper bound on the result.
    """
    ratio = f"try_divide({numerator}, ({denominator}) + {eps!r}D)"
    if log:
        ratio = f"log1p({ratio})"
    ratio = f"coalesce({ratio}, 0D)"
    return F.expr(ratio if cap is None else f"least({ratio}, {cap!r}D)")


def equal_width_bin(
    name: str, low: Fraction, high: Fraction, num_bins: int, is_integral: bool
) -> Column:
    """Return the zero-based bin index of a value in [`low`, `high`]; the last bin includes `high`.

    Bin edges are computed as exact fractions, so rounding never puts a value in the wrong bin. If
    `low` equals `high`, all non-null values fall in bin 0.
    """
    edges = (
        [low + (high - low) * step / num_bins for step in range(1, num_bins)]
        if high > low
        else []
    )
    splits = [
        math.ceil(edge) if is_integral else f"{_ceil_to_double(edge)!r}D"
        for edge in edges
    ]
    value = quoted(name)
    branches = "".join(
        f" WHEN {value} < {split} THEN {i}" for i, split in enumerate(splits)
    )
    return F.expr(
        f"CASE WHEN {value} IS NULL THEN NULL{branches} ELSE {len(splits)} END"
    )


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double greater than or equal to `edge`."""
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)
