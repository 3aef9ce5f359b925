"""Missing value handling. Within the library, missing values are always represented as null."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ebbline.functions.columns import as_column, quoted
from ebbline.functions.numeric import parse_number


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in `columns`, or in every floating-point column by default."""
    return df.withColumns(
        {
            field.name: F.expr(
                f"IF(isnan({quoted(field.name)}), NULL, {quoted(field.name)})"
            )
            for field in df.schema
            if isinstance(field.dataType, DoubleType | FloatType)
            and (columns is None or field.name in columns)
        }
    )


def mask_cells(
    df: DataFrame, columns: Sequence[str], is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Set values in `columns` that fail `is_valid` to null, without dropping rows."""
    cols = {name: as_column(name) for name in columns}
    return df.withColumns(
        {name: F.when(is_valid(col), col) for name, col in cols.items()}
    )


def coerce_missing(
    df: DataFrame,
    columns: Sequence[str],
    null_values: Sequence[str] = (),
    dtype: str = "double",
    divisor: float | None = None,
) -> DataFrame:
    """Cast string columns to `dtype`, converting `null_values` and unparseable values to null.

    Values are trimmed before matching `null_values`. Pass `divisor` for unit conversion.
    """

    def convert(name: str) -> Column:
        text = as_column(name).cast("string")
        value = parse_number(text) if dtype == "double" else text.try_cast(dtype)
        if divisor is not None:
            value = value / divisor
        return F.when(~F.trim(text).isin(list(null_values)), value)

    return df.withColumns({name: convert(name) for name in columns})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in `subset`, or in any column by default."""
    is_complete = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in subset or df.columns
    )
    return nan_to_null(df, subset).filter(is_complete)
