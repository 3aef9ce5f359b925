"""Text cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def strip_whitespace(column: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's `trim` only removes spaces."""
    return F.btrim(as_column(column), F.lit(ASCII_WHITESPACE))


def normalize_text(column: ColumnOrName) -> Column:
    """Normalize text to lowercase ASCII alphanumeric tokens separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(as_column(column)), "[^a-z0-9]+", " "))


def recode_values(column: ColumnOrName, mapping: Mapping[str, str | None]) -> Column:
    """Trim each value and replace exact matches using `mapping`."""
    trimmed = F.trim(as_column(column))
    recoded = trimmed
    for old, new in mapping.items():
        recoded = F.when(trimmed == old, F.lit(new)).otherwise(recoded)
    return recoded


def binary_label(column: ColumnOrName, substring: str) -> Column:
    """Return 1 if the text contains the literal `substring`, else 0. Null input returns null."""
    return as_column(column).contains(substring).cast("int")


def first_matching_label(
    column: ColumnOrName, labels: Mapping[str, str], default: str, if_null: str
) -> Column:
    """Return the label for the first key in `labels` found in the text, else `default`."""
    text = as_column(column)
    # Every condition in this single CASE references the text, so Spark evaluates it only once.
    case_expr = F.when(text.isNull(), if_null)
    for substring, label in labels.items():
        case_expr = case_expr.when(text.contains(substring), label)
    return case_expr.otherwise(default)
