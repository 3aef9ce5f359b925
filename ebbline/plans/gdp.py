"""Plans for GDP per capita data in wide format: one row per country, one column per year."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import reshape
from ebbline.operators.missing import coerce_missing, mask_cells
from ebbline.operators.ranking import bottom_k
from ebbline.operators.selection import filter_rows, select_columns
from ebbline.sources.tables import read_table
from ebbline.sources.text_files import read_delimited

YEAR_PREFIX = "gdppercap_"


def read_panel_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union CSV files by column name, allowing missing columns, and add `source_file`."""
    dfs = (
        read_delimited(spark, path).withColumn(
            "source_file", F.lit(path.rpartition("/")[2])
        )
        for path in paths
    )
    panel_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return coerce_missing(panel_df, _get_year_columns(panel_df))


def unpivot_years(panel_df: DataFrame) -> DataFrame:
    """Unpivot the panel to one row per country and year, parsing `year` from the column names."""
    return reshape.unpivot_periods(panel_df, YEAR_PREFIX, "year", "gdp_per_capita")


def gdp_panel_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP data from all source files in long format."""
    return unpivot_years(read_table(spark, data_dir, "gdp_panel"))


def gdp_above_mean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of years in which each country exceeded the mean of its source file."""
    panel_df = read_table(spark, data_dir, "gdp_panel")
    shares_df = reshape.add_above_mean_share(
        panel_df, _get_year_columns(panel_df), ["source_file"]
    )
    return shares_df.selectExpr(
        "country", "source_file", "n_above AS years_above", "share"
    )


def gdp_masked_stats(
    spark: SparkSession,
    data_dir: str,
    country_range: tuple[str, str] = ("Italy", "Poland"),
    year_range: tuple[int, int] = (1952, 1957),
    exclusive_min: float = 4500,
    inclusive_min: float = 5000,
) -> DataFrame:
    """Compute each year's minimum and threshold-masked statistics for a slice of the panel."""
    filtered_df = filter_rows(
        read_table(spark, data_dir, "gdp_panel"), "country", between=country_range
    )
    sliced_df = select_columns(
        filtered_df,
        between=(f"{YEAR_PREFIX}{year_range[0]}", f"{YEAR_PREFIX}{year_range[1]}"),
    )
    long_df = reshape.unpivot_with_weights(sliced_df, sliced_df.columns)
    unmasked_df = long_df.selectExpr("*", "value AS high", "value AS higher")
    masked_df = mask_cells(unmasked_df, ["high"], lambda value: value > exclusive_min)
    masked_df = mask_cells(masked_df, ["higher"], lambda value: value >= inclusive_min)
    return masked_df.groupBy("column_name").agg(
        F.expr("sum(weight) AS n_rows"),
        F.expr("min(value) AS min_all"),
        F.expr("count(high) AS n_above"),
        F.expr("min(high) AS min_above"),
        F.expr("avg(higher) AS mean_from"),
    )


def gdp_transpose(
    spark: SparkSession, data_dir: str, countries: range | Sequence[str] = range(1, 4)
) -> DataFrame:
    """Transpose to year rows and country columns, selected by name or position within each file."""
    panel_df = read_table(spark, data_dir, "gdp_panel")
    selected_df = unpivot_years(
        reshape.select_panel_members(panel_df, "country", countries, ["source_file"])
    )
    value_columns = {"country": "country", "gdp": "gdp_per_capita"}
    return reshape.transpose_panel(
        selected_df, ["source_file", "year"], value_columns, len(countries)
    )


def gdp_lowest_values(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` lowest non-null values with their overall rank in descending order."""
    non_null_df = gdp_panel_reshape(spark, data_dir).dropna(subset="gdp_per_capita")
    values_df = non_null_df.select("country", "year", "gdp_per_capita")
    return bottom_k(
        values_df, ["gdp_per_capita", "country", "year"], k, {"gdp_per_capita"}
    )


def _get_year_columns(panel_df: DataFrame) -> list[str]:
    return [name for name in panel_df.columns if name.startswith(YEAR_PREFIX)]
