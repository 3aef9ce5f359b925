"""Analysis of ethnic disparities in a care agency's spending, controlling for age cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.text import recode_values
from ebbline.operators import associations
from ebbline.operators.distributions import histogram
from ebbline.operators.frequencies import with_share_of_total
from ebbline.operators.quantiles import box_stats, group_stats
from ebbline.sources import schemas
from ebbline.sources.tables import read_table
from ebbline.sources.text_files import read_delimited

# Zero-pad the label so that cohorts sort in age order.
COHORT_LABEL_CORRECTIONS = {"6-12": "06-12"}

# Age range (exclusive bounds) in which people tend to leave their parents' home.
FOCUS_AGE_RANGE = (18, 25)

_BREAKDOWNS = """
    stack(4, 'ethnicity', ethnicity, '',
             'gender', gender, '',
             'age_cohort', age_cohort, '',
             'ethnicity_by_cohort', ethnicity, age_cohort) AS (breakdown, value, cohort)
"""


def read_spending_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read spending records from CSV files with a header row."""
    return read_delimited(spark, path, schemas.CARE_SPENDING_SCHEMA)


def aggregate_spending_by_group(records: DataFrame) -> DataFrame:
    """Aggregate spending and mean age by ethnicity, gender, cohort, and ethnicity within cohort."""
    keys = ["breakdown", "value", "cohort"]
    unpivoted = (
        records.withColumn(
            "age_cohort", recode_values("age_cohort", COHORT_LABEL_CORRECTIONS)
        )
        .selectExpr(_BREAKDOWNS, "age", "expenditures")
        .dropna(subset=keys)
    )
    spending = group_stats(unpivoted, "expenditures", keys, {"median": 0.5}).selectExpr(
        *keys,
        "n",
        "mean AS mean_spend",
        "median AS median_spend",
        "total AS total_spend"
    )
    return spending.join(
        unpivoted.groupBy(*keys).agg(F.avg("age").alias("mean_age")), keys
    )


def spending_disparity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spending across groups to check whether age explains an apparent disparity."""
    return aggregate_spending_by_group(read_table(spark, data_dir, "care_spending"))


def spending_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a spending histogram with ten equal-width bins for each gender."""
    records = read_table(spark, data_dir, "care_spending").dropna(subset="gender")
    return histogram(records, "expenditures", by=["gender"])


def spending_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending quartiles, whiskers and outlier counts for each ethnic group."""
    records = read_table(spark, data_dir, "care_spending").dropna(subset="ethnicity")
    return box_stats(records, "expenditures", ["ethnicity"])


def spending_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean spending per age and its share of the summed means, to locate sharp rises."""
    records = read_table(spark, data_dir, "care_spending").dropna(subset="age")
    means = records.groupBy("age").agg(F.avg("expenditures").alias("mean_spend"))
    in_focus = (F.col("age") > FOCUS_AGE_RANGE[0]) & (F.col("age") < FOCUS_AGE_RANGE[1])
    shares = with_share_of_total(means, "mean_spend", "share_pct", scale=100)
    return shares.withColumn("in_focus", in_focus)


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise associations between the columns of the spending table."""
    columns = "age", "age_cohort", "ethnicity", "expenditures", "gender"
    return associations.column_associations(
        read_table(spark, data_dir, "care_spending"), columns
    )
