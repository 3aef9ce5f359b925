"""Exploratory analysis and feature encoding for the census dataset."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.text import binary_label, recode_values
from ebbline.learning.encoding import (
    ColumnPipeline,
    Imputer,
    OneHotEncoder,
    OrdinalEncoder,
    ColumnRoute,
    numeric_route,
)
from ebbline.operators import associations, distributions
from ebbline.operators.frequencies import crosstab, value_counts
from ebbline.operators.profiling import describe
from ebbline.operators.sampling import assign_folds
from ebbline.plans.reports import run_reports
from ebbline.sources import schemas
from ebbline.sources.tables import read_table
from ebbline.sources.text_files import read_delimited

NUMERIC_COLUMNS = (
    "age",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
CATEGORICAL_COLUMNS = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)
MISSING_MARKER = "?"
NUM_FOLDS = 5

_CATEGORY_IMPUTER = Imputer(CATEGORICAL_COLUMNS, "most_frequent")
ONE_HOT_CATEGORIES = ColumnRoute(
    CATEGORICAL_COLUMNS, [_CATEGORY_IMPUTER, OneHotEncoder(CATEGORICAL_COLUMNS)]
)
ORDINAL_CATEGORIES = ColumnRoute(
    CATEGORICAL_COLUMNS, [_CATEGORY_IMPUTER, OrdinalEncoder(CATEGORICAL_COLUMNS)]
)
ENCODERS = {
    "one_hot": ColumnPipeline([numeric_route(NUMERIC_COLUMNS), ONE_HOT_CATEGORIES]),
    "ordinal": ColumnPipeline([numeric_route(NUMERIC_COLUMNS), ORDINAL_CATEGORIES]),
}


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw census data from a CSV file with a header."""
    return read_delimited(spark, path, schemas.CENSUS_SCHEMA)


def clean_census(census: DataFrame) -> DataFrame:
    """Select features, trim strings, replace '?' with null, and add `label` (1 for high income)."""
    categories = (
        recode_values(name, {MISSING_MARKER: None}).alias(name)
        for name in CATEGORICAL_COLUMNS
    )
    label = binary_label("income_class", ">").alias("label")
    return census.select("person_id", *NUMERIC_COLUMNS, *categories, label)


def get_labelled_census(census: DataFrame) -> DataFrame:
    """Return the rows of `clean_census` with a non-null income label."""
    return clean_census(census).filter("label IS NOT NULL")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return describe(read_table(spark, data_dir, "census"), NUMERIC_COLUMNS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each string column, ranked by descending frequency.

    Values are left uncleaned to expose data quality issues.
    """
    counts = value_counts(
        read_table(spark, data_dir, "census"), ["income_class", *CATEGORICAL_COLUMNS]
    )
    return counts.withColumn("position", F.col("position").cast("int"))


def education_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate `education` and `education_num` to show that they are redundant."""
    census = read_table(spark, data_dir, "census").withColumn(
        "education", F.trim("education")
    )
    return crosstab(census, "education", "education_num")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of age, education and working hours, by income class."""
    people = get_labelled_census(read_table(spark, data_dir, "census"))
    return distributions.pair_density(
        people, ["age", "education_num", "hours_per_week"], by=["label"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return associations.correlation_matrix(
        read_table(spark, data_dir, "census"), NUMERIC_COLUMNS
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to five folds, stratified by label."""
    people = get_labelled_census(read_table(spark, data_dir, "census")).select(
        "person_id", "label"
    )
    return assign_folds(people, ["person_id"], NUM_FOLDS, stratify=["label"])


def census_ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical columns of all rows, fitting on the labelled rows only."""
    people = clean_census(read_table(spark, data_dir, "census"))
    encoder = ColumnPipeline([ORDINAL_CATEGORIES]).fit(
        people.filter("label IS NOT NULL")
    )
    return encoder.encode_columns(people).select(
        "person_id", *CATEGORICAL_COLUMNS, "label"
    )


def census_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for all rows: scaled numeric features and active one-hot indices.

    The feature name for each index is saved to the run report.
    """
    people = clean_census(read_table(spark, data_dir, "census"))
    encoder = ENCODERS["one_hot"].fit(people.filter("label IS NOT NULL"))
    feature_names = [name for name, _ in encoder.slots()]
    run_reports(spark).save("census_design_matrix", {"position": feature_names})
    *preprocessing, one_hot = encoder.steps
    encoded = one_hot.with_hot_positions(
        PipelineModel(preprocessing).transform(people), len(NUMERIC_COLUMNS)
    )
    return encoded.select(
        "person_id",
        *NUMERIC_COLUMNS,
        "hot_positions",
        F.lit(len(feature_names)).alias("width")
    )
