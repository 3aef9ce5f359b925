"""Car data ingestion and fuel economy regression."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numeric import indicator_columns, parse_number
from ebbline.learning.linear import LeastSquares
from ebbline.operators.missing import drop_incomplete
from ebbline.operators.ranking import top_n_per_group
from ebbline.operators.selection import with_columns_no_pushdown
from ebbline.sources.tables import read_table, create_small_df
from ebbline.sources.text_files import split_on_whitespace
from ebbline.workspace import materialize

MEASUREMENT_COLUMNS = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)
NUMERIC_FIELDS = ("mpg", *MEASUREMENT_COLUMNS, "origin")
# Origin codes used in the source file.
ORIGIN_CODES = {"origin_usa": 1, "origin_europe": 2, "origin_japan": 3}
FEATURE_COLUMNS = (*MEASUREMENT_COLUMNS, *ORIGIN_CODES)

# A 2017 car, far outside the range of model years in the training data.
NEW_CAR = {
    "cylinders": 6,
    "displacement": 225,
    "horsepower": 100,
    "weight": 3233,
    "acceleration": 15.4,
    "model_year": 117,
    "origin": 1,
}


def parse_cars(lines: DataFrame) -> DataFrame:
    """Parse cars from a table of lines or `read_lines` output, dropping incomplete records."""
    text_columns = [f"{name}_text" for name in NUMERIC_FIELDS]
    fields = split_on_whitespace(lines, [*text_columns, "car_name"])
    parsed = with_columns_no_pushdown(
        fields,
        {
            name: parse_number(column)
            for name, column in zip(NUMERIC_FIELDS, text_columns)
        },
    )
    cars = drop_incomplete(parsed.select("line_id", *NUMERIC_FIELDS, "car_name"))
    return cars.withColumns(indicator_columns("origin", ORIGIN_CODES))


def car_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete, typed car records with the origin one-hot encoded."""
    return parse_cars(read_table(spark, data_dir, "car_lines"))


def first_cars_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first car from each of the three earliest model years per origin."""
    cars = car_ingest(spark, data_dir)
    first_cars = top_n_per_group(
        cars, ["origin"], ["model_year", "line_id"], 3, distinct_on=["model_year"]
    )
    return first_cars.select(
        "origin", "position", "model_year", "line_id", "mpg", "car_name"
    )


def car_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of mpg on standardized features and return coefficients."""
    cars = materialize(car_ingest(spark, data_dir).drop("car_name"))
    model = LeastSquares(FEATURE_COLUMNS, "mpg").fit(cars)
    predictions = model.transform(cars)
    [residual_norm] = predictions.selectExpr(
        "sqrt(sum(pow(mpg - prediction, 2)))"
    ).first()
    terms = [("intercept", model.intercept, None)]
    for size_rank, name in enumerate(model.by_size(), 1):
        terms.append((name, model.coefficients[name], size_rank))
    return create_small_df(
        spark,
        [(*term, model.rank, residual_norm) for term in terms],
        "term string, coefficient double, size_rank int, design_rank int, residual_norm double",
    )


def car_mpg_prediction(
    spark: SparkSession, data_dir: str, new_car: Mapping[str, float] = NEW_CAR
) -> DataFrame:
    """Predict mpg with the linear model for every training record and for `new_car`."""
    cars = materialize(car_ingest(spark, data_dir).drop("car_name"))
    model = LeastSquares(FEATURE_COLUMNS, "mpg").fit(cars)
    feature_schema = ", ".join(f"{name} double" for name in new_car)
    new_car_df = create_small_df(
        spark,
        [("new", 0, *new_car.values())],
        f"source string, line_id bigint, {feature_schema}",
    )
    all_cars = cars.withColumn("source", F.lit("known")).unionByName(
        new_car_df.withColumns(indicator_columns("origin", ORIGIN_CODES)),
        allowMissingColumns=True,
    )
    return model.transform(all_cars).selectExpr(
        "source", "line_id", "mpg", "prediction AS predicted_mpg"
    )
