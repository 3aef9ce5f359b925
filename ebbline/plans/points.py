"""K-nearest neighbours (k-NN) classification of 2D points."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.linalg import filter_finite_vectors
from ebbline.operators.neighbours import exact
from ebbline.sources.tables import read_table


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Classify each unlabelled point by majority vote of its `k` exact nearest neighbours."""
    points = _points(spark, data_dir)
    labelled = points.filter("label IS NOT NULL")
    unlabelled = points.filter("label IS NULL")
    return exact.knn_classify(labelled, unlabelled, k).withColumnRenamed(
        "id", "point_id"
    )


def knn_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and cross-validation accuracy of k-NN for k from 1 to 20."""
    return exact.knn_validation_curve(
        _points(spark, data_dir).filter("label IS NOT NULL")
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "labelled_points")
    points = df.selectExpr("point_id AS id", "array(x1, x2) AS vector", "label")
    return filter_finite_vectors(points, "vector")
