import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from ebbline.learning.validation import prepare_model_rows
from ebbline.sources.tables import create_small_df


@pytest.fixture(scope="package")
def planted():
    """Return synthetic features and binary labels; only the first two features are informative."""
    rng = np.random.default_rng(7)
    features = rng.normal(size=(600, 5))
    return features, (
        2 * features[:, 0] - features[:, 1] + rng.logistic(size=600) > 0.5
    ).astype(int)


@pytest.fixture(scope="package")
def rows(spark, planted):
    """Return the synthetic dataset as a DataFrame with feature vectors and three folds."""
    features, labels = planted
    df = create_small_df(
        spark,
        zip(range(600), features.tolist(), labels),
        "id int, x array<double>, y int",
    )
    encoded_df = df.withColumns({"features": array_to_vector("x"), "fold": df.id % 3})
    return prepare_model_rows(encoded_df.drop("x"), ["id"], "y")
