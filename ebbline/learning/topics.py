"""Encode dirty categorical columns with a topic model over character n-grams.

Each value is a bag of character n-grams, modeled as a mixture of a few topics. A typo changes only
a few n-grams, so a misspelled value gets nearly the same weights as the correct one. Based on Cerda
and Varoquaux, "Encoding high-cardinality string categorical variables" (2020). The topic model here
is online LDA: MLlib's implementation, or the equivalent updates in `online_topics` for
high-cardinality columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column
from ebbline.functions.draws import DEFAULT_SEED
from ebbline.learning.encoding import ColumnEncoder
from ebbline.learning.online_topics import fit_topics, topic_distribution
from ebbline.learning.steps import Step
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import top_n_per_group
from ebbline.operators.sampling import repartition_deterministically
from ebbline.session import map_concurrently
from ebbline.workspace import checkpoint, materialize

NGRAM_LENGTH = 3
# N-grams are hashed into this many buckets, which bounds the model size regardless of the data.
NGRAM_HASH_BUCKETS = 2_048
VALUES_PER_TASK = 2_000
# Up to this many distinct values, every topic update is full-batch.
VALUES_PER_UPDATE = 20_000
# Columns with at least this many distinct values use the vectorized implementation.
MANY_VALUES = 5_000
# A flat prior lets a value mix topics, so topics capture words rather than whole titles.
DOC_TOPIC_PRIOR = 1.0


@dataclass(eq=False)
class TopicEncoderModel(ColumnEncoder):
    """Replaces text with its topic weights. Case-insensitive; null and empty text map to zeros."""

    models: dict[str, LocalLDAModel | np.ndarray | None]
    topics: int

    def output_names(self, column: str) -> list[str] | None:
        if column not in self.models:
            return None
        return [f"{column}:topic_{i}" for i in range(self.topics)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = dataset
        for column, model in self.models.items():
            weights = F.array_repeat(F.lit(0.0), self.topics)
            if model is not None:
                keyed = encoded.withColumn("_text", _text(column))
                encoded = join_lookup(
                    keyed, _infer_topics(model, dataset, column), ["_text"], "left"
                )
                weights = F.coalesce("_topics", weights)
            encoded = encoded.withColumn(column, weights).drop("_text", "_topics")
        return encoded


@dataclass(eq=False)
class TopicEncoder(Step):
    """Learns `topics` topics in `passes` passes over the distinct values of each column."""

    columns: Sequence[str]
    topics: int = 30
    passes: int = 10
    seed: int = DEFAULT_SEED

    def learner(self, values: int) -> LDA:
        """Build the LDA estimator for a column with `values` distinct values.

        Sampling a mini-batch scans all values, so both batch count and size grow with cardinality.
        """
        n_batches = math.ceil(math.sqrt(values / VALUES_PER_UPDATE))
        return LDA(
            k=self.topics,
            maxIter=self.passes * n_batches,
            subsamplingRate=1 / n_batches,
            learningOffset=1.0,
            docConcentration=[DOC_TOPIC_PRIOR],
            optimizeDocConcentration=False,
            seed=self.seed,
        )

    def _fit(self, dataset: DataFrame) -> TopicEncoderModel:
        models = map_concurrently(
            dataset.sparkSession,
            lambda column: self._fit_column(dataset, column),
            self.columns,
        )
        return TopicEncoderModel(dict(zip(self.columns, models)), self.topics)

    def _fit_column(
        self, dataset: DataFrame, column: str
    ) -> LocalLDAModel | np.ndarray | None:
        values = _distinct_text(dataset, column)
        cardinality = values.count()
        if not cardinality:
            return None
        repartitioned = repartition_deterministically(
            values, "_text", cardinality, VALUES_PER_TASK
        )
        if cardinality >= MANY_VALUES:
            return fit_topics(_count_ngrams(repartitioned), self.learner(cardinality))
        return self.learner(cardinality).fit(checkpoint(_count_ngrams(repartitioned)))


def top_topic_words(
    model: TopicEncoderModel, dataset: DataFrame, column: str, count: int = 3
) -> DataFrame:
    """Return a column's `count` most representative words per `topic`, to help interpret topics.

    A word's `weight` is its topic weight times log1p of the number of distinct values containing
    it, so a common word ranks above its misspellings.
    """
    words = F.array_distinct(F.regexp_extract_all("_text", F.lit(r"(?U)(\w+)")))
    exploded = _distinct_text(dataset, column).select(F.explode(words).alias("word"))
    vocabulary = materialize(exploded.groupBy("word").count()).withColumn(
        column, F.col("word")
    )
    encoded = TopicEncoderModel({column: model.models[column]}, model.topics).transform(
        vocabulary
    )
    weights = encoded.select(
        "word", "count", F.posexplode(column).alias("topic", "share")
    )
    weighted = weights.selectExpr("topic", "word", "share * log1p(count) AS weight")
    return top_n_per_group(weighted, ["topic"], [F.desc("weight"), "word"], count)


def _infer_topics(
    model: LocalLDAModel | np.ndarray, dataset: DataFrame, column: str
) -> DataFrame:
    """Infer `_topics` once per distinct `_text`, since inference is too expensive to run per row."""
    # The values take few bytes, so size-based partitioning would put them all in one task.
    n_partitions = dataset.sparkSession.sparkContext.defaultParallelism
    counts = _count_ngrams(_distinct_text(dataset, column).repartition(n_partitions))
    if isinstance(model, np.ndarray):
        weights = topic_distribution(model, DOC_TOPIC_PRIOR)
    else:
        counts = model.transform(counts)
        weights = vector_to_array("topicDistribution")
    return materialize(counts.select("_text", weights.alias("_topics")))


def _text(column: str) -> Column:
    # Uppercasing first also normalizes variants such as the two lowercase sigmas.
    return F.lower(F.upper(as_column(column).cast("string")))


def _distinct_text(dataset: DataFrame, column: str) -> DataFrame:
    return dataset.select(_text(column).alias("_text")).filter("_text != ''").distinct()


def _count_ngrams(values: DataFrame) -> DataFrame:
    padded = F.concat(F.lit(" "), "_text", F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))"))
    hashing_tf = HashingTF(
        numFeatures=NGRAM_HASH_BUCKETS, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(values.withColumn("grams", ngrams)).drop("grams")
