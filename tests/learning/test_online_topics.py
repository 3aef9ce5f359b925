import itertools

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from ebbline.learning import online_topics, topics
from ebbline.learning.topics import TopicEncoder, TopicEncoderModel
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def titles(spark):
    # Synthetic job titles.
    words = itertools.product(
        ["junior", "senior", "principal", "deputy", "acting"],
        ["harbour", "library", "workshop", "kitchen", "museum", "garden"],
        ["clerk", "inspector", "analyst", "operator", "warden", "x"],
    )
    return create_small_df(
        spark, enumerate(map(" ".join, words)), "id int, title string"
    )


def test_exp_digamma_matches_known_values():
    x = np.array([0.5, 1, 2, 101])
    digamma = (
        np.array([-2 * np.log(2), 0, 1, (1 / np.arange(1, 101)).sum()]) - np.euler_gamma
    )
    np.testing.assert_allclose(
        online_topics._exp_digamma(x), np.exp(digamma), rtol=1e-6
    )


def test_blockwise_lda_matches_mllib_inference_and_topic_quality(titles):
    counts_df = topics._count_ngrams(topics._distinct_text(titles, "title"))
    learner = TopicEncoder(["title"], topics=6).learner(180)
    model = learner.fit(counts_df)
    mllib_topics = model.topicsMatrix().toArray()
    block_topics = online_topics.fit_topics(counts_df, learner)
    inferred_df = model.transform(counts_df).select(
        vector_to_array("features"),
        vector_to_array("topicDistribution"),
        *(
            online_topics.topic_distribution(matrix, 1.0)
            for matrix in (mllib_topics, block_topics)
        ),
    )
    ngram_counts, expected_dist, actual_dist, block_dist = map(
        np.array, zip(*inferred_df.collect())
    )
    np.testing.assert_allclose(actual_dist, expected_dist, atol=0.005)

    def neg_log_likelihood(topic_dist, matrix):
        return -(
            ngram_counts * np.log(topic_dist @ (matrix / matrix.sum(axis=0)).T)
        ).sum()

    initial_weight = np.prod(1 - np.arange(2, 12) ** -learner.getLearningDecay())
    total = initial_weight * block_topics.size + (1 - initial_weight) * (
        ngram_counts.sum() + topics.NGRAM_HASH_BUCKETS
    )
    assert block_topics.sum() == pytest.approx(total, rel=1e-4)
    assert neg_log_likelihood(block_dist, block_topics) < 1.05 * neg_log_likelihood(
        expected_dist, mllib_topics
    )


def test_high_cardinality_column_uses_deterministic_blockwise_fit(
    spark, titles, monkeypatch, passes, tmp_path
):
    monkeypatch.setattr(topics, "MANY_VALUES", 100)
    monkeypatch.setattr(topics, "VALUES_PER_UPDATE", 100)
    monkeypatch.setattr(topics, "VALUES_PER_TASK", 100)
    model, repartitioned_model = (
        TopicEncoder(["title"]).fit(df) for df in (titles, titles.repartition(3))
    )
    assert len(passes) == 2 * 2 * 10
    np.testing.assert_array_equal(
        model.models["title"], repartitioned_model.models["title"]
    )

    model.save(str(tmp_path / "model"))
    texts = (
        "senior museum clerk",
        "SENIOR MUSEUM CLERK",
        "senior museun clerk",
        "acting garden x",
    )
    test_df = create_small_df(spark, enumerate([*texts, None]), "id int, title string")
    encoded = collect_sorted_rows(
        TopicEncoderModel.load(str(tmp_path / "model")).transform(test_df),
        "id",
        "title",
    )
    correct, uppercase, misspelt, unrelated, null = np.array(
        [weights for _, weights in encoded]
    )
    assert (
        (correct == uppercase).all()
        and correct.sum() == pytest.approx(1)
        and not null.any()
    )
    assert np.abs(correct - misspelt).sum() < np.abs(correct - unrelated).sum() / 2
