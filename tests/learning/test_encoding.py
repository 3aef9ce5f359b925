import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from ebbline.learning import encoding
from ebbline.learning.encoding import (
    ColumnPipeline,
    Imputer,
    OneHotEncoder,
    OrdinalEncoder,
    ColumnRoute,
    Standardizer,
)
from ebbline.learning.topics import TopicEncoder, top_topic_words
from ebbline.learning.vectorizer import AutoVectorize, AutoVectorizeModel
from ebbline.sources.tables import create_small_df
from tests.support import collect_sorted_rows, session_setting

SCHEMA = "id int, x double, flat double, none double, word string"


@pytest.fixture
def train(spark):
    xs = [1.0, 2.0, 4.0, 9.0, math.nan]
    words = ["b", "it's ${a}", "B", "b", "B"]
    return create_small_df(
        spark,
        [(i, x, 0.1, None, word) for i, (x, word) in enumerate(zip(xs, words))],
        SCHEMA,
    )


@pytest.fixture
def unseen(spark):
    return create_small_df(
        spark, [(0, None, 7.0, 7.0, None), (1, 3.8, 0.1, None, "new")], SCHEMA
    )


def test_pipeline_applies_training_statistics_after_save_and_load(
    train, unseen, tmp_path
):
    word_route = ColumnRoute(
        ["word"], [Imputer(["word"], "most_frequent"), OneHotEncoder(["word"])]
    )
    model = ColumnPipeline(
        [encoding.numeric_route(["x", "flat", "none"]), word_route]
    ).fit(train)
    assert [name for name, _ in model.slots()] == [
        "x",
        "flat",
        "none",
        "word=B",
        "word=b",
        "word=it's ${a}",
    ]

    PipelineModel([model]).save(str(tmp_path / "model"))
    encoded = collect_sorted_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(unseen)
    )
    scaled_median = (3 - 3.8) / np.std([1, 2, 4, 9, 3])
    np.testing.assert_allclose(
        [vector for _, vector in encoded],
        [[scaled_median, 0, 0, 1, 0, 0], [0] * 6],
        atol=1e-12,
    )


def test_ordinal_encoder_orders_categories_by_code_point(train, unseen):
    model = OrdinalEncoder(["word"]).fit(train)
    assert [
        code for _, code in collect_sorted_rows(model.transform(train), "id", "word")
    ] == [1, 2, 0, 1, 0]
    assert collect_sorted_rows(model.transform(unseen), "word") == [(-1,), (-1,)]


def test_standardizer_centres_without_scaling(train):
    centred_df = Standardizer(["id"], with_std=False).fit(train).transform(train)
    assert collect_sorted_rows(centred_df, "id") == [(-2,), (-1,), (0,), (1,), (2,)]


@pytest.mark.parametrize("most_constants", [0, encoding.MAX_CONSTANT_VECTORS])
def test_low_cardinality_one_hot_vectors_are_constant_folded(
    spark, monkeypatch, most_constants
):
    monkeypatch.setattr(encoding, "MAX_CONSTANT_VECTORS", most_constants)
    df = spark.range(4).selectExpr("id", "string(nullif(id, 3)) AS word")
    encoded_df = OneHotEncoder(["word"]).fit(df.where("id < 2")).transform(df)
    active_indices = [
        vector.indices.tolist()
        for _, vector in collect_sorted_rows(encoded_df, "id", "word")
    ]
    assert active_indices == [[0], [1], [], []]
    plan = encoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("from_json" in plan) == (most_constants == 0)


def test_high_cardinality_one_hot_vectors_are_sparse(spark):
    df = spark.range(100_000).selectExpr(
        "id", "format_string('%06d', id) AS word", "2D AS x"
    )
    model = ColumnPipeline(
        [ColumnRoute(["x"]), ColumnRoute(["word"], [OneHotEncoder(["word"])])]
    ).fit(df)
    [(vector,)] = collect_sorted_rows(
        model.transform(df).where("id = 76543"), "features"
    )
    assert (
        vector == SparseVector(100_001, {0: 2, 76_544: 1}) and len(vector.values) == 2
    )


def test_encodes_saves_and_loads_million_categories_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    word_expr = "IF(id < 1000000, format_string('%06d', id), '000007') AS word"
    df = spark.range(1_500_000).selectExpr("id", word_expr, "string(id % 2) AS parity")
    original_collect = type(df).collect
    collected_rows = []

    def spy_collect(self):
        collected_rows.extend(rows := original_collect(self))
        return rows

    monkeypatch.setattr(type(df), "collect", spy_collect)
    for name in ("toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(df), name, None)
    columns = ["word", "parity"]
    ColumnPipeline([ColumnRoute(columns, [OneHotEncoder(columns)])]).fit(df).save(
        str(tmp_path / "model")
    )
    model = encoding.ColumnPipelineModel.load(str(tmp_path / "model"))
    expected = "array(int(IF(id < 1000000, id, 7)), int(1000000 + id % 2))"
    positions_df = model.steps[0].with_hot_positions(df)
    assert positions_df.where(f"hot_positions = {expected}").count() == 1_500_000
    [(vector,)] = collect_sorted_rows(
        model.transform(df.where("id = 876543")), "features"
    )
    assert vector == SparseVector(1_000_002, {876_543: 1, 1_000_001: 1})
    assert len(collected_rows) < 10
    with pytest.raises(ValueError, match="too many categories"):
        model.slots()


def test_one_hot_skips_all_null_column_and_encodes_empty_string(spark):
    df = create_small_df(
        spark, [(None, ""), (None, None)], "none string, `odd.name` string"
    )
    model = ColumnPipeline([ColumnRoute(df.columns, [OneHotEncoder(df.columns)])]).fit(
        df
    )
    assert sorted(
        row.features.toArray().tolist() for row in model.transform(df).collect()
    ) == [
        [0],
        [1],
    ]


def test_save_does_not_overwrite_by_default(train, tmp_path):
    model = Imputer(["word"], "constant").fit(train)
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))


def test_topic_encoder_is_robust_to_typos(spark):
    # Synthetic subject names; 'physcis' is a deliberate typo.
    subjects = [
        "physics",
        "nuclear physics",
        "geometry",
        "plane geometry",
        "biology",
        "cell biology",
    ]
    subjects_df = create_small_df(
        spark, [(subject,) for subject in subjects], "text string"
    )
    model = TopicEncoder(["text"], topics=4).fit(subjects_df)
    texts = ["physics", "PHYSICS", "physcis", "geometry", "", None]
    encoded = collect_sorted_rows(
        model.transform(create_small_df(spark, enumerate(texts), "id int, text string"))
    )
    correct, uppercase, misspelt, unrelated, empty, null = (
        np.array(weights) for _, weights in encoded
    )
    assert correct.tolist() == uppercase.tolist()
    assert correct @ misspelt > correct @ unrelated
    assert not empty.any() and not null.any()
    top_words_df = top_topic_words(model, subjects_df, "text", count=1)
    assert (correct.argmax(), "physics") in collect_sorted_rows(
        top_words_df, "topic", "word"
    )


def test_topic_iterations_scale_to_cover_all_values_in_each_pass():
    learners = [
        TopicEncoder(["text"], passes=3).learner(10**power) for power in (2, 6, 9)
    ]
    max_iters = [learner.getMaxIter() for learner in learners]
    assert max_iters == sorted(set(max_iters))
    assert [
        n * learner.getSubsamplingRate() for n, learner in zip(max_iters, learners)
    ] == pytest.approx([3] * 3)


def test_auto_vectorize_infers_encoders_from_column_values(spark, tmp_path):
    rows = [
        (1, 5, "01/02/1970", "01/02/1970", "ab"),
        (2, None, "12/31/1969", "x", "cd"),
        (3, 7, "02/30/2001", None, "ef"),
    ]
    df = create_small_df(spark, rows, "id int, a int, b string, c string, d string")
    model = AutoVectorize(["a", "b", "c", "d"], max_one_hot=3, topics=2).fit(df)
    assert model.encoders == {
        "a": "numeric",
        "b": "date",
        "c": "one_hot",
        "d": "topics",
    }
    vectors = collect_sorted_rows(model.to_array(df))
    assert [values[:7] for _, values in vectors] == [
        [5, 1970, 1, 2, 86_400, 1, 0],
        [None, 1969, 12, 31, -86_400, 0, 1],
        [7, None, None, None, None, 0, 0],
    ]
    assert {len(values) for _, values in vectors} == {len(model.slots())} == {9}
    model.save(str(tmp_path / "model"))
    assert (
        collect_sorted_rows(
            AutoVectorizeModel.load(str(tmp_path / "model")).to_array(df)
        )
        == vectors
    )


def test_large_column_median_is_exact_after_clipping(spark):
    df = spark.range(30_001, numPartitions=3).selectExpr(
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE exp(sin(id)) END AS smooth",
        "IF(id = 0, NULL, id % 2) AS halves",
        "IF(id < 4, id * id, NULL) AS short",
        "IF(id < 15000, double('inf'), -id) AS endless",
    )
    medians = np.nanmedian(np.array(df.collect(), float), axis=0)
    assert list(Imputer(df.columns).fit(df).fills.values()) == pytest.approx(
        medians, 1e-15
    )
    assert (
        encoding._clip_around_median(df, ["smooth"]).select("smooth").distinct().count()
        < 600
    )


@pytest.mark.parametrize("batch_rows, most_cells", [(10_000, 3_000), (40, 120_000)])
def test_medians_are_exact_with_bounded_ranking_across_batch_sizes(
    spark, monkeypatch, batch_rows, most_cells
):
    ranked_counts = []
    original_group_stats = encoding.group_stats

    def spy_group_stats(cells_df, *args):
        ranked_counts.append(cells_df.count())
        return original_group_stats(cells_df, *args)

    monkeypatch.setattr(encoding, "group_stats", spy_group_stats)
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "id * id AS rising",
        "tan(id) AS mixed",
        "IF(id % 5 = 0, NULL, id % 4) AS `a.few`",
    )
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        fill_values = Imputer(df.columns).fit(df).fills
    medians = np.nanmedian(np.array(df.collect(), float), axis=0)
    assert list(fill_values.values()) == pytest.approx(medians, 1e-15)
    assert ranked_counts[0] < most_cells
