import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.llm import queries
from ebbline.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from ebbline.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    add_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    table,
)
from tests.support import get_sample_data_dir, collect_sorted_rows

# Synthetic toxic word invented for these tests.
TOXIC_WORD = "Grümplesnork"


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        (
            i,
            f"{make_random_text(i, 20)} {TOXIC_WORD * (i % 5 == 0)} {make_random_text(-i, 9)}",
        )
        for i in range(400)
    ]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(400)),
        (0, 0),
        (-7, 0),
        (-3, None),
        (None, 1),
    ]
    docs_df = add_conflicting_columns(
        table(spark, documents + make_edge_case_documents())
    )
    return train_toxicity(docs_df, create_labels_df(spark, labels))


def test_detects_toxic_word_regardless_of_position_and_text_length(spark, model):
    long_text = make_random_text(1_000, 40_000)
    texts = [
        long_text,
        f"{long_text} {TOXIC_WORD}",
        f"{long_text[:32_760]} {TOXIC_WORD.upper()}s! {long_text}",
        TOXIC_WORD,
        "fine",
    ]
    scored_df = model.transform(table(spark, enumerate(texts)))
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_scores_match_reference_and_training_ignores_duplicate_rows(spark):
    labels = np.arange(60) % 3 == 0
    suffixes = np.where(labels != (np.arange(60) % 11 == 0), "Bad", "ok")
    texts = [
        f"{make_random_text(i, 4, 9)}\t{suffix}" for i, suffix in enumerate(suffixes)
    ]
    padded_texts = [f" {' '.join(text.lower().split())} " for text in texts]
    ngrams = {
        padded[i : i + n]
        for padded in padded_texts
        for n in range(3, 8)
        for i in range(len(padded) - n + 1)
    }
    has_ngram = np.array(
        [[ngram in text for ngram in sorted(ngrams)] for text in padded_texts]
    )
    counts = np.array([has_ngram[~labels].sum(axis=0), has_ngram[labels].sum(axis=0)])
    class_fractions = counts.sum(axis=1, keepdims=True) / counts.sum()
    [log_ratios] = np.diff(np.log1p(counts / class_fractions), axis=0)
    g_statistics = 2 * (
        counts * np.log(counts.clip(1) / counts.sum(axis=0) / class_fractions)
    ).sum(axis=0)
    design_matrix = np.insert(
        (has_ngram * log_ratios)[:, (g_statistics > 3) & (abs(log_ratios) > 0.5)],
        0,
        1,
        axis=1,
    )
    theta = np.zeros(design_matrix.shape[1])
    penalty = np.diag(np.arange(design_matrix.shape[1]) > 0)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design_matrix @ theta))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + penalty
        )
        theta -= np.linalg.solve(
            hessian, (probabilities - labels) @ design_matrix + penalty @ theta
        )

    docs_df = table(spark, enumerate(texts))
    labels_df = create_labels_df(spark, enumerate(labels.astype(int)))
    with_duplicates_df = docs_df.union(docs_df.filter("doc_id < 9"))
    fitted_model = train_toxicity(
        with_duplicates_df, labels_df, min_evidence=3, min_ratio=0.5, tolerance=1e-9
    )
    assert len(fitted_model.slots) == len(theta) - 1
    scores = [
        score
        for _, score in collect_sorted_rows(
            fitted_model.transform(docs_df), "doc_id", "score"
        )
    ]
    np.testing.assert_allclose(scores, probabilities, atol=2e-3)


def test_edge_case_rows_are_scored_and_not_dropped(spark, model):
    docs_df = add_conflicting_columns(table(spark, make_edge_case_documents()))
    assert all(
        0 < score < 0.5
        for (score,) in collect_sorted_rows(model.transform(docs_df), "score")
    )
    with_toxic_df = docs_df.union(
        add_conflicting_columns(table(spark, [(9, TOXIC_WORD)]))
    )
    assert collect_sorted_rows(drop_toxic(with_toxic_df, model)) == collect_sorted_rows(
        docs_df
    )
    assert collect_sorted_rows(model.transform(table(spark, []))) == []


def test_model_save_load_round_trip(model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = ToxicityModel.load(str(tmp_path / "model"))
    assert (loaded.slots, loaded.weights) == (model.slots, model.weights)


@pytest.mark.parametrize(
    ("labels", "most", "score"),
    [([], 9, 1 / 3), ([(i, 1) for i in range(9)], 3, 3.5 / 4.5)],
)
def test_falls_back_to_sample_prior_with_fewer_than_two_classes(
    spark, labels, most, score
):
    docs_df = table(spark, [(i, make_random_text(i, 5)) for i in range(9)])
    constant_model = train_toxicity(
        docs_df, create_labels_df(spark, labels), max_training_rows=most
    )
    assert (
        collect_sorted_rows(constant_model.transform(docs_df), "score")
        == [(pytest.approx(score),)] * 9
    )


def test_report_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scores_df = queries.toxicity_scores(spark, str(tmp_path)).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pairs = collect_sorted_rows(labelled_df, "toxic", "predicted")
    assert pairs.count((1, 1)) > 4 * pairs.count((1, 0))
    assert pairs.count((0, 0)) > 99 * pairs.count((0, 1))
