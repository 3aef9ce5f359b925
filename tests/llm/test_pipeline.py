import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize
from tests.llm.corpora import (
    add_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    table,
)
from tests.support import collect_sorted_rows

# A made-up word that stands in for toxic content.
TOXIC_WORD = "grumplesnork"


def write_data_dir(spark, data_dir, documents, labels):
    docs = add_conflicting_columns(
        table(spark, documents).withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    passage = make_random_text(901, 60)
    article = make_random_text(902, 200)
    injected_documents = [
        (1_000, f"{make_random_text(903, 50)} {TOXIC_WORD}"),
        (1_001, "An Exact Copy"),
        (1_002, "an exact copy"),
        (1_003, article),
        (1_004, f"{article} with a few more words"),
        (1_005, f"{make_random_text(904, 80)} {passage}"),
        (1_006, f"{passage}\n{make_random_text(905, 80)}"),
        (1_007, passage),
    ]
    labelled_documents = [
        (i, f"{make_random_text(i + 100, 30)} {TOXIC_WORD * (i % 5 == 0)}")
        for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    documents = (
        labelled_documents + injected_documents + make_edge_case_documents(3_000)
    )
    data_dir = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), documents, labels
    )
    results = {"input": (docs := spark.read.parquet(f"{data_dir}/documents.parquet"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def ids_of(docs):
    return {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}


def test_each_stage_drops_only_the_expected_documents(stages):
    stage_ids = list(map(ids_of, stages.values()))
    dropped_ids = [before - after for before, after in zip(stage_ids, stage_ids[1:])]
    assert dropped_ids == [
        {*range(0, 200, 5), 1_000},
        {None, -7, 1_001},
        {1_004},
        {1_007},
        set(),
    ]


def test_all_stages_except_the_last_preserve_schema(stages):
    *intermediate_dfs, _ = stages.values()
    assert all(docs.dtypes == stages["input"].dtypes for docs in intermediate_dfs)


def test_substring_dedup_rewrites_only_later_occurrences(stages):
    changed_df = stages["substring_dedup"].exceptAll(stages["near_dedup"])
    assert ids_of(changed_df) == {1_006, 2**62}
    remaining_text = make_random_text(905, 80)
    assert collect_sorted_rows(changed_df, "doc_id", "text", "n_chars")[0] == (
        1_006,
        remaining_text,
        len(remaining_text),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert collect_sorted_rows(packed_df, "doc_id", "sequence_id", "offset") == []


def test_main_writes_assembled_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    data_dir = write_data_dir(
        spark, tmp_path, [(1, "One text."), (2, "one text."), (3, "More.")], []
    )
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    [sequence] = spark.read.parquet(f"{data_dir}/sequences").collect()
    assert sorted(sequence.doc_ids) == [2, 3] and sequence.offsets[0] == 0
