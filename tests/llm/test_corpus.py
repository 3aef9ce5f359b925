import pytest
from pyspark.sql import functions as F

from ebbline.llm.corpus import deduplicate_by_doc_id
from ebbline.sources.tables import create_small_df
from ebbline.workspace import materialize
from tests.llm.corpora import (
    get_texts_by_id,
    add_conflicting_columns,
    make_edge_case_documents,
    table,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_keeps_max_text_per_id_and_preserves_schema(spark, threshold):
    documents = [*make_edge_case_documents(), *[(5, "hot")] * 3_000]
    tags = F.create_map(F.lit("a"), F.lit(1))
    docs = add_conflicting_columns(table(spark, documents)).withColumns(
        {"tags": tags, "void": F.lit(None)}
    )
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, threshold):
        deduplicated_df = deduplicate_by_doc_id(docs)
        actual = [
            (doc_id, text or "")
            for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
        ]
    assert deduplicated_df.dtypes == docs.dtypes
    assert actual == list(get_texts_by_id(documents).items())


def test_tie_breaking_is_independent_of_row_order_and_broadcast_threshold(spark):
    rows = [(1, "same", f"source {i}") for i in range(20)]
    selected_rows = []
    for input_rows, threshold in (
        (rows, "10m"),
        (rows[::-1], "10m"),
        (rows[7:] + rows[:7], "-1"),
    ):
        docs = create_small_df(
            spark, input_rows, "doc_id bigint, text string, source string"
        )
        with session_setting(spark, BROADCAST_THRESHOLD_KEY, threshold):
            selected_rows += collect_sorted_rows(deduplicate_by_doc_id(docs))
    assert selected_rows == selected_rows[:1] * 3


def test_avoids_shuffle_when_few_ids_are_duplicated(spark):
    plan = get_physical_plan(
        deduplicate_by_doc_id(materialize(table(spark, make_edge_case_documents(50))))
    )
    assert "hashpartitioning" not in plan
