import random

import pytest

from ebbline.llm import queries, queries_sql
from ebbline.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpora import (
    get_texts_by_id,
    add_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    table,
)
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_sorted_rows,
    run_duckdb_sql,
)


def reference_passage_dedup(documents, width):
    seen_windows, expected = set(), []
    for doc_id, text in get_texts_by_id(documents).items():
        words = text.encode().split()
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_starts = (
            i for i, window in enumerate(windows) if window in seen_windows
        )
        removed_positions = {
            position for i in duplicate_starts for position in range(i, i + width)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
        seen_windows.update(windows)
    return expected


def test_removes_passage_from_later_documents_and_preserves_whitespace(spark):
    documents = [
        (1, "a b c d a b c d"),
        (2, "Title\n\na  b\tc d\nThe end. "),
        (3, "x a b C"),
        (4, " b c d"),
    ]
    deduplicated_df = remove_repeated_passages(table(spark, documents), min_words=3)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "kept_text", "removed_spans"
    ) == [
        (1, "a b c d a b c d", []),
        (2, "Title\n\nThe end. ", [(1, 5)]),
        (3, "x a b C", []),
        (4, " ", [(0, 3)]),
    ]


@pytest.mark.parametrize("width", [1, 6, 13])
def test_edge_cases_and_skewed_blocks_match_brute_force(spark, as_if_large, width):
    rng = random.Random(width)
    passage = make_random_text(0, 40).split()
    documents = [
        *make_edge_case_documents(),
        *(
            (i, f"{make_random_text(i, i % 11)} {' '.join(passage[i % 9 :])} {i}")
            for i in range(1, 150)
        ),
        *(
            (i, make_random_text(i, rng.randrange(80), vocabulary=2))
            for i in range(150, 250)
        ),
        (300, "ha " * 300),
        (301, "ha " * 14),
    ]
    deduplicated_df = remove_repeated_passages(
        add_conflicting_columns(table(spark, documents)), width, lane_hits=8
    )
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert [
        (*row, text.encode().split()) for *row, text in actual
    ] == reference_passage_dedup(documents, width)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_passages(table(spark, []))) == []


def test_report_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_duckdb_sql(queries_sql.REPEATED_PASSAGES, data_dir)
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
