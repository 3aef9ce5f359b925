import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import queries, suffix_dedup
from ebbline.llm.arrays import sizes_to_offsets
from ebbline.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from ebbline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    get_texts_by_id,
    add_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
    table,
)
from tests.support import get_sample_data_dir, collect_sorted_rows


def reference_suffix_dedup(documents, width, keep_first):
    """Compute each document's retained bytes and removed spans by brute force."""
    texts = {
        doc_id: text.encode() for doc_id, text in get_texts_by_id(documents).items()
    }
    counts = Counter(
        t[i : i + width] for t in texts.values() for i in range(len(t) - width + 1)
    )
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            window = text[i : i + width]
            if counts[window] > 1:
                removed[i : i + width] |= window in seen or not keep_first
                seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        expected[doc_id] = bytes(itertools.compress(text, ~removed)), list(
            itertools.batched(boundaries, 2)
        )
    return expected


def outcome(deduped_df):
    rows = deduped_df.collect()
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (bytes(row.kept), list(map(tuple, row.removed_spans)))
        for row in rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1), st.integers(1, 4)
)
def test_suffix_array_and_longest_previous_factors_match_brute_force(texts, min_length):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    suffix_array, lcp = build_suffix_array(
        data, sizes_to_offsets([*map(len, texts)]), np.arange(len(data))
    )
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    for position, actual in zip(
        suffix_array, longest_previous_factors(suffix_array, lcp, min_length)
    ):
        common_prefixes = (
            os.path.commonprefix([suffixes[position], suffix])
            for suffix in suffixes[:position]
        )
        longest = max(map(len, common_prefixes), default=0)
        assert actual == (longest if longest >= min_length else 0)


def test_removes_repeats_of_min_length_without_crossing_documents(spark):
    docs_df = table(
        spark, [(1, "<abcde>"), (2, "[abcde]"), (3, "(abcd)"), (4, "ab"), (5, "cde")]
    )
    assert outcome(remove_repeated_bytes(docs_df, 5)) == {
        1: (b"<abcde>", []),
        2: (b"[]", [(1, 6)]),
        3: (b"(abcd)", []),
        4: (b"ab", []),
        5: (b"cde", []),
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_cases_and_skewed_anchors_match_brute_force(
    spark, as_if_large, keep_first
):
    rng = random.Random(1)
    passage = make_random_text(0, 30)
    documents = [
        *make_edge_case_documents(),
        *(
            (
                i,
                f"{make_random_text(i, 9)}{passage[i % 7 :]}{make_random_text(-i - 50, 9)}",
            )
            for i in range(1, 150)
        ),
        *(
            (i, "é the same text in very many documents, word for word")
            for i in range(150, 300)
        ),
        *((i, "".join(rng.choices("ab", [9, 1], k=150))) for i in range(300, 330)),
        (400, "=" * 70_000),
        (401, "ha " * 15),
    ]
    docs_df = add_conflicting_columns(table(spark, documents))
    deduped_df = remove_repeated_bytes(docs_df, 40, keep_first, lane_bytes=1_000)
    assert outcome(deduped_df) == reference_suffix_dedup(documents, 40, keep_first)
    assert collect_sorted_rows(deduped_df.select("spans", "`odd.name`").distinct()) == [
        ("mine", "mine")
    ]


def test_empty_input_returns_no_rows(spark):
    assert outcome(remove_repeated_bytes(table(spark, []))) == {}


def test_segment_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    rng = random.Random(2)
    words = make_random_text(7, 200).split()
    original_assign_lanes = suffix_dedup._deal_to_lanes

    def make_near_duplicate(doc_id):
        word_index = rng.randrange(len(words))
        return doc_id, " ".join(
            [*words[:word_index], f"x{doc_id}", *words[word_index + 1 :]]
        )

    def record_segment_count(segments, lane_bytes):
        segment_counts.append(segments.count())
        return original_assign_lanes(segments, lane_bytes)

    monkeypatch.setattr(suffix_dedup, "_deal_to_lanes", record_segment_count)
    for n_docs in (1_000, 4_000):
        segment_counts = []
        remove_repeated_bytes(table(spark, map(make_near_duplicate, range(n_docs))))
        assert (
            len(segment_counts) > 1
            and max(segment_counts) < 2 * segment_counts[0]
            and sum(segment_counts) < 25 * n_docs
        )


def test_report_matches_brute_force(spark):
    documents = load_sample_documents()
    keep_first_results = reference_suffix_dedup(documents, 256, keep_first=True)
    expected = [
        (
            doc_id,
            sum(b - a for a, b in spans),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        + (sum(b - a for a, b in keep_first_results[doc_id][1]),)
        for doc_id, (retained_bytes, spans) in reference_suffix_dedup(
            documents, 400, keep_first=False
        ).items()
    ]
    report_df = queries.repeated_bytes(spark, get_sample_data_dir("sf0.001"))
    assert collect_sorted_rows(report_df.drop("n_bytes")) == expected
