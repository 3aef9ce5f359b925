import itertools
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbline.llm import queries
from ebbline.llm.token_counts import count_tokens_by_field, count_tokens_by_section
from ebbline.llm.vocabularies import read_tokenizer_file
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import (
    add_conflicting_columns,
    make_edge_case_documents,
    load_sample_documents,
    table,
)
from tests.support import get_sample_data_dir, collect_sorted_rows

SECTIONED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, a: bigint, b: bigint>>"


@pytest.fixture(scope="module")
def offsets_of():
    """Return a function that computes token character spans using an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file("byte_bpe_50k.json"))
    tokenizer.post_processor = None
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "").offsets


def reference_token_counts(token_spans, sections, text_length, rule):
    """Return (token count, boundary-crossing count) for text outside all sections, then for each section."""
    intervals = list(
        itertools.pairwise(sorted({0, text_length, *itertools.chain(*sections)}))
    )
    counts = [0.0] * (len(sections) + 1)
    for start, end in token_spans:
        overlaps = [
            (a, min(b, end) - max(a, start))
            for a, b in intervals
            if a < end and start < b
        ]
        overlap_by_rule = {
            "first": overlaps[0],
            "last": overlaps[-1],
            "largest": max(overlaps, key=lambda x: x[1]),
        }
        for overlap in overlaps:
            weight = (
                overlap == overlap_by_rule[rule]
                if rule in overlap_by_rule
                else overlap[1] / (end - start)
            )
            section_indices = [
                n for n, (a, b) in enumerate(sections, 1) if a <= overlap[0] < b
            ]
            for section_index in section_indices or [0]:
                counts[section_index] += weight
    crossing_counts = [
        sum(
            max(a, start) < min(b, end) and not a <= start <= end <= b
            for start, end in token_spans
        )
        for a, b in sections
    ]
    return list(zip(map(pytest.approx, counts), [0, *crossing_counts]))


@pytest.mark.parametrize("rule", ["first", "last", "largest", "proportional"])
def test_overlapping_sections_with_gaps_match_brute_force(spark, offsets_of, rule):
    rng = random.Random(0)
    words = [
        "internationalization",
        "a",
        "字",
        "😀",
        "été",
        "\n\n",
        " ",
        "<|endoftext|>",
    ]
    rows, expected = [], []
    for doc_id in range(60):
        text = " ".join(rng.choices(words, k=doc_id % 15))
        spans = [
            sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(doc_id % 7)
        ]
        rows.append(
            (doc_id, text, [{"name": "part", "a": a, "b": b} for a, b in spans])
        )
        counts = reference_token_counts(offsets_of(text), spans, len(text), rule)
        expected += [
            (doc_id, section_index, *section_counts)
            for section_index, section_counts in enumerate(counts, -1)
        ]
    result_df = count_tokens_by_section(
        create_small_df(spark, rows, SECTIONED_DOCUMENTS_SCHEMA), F.col("parts"), rule
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "section", "n_tokens", "n_crossing")
        == expected
    )


def test_token_spanning_two_fields_follows_attribution_rule(spark):
    schema = "doc_id bigint, title string, body string"
    docs_df = create_small_df(
        spark, [(1, "inter", "national"), (2, None, None)], schema
    )
    for rule, title_tokens in [("first", 1), ("largest", 0), ("proportional", 5 / 13)]:
        actual = collect_sorted_rows(
            count_tokens_by_field(docs_df, ["title", "body"], "", rule).drop(
                "n_crossing"
            )
        )
        assert actual[1:3] == [
            (1, 0, "title", 0, 5, pytest.approx(title_tokens)),
            (1, 1, "body", 5, 13, pytest.approx(1 - title_tokens)),
        ]


def test_invalid_section_bounds_are_clipped(spark):
    bounds = [(-5, 99), (4, 2), (None, 3)]
    sections = [*({"name": None, "a": a, "b": b} for a, b in bounds), None]
    docs_df = create_small_df(
        spark,
        [(1, "one two", sections), (2, "one two", None)],
        SECTIONED_DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        count_tokens_by_section(docs_df, F.col("parts")).drop("name", "n_crossing")
    ) == [
        (1, -1, None, None, 0),
        (1, 0, 0, 7, 2),
        (1, 1, 4, 4, 0),
        (1, 2, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (2, -1, None, None, 2),
    ]


def test_counts_all_tokens_in_edge_case_documents(spark, offsets_of):
    documents = [
        *make_edge_case_documents(),
        (1, " " * 1_100_000 + "x"),
        (2, "a " + "\n" * 70_001 + "x"),
    ]
    result_df = count_tokens_by_section(
        add_conflicting_columns(table(spark, documents))
    )
    assert collect_sorted_rows(
        result_df.agg(F.count_if(F.col("section") == -1), F.sum("n_tokens"))
    ) == [(len(documents), sum(len(offsets_of(text)) for _, text in documents))]
    assert collect_sorted_rows(count_tokens_by_section(table(spark, []))) == []


def test_default_sections_are_first_sentence_and_remaining_lines(spark, offsets_of):
    text = "Is it short?  Yes. Quite\n\nunbelievably so."
    sections = [("lead", 0, 14), ("paragraph", 14, 24), ("paragraph", 26, 42)]
    counts = reference_token_counts(
        offsets_of(text), [span for _, *span in sections], len(text), "largest"
    )
    actual = collect_sorted_rows(count_tokens_by_section(table(spark, [(1, text)])))
    assert [row[2:5] for row in actual[1:]] == sections
    assert [row[5:] for row in actual] == counts


def test_report_section_counts_sum_to_document_totals(spark, offsets_of):
    report_df = queries.section_token_counts(spark, get_sample_data_dir("sf0.001"))
    expected = sorted(
        (doc_id, len(offsets_of(text))) for doc_id, text in load_sample_documents()
    )
    assert collect_sorted_rows(report_df.groupBy("doc_id").sum("n_tokens")) == expected
