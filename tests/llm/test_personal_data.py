"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re

from ebbline.llm import queries
from ebbline.llm.personal_data import BootstrapConfig, find_personal_data, redact
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import (
    add_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
    table,
)
from tests.support import get_sample_data_dir, get_physical_plan, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(findings, by_rule):
    return [
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.spans if s.by_rule == by_rule],
        )
        for row in findings.documents.collect()
    ]


def collect_discovered_values(findings, texts):
    doc_spans = collect_spans(findings, by_rule=False)
    return {
        (kind, texts[doc_id][start:end])
        for doc_id, spans in doc_spans
        for kind, start, end in spans
    }


def test_rules_match_reference_regexes_on_edge_cases(spark, as_if_large):
    rng = random.Random(2)
    fragments = [
        *(
            "a@b.c",
            "x_y",
            "@",
            ".",
            "-",
            " ",
            " ",
            "+",
            "(",
            ")",
            "😀",
            "é",
            "İ",
            "\n",
            "0",
        ),
        *(
            "256",
            "007",
            "1.2.3.4",
            "4111 1111 1111 1111",
            "+1 (555) 010-9999",
            "30569309025904",
        ),
    ]
    documents = [
        *make_edge_case_documents(),
        *((doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(400)),
        *[(None, "a@b.c_d@e.f+g@h.i +30569309025904")] * 2,
    ]
    findings = find_personal_data(add_conflicting_columns(table(spark, documents)))
    expected = [(doc_id, reference_spans(text)) for doc_id, text in documents]
    assert sorted(collect_spans(findings, by_rule=True), key=str) == sorted(
        expected, key=str
    )


def test_texts_with_long_runs_or_many_matches_are_fully_scanned(spark):
    runs = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + "(" * 300_000,
    ]
    texts = [f"{run}, 10.0.0.1" for run in runs] + [
        "x@y" + ".z" * 100_000,
        "é 1.1.1.1," * 30_000,
    ]
    spans_by_id = dict(
        collect_spans(find_personal_data(table(spark, enumerate(texts))), by_rule=True)
    )
    for doc_id, run in enumerate(runs):
        assert spans_by_id[doc_id] == [("ip", len(run) + 2, len(run) + 10)]
    assert spans_by_id[5] == [("email", 0, 200_003)]
    assert spans_by_id[6] == [("ip", 10 * n + 2, 10 * n + 9) for n in range(30_000)]


def test_bootstrapping_iteratively_learns_patterns_and_values_from_seeds(spark):
    local_numbers = [f"555-01{n}0" for n in range(4)]
    phrases = [
        *(f"Tel: +1 555 010 20{n:02}" for n in range(12)),
        *(f"tel {number}" for number in local_numbers),
        # "ring" never precedes a seed, so it can only be learned from values found in the first round.
        *(f"ring {number}" for number in [*local_numbers, "(020) 7946 0000"]),
        f"also {local_numbers[0]}",
        *(f"order A{n}00417" for n in range(6)),
        # A common word preceding seeds must not become a pattern, and duplicates of a value add no support.
        *(f"the p{n}@example.org {'end of the day ' * 40}" for n in range(9)),
        "the X11R6000",
        *["host 10.0.0.1"] * 9,
        "host db_main",
    ]
    texts = [
        f"{make_random_text(n, 5)}, {phrase}, {make_random_text(-n - 1, 5)}"
        for n, phrase in enumerate(phrases)
    ]
    docs = table(spark, enumerate(texts))
    first_round_values = {("phone", number) for number in local_numbers}
    assert (
        collect_discovered_values(
            find_personal_data(docs, settings=BootstrapConfig(rounds=1)), texts
        )
        == first_round_values
    )
    findings = find_personal_data(docs)
    assert collect_discovered_values(findings, texts) == first_round_values | {
        ("phone", "(020) 7946 0000")
    }
    assert dict(collect_spans(findings, by_rule=False))[
        phrases.index(f"also {local_numbers[0]}")
    ]
    learned_patterns = collect_sorted_rows(findings.patterns, "pattern", "kind")
    assert learned_patterns == [("ring _", "phone"), ("tel _", "phone")]


def test_custom_seeds_bootstrap_new_pii_type_and_findings_are_redacted(spark):
    texts = [f"Customer K-{n}0417 é called" for n in range(5)] + [
        None,
        "+30569309025904 or a@b.c",
    ]
    docs = add_conflicting_columns(
        table(spark, [*enumerate(texts), (None, texts[4]), (None, "nothing")])
    )
    seeds = [("customer", f"K-{n}0417") for n in range(4)] + [(None, "called")]
    findings = find_personal_data(
        docs, create_small_df(spark, seeds, "kind string, value string")
    )
    redacted_df = redact(docs, findings)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, "Customer [customer] é called"),
        (None, "nothing"),
        *((doc_id, "Customer [customer] é called") for doc_id in range(5)),
        (5, None),
        (6, "[phone] or [email]"),
    ]


def test_long_text_with_many_spans_is_fully_redacted(spark):
    line = "😀é 1.1.1.1, x10.0.0.1y@b.c;+30569309025904\n"
    docs = table(spark, [(1, line * 30_000), (2, "a@b.c")])
    assert collect_sorted_rows(
        redact(docs, find_personal_data(docs)), "doc_id", "text"
    ) == [
        (1, "😀é [ip], [email];[phone]\n" * 30_000),
        (2, "[email]"),
    ]


def test_empty_input_returns_no_rows(spark):
    findings = find_personal_data(table(spark, []))
    assert (
        collect_sorted_rows(findings.documents)
        == collect_sorted_rows(findings.patterns)
        == []
    )


def test_report_matches_reference_regexes_without_python_workers(spark):
    report = queries.personal_data_spans(spark, get_sample_data_dir("sf0.01"))
    rows_by_id = {row.doc_id: row for row in report.collect()}
    for doc_id, text in load_sample_documents("sf0.01"):
        expected_spans = ["{}:{}:{}".format(*span) for span in reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        row = rows_by_id.pop(doc_id)
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
    assert not rows_by_id and "Python" not in get_physical_plan(report)
