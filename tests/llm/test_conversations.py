"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm.conversations import repair_conversations, build_repair_report
from ebbline.llm.turn_edits import END, START, edit_script
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def enumerate_repairs(symbols, roles=""):
    """Yield (cost, audit) for every valid edit sequence, with up to two insertions per position."""
    for inserted in ("", "u", "a", "ua", "au"):
        prefix = roles + inserted
        insert_cost = 2 * len(inserted)
        audit = "I" * len(inserted)
        if not re.fullmatch("s?(ua)*u?", prefix):
            continue
        if not symbols:
            if re.fullmatch("(s?(ua)+)?", prefix):
                yield insert_cost, audit
            continue
        penalty = symbols[0].isupper()
        keep_options = [
            ("K", penalty, symbols[0].lower()),
            ("R", 2 + penalty, "u"),
            ("R", 2 + penalty, "a"),
        ]
        for edit, cost, role in [
            ("D", 3, ""),
            *([] if symbols[0] == "-" else keep_options),
        ]:
            for suffix_cost, suffix_edits in enumerate_repairs(
                symbols[1:], prefix + role
            ):
                yield insert_cost + cost + suffix_cost, audit + edit + suffix_edits


def reference_repair(rows):
    """Compute one conversation's report, keeping the lowest-cost transcript for each last role."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        ending_defect = "" if last_char in ".!?" else "truncated"
        defects.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else ending_defect
        )
        seen.add((role, text))

    def extend_paths(paths, options):
        best_paths = {}
        for (last_role, (cost, audit, lines)), option in itertools.product(
            paths.items(), options
        ):
            edit, edit_cost, role, text = option
            if role is None:
                state = last_role
                candidate = (cost + edit_cost, audit + edit, lines)
            elif last_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                state = role[0]
                candidate = (cost + edit_cost, audit + edit, [*lines, f"{role}:{text}"])
            else:
                continue
            best_paths[state] = min(best_paths.get(state, candidate), candidate)
        return best_paths

    def with_insertions(paths):
        options = [("", 0, None, ""), ("I", 2, "user", ""), ("I", 2, "assistant", "")]
        return extend_paths(extend_paths(paths, options), options)

    paths = with_insertions({"^": (0, "", [])})
    for (_, role, text), defect in zip(rows, defects):
        penalty, options = defect == "truncated", [("D", 3, None, "")]
        if defect not in ("blank", "duplicate"):
            options.append(("K", penalty, role, text))
            options += [
                ("R", 2 + penalty, new_role, text) for new_role in ("user", "assistant")
            ]
        paths = with_insertions(extend_paths(paths, options))
    cost, audit, lines = min(
        paths[last_role] for last_role in "^a" if last_role in paths
    )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    transitions = (a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows))
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_report(turns, expected_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {conv_id: reference_repair(rows) for conv_id, rows in conversations.items()}


def collect_by_conversation(report_df):
    rows = report_df.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: tuple(row[1:]) for row in rows}


def make_malformed_turns():
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]
    edge_case_texts = [
        None,
        "",
        " \t\x0b",
        "Same.",
        "Cut o",
        "Fine?\r\n",
        "Nul\0",
        "é.\xa0",
    ]

    def make_turn(conv_id, turn):
        text = (
            rng.choice(edge_case_texts)
            if rng.random() < 0.4
            else f"Line {rng.random()}!"
        )
        return (
            conv_id,
            rng.choice([turn] * 7 + [turn + 1, None]),
            rng.choice(roles),
            text,
        )

    turn_counts = {
        None: 11,
        1: 400,
        **{conv_id: rng.randint(1, 12) for conv_id in range(2, 120)},
    }
    return [
        *(
            make_turn(conv_id, turn)
            for conv_id, count in turn_counts.items()
            for turn in range(count)
        ),
        *[(200, 3, "user", "Again.")] * 30,
        (201, None, "assistant", "long " * 200_000),
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(st.text("suaxSUAX-", max_size=4))
def test_edit_script_matches_brute_force_minimum(symbols):
    assert edit_script(symbols + END, START, START)[:2] == min(
        enumerate_repairs(symbols)
    )


def test_returns_repaired_messages(spark):
    turns = [
        ("c", 0, "system", "Be brief."),
        ("c", 2, "assistant", "Hello!"),
        ("c", 3, "user", " "),
        ("c", 4, "user", "Why?"),
        ("c", 5, "user", "Because"),
    ]
    [part] = repair_conversations(
        create_small_df(spark, turns, SCHEMA.replace("bigint", "string", 1))
    ).collect()
    assert (part.audit, part.cost, part.gaps) == ("KIKDKR", 8, 1)
    assert list(map(tuple, part.messages)) == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", "Hello!"),
        (4, "user", "Why?"),
        (5, "assistant", "Because"),
    ]


@pytest.mark.parametrize("part_turns", [7, 1_024])
def test_malformed_turn_repair_matches_reference_across_part_sizes(
    spark, as_if_large, part_turns
):
    turns = make_malformed_turns()
    parts_df = repair_conversations(
        add_conflicting_columns(create_small_df(spark, turns, SCHEMA)), part_turns
    )
    assert (
        parts_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] <= part_turns
    )
    expected_ids_df = create_small_df(
        spark, [(None,), (1,), (999,), (999,)], "conv_id bigint"
    )
    assert collect_by_conversation(
        build_repair_report(parts_df, expected_ids_df)
    ) == reference_report(turns, [999])


def test_empty_input_returns_empty_report(spark):
    assert (
        collect_sorted_rows(
            build_repair_report(
                repair_conversations(create_small_df(spark, [], SCHEMA))
            )
        )
        == []
    )
