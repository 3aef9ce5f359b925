"""Detect faults in chat transcripts and repair their role order at minimum edit cost.

Fault detection and message reconstruction use built-in functions. The Python UDFs receive one
character per turn, from which `turn_edits` derives the edits.

Long conversations are split into *parts* so that no task has to hold one in full. Each part is
reduced to a single step, Hirschberg's algorithm over those steps determines the state at every part
boundary, and each part is then repaired between its two boundary states. The result is the same as
repairing the unsplit conversation.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator
from functools import cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ebbline.llm import turn_edits
from ebbline.llm.corpus import text_or_empty
from ebbline.llm.turn_edits import END, START, UNUSABLE, Transition
from ebbline.operators.joins import LookupTable, join_lookup
from ebbline.operators.ranking import add_row_numbers
from ebbline.workspace import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_PART_KEYS = ["conversation", "part"]
_TRANSITIONS_TYPE = (
    "array<struct<source: int, target: int, cost: bigint, edits: string>>"
)
_EDIT_SCRIPT_TYPE = "struct<cost: bigint, audit: string, turns: array<struct<place: int, role: string>>>"

_SYMBOLS_SQL = f"""concat_ws('', transform(turns, t -> CASE
    WHEN t.fault IN ('blank', 'duplicate') THEN '{UNUSABLE}'
    WHEN t.fault = 'truncated' THEN upper(t.initial)
    ELSE t.initial END), IF(is_last, '{END}', ''))"""
_MESSAGES_SQL = """transform(script.turns, t -> struct(
    get(turns, t.place).turn AS turn,
    coalesce(t.role, get(turns, t.place).role) AS role,
    coalesce(get(turns, t.place).text, '') AS text))"""


def repair_conversations(turns: DataFrame, turns_per_part: int = 1_024) -> DataFrame:
    """Repair turns (`conv_id`, `turn`, `role`, `text`) and return one row per conversation `part`.

    `messages` holds the repaired turns: an optional system turn followed by user/assistant pairs,
    with roles identified by their first letter. `audit` lists the edits in order: Keep, Rerole,
    Delete, and Insert (an empty message with a null `turn`). The edit script with the lowest `cost`
    is chosen, with ties broken by ASCII order.

    Each row is counted under its first matching fault: `blank`, `duplicate` (same role and text as
    an earlier row) or `truncated` (not ending in `.`, `!` or `?`). Blank and duplicate rows are
    always deleted. `gaps` counts missing turn numbers, and `illegal` counts invalid role
    transitions between adjacent turns.

    A conversation of up to `turns_per_part` rows is returned as part 0 with `is_whole` set; the
    part size has no other effect on the result. Rows are ordered by `turn` (nulls first), then role
    and text, so a repeated row counts as a duplicate. A null role or text is treated as empty, and
    texts may have any length. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    if turns_per_part < 2:
        raise ValueError("A part needs room for at least two turns.")
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.expr("bigint(turn) AS turn"),
        F.expr("coalesce(string(role), '') AS role"),
        text_or_empty().alias("text"),
    )
    turn_counts = rows.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    long_conversations = materialize(
        turn_counts.where(F.col("n_turns") > turns_per_part)
    )
    if long_conversations.isEmpty():
        return _apply_repairs(_group_short_conversations(rows), is_whole=True)
    lookup = LookupTable(long_conversations, ["conversation"])
    unsplit_parts = _group_short_conversations(lookup.attach_to(rows, "left_anti"))
    split_parts = _split_long_conversations(lookup.attach_to(rows), turns_per_part)
    return _apply_repairs(unsplit_parts, is_whole=True).unionByName(
        _apply_repairs(split_parts, is_whole=False)
    )


def build_repair_report(
    parts: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize the output of `repair_conversations` as one row per `conv_id`.

    Each row has the `COUNT_COLUMNS`, `audit` and `repaired_sha256`, the digest of the `role:text`
    lines. SHA-256 must be computed sequentially, so the parts of a long conversation are streamed
    through a single task, one batch at a time. A `conv_id` in `expected` that has no rows gets zero
    counts, an empty audit and the digest of the empty string.
    """
    transcript = F.expr(
        "array_join(transform(messages, m -> m.role || ':' || m.text), '\n')"
    )
    part_reports = parts.select(
        "conv_id", *COUNT_COLUMNS, "audit", transcript.alias("text"), "part", "is_whole"
    )
    digest = F.sha2("text", 256).alias("repaired_sha256")
    unsplit_reports = part_reports.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    split_reports = part_reports.where("NOT is_whole").repartition("conv_id")
    sorted_reports = split_reports.sortWithinPartitions("conv_id", "part")
    report = unsplit_reports.unionByName(
        sorted_reports.mapInArrow(_merge_part_reports, unsplit_reports.schema)
    )
    if expected is None:
        return report
    expected_ids = expected.select(F.col("conv_id").alias("expected_id")).distinct()
    return report.join(
        expected_ids, F.col("conv_id").eqNullSafe(F.col("expected_id")), "full"
    ).selectExpr(
        "coalesce(conv_id, expected_id) AS conv_id",
        *(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS),
        "coalesce(audit, '') AS audit",
        "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
    )


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group each short conversation into one part, using a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    flagged_turns = turns.repartition("conversation").withColumn(
        "repeats", F.row_number().over(duplicate_window) > 1
    )
    return _collect_turns(flagged_turns, ["conversation"]).selectExpr(
        "*",
        "0L AS part",
        "true AS is_last",
        f"{START} AS source",
        f"{START} AS target",
        "bigint(NULL) AS turn_before",
        "string(NULL) AS initial_before",
    )


def _split_long_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, each with its boundary states and preceding turn."""
    dedup_keys = ["conversation", "role", "text"]
    numbered_turns = materialize(
        add_row_numbers(turns, ["turn", "role", "text"], ["conversation"])
    )
    first_positions = numbered_turns.groupBy(*dedup_keys).agg(
        F.min("position").alias("first")
    )
    flagged_turns = join_lookup(numbered_turns, first_positions, dedup_keys).selectExpr(
        "*",
        "position > first AS repeats",
        f"(position - 1) DIV {turns_per_part} AS part",
        f"part = (n_turns - 1) DIV {turns_per_part} AS is_last",
    )
    parts = materialize(_collect_turns(flagged_turns, [*_PART_KEYS, "is_last"]))
    preceding_turns = numbered_turns.where(
        F.col("position") % turns_per_part == 0
    ).select(
        "conversation",
        F.expr(f"position DIV {turns_per_part} AS part"),
        F.col("turn").alias("turn_before"),
        _role_symbol().alias("initial_before"),
    )
    compose_udf = _make_arrow_udf(
        lambda symbols: turn_edits.compose_steps(turn_edits.symbols_to_steps(symbols)),
        _TRANSITIONS_TYPE,
    )
    steps = parts.select(*_PART_KEYS, compose_udf(F.expr(_SYMBOLS_SQL)).alias("step"))
    return parts.join(_compute_boundary_states(steps, turns_per_part), _PART_KEYS).join(
        preceding_turns, _PART_KEYS, "left"
    )


def _compute_boundary_states(steps: DataFrame, width: int) -> DataFrame:
    """Compute each part's `source` and `target` states, recursing on groups of `width` parts."""
    members = F.sort_array(F.collect_list(F.struct("part", "step"))).alias("members")
    groups = materialize(
        steps.groupBy("conversation", F.expr(f"part DIV {width} AS part")).agg(members)
    )
    if groups.where("part > 0").isEmpty():
        groups = groups.withColumns({"source": F.lit(START), "target": F.lit(START)})
    else:
        compose_udf = _make_arrow_udf(
            lambda raw_steps: turn_edits.compose_steps(_parse_steps(raw_steps)),
            _TRANSITIONS_TYPE,
        )
        group_steps = groups.select(
            *_PART_KEYS, compose_udf("members.step").alias("step")
        )
        groups = groups.join(_compute_boundary_states(group_steps, width), _PART_KEYS)
    min_cost_path_udf = _make_arrow_udf(
        lambda raw_steps, *endpoints: turn_edits.find_min_cost_path(
            _parse_steps(raw_steps), *endpoints
        ),
        _TRANSITIONS_TYPE,
    )
    transitions = F.posexplode_outer(
        min_cost_path_udf("members.step", "source", "target")
    ).alias("offset", "move")
    return groups.select(*_PART_KEYS, transitions).selectExpr(
        "conversation", f"part * {width} + offset AS part", "move.source", "move.target"
    )


def _collect_turns(flagged_turns: DataFrame, keys: list[str]) -> DataFrame:
    """Label each turn with its fault and collect a sorted `turns` array per part."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("repeats"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    classified_turns = flagged_turns.withColumns(
        {"fault": fault, "initial": _role_symbol()}
    )
    turn = F.struct("turn", "role", "text", "repeats", "fault", "initial")
    return classified_turns.groupBy(*keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _apply_repairs(parts: DataFrame, is_whole: bool) -> DataFrame:
    edit_script_udf = _make_arrow_udf(
        turn_edits.edit_script, _EDIT_SCRIPT_TYPE, repetitive=True
    )
    with_scripts = parts.withColumns(
        {
            "script": edit_script_udf(F.expr(_SYMBOLS_SQL), "source", "target"),
            "numbers": F.expr(
                "array_distinct(array_compact(array(turn_before) || turns.turn))"
            ),
            "pairs": F.expr(
                "zip_with(array(initial_before) || turns.initial, turns.initial, (a, b) -> a || b)"
            ),
        }
    )
    return with_scripts.selectExpr(
        "conversation.conv_id",
        "part",
        f"{is_whole} AS is_whole",
        f"{_MESSAGES_SQL} AS messages",
        "coalesce(array_max(numbers) - array_min(numbers) + 1 - size(numbers), 0) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, f -> f = '{name}'))) AS {name}"
            for name in FAULT_TYPES
        ),
        "bigint(size(filter(pairs, pair -> pair NOT IN ('su', 'ua', 'au')))) AS illegal",
        "script.cost",
        "script.audit",
    )


def _role_symbol() -> Column:
    return F.expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')")


def _parse_steps(raw_steps: list[list[dict]]) -> list[turn_edits.Step]:
    return [[Transition(**transition) for transition in step] for step in raw_steps]


def _make_arrow_udf(
    function: Callable, return_type: str, repetitive: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise `function` as an Arrow UDF, memoizing it per batch if `repetitive` is set."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        row_function = cache(function) if repetitive else function
        return pa.array(
            list(map(row_function, *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return F.arrow_udf(process_batch, return_type)


def _merge_part_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (key, row)
        for batch in batches
        for key, row in zip(batch["conv_id"], batch.to_pylist())
    )
    for conv_id, parts in itertools.groupby(rows, itemgetter(0)):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            audits.append(part["audit"])
            if part["text"]:
                digest.update(separator + part["text"].encode())
                separator = b"\n"
        report_row = totals | {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report_row]).add_column(
            0, "conv_id", pa.repeat(conv_id, 1)
        )
