"""Token counts per document section or field.

Tokenizing sections separately gives different counts from what a model sees, because tokens can
cross section boundaries. Each document is therefore tokenized once, in full, and split at every
section boundary into disjoint intervals called *cells*. Token character spans are interval-joined
to the cells, and an allocation rule handles tokens that overlap several cells. A section's token
count is the sum over its cells.
"""

import base64
import re
from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import as_column
from ebbline.llm import arrays
from ebbline.llm.tasks import ColumnDict, WorkerSingleton, with_text_results
from ebbline.llm.vocabularies import read_tokenizer_file

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Standard pre-tokenization pattern for byte-level BPE. Most of a long whitespace run is matched
# possessively, because backtracking over a million characters would overflow the regex stack.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    r"|(?:\s{128}(?=\s\s))*+\s+(?!\S)|\s+"
)

# Matches the first sentence and its trailing spaces, then each remaining full or partial line.
LEAD_AND_PARAGRAPHS_PATTERN = r"(?P<lead>\A[^\n.!?]+[.!?]* *)|(?P<paragraph>[^\n]+)"

AllocationRule = Literal["first", "last", "largest", "proportional"]

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = """counts array<struct<
    section: int, name: string, start: bigint, end: bigint, n_tokens: double, n_crossing: bigint
>>"""


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column | str = LEAD_AND_PARAGRAPHS_PATTERN,
    rule: AllocationRule = "largest",
    ranks_file: str = DEFAULT_RANKS_FILE,
) -> DataFrame:
    """Return `name`, `start`, `end`, `n_tokens` and `n_crossing` per `doc_id` and `section`.

    `sections` is either a regex whose named groups label its matches, or an array column of (name,
    start, end) with zero-based character offsets. Sections may overlap or leave gaps. Bounds are
    clipped to the text; a null bound gives an empty section, and a null array gives no sections.
    Every row of `docs` also gets section -1, for tokens outside all other sections. Null and empty
    texts have no tokens.

    Depending on `rule`, a token that crosses a boundary is assigned by its `first` character, its
    `last` character or its `largest` overlap (the earliest on a tie), or is split into
    `proportional` fractions. `n_crossing` counts the tokens that are only partly inside a section.
    If sections do not overlap, their counts sum to the document's total.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"The rule must be one of {', '.join(get_args(AllocationRule))}."
        )
    encoder = WorkerSingleton(
        docs.sparkSession, _SpanEncoder, read_tokenizer_file(ranks_file)
    )
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def count_batch(batch: pa.RecordBatch) -> ColumnDict:
        texts = [text.decode(errors="replace") for text in batch["bytes"].to_pylist()]
        batch_sections = (
            _find_sections(texts, pattern) if pattern else batch["sections"]
        )
        offsets = arrays.sizes_to_offsets([len(text) for text in texts])
        return {
            "counts": _count(*encoder.get().spans(texts), offsets, batch_sections, rule)
        }

    extra_inputs = [] if pattern else [sections.cast(_SECTIONS_TYPE).alias("sections")]
    return with_text_results(docs, count_batch, _COUNTS_SCHEMA, *extra_inputs).select(
        "doc_id", F.inline("counts")
    )


def count_tokens_by_field(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "largest",
    ranks_file: str = DEFAULT_RANKS_FILE,
) -> DataFrame:
    """Run `count_tokens_by_section` on `fields` joined by `separator`, one section per field."""
    values = [F.coalesce(as_column(name).cast("string"), F.lit("")) for name in fields]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*spans).alias("fields"),
    )
    return count_tokens_by_section(docs, F.col("fields"), rule, ranks_file)


class _SpanEncoder:
    def __init__(self, ranks_data: bytes):
        lines = map(bytes.split, ranks_data.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts."""
        encode = self._encoding.encode_to_numpy
        token_ids = np.concatenate(
            [encode(text, disallowed_special=()) for text in texts]
        )
        byte_offsets = arrays.sizes_to_offsets(self._sizes[token_ids])
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        cum_chars = np.cumsum(data & 0xC0 != 0x80)
        return cum_chars[byte_offsets[:-1]] - 1, cum_chars[byte_offsets[1:] - 1]


def _find_sections(texts: list[str], pattern: re.Pattern) -> pa.Array:
    sections = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts
    ]
    section_type = pa.struct(
        {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    return pa.array(sections, pa.list_(section_type))


def _count(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    offsets: np.ndarray,
    sections: pa.Array,
    rule: AllocationRule,
) -> pa.Array:
    """Return each text's counts: an entry for tokens outside all sections, then one per section."""
    section_offsets = arrays.sizes_to_offsets(
        sections.value_lengths().fill_null(0).to_numpy()
    )
    text_idx = np.repeat(np.arange(len(sections)), np.diff(section_offsets))
    names, *raw_bounds = sections.flatten().flatten()
    has_bounds = np.logical_and(*(bound.is_valid() for bound in raw_bounds))
    starts, ends = (bound.fill_null(0).to_numpy() * has_bounds for bound in raw_bounds)
    starts = np.clip(starts, 0, np.diff(offsets)[text_idx])
    ends = np.clip(ends, starts, np.diff(offsets)[text_idx])
    abs_starts = offsets[text_idx] + starts
    abs_ends = offsets[text_idx] + ends

    bounds = arrays.distinct(np.concatenate([offsets, abs_starts, abs_ends]))
    cell_counts = _allocate_tokens(token_starts, token_ends, bounds, rule)
    start_cells = np.searchsorted(bounds, abs_starts)
    end_cells = np.searchsorted(bounds, abs_ends)
    coverage_deltas = np.bincount(start_cells, None, len(bounds)) - np.bincount(
        end_cells, None, len(bounds)
    )
    cum_counts = np.concatenate([[0], np.cumsum(cell_counts)])
    cum_outside = np.concatenate(
        [[0], np.cumsum(cell_counts * (np.cumsum(coverage_deltas) == 0))]
    )
    n_outside = np.diff(cum_outside[np.searchsorted(bounds, offsets)])

    n_overlapping = np.searchsorted(token_starts, abs_ends) - np.searchsorted(
        token_ends, abs_starts, "right"
    )
    n_contained = np.searchsorted(token_ends, abs_ends, "right") - np.searchsorted(
        token_starts, abs_starts
    )
    n_crossing = (n_overlapping - n_contained.clip(0)) * (ends > starts)

    section_idx = np.insert(np.arange(len(text_idx)), section_offsets[:-1], -1)
    take_idx = pa.array(section_idx, mask=section_idx < 0)
    section_numbers = np.arange(len(text_idx)) - section_offsets[text_idx]
    entries = {
        "section": np.insert(section_numbers, section_offsets[:-1], -1).astype(
            np.int32
        ),
        "name": names.take(take_idx),
        "start": pa.array(starts).take(take_idx),
        "end": pa.array(ends).take(take_idx),
        "n_tokens": np.insert(
            cum_counts[end_cells] - cum_counts[start_cells],
            section_offsets[:-1],
            n_outside,
        ).round(9),
        "n_crossing": np.insert(n_crossing, section_offsets[:-1], 0),
    }
    return arrays.to_list_array(
        pa.record_batch(entries).to_struct_array(),
        section_offsets + np.arange(len(section_offsets)),
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AllocationRule
) -> np.ndarray:
    """Return the token count of each cell between consecutive bounds, using an interval join."""
    # Both sides are sorted, so the tokens that overlap a cell are contiguous.
    cell_ends = np.append(bounds[1:], bounds[-1])
    first_token = np.searchsorted(ends, bounds, "right")
    n_overlapping = np.searchsorted(starts, cell_ends) - first_token
    cells = np.repeat(np.arange(len(bounds)), n_overlapping)
    tokens = (
        np.arange(len(cells))
        + (first_token - arrays.sizes_to_offsets(n_overlapping)[:-1])[cells]
    )
    start, end = starts[tokens], ends[tokens]
    overlap = np.minimum(end, cell_ends[cells]) - np.maximum(start, bounds[cells])
    if rule == "first":
        weights = start >= bounds[cells]
    elif rule == "last":
        weights = end <= cell_ends[cells]
    elif rule == "proportional":
        weights = overlap / (end - start)
    else:
        weights = overlap == end - start
        partial_idx = np.flatnonzero(~weights)
        ranked = partial_idx[np.lexsort((-overlap[partial_idx], tokens[partial_idx]))]
        weights[ranked[arrays.runs(tokens[ranked])[0]]] = True
    return np.bincount(cells, weights, len(bounds)).astype(np.float64)
