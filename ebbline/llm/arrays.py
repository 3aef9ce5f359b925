"""Flat NumPy views of text batches, with sliding-window and span operations.

Items are stored contiguously. `offsets` has one more entry than there are items, and item i
occupies `offsets[i]:offsets[i + 1]`. Spans are half-open intervals: [start, end).
"""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from data and offsets; the inverse of `to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one list of values per item."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract spans of `data`, which may overlap, into a binary column."""
    raw = data.tobytes()
    return pa.array(
        [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and start of each window of size `width` that fits within an item."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    items = np.repeat(np.arange(len(counts)), counts)
    return items, np.arange(len(items)) + np.repeat(
        (offsets - sizes_to_offsets(counts))[:-1], counts
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    product = hashes * GOLDEN_RATIO_64
    product ^= product >> np.uint64(32)
    return product


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every window of `width` values, in log2(`width`) passes."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_hashes(hashes[:-step] + np.uint64(current_width)) + hashes[step:]
        current_width += step
    return mix_hashes(hashes)


def rolling_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in every window of `width` hashes.

    Only the upper 32 bits are compared, and ties go to the leftmost index.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def factorize_windows(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the windows of `ids` at `starts` as zero-based, collision-free codes."""
    if not len(starts):
        return np.zeros(0, np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(ids, width)[starts]
    window_type = pa.binary(width * ids.itemsize)
    column = pa.Array.from_buffers(
        window_type, len(starts), [None, pa.py_buffer(windows)]
    )
    return column.dictionary_encode().indices.to_numpy()


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run in which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - 1


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Sorting is several times faster than `np.unique`'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[runs(sorted_values)[0]]


def merge_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each item, sorted by item and start."""
    if not len(items):
        return items, starts, ends
    shift = items * (ends.max() + 1)
    order = np.argsort(shift + starts, kind="stable")
    items = items[order]
    starts = starts[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(shift + ends[order])
    first = np.flatnonzero(
        np.concatenate([[True], (shift + starts)[1:] > max_end[:-1]])
    )
    last = np.append(first[1:], len(items)) - 1
    return items[first], starts[first], max_end[last] - shift[last]


def merge_span_lists(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `merge_spans` to a `SPANS_TYPE` column, treating nulls as empty lists."""
    flat = spans.flatten()
    counts = spans.value_lengths().fill_null(0).to_numpy()
    items = np.repeat(np.arange(len(spans)), counts)
    return merge_spans(
        items, flat.field("start").to_numpy(), flat.field("end").to_numpy()
    )


def to_span_lists(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_items: int
) -> pa.Array:
    """Group sorted spans into a `SPANS_TYPE` column with `n_items` rows."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.searchsorted(items, np.arange(n_items + 1)))


def sum_by_item(items: np.ndarray, values: np.ndarray, n_items: int) -> np.ndarray:
    """Sum the integer values for each of `n_items` items."""
    return np.bincount(items, values, n_items).astype(np.int64)


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans from `data` and return the items as a binary column.

    The spans must be sorted, disjoint and non-empty.
    """
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(data[keep_mask], offsets - removed_before)
