import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm import queries
from ebbline.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
    plan_best_fit,
    build_rank_bands,
)
from ebbline.llm.vocabularies import TOKEN_ID_DTYPE, read_tokenizer_file
from tests.llm.corpora import (
    get_texts_by_id,
    add_conflicting_columns,
    make_edge_case_documents,
    load_sample_documents,
    table,
)
from tests.support import get_sample_data_dir, collect_sorted_rows


def reference_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def check_contiguous_and_get_loads(placements):
    """Assert that (sequence_id, offset, length) placements are contiguous and return sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def reference_chunks(documents, capacity, tokenizer_file=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    for doc_id, text in get_texts_by_id(documents).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for chunk_index, chunk in enumerate(itertools.batched(ids, capacity)):
            yield doc_id, chunk_index, chunk_index * capacity, len(chunk), np.array(
                chunk, TOKEN_ID_DTYPE
            ).tobytes()


def test_rank_bands_bound_join_fan_out_for_skewed_chunk_lengths():
    histogram = {length: 1_000 + length for length in range(1_025, 2_049)} | {1: 10**10}
    plan = plan_best_fit(histogram, 2_048)
    widths, bands = build_rank_bands(plan)
    assert sum(slots.length == 1 for slots in plan) > 1_000
    assert {slots for _, slots in bands} == set(plan)
    assert sum(widths[slots.length] for _, slots in bands) <= 2 * sum(
        histogram.values()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_reference_best_fit_decreasing(lengths):
    placements = [
        (
            first_sequence + i // chunks_per_sequence,
            offset + i % chunks_per_sequence * length,
            length,
        )
        for length, _, count, first_sequence, chunks_per_sequence, offset in plan_best_fit(
            Counter(lengths), 20
        )
        for i in range(count)
    ]
    assert check_contiguous_and_get_loads(placements) == reference_best_fit_loads(
        lengths, 20
    )


def test_plan_stays_small_for_a_trillion_chunks():
    counts = np.random.default_rng(0).integers(10**9, size=2_048).tolist()
    plan = plan_best_fit(dict(enumerate(counts, 1)), 2_048)
    assert sum(slots.count for slots in plan) == sum(counts)
    assert len(plan) < 20_000


def test_rejects_chunk_longer_than_sequence_capacity():
    with pytest.raises(ValueError, match="length"):
        plan_best_fit({21: 1}, 20)


@pytest.mark.parametrize("tokenizer_file", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, as_if_large, tokenizer_file
):
    edge_case_texts = [
        "a " * 63,
        "a " * 64,
        "e ́ ΑΣ İ's <|endoftext|>x\x1cy ~ a~",
        *["tie"] * 200,
    ]
    documents = [*make_edge_case_documents(5_000), *enumerate(edge_case_texts)]
    packed_df = pack_documents(
        add_conflicting_columns(table(spark, documents)), 64, tokenizer_file
    )
    chunks = collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert chunks == list(reference_chunks(documents, 64, tokenizer_file))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset : 4 * offset + len(ids)] == ids


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(pack_documents(table(spark, []))) == []


def test_report_contains_all_chunks_packed_by_best_fit(spark):
    report = queries.packed_pieces(spark, get_sample_data_dir("sf0.01"))
    chunks = list(reference_chunks(load_sample_documents("sf0.01"), 2_048))
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert collect_sorted_rows(report.drop("sequence_id", "offset")) == expected
    loads = check_contiguous_and_get_loads(
        collect_sorted_rows(report, "sequence_id", "offset", "length")
    )
    assert loads == reference_best_fit_loads([chunk[3] for chunk in chunks], 2_048)


def test_assemble_sequences_ignores_duplicate_and_incomplete_chunks(spark):
    chunks = [
        (0, 1, 8, b"bb"),
        *[(0, 0, 7, b"a")] * 2,
        (0, 3, 9, None),
        (None, 0, 9, b"c"),
    ]
    packed_df = spark.createDataFrame(
        chunks, "sequence_id int, offset int, doc_id int, ids binary"
    )
    assert collect_sorted_rows(assemble_sequences(packed_df)) == [
        (0, b"abb", [7, 8], [0, 1])
    ]
    assert collect_sorted_rows(assemble_sequences(packed_df.limit(0))) == []
