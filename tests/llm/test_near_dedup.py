import itertools
import random

import numpy as np
import pytest

from ebbline.llm import near_dedup, private_shingles, queries
from ebbline.llm.arrays import sizes_to_offsets
from ebbline.llm.components import connected_components
from ebbline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ebbline.llm.private_shingles import count_private_shingles
from ebbline.llm.set_sketch import estimate_jaccard, merge_sketches, sketch_sets
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import (
    get_texts_by_id,
    add_conflicting_columns,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
    table,
)
from tests.support import get_sample_data_dir, collect_sorted_rows


def reference_near_dedup(documents, width):
    shingle_sets = {}
    for doc_id, text in get_texts_by_id(documents).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets[doc_id] = {b" ".join(words[i : i + width]) for i in starts}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted([len(left), len(right)])
        if roots[left_id] != roots[right_id] and 5 * min_size >= 4 * max_size > 0:
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                min_root, max_root = sorted([roots[left_id], roots[right_id]])
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def build_sketches(*sets, registers=4_096):
    return sketch_sets(
        np.concatenate(sets), sizes_to_offsets([*map(len, sets)]), registers
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


RANDOM_ELEMENTS = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)


def test_merged_sketches_equal_the_sketch_of_the_union():
    small, large, union, empty = build_sketches(
        RANDOM_ELEMENTS[:3], RANDOM_ELEMENTS[2:], RANDOM_ELEMENTS, RANDOM_ELEMENTS[:0]
    )
    assert np.array_equal(merge_sketches(small, large), union)
    assert np.array_equal(merge_sketches(small, empty), small)


@pytest.mark.parametrize(
    ("size", "shift"), [(10, 1), (10, 5), (9_000, 1_000), (9_000, 9_000)]
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(size, shift):
    true_jaccard = (size - shift) / (size + shift)
    left, right = build_sketches(
        RANDOM_ELEMENTS[:size], RANDOM_ELEMENTS[shift : size + shift]
    )
    [estimate], [evidence] = estimate_jaccard(
        left, size, right[None], np.array([size]), claim=0.75
    )
    assert np.mean(left == right) == pytest.approx(true_jaccard, abs=0.03)
    assert estimate == pytest.approx(true_jaccard, abs=0.04)
    assert (evidence == 0) if true_jaccard > 0.75 else (evidence > 100)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(12), 12)
    edges = [
        *itertools.pairwise(path_nodes),
        *((999, leaf) for leaf in range(100, 400)),
        (5, 5),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    star_nodes = [*range(101, 400), 999]
    assert collect_sorted_rows(components_df) == [(n, 0) for n in range(1, 12)] + [
        (n, 100) for n in star_nodes
    ]


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e f",
        "A b\tc d e",
        "p q r s t",
        "p q r s",
        "one",
        "ONE",
        "one one",
        *"Éé",
    ]
    documents = [*make_edge_case_documents(), *enumerate(texts)]
    result_df = find_near_duplicates(
        add_conflicting_columns(table(spark, documents)),
        SimilarityConfig(shingle_words=2),
    )
    assert collect_sorted_rows(result_df) == reference_near_dedup(documents, 2)
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(1, 0), (5, 4)]


def test_cluster_spanning_many_cells_matches_brute_force(spark, as_if_large):
    # Most pairs are below the similarity threshold, and the more similar documents are not the pivots.
    rng = random.Random(3)
    base_text = make_random_text(0, 120)
    variants = [
        apply_random_edits(base_text, rng.randrange(3, 9), rng) for _ in range(120)
    ]
    texts = [
        *variants,
        *(apply_random_edits(rng.choice(variants), 6, rng) for _ in range(120)),
    ]
    documents = list(enumerate(texts + [make_random_text(1, 30)] * 250))
    result_df = find_near_duplicates(
        table(spark, documents), SimilarityConfig(2, cell_shingles=2_000)
    )
    assert collect_sorted_rows(result_df) == reference_near_dedup(documents, 2)


def test_private_shingles_are_unique_to_one_component(spark, monkeypatch):
    monkeypatch.setattr(private_shingles, "PART_SHINGLES", 7)
    rows = [(1, 1, "a b c all"), (2, 1, "a x all"), (3, 3, "c y z all")]
    rows += [(doc_id, doc_id, "all") for doc_id in range(4, 20)]
    docs = create_small_df(
        spark, rows, "doc_id bigint, component_id bigint, text string"
    )
    input_df = docs.selectExpr(
        "doc_id", "component_id", "2 AS n_shingles", "binary(text) AS bytes"
    )
    assert collect_sorted_rows(count_private_shingles(input_df.coalesce(1), 1)) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_templated_pages_skip_cross_cell_comparisons(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_in_parties")
    template = make_random_text(-1, 100)
    documents = [
        (doc_id, f"{template} {make_random_text(doc_id // 2, 18)}")
        for doc_id in range(300)
    ]
    result_df = find_near_duplicates(
        table(spark, documents), SimilarityConfig(cell_shingles=4_000)
    )
    assert collect_sorted_rows(result_df) == reference_near_dedup(documents, 5)


def test_detects_duplicate_pair_that_does_not_match_the_pivot(spark):
    # With one short band, all three documents hash to a single bucket, each in a separate cell.
    prefix = make_random_text(0, 1_000)
    documents = [(1, f"{prefix} other"), (2, f"{prefix} end"), (3, f"{prefix} END")]
    docs = add_conflicting_columns(table(spark, documents))
    strict_config = SimilarityConfig(
        threshold=1.0, bands=1, band_registers=1, cell_shingles=1
    )
    deduplicated_df = drop_near_duplicates(docs, strict_config)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicates(table(spark, []))) == []


def test_report_matches_brute_force(spark):
    report = queries.near_copies(spark, get_sample_data_dir("sf0.01"))
    assert collect_sorted_rows(report) == reference_near_dedup(
        load_sample_documents("sf0.01"), 2
    )
