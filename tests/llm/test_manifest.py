import hashlib
import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ebbline.llm.manifest import (
    build_manifest,
    diff_against_manifest,
    folded_root,
    proof_digest,
    verify_documents,
)
from ebbline.sources.tables import create_small_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_edge_case_documents
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(leaves, fan_out):
    """Return the Merkle root and each leaf's proof: the left and right siblings at every level."""
    proofs, nodes, positions = [[] for _ in leaves], leaves, range(len(leaves))
    while len(nodes) > 1:
        sibling_groups = list(itertools.batched(nodes, fan_out))
        for proof, position in zip(proofs, positions):
            group, offset = sibling_groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=8):
    """Yield each row with its leaf hash, subroot, root and Merkle proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        reference_merkle_tree([*map(leaf_of, rows_by_lang[lang])], fan_out)
        for lang in langs
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs):
        for row, proof in zip(rows_by_lang[lang], proofs):
            yield row, leaf_of(row), subroot, root, proof + subroot_proof


def corpus():
    lang_counts = {
        "en": 130,
        "de": 64,
        "": 9,
        None: 8,
        "～": 1,
        "😀": 2,
        "a": 1,
        "b": 1,
        "c": 65,
    }
    ids = itertools.count()
    return [
        *(
            (next(ids) * 7 % 997, "web", lang, 4, "text")
            for lang in Counter(lang_counts).elements()
        ),
        *(
            (doc_id, None, "en", None, text)
            for doc_id, text in make_edge_case_documents()
        ),
    ]


@pytest.mark.parametrize("fan_out", [3, 8])
def test_proofs_match_reference_merkle_tree_on_edge_cases(spark, fan_out):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "leaf", "tree", "entry", "lo", "root"],
        F.lit("mine"),
    )
    docs = (
        create_small_df(spark, corpus(), SCHEMA)
        .withColumns(extra_columns)
        .repartition(5)
    )
    manifest = build_manifest(docs, fan_out=fan_out)
    expected = [(row[0], *rest) for row, *rest in reference_manifest(corpus(), fan_out)]
    actual = [(*row[:-1], [*map(tuple, row.proof)]) for row in manifest.collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert not any(
        join in get_physical_plan(manifest) for join in ("Broadcast", "Cartesian")
    )


def test_single_row_root_equals_leaf_and_empty_input_returns_no_rows(spark):
    row = (1, "web", "en", 0, "")
    manifest = build_manifest(create_small_df(spark, [row], SCHEMA))
    derived_columns = folded_root(F.col("leaf"), F.col("proof")), proof_digest(
        F.col("proof")
    )
    leaf = leaf_of(row)
    assert collect_sorted_rows(
        manifest.select("subroot", "root", *derived_columns)
    ) == [(leaf, leaf, leaf, digest())]
    assert collect_sorted_rows(build_manifest(create_small_df(spark, [], SCHEMA))) == []


def test_only_unchanged_rows_verify_even_against_a_forged_manifest(spark):
    rows = [
        (doc_id, "web", "ab"[doc_id % 2], 1, None if doc_id == 3 else "x")
        for doc_id in range(20)
    ]
    manifest = build_manifest(create_small_df(spark, rows, SCHEMA))
    root = next(reference_manifest(rows))[3]
    tampered_row = (5, "web", "b", 1, "y")
    forged_manifest = manifest.replace(leaf_of(rows[5]), leaf_of(tampered_row), "leaf")
    received_rows = [
        rows[3],
        rows[3],
        (4, "web", "a", 1, ""),
        tampered_row,
        (None, None, None, None, None),
    ]
    docs = create_small_df(spark, received_rows, SCHEMA).withColumn(
        "leaf", F.lit("mine")
    )
    result_df = verify_documents(docs, forged_manifest, root)
    assert result_df.columns == [*docs.columns, "verified"]
    assert collect_sorted_rows(result_df, "doc_id", "verified") == [
        (None, False),
        (3, True),
        (3, True),
        (4, False),
        (5, False),
    ]


def test_diff_reports_missing_duplicated_and_altered_rows(spark):
    rows = [(doc_id, "web", None, 1, "x") for doc_id in (1, 2, 3, 3, None)] + [
        (4, None, "a", 0, None)
    ]
    docs = create_small_df(spark, rows, SCHEMA).withColumn("leaf", F.lit("mine"))
    manifest = build_manifest(docs).select("doc_id", "leaf").cache()
    received_rows = [rows[0], *rows[:3], (4, None, "a", 0, ""), (5, "web", "a", 1, "y")]
    assert collect_sorted_rows(
        diff_against_manifest(create_small_df(spark, received_rows, SCHEMA), manifest)
    ) == [
        (None, 0, 1, "removed"),
        (1, 1, 0, "added"),
        (3, 0, 1, "removed"),
        (4, 1, 1, "altered"),
        (5, 1, 0, "added"),
    ]
    assert collect_sorted_rows(diff_against_manifest(docs, manifest)) == []
    assert set(
        collect_sorted_rows(diff_against_manifest(docs.limit(0), manifest), "change")
    ) == {("removed",)}
