"""Merkle manifests: a root hash for a dataset and an inclusion proof for each document.

Documents are the leaves of one tree per group. The roots of those trees, the *subroots*, are the
leaves of a top-level tree. Each node is labelled with the interval `[lo, hi)` of leaf ranks it
covers, so no pointers are stored. Its parent is the node one level up whose interval contains its
own, and its siblings cover the rest of that interval. An interval at level n lies within one
*bucket* of `fan_out`^n ranks, which turns the containment check into an equi-join.

Proofs are propagated top-down, one level per join. Each node therefore joins with at most `fan_out`
others, even though the root is an ancestor of every node, and full proofs are only assembled after
the last shuffle. Document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName, as_column
from ebbline.llm.corpus import get_unused_column_name
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import running_aggregates
from ebbline.workspace import materialize

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The concatenated digests of the left and right siblings at each level, from leaf to root.
PROOF_TYPE = "array<struct<before: string, after: string>>"

_IS_ROOT_SQL = "hi - lo = n_leaves"


def leaf_digest(fields: Sequence[ColumnOrName] = DEFAULT_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as `<UTF-8 byte length>:<text>`, or `-` if null."""

    def encode_field(field: ColumnOrName) -> Column:
        value = as_column(field).cast("string")
        size = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(size, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    group_col: str = "lang",
    fan_out: int = 8,
    carry: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return each row's `doc_id`, `leaf`, `carry` columns, `subroot`, `root` and `proof`.

    Within a group, leaves are sorted by `doc_id` (nulls first), then by digest. Each parent is the
    SHA-256 of the concatenated hex digests of `fan_out` consecutive nodes (possibly fewer at the
    end of a level), repeated until one node remains. The subroots are sorted by group (nulls first)
    and combined into the root in the same way.

    Every row becomes a leaf, including duplicates and rows with a null id. Null and empty fields
    hash differently, and texts are hashed in full regardless of length. A single-row input is its
    own root and has an empty proof. Other columns are ignored, and empty input produces empty
    output.
    """
    if fan_out < 2:
        raise ValueError("A node needs room for at least two children.")
    entry = F.struct(
        "doc_id", leaf_digest(fields).alias("leaf"), *map(as_column, carry)
    )
    # Wrap the group in a struct to make the join key null-safe.
    tree_key = F.struct(as_column(group_col).alias("name"))
    entries = materialize(docs.select(tree_key.alias("tree"), entry.alias("entry")))
    leaves = entries.withColumn("digest", F.col("entry.leaf"))
    group_trees = _Trees.grow(leaves, ["entry.doc_id", "digest"], fan_out)
    subroots = group_trees.tops().selectExpr(
        "0 AS tree", "digest", "struct(tree, level, hi) AS entry"
    )
    top_level_tree = _Trees.grow(subroots, ["entry.tree"], fan_out)

    root = top_level_tree.tops().selectExpr(
        "*",
        "struct(digest AS root) AS roots",
        f"CAST(array() AS {PROOF_TYPE}) AS proof",
    )
    subroot_proofs = top_level_tree.hand_down(root).selectExpr(
        "entry.*", "struct(digest AS subroot, roots.root) AS roots", "proof"
    )
    return group_trees.hand_down(materialize(subroot_proofs)).select(
        "entry.*", "roots.*", "proof"
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered leaf to root and left to right."""
    levels = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(levels, ""), 256)


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Add a `verified` column: whether `manifest` proves the row's current content is under `root`.

    Only the root has to be trusted, and `docs` may be any subset of the dataset. Rows are verified
    independently, with nulls handled as in `leaf_digest`. Modified and unknown rows fail.
    """
    leaf_col = get_unused_column_name(docs, "leaf")
    found_col = get_unused_column_name(docs, "found")
    valid_entries = manifest.filter(folded_root(F.col("leaf"), F.col("proof")) == root)
    verified_leaves = valid_entries.select(
        F.col("leaf").alias(leaf_col), F.lit(True).alias(found_col)
    ).distinct()
    joined = join_lookup(
        docs.withColumn(leaf_col, leaf_digest(fields)),
        verified_leaves,
        [leaf_col],
        "left",
    )
    return joined.withColumn("verified", F.col(found_col).isNotNull()).drop(
        leaf_col, found_col
    )


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return the differences between a full dataset and a trusted `manifest`.

    Unlike inclusion proofs, this detects missing and duplicated rows. Each `doc_id` that differs
    gets its `added` and `removed` row counts and a `change` of 'added', 'removed' or, if both,
    'altered'. Duplicate rows are counted once per occurrence, rows with a null id are reported
    together, and other columns are ignored. Either input may be empty.
    """
    current_leaves = docs.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(1).alias("surplus")
    )
    deltas = current_leaves.union(manifest.select("doc_id", "leaf", F.lit(-1)))
    net_deltas = deltas.groupBy("doc_id", "leaf").agg(F.sum("surplus").alias("surplus"))
    changes_by_doc = net_deltas.filter("surplus != 0").groupBy("doc_id")
    change_counts = changes_by_doc.agg(
        F.expr("sum(greatest(surplus, 0)) AS added"),
        F.expr("sum(greatest(-surplus, 0)) AS removed"),
    )
    change_sql = "CASE WHEN removed = 0 THEN 'added' WHEN added = 0 THEN 'removed' ELSE 'altered' END"
    return change_counts.withColumn("change", F.expr(change_sql))


@dataclass(frozen=True)
class _Trees:
    """A forest of Merkle trees, stored as one materialized DataFrame per level, leaves first."""

    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def grow(cls, leaves: DataFrame, order_by: Sequence[str], fan_out: int) -> "_Trees":
        """Build the trees bottom-up from leaves with `tree`, `digest` and `entry` columns."""
        # Break ties by input partition so that many identical rows can span several tasks.
        with_partition_id = leaves.withColumn("origin", F.spark_partition_id())
        ranked = running_aggregates(
            with_partition_id, [*order_by, "origin"], {"hi": ("sum", "1L")}, ["tree"]
        )
        interval_exprs = "hi - 1 AS lo", "hi", "hi_overall AS n_leaves"
        trees = cls(
            [
                materialize(
                    ranked.selectExpr("tree", *interval_exprs, "digest", "entry")
                )
            ],
            fan_out,
        )
        max_leaves = trees.levels[0].agg(F.max("n_leaves")).first()[0] or 0
        while fan_out ** (len(trees.levels) - 1) < max_leaves:
            trees.levels.append(materialize(trees._next_level()))
        return trees

    def tops(self) -> DataFrame:
        """Return the `level`, `hi` and `digest` of the root node of each `tree`."""
        root_nodes = None
        for level, nodes in enumerate(self.levels):
            level_roots = nodes.filter(_IS_ROOT_SQL).selectExpr(
                "tree", f"{level} AS level", "hi", "digest"
            )
            root_nodes = (
                level_roots if root_nodes is None else root_nodes.union(level_roots)
            )
        return root_nodes

    def hand_down(self, root_nodes: DataFrame) -> DataFrame:
        """Propagate `roots` and `proof` down to the leaves, prepending one proof step per level."""
        parent_columns = "tree", "lo", "hi", "children", "roots", "proof"
        nodes_with_proofs = None
        for level in reversed(range(len(self.levels))):
            # A root node inherits its values from a placeholder parent with null `children`.
            parents = root_nodes.filter(F.col("level") == level).selectExpr(
                "*",
                "0L AS lo",
                "CAST(NULL AS array<struct<lo: bigint, hi: bigint, digest: string>>) AS children",
            )
            parents = parents.select(*parent_columns)
            if nodes_with_proofs is not None:
                parents = parents.union(nodes_with_proofs.select(*parent_columns))
            nodes_with_proofs = self._attach(level, parents)
        return nodes_with_proofs

    def _bucket(self, level: int) -> Column:
        return F.expr(f"lo DIV {self.fan_out**level} AS bucket")

    def _next_level(self) -> DataFrame:
        children = self.levels[-1].filter(f"NOT ({_IS_ROOT_SQL})")
        parents = children.groupBy(
            "tree", "n_leaves", self._bucket(len(self.levels))
        ).agg(
            F.expr("min(lo) AS lo"),
            F.expr("max(hi) AS hi"),
            F.expr("sort_array(collect_list(struct(lo, hi, digest))) AS children"),
        )
        digest = F.sha2(F.array_join("children.digest", ""), 256)
        return parents.withColumn("digest", digest).drop("bucket")

    def _attach(self, level: int, parents: DataFrame) -> DataFrame:
        """Join the nodes at `level` to their parents to derive their `roots` and `proof`."""
        nodes = self.levels[level]
        bucket = self._bucket(level + 1)
        keyed_parents = parents.select(
            "tree", bucket, F.struct("*").alias("parent")
        ).hint("merge")
        joined = (
            nodes.select("*", bucket)
            .join(keyed_parents, ["tree", "bucket"])
            .filter("parent.lo <= lo AND hi <= parent.hi")
        )
        siblings_sql = """struct(
            array_join(filter(parent.children, child -> child.hi <= lo).digest, '') AS before,
            array_join(filter(parent.children, child -> child.lo >= hi).digest, '') AS after)"""
        proof_sql = f"IF(parent.children IS NULL, parent.proof, array({siblings_sql}) || parent.proof)"
        return joined.selectExpr(
            *nodes.columns, "parent.roots", f"{proof_sql} AS proof"
        )
