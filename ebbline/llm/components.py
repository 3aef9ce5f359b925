"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is polylogarithmic in the component size, even for a path graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.shuffles import with_group_aggregates
from ebbline.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest id in its component.

    Root nodes do not get a row of their own.
    """
    edges = _canonicalize_edges(edge_list)
    while not _is_star_forest(edges):
        edges = _canonicalize_edges(
            _small_star(_canonicalize_edges(_large_star(edges)))
        )
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, orienting edges from larger `node` to smaller `neighbour`."""
    pairs = edges.toDF("a", "b").filter("a != b")
    oriented = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    return materialize(oriented.distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    is_inner = (F.count("*") > 1) & (F.min("neighbour") < F.col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrize_edges(edges), "node", lowest=F.min("neighbour")
    )
    return with_min_neighbour.filter("neighbour > node").selectExpr(
        "neighbour", "least(node, lowest)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_neighbour = with_group_aggregates(edges, "node", lowest=F.min("neighbour"))
    return with_min_neighbour.selectExpr(
        "IF(neighbour = lowest, node, neighbour)", "lowest"
    )
