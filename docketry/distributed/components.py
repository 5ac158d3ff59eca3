"""Connected components by randomised contraction.

In each iteration, every node points to its neighbour with the lowest hash, then merges into either
that neighbour or the node the neighbour points to, whichever has the lower hash. This removes a
constant fraction of the nodes regardless of topology: a star contracts in one iteration, and even
a long path needs only a logarithmic number, each on a smaller graph than the last. Based on
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from docketry.distributed.skew import HotKeys, fits_broadcast
from docketry.functions.columns import explode_records, make_struct
from docketry.session import materialize, materialize_as_table

# Each edge contributes at most two nodes, each a row of up to three bigints.
_NODE_BYTES_PER_EDGE = 64


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected edge list (bigints ``a`` and ``b``).

    Returns ``node``, ``group_id`` (the smallest node in its component) and ``group_size`` for every
    node that has an edge to another node.
    """
    edges = materialize_as_table(_deduplicate_edges(input_edges))
    merge_history: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        merges = materialize(_choose_merges(edges, edge_count, salt=len(merge_history)))
        merge_history.append((merges, edge_count))
        edges = materialize_as_table(
            _deduplicate_edges(_contract_edges(edges, merges, edge_count))
        )
    if not merge_history:
        return edges.select("a", "a", "b").toDF("node", "group_id", "group_size")

    # Resolve roots from the last iteration back to the first, so that the early joins are small.
    roots, edge_count = merge_history.pop()
    for merges, prev_edge_count in reversed(merge_history):
        joined_df = _left_join_nodes(
            merges, roots.toDF("into", "root"), edge_count, spread_by="node"
        )
        roots = joined_df.select("node", coalesce("root", "into").alias("into"))
        edge_count = prev_edge_count
    roots = materialize(roots)

    components = roots.groupBy("into").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return _left_join_nodes(roots, components, edge_count, spread_by="node").drop(
        "into"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_merges(edges: DataFrame, edge_count: int, salt: int) -> DataFrame:
    """Map each ``node`` to its merge target, ``into``."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(salt))

    a, b = col("a"), col("b")
    min_neighbours = materialize(
        edges.select(
            explode_records(make_struct(node=a, near=b), make_struct(node=b, near=a))
        )
        .groupBy("node")
        .agg(min_by("near", hash_node("near")).alias("near"))
    )
    two_hop_df = _left_join_nodes(
        min_neighbours, min_neighbours.toDF("near", "far"), edge_count, spread_by="node"
    )
    target = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    return two_hop_df.select("node", target.alias("into"))


def _contract_edges(edges: DataFrame, merges: DataFrame, edge_count: int) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    remapped_df = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        remapped_df = _left_join_nodes(
            remapped_df,
            merges.toDF(endpoint, f"new_{endpoint}"),
            edge_count,
            other_endpoint,
            like=edges,
        )
    return remapped_df.select(col("new_a").alias("a"), col("new_b").alias("b"))


def _left_join_nodes(
    fact_df: DataFrame,
    nodes: DataFrame,
    edge_count: int,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join on the first column of ``nodes``, whose size is estimated from ``edge_count``."""
    join_key = nodes.columns[0]
    if fits_broadcast(edge_count * _NODE_BYTES_PER_EDGE):
        return fact_df.join(broadcast(nodes), join_key, "left")
    hot_keys = HotKeys.find(fact_df if like is None else like, join_key)
    return hot_keys.join(fact_df, nodes.hint("merge"), "left", spread_by)
