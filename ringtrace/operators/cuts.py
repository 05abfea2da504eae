"""Cut vertices (articulation points): vertices whose removal disconnects a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.components import connected_components
from ringtrace.operators.graph import Graph
from ringtrace.operators.paths import find_nearest_sources, reconstruct_paths
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join


def find_cut_vertices(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(id, pieces, largest_piece)`` for each vertex whose removal disconnects members from each other.

    ``pieces`` is the number of resulting components that contain a member, and ``largest_piece`` is the highest
    member count among them. ``members`` is ``(id, component)``, mapping each id to its connected component.

    A BFS spanning tree is built for each component. Each vertex represents the tree edge to its parent, and tree
    edges on a common cycle form a *block* (biconnected component). Removing a vertex disconnects its child subtrees,
    one group per block, except those in its own block.
    """
    edges = materialize(edges.select("src", "dst"))
    roots = materialize(
        members.groupBy("component").agg(
            F.min("id").alias("id"), F.count("*").alias("total")
        )
    )
    tree = reconstruct_paths(find_nearest_sources(edges, roots)).join(
        members.selectExpr("id", "1L AS own"), "id", "left"
    )
    tree = materialize(
        skew_join(tree, roots.selectExpr("id AS source", "total"), "source").fillna(
            {"own": 0}
        )
    )
    subtree_counts = (
        tree.filter("own = 1").selectExpr("explode(path) AS id").groupBy("id").count()
    )
    blocks = connected_components(_link_tree_edges_by_cycle(edges, tree))
    tree = (
        tree.drop("path").join(subtree_counts, "id", "left").join(blocks, "id", "left")
    )
    tree = materialize(tree.withColumn("block", F.coalesce("component", "id")))

    child_blocks = (
        tree.filter("distance > 0")
        .groupBy(F.expr("via AS id"), "block")
        .agg(F.sum("count").alias("size"))
    )
    candidates = tree.selectExpr("id", "block AS own_block", "total - own AS others")
    return (
        skew_join(child_blocks.filter("size > 0"), candidates, "id")
        .filter("block <> own_block")
        .groupBy("id")
        .agg(
            F.count("*").alias("cut_off"),
            F.max("size").alias("largest"),
            F.expr("max(others) - sum(size) AS rest"),
        )
        .selectExpr(
            "id",
            "cut_off + int(rest > 0) AS pieces",
            "greatest(largest, rest) AS largest_piece",
        )
        .filter("pieces > 1")
    )


def _link_tree_edges_by_cycle(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Link the tree edges in each non-tree edge's fundamental cycle: those on exactly one endpoint's root path."""
    non_tree_edges = (
        Graph(tree.select("id", "via"), edges)
        .triplets()
        .filter("src_via <> dst AND dst_via <> src")
    )
    endpoint_paths = Graph(
        tree.select("id", "path"), non_tree_edges.select("src", "dst")
    ).triplets()
    cycle_expr = "array_except(src_path, dst_path) || array_except(dst_path, src_path)"
    return endpoint_paths.selectExpr("src", f"explode({cycle_expr}) AS dst")
