"""Ring analytics. A ring is a connected component of the link graph, identified by its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import is_user
from ringtrace.operators.components import (
    connected_components,
    get_member_component_edges,
)
from ringtrace.operators.graph import seed_hashed_labels
from ringtrace.operators.skeleton import LeafFoldedGraph
from ringtrace.operators.views import select_user_vertices
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import top_per_group, with_group_totals


def user_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every user."""
    return connected_components(links, only=is_user("id"))


def linking_components(links: DataFrame) -> DataFrame:
    """Materialize ``(id, component)`` for every user and ``src``, enough to look up the links of a user's ring."""
    return materialize(
        connected_components(links, only=is_user("id") | F.col("is_src"))
    )


def ring_user_counts(components: DataFrame) -> DataFrame:
    """Aggregate ``(id, component)`` rows to ``(component, ring_users)``, omitting rings without users."""
    return (
        select_user_vertices(components)
        .groupBy("component")
        .agg(F.count("*").alias("ring_users"))
    )


def ring_summary(links: DataFrame) -> DataFrame:
    """Return ``(ring, users, attributes, shared_attributes, links)``; a shared attribute has multiple users."""
    graph = LeafFoldedGraph(links)
    vertices = graph.vertices.join(graph.components, "id").withColumn(
        "is_user", is_user("id")
    )
    return vertices.groupBy(F.expr("component AS ring")).agg(
        F.expr("count_if(is_user) AS users"),
        F.expr("count_if(NOT is_user) + sum(leaves) AS attributes"),
        F.expr("count_if(NOT is_user AND holders > 1) AS shared_attributes"),
        F.expr("sum(links) AS links"),
    )


def ring_size_histogram(links: DataFrame) -> DataFrame:
    """Return ``(ring_users, rings, user_share_at_least)`` for each ring size.

    Each row gives the number of rings of that size and the fraction of users in rings at least that large.
    """
    histogram = (
        ring_user_counts(user_components(links))
        .groupBy("ring_users")
        .agg(F.count("*").alias("rings"))
    )
    # n users produce fewer than sqrt(2n) distinct ring sizes, so this unpartitioned window stays small.
    share_expr = "sum(ring_users * rings) OVER (ORDER BY ring_users DESC) / sum(ring_users * rings) OVER ()"
    return histogram.selectExpr("*", f"{share_expr} AS user_share_at_least")


def top_rings(
    links: DataFrame, max_rings: int = 100, max_key_users: int = 5
) -> DataFrame:
    """Return the largest multi-user rings, each with its top users by shared attribute count."""
    graph = LeafFoldedGraph(links)
    order_by = "ring_users DESC, component"
    largest = ring_user_counts(graph.components).filter("ring_users > 1")
    largest = largest.orderBy(F.desc("ring_users"), "component").limit(max_rings)
    ranked_rings = largest.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS ring_place"
    )

    user_attrs = graph.edges.filter(is_user("src") & ~is_user("dst"))
    shared_links = with_group_totals(user_attrs, "dst", holders=F.count("*")).filter(
        "holders > 1"
    )
    members = (
        select_user_vertices(graph.components)
        .join(F.broadcast(ranked_rings), "component")
        .join(shared_links.groupBy(F.expr("src AS id")).count(), "id", "left")
    )
    return (
        top_per_group(
            members, "component", [F.desc_nulls_last("count"), "id"], max_key_users
        )
        .groupBy("ring_place", "component", "ring_users")
        .agg(F.expr("array_sort(collect_list(struct(place, id))).id"))
        .toDF("place", "ring", "ring_users", "key_users")
    )


def pseudonymize_ring_labels(links: DataFrame, secret: str | None = None) -> DataFrame:
    """Return ``(id, own_label, ring_label)``, with hashed labels that identify a ring without exposing its members."""
    labelled = seed_hashed_labels(connected_components(links), secret)
    with_ring_labels = with_group_totals(
        labelled, "component", ring_label=F.min("label")
    )
    return with_ring_labels.selectExpr("id", "label AS own_label", "ring_label")


def sample_rings(links: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all distinct ``(src, dst, ring)`` links for a random ``fraction`` of the multi-user rings.

    Sampling hashes the seed and the ring id, so it is deterministic and independent of ring size and row order.
    """
    components = linking_components(links)
    sample_expr = f"pmod(xxhash64({seed}L, component), {1 << 53}) / {1 << 53}"
    sampled = ring_user_counts(components.filter(f"{sample_expr} < {fraction}")).filter(
        "ring_users > 1"
    )
    return (
        get_member_component_edges(links, components, sampled)
        .selectExpr("src", "dst", "component AS ring")
        .distinct()
    )
