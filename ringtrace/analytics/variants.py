"""Ring detection with alternative rules for linking users.

None of these variants generates all pairs of an attribute's holders. Linking each holder to the one with
the smallest id produces the same rings with one edge per link.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.rings import user_components
from ringtrace.functions.ids import id_type, get_scope, add_scope, strip_scope
from ringtrace.functions.text import normalize_text
from ringtrace.functions.times import DAY, to_micros, time_bucket
from ringtrace.operators.components import connected_components, components_with_sizes
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import (
    get_endpoints,
    get_recurring_links,
    prefix_edges_with_scope,
    get_shared_links,
    exclude_links_by_ids,
)
from ringtrace.operators.skeleton import LeafFoldedGraph
from ringtrace.operators.views import select_user_vertices
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join, repartition_small_scan, with_group_totals
from ringtrace.sources.feed import filter_add_events


def link_users_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return edges that connect all users (``src``) with the same values for ``keys``."""
    groups = df.groupBy(*keys).agg(
        F.min("src").alias("first_user"), F.max("src").alias("last_user")
    )
    shared_keys = groups.filter("first_user < last_user").drop("last_user")
    return (
        skew_join(df, shared_keys, keys)
        .filter("src <> first_user")
        .selectExpr("first_user AS src", "src AS dst")
    )


def assign_user_rings(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(user_id, ring, ring_users)`` for each ``id`` in ``users``; isolated users form singleton rings."""
    return components_with_sizes(users, connected_components(edges)).toDF(
        "user_id", "ring", "ring_users"
    )


def _distinct_source_ids(links: DataFrame) -> DataFrame:
    return get_endpoints(links, dst=False).distinct()


def rings_without_ignored(links: DataFrame, ignored_ids: DataFrame) -> DataFrame:
    """Return each user's ring after dropping links that involve ``ignored_ids``. Ignored users are omitted."""
    users = (
        select_user_vertices(get_endpoints(links))
        .distinct()
        .join(ignored_ids, "id", "anti")
    )
    components = user_components(exclude_links_by_ids(links, ignored_ids))
    return components_with_sizes(users, components).toDF(
        "user_id", "ring", "ring_users"
    )


def rings_by_attribute_type(links: DataFrame, attribute_types: DataFrame) -> DataFrame:
    """Return ``(attr_type, user_id, ring, ring_users)``, computing rings separately for each known attribute type."""
    shared_links = get_recurring_links(links).withColumn("attr_type", id_type("dst"))
    typed_links = skew_join(shared_links, attribute_types, "attr_type", "semi")
    edges = link_users_by_keys(
        typed_links.select(add_scope("attr_type", "src").alias("src"), "dst"), ["dst"]
    )
    components = with_group_totals(
        materialize(connected_components(edges)), "component", ring_users=F.count("*")
    )
    rings = components.select(
        get_scope("id"), strip_scope("id"), strip_scope("component"), "ring_users"
    )
    return rings.toDF("attr_type", "user_id", "ring", "ring_users")


def rings_normalized(links: DataFrame) -> DataFrame:
    """Return each user's ring, ignoring ASCII case, spaces and hyphens when matching attributes.

    Attributes whose name is empty after normalization do not link users.
    """
    normalized = materialize(
        repartition_small_scan(links).withColumn("dst", normalize_text("dst"))
    )
    shared_links = get_recurring_links(
        normalized.filter("dst <> '' AND dst NOT LIKE ':%'")
    )
    return assign_user_rings(
        _distinct_source_ids(normalized), link_users_by_keys(shared_links, ["dst"])
    )


def rings_in_time_window(feed: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Return rings for users with add events, linking those who added the same attribute at most ``window`` apart.

    An attribute's adds within one tumbling bucket of length ``window`` are all linked. Finding bursts therefore
    only requires sorting one row per attribute and bucket, regardless of how many adds the attribute has.
    """
    adds = filter_add_events(feed).withColumns(
        {"at": F.unix_micros("event_at"), "slot": time_bucket("event_at", window)}
    )
    buckets = adds.groupBy("dst", "slot").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.min("src").alias("adder"),
    )
    over_sql = "OVER (PARTITION BY dst ORDER BY slot)"
    boundary_edges = (
        buckets.selectExpr(
            f"lag(adder) {over_sql} AS earlier",
            "adder",
            f"first_at - lag(last_at) {over_sql} AS gap",
        )
        .filter(f"gap <= {to_micros(window)} AND earlier <> adder")
        .drop("gap")
    )
    return assign_user_rings(
        _distinct_source_ids(adds),
        link_users_by_keys(adds, ["dst", "slot"]).union(boundary_edges),
    )


def rings_with_strong_evidence(links: DataFrame) -> DataFrame:
    """Return each user's ring, linking only users who share at least two attributes.

    Two such users form a 4-cycle. Each cycle is found from its highest-degree vertex via two-hop paths (wedges)
    through lower-degree vertices. A hub therefore only starts a path, and its neighbours are never paired.
    """
    eligible_links = with_group_totals(
        get_shared_links(links), "src", held=F.count("*")
    ).filter("held > 1")
    edges = materialize(
        eligible_links.selectExpr(
            "struct(held AS degree, true AS is_user, src AS id) AS holder",
            "struct(holders AS degree, false AS is_user, dst AS id) AS attribute",
        )
    )
    first_hops = edges.selectExpr(
        "greatest(holder, attribute) AS corner", "least(holder, attribute) AS middle"
    )
    second_hops = edges.selectExpr(
        "stack(2, holder, attribute, attribute, holder) AS (middle, opposite)"
    )
    wedges = skew_join(second_hops, first_hops, "middle").filter("opposite < corner")
    wedges = materialize(
        wedges.selectExpr(
            "corner.is_user",
            "corner.id AS corner",
            "opposite.id AS opposite",
            "middle.id AS src",
        )
    )
    user_pair_edges = (
        wedges.filter("is_user")
        .groupBy("corner", "opposite")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    attr_pair_edges = link_users_by_keys(
        wedges.filter("NOT is_user"), ["corner", "opposite"]
    )
    return assign_user_rings(
        _distinct_source_ids(links), attr_pair_edges.union(user_pair_edges)
    )


def hub_limit_sweep(
    links: DataFrame, limits: Sequence[int] = (5, 20, 100)
) -> DataFrame:
    """Return ``(hub_limit, hubs, rings, ring_users, largest)`` after removing ids whose degree exceeds each limit.

    Only multi-user rings are counted. Ids are scoped by limit, so one connected components run covers all limits.
    """
    if min(limits) < 1:
        raise ValueError("hub limits must be at least 1")
    graph = LeafFoldedGraph(links)
    limit_col = F.explode(F.lit(sorted(set(limits)))).alias("hub_limit")
    degrees = materialize(graph.vertices.select("id", "degree"))
    edges = Graph(degrees, graph.edges).triplets().select("*", limit_col)
    edges = edges.filter("greatest(src_degree, dst_degree) <= hub_limit")
    components = user_components(prefix_edges_with_scope(edges, "hub_limit"))
    ring_sizes = components.groupBy("component").count().filter("count > 1")

    metrics = (
        ring_sizes.select(
            get_scope("component").cast("int").alias("hub_limit"),
            F.lit(0).alias("hubs"),
            "count",
        )
        .union(
            degrees.select("degree", limit_col).selectExpr(
                "hub_limit", "int(degree > hub_limit)", "0"
            )
        )
        .union(links.sparkSession.range(1).select(limit_col, F.lit(0), F.lit(0)))
    )
    return metrics.groupBy("hub_limit").agg(
        F.expr("sum(hubs) AS hubs"),
        F.expr("count_if(count > 0) AS rings"),
        F.expr("sum(count) AS ring_users"),
        F.expr("max(count) AS largest"),
    )
