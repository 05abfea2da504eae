"""Review queues, blocklist candidates and ignore list audits for fraud teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.fraud import aggregate_verdicts
from ringtrace.analytics.rings import ring_user_counts, user_components
from ringtrace.functions.ids import id_type
from ringtrace.operators.components import connected_components
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import get_endpoints, get_shared_links, to_simple_edges
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join
from ringtrace.sources.feed import filter_add_events


def ring_review_queue(
    links: DataFrame, reports: DataFrame, prior_weight: float = 2.0
) -> DataFrame:
    """Return multi-user rings that have users without a verdict, with the ``expected_fraud`` count among those users.

    Each ring's fraud rate is smoothed with ``prior_weight`` pseudo-observations at the overall rate of multi-user rings.
    This keeps a single verdict from dominating a large ring's score, and ranks rings with no verdicts by size.
    """
    members = user_components(links).join(aggregate_verdicts(reports), "id", "left")
    ring_counts = members.groupBy(F.expr("component AS ring")).agg(
        F.count("*").alias("ring_users"),
        F.count("is_fraud").alias("judged"),
        F.count_if("is_fraud").alias("guilty"),
    )
    rings = save(
        ring_counts.filter("ring_users > 1"),
        rate=F.expr("coalesce(try_divide(sum(guilty), sum(judged)), 0.5D)"),
    )
    smoothed_rate = f"(guilty + {prior_weight * rings.totals['rate']}D) / (judged + {prior_weight}D)"
    return rings.rows.filter("judged < ring_users").selectExpr(
        "*", f"(ring_users - judged) * {smoothed_rate} AS expected_fraud"
    )


def attribute_blocklist(
    links: DataFrame, reports: DataFrame, min_fraud: int = 2
) -> DataFrame:
    """Return attributes held by at least ``min_fraud`` fraud users and by more fraud users than cleared users.

    ``holders`` is the number of users that blocking the attribute would affect.
    """
    links_with_verdicts = skew_join(
        get_shared_links(links, min_fraud),
        aggregate_verdicts(reports).withColumnRenamed("id", "src"),
        "src",
        "left",
    )
    holder_counts = links_with_verdicts.groupBy(
        F.expr("dst AS attr_id"), id_type("dst").alias("attr_type"), "holders"
    ).agg(
        F.expr("count_if(is_fraud) AS fraud_holders"),
        F.expr("count_if(NOT is_fraud) AS cleared_holders"),
    )
    return holder_counts.filter(
        f"fraud_holders >= {min_fraud} AND fraud_holders > cleared_holders"
    )


def ignore_list_audit(
    links: DataFrame, ignored_ids: DataFrame, hub_limit: int = 20
) -> DataFrame:
    """Return ``(id, neighbours, finding)`` for each ignored id and each id with more than ``hub_limit`` neighbours.

    ``finding`` is ``unlisted`` (a hub missing from the list), ``unused`` (listed, at most one neighbour) or ``needed``.
    """
    degrees = get_endpoints(to_simple_edges(links)).groupBy("id").count()
    ignore_list = (
        ignored_ids.filter("id IS NOT NULL")
        .selectExpr("id", "true AS is_listed")
        .distinct()
    )
    finding_expr = "CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN count > 1 THEN 'needed' ELSE 'unused' END"
    audited_ids = degrees.join(ignore_list, "id", "full").filter(
        f"is_listed OR count > {hub_limit}"
    )
    return audited_ids.selectExpr(
        "id", "coalesce(count, 0) AS neighbours", f"{finding_expr} AS finding"
    )


def find_cross_ring_adds(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Return add events whose endpoints are in different rings of ``links``, with the user count of each ring.

    A single incorrect cross-ring link merges two entire cases, so review these before applying them to the ring table.
    """
    components = materialize(connected_components(links))
    add_events = filter_add_events(feed).select("event_id", "src", "dst").distinct()
    cross_ring_adds = (
        Graph(components.toDF("id", "ring"), add_events)
        .triplets()
        .filter("src_ring <> dst_ring")
    )
    for endpoint in ("src", "dst"):
        ring_sizes = ring_user_counts(components).toDF(
            f"{endpoint}_ring", f"{endpoint}_ring_users"
        )
        cross_ring_adds = skew_join(
            cross_ring_adds, ring_sizes, f"{endpoint}_ring", "left"
        )
    return cross_ring_adds.fillna(0)
