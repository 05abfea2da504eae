"""Combine rings with analyst verdicts. A fraud user is a user with at least one report whose verdict is ``fraud``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.rings import user_components
from ringtrace.operators.components import connected_components
from ringtrace.operators.views import select_user_edges, select_user_vertices
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join, tiled_join, with_group_totals


def aggregate_verdicts(reports: DataFrame) -> DataFrame:
    """Return ``(id, is_fraud, is_cleared)`` per id with a closed report. Both flags are true if reports conflict."""
    closed_reports = reports.filter(
        "user_id IS NOT NULL AND verdict IN ('fraud', 'cleared')"
    )
    return closed_reports.groupBy(F.expr("user_id AS id")).agg(
        F.expr("any(verdict = 'fraud') AS is_fraud"),
        F.expr("any(verdict = 'cleared') AS is_cleared"),
    )


def fraud_ids(reports: DataFrame) -> DataFrame:
    return reports.filter("verdict = 'fraud'").selectExpr("user_id AS id").distinct()


def fraud_members(components: DataFrame, reports: DataFrame) -> DataFrame:
    """Filter ``(id, component)`` rows to fraud users."""
    return select_user_vertices(components).join(fraud_ids(reports), "id", "semi")


def known_rings(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(id, ring, fraud_users)`` for every linked id, with the number of fraud users in its ring."""
    components = materialize(connected_components(links))
    fraud_counts = fraud_members(components, reports).groupBy("component").count()
    with_counts = skew_join(components, fraud_counts, "component", "left")
    return with_counts.selectExpr(
        "id", "component AS ring", "coalesce(count, 0) AS fraud_users"
    )


def _members_with_verdicts(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each user with their verdict flags (null if none) and their ring's user and fraud user counts."""
    members = materialize(
        user_components(links).join(aggregate_verdicts(reports), "id", "left")
    )
    return with_group_totals(
        members,
        "component",
        ring_users=F.count("*"),
        fraud_users=F.count_if("is_fraud"),
    )


def ring_suspects(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Return users who share a ring with a fraud user but have no fraud verdict themselves."""
    return (
        _members_with_verdicts(links, reports)
        .filter("fraud_users > 0 AND is_fraud IS NOT TRUE")
        .selectExpr(
            "id AS user_id",
            "component AS ring",
            "ring_users",
            "fraud_users",
            "fraud_users / ring_users AS fraud_share",
            "is_cleared IS TRUE AS cleared",
        )
    )


def ring_size_precision(
    links: DataFrame,
    reports: DataFrame,
    thresholds: Sequence[int] = (1, 2, 3, 5, 10, 20),
) -> DataFrame:
    """Compute the precision and recall of flagging all users in rings of at least ``min_users``, for each threshold.

    Only users with a verdict are evaluated.
    """
    labeled_users = (
        _members_with_verdicts(links, reports)
        .filter("is_fraud IS NOT NULL")
        .select("ring_users", "is_fraud")
    )
    # The placeholder affects no counts but keeps every threshold in the output when no user has a verdict.
    placeholder_row = links.sparkSession.sql("SELECT 0L, false")
    return (
        labeled_users.union(placeholder_row)
        .withColumn("min_users", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("min_users")
        .agg(
            F.expr("count_if(ring_users >= greatest(min_users, 1)) AS flagged"),
            F.expr("count_if(ring_users >= min_users AND is_fraud) AS flagged_guilty"),
            F.expr("count_if(is_fraud) AS guilty"),
        )
        .selectExpr(
            "min_users",
            "flagged",
            "flagged_guilty",
            "try_divide(flagged_guilty, flagged) AS hit_rate",
            "try_divide(flagged_guilty, guilty) AS recall",
        )
    )


def case_subgraphs(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(case_user, attr_id, holder, holder_is_fraud)`` for every holder of each fraud user's attributes."""
    fraud_users = fraud_ids(reports).selectExpr("id AS src", "true AS is_fraud")
    case_attributes = (
        skew_join(links, fraud_users, "src", "semi").select("dst").distinct()
    )
    flagged_links = skew_join(
        skew_join(links, case_attributes, "dst", "semi").distinct(),
        fraud_users,
        "src",
        "left",
    )
    holders = materialize(
        flagged_links.selectExpr(
            "dst", "src AS holder", "is_fraud IS TRUE AS holder_is_fraud"
        )
    )
    cases = holders.filter("holder_is_fraud").selectExpr("dst", "holder AS case_user")
    return tiled_join(cases, holders, "dst").selectExpr(
        "case_user", "dst AS attr_id", "holder", "holder_is_fraud"
    )


def screen_incoming_users(
    claims: DataFrame, existing_users: DataFrame, rings: DataFrame
) -> DataFrame:
    """Match the ids claimed by new users against the output of ``known_rings``, skipping ``existing_users``.

    Returns per-user counts of ``claimed`` ids, ``known`` ids, matched ``rings`` and the ``fraud_users`` in those rings.
    """
    new_user_claims = skew_join(
        select_user_edges(claims),
        existing_users.selectExpr("id AS src").distinct(),
        "src",
        "anti",
    ).distinct()
    claims_with_ring = skew_join(
        new_user_claims, rings.withColumnRenamed("id", "dst"), "dst", "left"
    )
    return (
        claims_with_ring.groupBy("src", "ring", "fraud_users")
        .count()
        .groupBy(F.expr("src AS user_id"))
        .agg(
            F.expr("sum(count) AS claimed"),
            F.expr("sum(if(ring IS NULL, 0, count)) AS known"),
            F.expr("count(ring) AS rings"),
            F.expr("sum(coalesce(fraud_users, 0)) AS fraud_users"),
        )
    )
