"""User and attribute co-occurrence. ``src`` is treated as a user and ``dst`` as an attribute, regardless of id format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.ids import id_type, set_fingerprint
from ringtrace.operators.links import get_recurring_links, get_shared_links
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join, tiled_join, top_per_group, with_group_totals


def weighted_user_projection(links: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, common_attributes, common_types)`` for each pair of users who share an attribute.

    Output size is quadratic in the number of holders per attribute, so a hub's pairs are spread across many tasks.
    """
    shared_links = get_recurring_links(links).select("dst", "src")
    pairs = tiled_join(
        shared_links.toDF("dst", "user_a"), shared_links.toDF("dst", "user_b"), "dst"
    ).filter("user_a < user_b")
    return pairs.groupBy("user_a", "user_b").agg(
        F.count("*").alias("common_attributes"),
        F.sort_array(F.collect_set(id_type("dst"))).alias("common_types"),
    )


def duplicate_accounts(links: DataFrame) -> DataFrame:
    """Return ``(user_id, first_user, accounts, attributes)`` for users with the same attribute set as another user."""
    fingerprints = (
        links.distinct().groupBy("src").agg(set_fingerprint("dst").alias("held"))
    )
    flattened = materialize(fingerprints.select("src", "held.*"))
    groups = with_group_totals(
        flattened, flattened.columns[1:], first_user=F.min("src"), accounts=F.count("*")
    )
    return groups.filter("accounts > 1").selectExpr(
        "src AS user_id", "first_user", "accounts", "size AS attributes"
    )


def reused_attribute_pairs(links: DataFrame, min_holders: int = 3) -> DataFrame:
    """Return ``(attr_a, attr_b, holders, holders_a, holders_b)`` for pairs shared by at least ``min_holders`` users.

    Generating all attribute pairs per user would be quadratic for a shared account. However, the lowest-degree holder
    of a qualifying pair is never among the ``min_holders - 1`` highest-degree holders of either attribute. Those
    links are therefore excluded from candidate generation and only joined back afterwards to complete the counts.
    """
    if min_holders < 2:
        raise ValueError("min_holders must be at least 2")
    shared_links = materialize(
        with_group_totals(
            get_shared_links(links, min_holders), "src", load=F.count("*")
        )
    )
    top_degree_links = materialize(
        top_per_group(
            shared_links, "dst", [F.desc("load"), "src"], min_holders - 1
        ).select("src", "dst")
    )
    pruned_links = materialize(
        shared_links.join(top_degree_links, ["src", "dst"], "anti").select(
            "src", "dst", "holders"
        )
    )
    candidates = materialize(
        tiled_join(
            pruned_links.toDF("src", "attr_a", "holders_a"),
            pruned_links.toDF("src", "attr_b", "holders_b"),
            "src",
        )
        .filter("attr_a < attr_b")
        .groupBy("attr_a", "attr_b", "holders_a", "holders_b")
        .count()
    )
    directed_pairs = candidates.selectExpr(
        "attr_a", "attr_b", "stack(2, attr_a, attr_b, attr_b, attr_a) AS (own, dst)"
    )
    top_degree_counts = (
        skew_join(
            skew_join(directed_pairs, top_degree_links.toDF("src", "own"), "own"),
            shared_links,
            ["src", "dst"],
            "semi",
        )
        .groupBy("attr_a", "attr_b")
        .agg(F.expr("size(collect_set(src)) AS busy"))
    )
    return (
        candidates.join(top_degree_counts, ["attr_a", "attr_b"], "left")
        .selectExpr(
            "attr_a",
            "attr_b",
            "count + coalesce(busy, 0) AS holders",
            "holders_a",
            "holders_b",
        )
        .filter(f"holders >= {min_holders}")
    )
