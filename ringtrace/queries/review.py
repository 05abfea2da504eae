"""Queries that build review queues for a fraud team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.analytics import review
from ringtrace.queries import sql
from ringtrace.sources.warehouse import Warehouse


def ring_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rings that have unreviewed users by their expected number of undetected fraud users."""
    warehouse = Warehouse(spark, data_dir)
    return review.ring_review_queue(
        warehouse.trusted_links, warehouse.table("fraud_reports")
    )


RING_REVIEW_QUEUE_SQL = sql.statement(
    *sql.KNOWN_RINGS_CTES,
    """counted AS (
      SELECT ring, ring_users, count(*) FILTER (is_fraud OR cleared) AS judged, fraud_users AS guilty
      FROM known WHERE id LIKE '%user' AND ring_users > 1 GROUP BY ALL)""",
    """SELECT *, (ring_users - judged) / (judged + 2)
      * (guilty + 2 * (SELECT coalesce(sum(guilty) / nullif(sum(judged), 0), 0.5) FROM counted)) AS expected_fraud
    FROM counted WHERE judged < ring_users""",
)


def attribute_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes shared by multiple fraud users, as candidates for blocking at sign-up."""
    warehouse = Warehouse(spark, data_dir)
    return review.attribute_blocklist(
        warehouse.trusted_links, warehouse.table("fraud_reports")
    )


ATTRIBUTE_BLOCKLIST_SQL = sql.statement(
    sql.TRUSTED_LINKS_CTE,
    """judged AS (
      SELECT user_id AS src, bool_or(verdict = 'fraud') AS is_fraud
      FROM fraud_reports WHERE verdict IN ('fraud', 'cleared') GROUP BY user_id)""",
    f"""SELECT dst AS attr_id, {sql.type_expr("dst")} AS attr_type, count(*) AS holders,
      count(*) FILTER (is_fraud) AS fraud_holders, count(*) FILTER (NOT is_fraud) AS cleared_holders
    FROM links LEFT JOIN judged USING (src) GROUP BY dst HAVING fraud_holders > greatest(1, cleared_holders)""",
)


def ignore_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ignore list for unused entries (at most one neighbour) and unlisted hubs."""
    warehouse = Warehouse(spark, data_dir)
    return review.ignore_list_audit(warehouse.links, warehouse.table("ignored_ids"))


IGNORE_LIST_AUDIT_SQL = sql.statement(
    sql.LINKS_CTE,
    sql.IDS_CTE,
    sql.both_ways("arcs", "links"),
    f"""audited AS (
      SELECT id, (SELECT count(*) FROM arcs WHERE src = id AND dst <> src) AS neighbours, id IN {sql.IGNORED_IDS_SUBQUERY} AS listed
      FROM (FROM ids UNION {sql.IGNORED_IDS_SUBQUERY}))""",
    """SELECT id, neighbours, if(listed, if(neighbours > 1, 'needed', 'unused'), 'unlisted') AS finding
    FROM audited WHERE listed OR neighbours > 20""",
)


def ring_joining_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the add events that would merge two known rings, so that they can be verified first."""
    warehouse = Warehouse(spark, data_dir)
    return review.find_cross_ring_adds(
        warehouse.trusted_links, warehouse.table("link_events")
    )


RING_JOINING_ADDS_SQL = sql.statement(
    *sql.KNOWN_RINGS_CTES,
    sql.EVENTS_CTES,
    """SELECT event_id, src, dst, a.ring AS src_ring, b.ring AS dst_ring,
      a.ring_users AS src_ring_users, b.ring_users AS dst_ring_users
    FROM adds JOIN known a ON a.id = src JOIN known b ON b.id = dst WHERE a.ring <> b.ring""",
)
