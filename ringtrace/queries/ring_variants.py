"""Queries that find rings using alternative rules for connecting users."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from ringtrace.analytics import variants
from ringtrace.queries import sql
from ringtrace.sources.warehouse import Warehouse


def _user_rings_sql(source_ctes: str, links_table: str, user_edges_sql: str) -> str:
    return sql.statement(
        source_ctes,
        f"ties(src, dst) AS (({user_edges_sql}) UNION ALL SELECT src, src FROM {links_table})",
        sql.rings("ties"),
        "SELECT id AS user_id, ring, count(*) OVER (PARTITION BY ring) AS ring_users FROM rings",
    )


def rings_without_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings, excluding ignored ids such as shared accounts, placeholders and public places."""
    warehouse = Warehouse(spark, data_dir)
    return variants.rings_without_ignored(
        warehouse.links, warehouse.table("ignored_ids")
    )


RINGS_WITHOUT_IGNORED_SQL = sql.statement(
    sql.LINKS_CTE,
    sql.IDS_CTE,
    f"kept AS (FROM (FROM links UNION SELECT id, id FROM ids) WHERE {sql.NOT_IGNORED})",
    sql.rings("kept"),
    "SELECT id AS user_id, ring, count(*) OVER (PARTITION BY ring) AS ring_users FROM rings WHERE id LIKE '%user'",
)


def rings_hub_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rings that remain after removing ids with more than 5, 20 or 100 neighbours."""
    return variants.hub_limit_sweep(Warehouse(spark, data_dir).links)


RINGS_HUB_LIMIT_SWEEP_SQL = "\nUNION ALL\n".join(
    "({})".format(
        sql.statement(
            sql.LINKS_CTE,
            sql.both_ways("arcs", "links"),
            f"hubs AS (SELECT src FROM arcs WHERE src <> dst GROUP BY src HAVING count(*) > {hub_limit})",
            "kept AS (FROM links WHERE src NOT IN (FROM hubs) AND dst NOT IN (FROM hubs))",
            sql.rings("kept"),
            "sizes AS (SELECT count(*) AS n FROM rings WHERE id LIKE '%user' GROUP BY ring HAVING n > 1)",
            f"""SELECT {hub_limit} AS hub_limit, (SELECT count(*) FROM hubs) AS hubs, count(*) AS rings,
              coalesce(sum(n), 0)::BIGINT AS ring_users, coalesce(max(n), 0) AS largest
            FROM sizes""",
        )
    )
    for hub_limit in (5, 20, 100)
)


def rings_by_attribute_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings separately for each attribute type, such as bank accounts or addresses."""
    warehouse = Warehouse(spark, data_dir)
    return variants.rings_by_attribute_type(
        warehouse.links, warehouse.table("attribute_types")
    )


RINGS_BY_ATTRIBUTE_TYPE_SQL = sql.statement(
    sql.LINKS_CTE,
    f"""ties AS (
      SELECT (attr_type, a.src) AS src, (attr_type, b.src) AS dst
      FROM links a JOIN links b ON a.dst = b.dst AND a.src < b.src
      JOIN attribute_types ON attr_type = {sql.type_expr("a.dst")})""",
    sql.rings("ties"),
    """SELECT id[1] AS attr_type, id[2] AS user_id, ring[2] AS ring, count(*) OVER (PARTITION BY ring) AS ring_users
    FROM rings""",
)


def rings_strong_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings, connecting two users only if they share at least two attributes."""
    return variants.rings_with_strong_evidence(Warehouse(spark, data_dir).links)


RINGS_STRONG_EVIDENCE_SQL = _user_rings_sql(
    sql.LINKS_CTE,
    "links",
    "SELECT a.src, b.src FROM links a JOIN links b USING (dst) GROUP BY ALL HAVING count(*) > 1",
)


def rings_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings after normalizing attributes by lowercasing them and removing spaces and hyphens."""
    return variants.rings_normalized(Warehouse(spark, data_dir).links)


RINGS_NORMALIZED_SQL = _user_rings_sql(
    f"""{sql.LINKS_CTE},
    plain AS (
      SELECT src, translate(dst, '{string.ascii_uppercase} -', '{string.ascii_lowercase}') AS form FROM links)""",
    "links",
    "SELECT a.src, b.src FROM plain a JOIN plain b USING (form) WHERE form <> '' AND form NOT LIKE ':%'",
)


def rings_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of users who added the same attribute within a day of each other."""
    return variants.rings_in_time_window(
        Warehouse(spark, data_dir).table("link_events")
    )


RINGS_TIME_WINDOW_SQL = _user_rings_sql(
    sql.EVENTS_CTES,
    "adds",
    """SELECT a.src, b.src FROM adds a JOIN adds b USING (dst)
    WHERE epoch_us(a.event_at) - epoch_us(b.event_at) BETWEEN 0 AND 86400000000""",
)
