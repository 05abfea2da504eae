"""Queries that profile the link table and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.analytics import profile
from ringtrace.queries import sql
from ringtrace.sources.warehouse import Warehouse

_HOLDER_COUNTS_CTE = f"held AS (SELECT dst, {sql.type_expr('dst')} AS attr_type, count(*) AS holders FROM links GROUP BY dst)"


def attribute_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the link table by attribute type: row counts, missing endpoints, duplicates and shared attributes."""
    return profile.attribute_type_profile(
        Warehouse(spark, data_dir).table("identity_links")
    )


ATTRIBUTE_TYPE_PROFILE_SQL = sql.statement(
    sql.LINKS_CTE,
    _HOLDER_COUNTS_CTE,
    f"""judged AS (
      SELECT src, dst, holders, coalesce({sql.HAS_BOTH_ENDPOINTS}, false) AS ok
      FROM identity_links LEFT JOIN held USING (dst))""",
    f"""SELECT {sql.type_expr("dst")} AS attr_type, count(*) AS total_rows, count(*) FILTER (NOT ok) AS broken_rows,
      count(DISTINCT (src, dst)) FILTER (ok) AS links, count(DISTINCT src) FILTER (ok) AS users,
      count(DISTINCT dst) FILTER (ok) AS attributes, count(DISTINCT dst) FILTER (holders > 1) AS shared_attributes,
      coalesce(max(holders), 0) AS most_holders
    FROM judged GROUP BY 1""",
)


def hub_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 attributes of each type by holder count, as candidates for the ignore list."""
    warehouse = Warehouse(spark, data_dir)
    return profile.hub_attributes(warehouse.links, warehouse.table("ignored_ids"))


HUB_ATTRIBUTES_SQL = sql.statement(
    sql.LINKS_CTE,
    _HOLDER_COUNTS_CTE,
    f"""SELECT dst AS attr_id, attr_type,
      row_number() OVER (PARTITION BY attr_type ORDER BY holders DESC, dst)::INT AS place,
      holders, dst IN {sql.IGNORED_IDS_SUBQUERY} AS ignored
    FROM held WHERE holders > 1 QUALIFY place <= 20""",
)


def approx_holder_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of holders per attribute, for each attribute type."""
    warehouse = Warehouse(spark, data_dir)
    return profile.holder_quantiles(warehouse.links, warehouse.table("attribute_types"))


APPROX_HOLDER_QUANTILES_SQL = sql.statement(
    sql.LINKS_CTE,
    _HOLDER_COUNTS_CTE,
    """sorted AS (
      SELECT attr_type, list(holders ORDER BY holders) AS counts, unnest([500, 900, 990, 999]) AS permille
      FROM held JOIN attribute_types USING (attr_type) GROUP BY attr_type)""",
    "SELECT attr_type, permille, counts[(permille * len(counts) + 999) // 1000] AS holders FROM sorted",
)


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply find heavy hitters (ids with a large share of all links) before they cause skew in ring detection."""
    return profile.find_heavy_hitters(Warehouse(spark, data_dir).links)


def approx_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct users and attributes in the feed."""
    return profile.distinct_by_day(Warehouse(spark, data_dir).table("link_events"))
