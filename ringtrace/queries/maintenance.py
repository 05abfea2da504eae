"""Queries that initialize a table from the warehouse snapshot and then apply incremental updates."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringtrace.analytics.rings import user_components
from ringtrace.maintenance import ring_table
from ringtrace.maintenance.history import links_as_of, build_validity_periods
from ringtrace.maintenance.link_table import LinkTable, links_after
from ringtrace.maintenance.resume import build_rings
from ringtrace.maintenance.ring_table import RingTable
from ringtrace.operators.components import connected_components
from ringtrace.plans.concurrency import run_concurrently
from ringtrace.plans.progress import Stopped
from ringtrace.plans.scratch import scratch_path
from ringtrace.queries import sql
from ringtrace.sinks.table import store
from ringtrace.sources.link_files import LinkLines
from ringtrace.sources.warehouse import Warehouse

AS_OF_TIMESTAMP = datetime(2025, 2, 15, tzinfo=UTC)

_LINKS_AFTER_CTE = """links_after AS (
  SELECT src, dst, event_id AS last_event_id FROM deciding WHERE change_kind = 'add'
  UNION ALL SELECT src, dst, NULL FROM links ANTI JOIN deciding USING (src, dst))"""
_RING_CHANGE_CTES = (
    sql.LINKS_CTE,
    sql.EVENTS_CTES,
    _LINKS_AFTER_CTE,
    sql.rings(),
    sql.rings("links_after", "rings_after"),
    "moves AS (SELECT id, a.ring AS old_ring, b.ring AS new_ring FROM rings a FULL JOIN rings_after b USING (id))",
)


def _init_link_table(warehouse: Warehouse) -> LinkTable:
    table = LinkTable(warehouse.spark, scratch_path(warehouse.spark, "links"))
    table.start(warehouse.links)
    return table


def _init_ring_table(warehouse: Warehouse) -> RingTable:
    table = RingTable(warehouse.spark, scratch_path(warehouse.spark, "rings"))
    table.rebuild(warehouse.links)
    return table


def link_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ingested link files into the stored link table without creating duplicates."""
    warehouse = Warehouse(spark, data_dir)
    table = _init_link_table(warehouse)
    table.merge_delivery(LinkLines(warehouse.table("link_lines")))
    return table.read().select("src", "dst", "origin", "first_file")


LINK_FILE_MERGE_SQL = sql.statement(
    sql.LINKS_CTE,
    sql.INGESTED_LINKS_CTE,
    """SELECT src, dst,
      CASE count(file_name) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'confirmed' END AS origin,
      min(file_name) AS first_file
    FROM (FROM links UNION ALL BY NAME FROM delivered) GROUP BY src, dst""",
)


def links_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed of added and removed links to the stored link table."""
    warehouse = Warehouse(spark, data_dir)
    table = _init_link_table(warehouse)
    table.apply_feed(warehouse.table("link_events"))
    return table.read().select("src", "dst", "last_event_id")


LINKS_APPLY_CHANGES_SQL = sql.statement(
    sql.LINKS_CTE, sql.EVENTS_CTES, _LINKS_AFTER_CTE, "SELECT * FROM links_after"
)


def link_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity periods of each user-attribute link as an SCD Type 2 history table."""
    warehouse = Warehouse(spark, data_dir)
    return store(
        build_validity_periods(warehouse.links, warehouse.table("link_events")),
        scratch_path(spark, "history"),
    )


LINK_VALIDITY_HISTORY_SQL = sql.statement(
    sql.LINKS_CTE,
    sql.EVENTS_CTES,
    """turns AS (
      FROM (FROM changes UNION ALL BY NAME SELECT *, 'add' AS change_kind FROM links)
      QUALIFY change_kind <> lag(change_kind, 1, 'remove')
        OVER (PARTITION BY src, dst ORDER BY event_at NULLS FIRST, event_id))""",
    """SELECT src, dst, ((row_number() OVER in_order + 1) // 2)::INT AS period_no, event_at AS valid_from,
      lead(event_at) OVER in_order AS valid_to
    FROM turns WINDOW in_order AS (PARTITION BY src, dst ORDER BY event_at NULLS FIRST, event_id)
    QUALIFY change_kind = 'add'""",
)


def rings_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ring table in two runs: the first stops after one step, the second resumes from its checkpoint."""
    links = Warehouse(spark, data_dir).links
    build_dir = scratch_path(spark, "build")
    table = RingTable(spark, f"{build_dir}/rings")
    with suppress(Stopped):
        build_rings(
            links,
            f"{build_dir}/progress",
            table,
            should_stop=lambda completed_steps: True,
        )
    build_rings(links, f"{build_dir}/progress", table)
    return table.read()


RINGS_RESUME_AFTER_STOP_SQL = sql.statement(
    sql.LINKS_CTE, sql.rings(), "SELECT id, ring FROM rings"
)


def rings_incremental_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the ingested link files into a stored ring table, and return each id's new and old ring."""
    warehouse = Warehouse(spark, data_dir)
    table = _init_ring_table(warehouse)
    old_rings = table.read().withColumnRenamed("ring", "old_ring")
    table.add_links(LinkLines(warehouse.table("link_lines")).links)
    return table.read().join(old_rings, "id", "left")


RINGS_INCREMENTAL_ADD_SQL = sql.statement(
    sql.LINKS_CTE,
    sql.INGESTED_LINKS_CTE,
    "grown AS (FROM links UNION SELECT src, dst FROM delivered)",
    sql.rings(),
    sql.rings("grown", "grown_rings"),
    "SELECT id, grown_rings.ring, rings.ring AS old_ring FROM grown_rings LEFT JOIN rings USING (id)",
)


def rings_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the link change feed to a stored ring table, and return only the changed rows."""
    warehouse = Warehouse(spark, data_dir)
    return _init_ring_table(warehouse).apply_feed(
        warehouse.links, warehouse.table("link_events")
    )


RINGS_APPLY_CHANGES_SQL = sql.statement(
    *_RING_CHANGE_CTES,
    """SELECT *,
      CASE WHEN old_ring IS NULL THEN 'insert' WHEN new_ring IS NULL THEN 'delete' ELSE 'update' END AS change_kind
    FROM moves WHERE old_ring IS DISTINCT FROM new_ring""",
)


def ring_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ring merges and splits caused by the change feed, so open cases can be mapped to their users' new rings."""
    warehouse = Warehouse(spark, data_dir)
    snapshots = warehouse.links, links_after(
        warehouse.links, warehouse.table("link_events")
    )
    return ring_table.ring_lineage(
        *run_concurrently(
            spark, *(partial(user_components, links) for links in snapshots)
        )
    )


RING_LINEAGE_SQL = sql.statement(
    *_RING_CHANGE_CTES,
    """SELECT old_ring, new_ring, count(*) AS users, count(*) OVER (PARTITION BY old_ring) > 1 AS was_split,
      count(*) OVER (PARTITION BY new_ring) > 1 AS was_merged
    FROM moves WHERE id LIKE '%user' AND old_ring IS NOT NULL AND new_ring IS NOT NULL GROUP BY old_ring, new_ring""",
)


def ring_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each open case to a single successor ring after the change feed, and flag which case survives a merge."""
    return ring_table.ring_successors(ring_lineage(spark, data_dir))


RING_SUCCESSORS_SQL = f"""
SELECT old_ring, new_ring, users,
  row_number() OVER (PARTITION BY new_ring ORDER BY users DESC, old_ring) = 1 AS continues
FROM (FROM ({RING_LINEAGE_SQL}) QUALIFY row_number() OVER (PARTITION BY old_ring ORDER BY users DESC, new_ring) = 1)"""


def rings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the rings as of ``AS_OF_TIMESTAMP`` (2025-02-15) from the link history."""
    warehouse = Warehouse(spark, data_dir)
    links = links_as_of(
        build_validity_periods(warehouse.links, warehouse.table("link_events")),
        AS_OF_TIMESTAMP,
    )
    return connected_components(links).toDF("id", "ring")


RINGS_AS_OF_SQL = sql.statement(
    sql.LINKS_CTE,
    sql.EVENTS_CTES,
    f"""by_then AS (
      FROM changes WHERE event_at <= '{AS_OF_TIMESTAMP}'
      QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_at DESC, event_id DESC) = 1)""",
    """held AS (
      SELECT src, dst FROM by_then WHERE change_kind = 'add' UNION FROM links ANTI JOIN by_then USING (src, dst))""",
    sql.rings("held"),
    "SELECT id, ring FROM rings",
)
