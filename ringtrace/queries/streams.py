"""The streaming jobs, run as backfills over the warehouse's archive.

The archive is replayed in several batches. After each batch the job is rebuilt, catches up from its
checkpoint and stops, just as it does when a scheduler starts it every few minutes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.analytics.fraud import known_rings
from ringtrace.plans.scratch import scratch_path
from ringtrace.queries import sql
from ringtrace.sources.feed import stream_feed
from ringtrace.sources.link_files import stream_lines
from ringtrace.sources.replay import as_text_files, split_into_batches
from ringtrace.sources.warehouse import Warehouse
from ringtrace.streaming import alerts, health, links, sessions
from ringtrace.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def _run_backfill(
    warehouse: Warehouse, build_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    work_dir = scratch_path(warehouse.spark, "stream")
    for batch_df in split_into_batches(
        warehouse.table("link_events"),
        F.unix_seconds("received_at"),
        NUM_REPLAY_BATCHES,
    ):
        batch_df.write.mode("append").parquet(f"{work_dir}/inbox")
        job = build_job(
            stream_feed(warehouse.spark, f"{work_dir}/inbox"), f"{work_dir}/output"
        )
        job.catch_up()
    return job.result()


def stream_link_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest link files from a directory as they arrive and maintain a deduplicated link table."""
    work_dir = scratch_path(spark, "stream")
    for batch_df in split_into_batches(
        Warehouse(spark, data_dir).table("link_lines"),
        F.hash("file_name"),
        NUM_REPLAY_BATCHES,
    ):
        as_text_files(batch_df, f"{work_dir}/inbox")
        job = links.ingest_link_files(
            stream_lines(spark, f"{work_dir}/inbox"), f"{work_dir}/output"
        )
        job.catch_up()
    return job.result()


STREAM_LINK_FILE_INGEST_SQL = sql.statement(
    sql.INGESTED_LINKS_CTE,
    "SELECT src, dst, count(*) AS deliveries FROM delivered GROUP BY src, dst",
)


def stream_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every link from a feed with late, out-of-order and duplicate events."""
    return _run_backfill(Warehouse(spark, data_dir), links.link_state)


STREAM_LINK_STATE_SQL = sql.statement(
    sql.EVENTS_CTES,
    "SELECT src, dst, change_kind = 'add' AS active, event_id AS last_event_id, event_at AS changed_at FROM deciding",
)


def stream_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ring ids as links are added."""
    return _run_backfill(Warehouse(spark, data_dir), links.live_rings)


STREAM_RINGS_SQL = sql.statement(
    sql.EVENTS_CTES, sql.rings("adds"), "SELECT id, ring FROM rings"
)


def stream_rings_with_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ring ids as links are added and removed, so that rings can split as well as merge."""
    return _run_backfill(Warehouse(spark, data_dir), links.current_rings)


STREAM_RINGS_WITH_REMOVALS_SQL = sql.statement(
    sql.EVENTS_CTES,
    "held AS (FROM deciding WHERE change_kind = 'add')",
    sql.rings("held"),
    "SELECT id, ring FROM rings",
)


def stream_shared_attribute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert as soon as a third user adds the same attribute, and keep the alert up to date."""
    return _run_backfill(Warehouse(spark, data_dir), alerts.shared_attribute_alerts)


STREAM_SHARED_ATTRIBUTE_ALERTS_SQL = sql.statement(
    sql.EVENTS_CTES,
    "firsts AS (FROM adds QUALIFY row_number() OVER (PARTITION BY dst, src ORDER BY event_at, event_id) = 1)",
    """SELECT dst AS attr_id, src AS third_user, event_at AS reached_at, count(*) OVER (PARTITION BY dst) AS holders
    FROM firsts QUALIFY row_number() OVER (PARTITION BY dst ORDER BY event_at, event_id) = 3""",
)


def stream_attribute_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attributes added by three or more users within a one-day sliding window."""
    return _run_backfill(Warehouse(spark, data_dir), alerts.attribute_velocity)


STREAM_ATTRIBUTE_VELOCITY_SQL = sql.statement(
    sql.EVENTS_CTES,
    """windowed AS (
      SELECT *, to_timestamp((floor(epoch(event_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
      FROM timely WHERE change_kind = 'add')""",
    """SELECT dst AS attr_id, window_start, count(DISTINCT src) AS users, count(*) AS adds
    FROM windowed GROUP BY ALL HAVING users >= 3""",
)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's link changes to reveal bursts of activity, such as card testing."""
    return _run_backfill(Warehouse(spark, data_dir), sessions.user_sessions)


STREAM_USER_SESSIONS_SQL = sql.statement(
    sql.EVENTS_CTES,
    """gaps AS (
      SELECT *, epoch_us(event_at) - epoch_us(lag(event_at) OVER (PARTITION BY src ORDER BY event_at)) AS gap
      FROM timely)""",
    """numbered AS (
      SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY src ORDER BY event_at) AS number FROM gaps)""",
    """SELECT src AS user_id, min(event_at) AS first_at, max(event_at) AS last_at,
      count(*) FILTER (change_kind = 'add') AS adds, count(*) FILTER (change_kind = 'remove') AS removes,
      count(DISTINCT dst) AS attributes
    FROM numbered GROUP BY src, number""",
)


def stream_known_ring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a user outside a known ring with confirmed fraud adds one of that ring's attributes."""
    warehouse = Warehouse(spark, data_dir)
    rings = known_rings(warehouse.trusted_links, warehouse.table("fraud_reports"))
    watchlist = alerts.write_watchlist(rings, scratch_path(spark, "watched"))
    return _run_backfill(warehouse, partial(alerts.known_ring_hits, watched=watchlist))


STREAM_KNOWN_RING_HITS_SQL = sql.statement(
    *sql.KNOWN_RINGS_CTES,
    sql.EVENTS_CTES,
    """SELECT event_id, src, dst, known.ring, fraud_users
    FROM adds JOIN known ON known.id = dst LEFT JOIN rings ON rings.id = src
    WHERE fraud_users > 0 AND rings.ring IS DISTINCT FROM known.ring""",
)


def stream_attribute_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attributes removed by one user and added by another within a day."""
    warehouse = Warehouse(spark, data_dir)
    return _run_backfill(
        warehouse,
        partial(alerts.attribute_handovers, ignored_ids=warehouse.table("ignored_ids")),
    )


STREAM_ATTRIBUTE_HANDOVER_SQL = sql.statement(
    sql.EVENTS_CTES,
    f"counted AS (FROM timely WHERE {sql.NOT_IGNORED})",
    """SELECT a.event_id AS remove_event_id, b.event_id AS add_event_id, dst AS attr_id, a.src AS from_user,
      b.src AS to_user, epoch_us(b.event_at) - epoch_us(a.event_at) AS gap_micros
    FROM counted a JOIN counted b USING (dst)
    WHERE a.change_kind = 'remove' AND b.change_kind = 'add' AND a.src <> b.src
      AND gap_micros BETWEEN 0 AND 86400000000""",
)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed health metrics: duplicates, invalid events, late arrivals and clock skew."""
    return _run_backfill(Warehouse(spark, data_dir), health.feed_health)


STREAM_FEED_HEALTH_SQL = sql.statement(
    sql.EVENTS_CTES,
    """SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS deliveries,
      count(DISTINCT event_id) AS events,
      count(DISTINCT event_id) FILTER (event_id NOT IN (SELECT event_id FROM changes)) AS unusable,
      count(DISTINCT event_id) FILTER (epoch_us(received_at) - epoch_us(event_at) > 86400000000) AS late,
      count(DISTINCT event_id) FILTER (received_at < event_at) AS early
    FROM link_events GROUP BY 1""",
)
