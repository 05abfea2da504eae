"""Sessionize link changes per user."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.times import DAY, to_micros, time_bucket
from ringtrace.plans.skew import skew_join
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.feed import filter_valid_events
from ringtrace.streaming.events import RoutedEvents
from ringtrace.streaming.job import StreamJob

_SESSION_SCHEMA = (
    "user_id string, first_at timestamp, last_at timestamp, adds bigint, removes bigint"
)
_SESSION_KEY_COLUMNS = ["user_id", "first_at"]
_WATERMARK_STEP = timedelta(milliseconds=1)


def user_sessions(
    feed: DataFrame,
    folder: str,
    gap: timedelta = timedelta(minutes=30),
    max_delay: timedelta = DAY,
    disorder: timedelta = DAY,
) -> StreamJob:
    """Maintain open and closed sessions per user: ``first_at``, ``last_at``, ``adds``, ``removes``, ``attributes``.

    A session window would put all of a shared account's events and distinct attributes into one task.
    To avoid that skew, open sessions are stored as one row per attribute, and each batch is merged into
    them. Once no on-time event can affect a session, it is aggregated and finalized.
    """
    spark = feed.sparkSession
    routed = RoutedEvents.timely(filter_valid_events(feed), max_delay, disorder)
    state_table = KeyedTable(
        spark,
        f"{folder}/recent",
        f"{_SESSION_SCHEMA}, dst string, is_final boolean",
        [*_SESSION_KEY_COLUMNS, "dst"],
    )
    final_table = KeyedTable(
        spark,
        f"{folder}/sessions",
        f"{_SESSION_SCHEMA}, attributes bigint",
        _SESSION_KEY_COLUMNS,
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.has_batch(batch_id):
            open_sessions = state_table.read().filter("NOT is_final").drop("is_final")
            # The watermark that drops late rows from the next batch does not yet reflect the current batch.
            max_event_micros = F.lit(
                open_sessions.selectExpr("unix_micros(max(last_at))").first()[0]
            ).cast("bigint")
            is_final = F.unix_micros("last_at") < max_event_micros - to_micros(
                max_delay + disorder + gap + _WATERMARK_STEP
            )
            merged = _merge_intervals(open_sessions.union(batch_df), gap)
            state_table.replace(
                merged.withColumn("is_final", is_final.eqNullSafe(True)), batch_id
            )
        final_table.merge(
            _aggregate_sessions(state_table.read().filter("is_final")), batch_id
        )

    intervals = routed.first_deliveries.selectExpr(
        "src AS user_id",
        "event_at AS first_at",
        "event_at AS last_at",
        "bigint(change_kind = 'add') AS adds",
        "bigint(change_kind = 'remove') AS removes",
        "dst",
    )
    return StreamJob(
        spark,
        folder,
        [routed.writer(intervals, folder, final_table, update_sessions)],
        lambda: final_table.read().union(
            _aggregate_sessions(state_table.read().filter("NOT is_final"))
        ),
    )


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's intervals at most ``gap`` apart into sessions, returning one row per session and attribute.

    Intervals starting in the same ``gap``-sized bucket share a session, so only one row per user and bucket is sorted.
    """
    bucketed = intervals.withColumn("slot", time_bucket("first_at", gap))
    bucket_bounds = bucketed.groupBy("user_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    user_window = "PARTITION BY user_id ORDER BY slot"
    session_window = "PARTITION BY user_id, session"
    previous_end = f"max(last_at) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_bounds = (
        bucket_bounds.selectExpr(
            "*",
            f"unix_micros(first_at) - unix_micros({previous_end}) > {to_micros(gap)} AS starts_anew",
        )
        .selectExpr("*", f"count_if(starts_anew) OVER ({user_window}) AS session")
        .selectExpr(
            "user_id",
            "slot",
            f"min(first_at) OVER ({session_window}) AS first_at",
            f"max(last_at) OVER ({session_window}) AS last_at",
        )
    )
    sessionized = skew_join(
        bucketed.drop("first_at", "last_at"), session_bounds, ["user_id", "slot"]
    )
    return sessionized.groupBy("user_id", "first_at", "last_at", "dst").agg(
        F.sum("adds").alias("adds"), F.sum("removes").alias("removes")
    )


def _aggregate_sessions(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id", "first_at", "last_at").agg(
        F.sum("adds").alias("adds"),
        F.sum("removes").alias("removes"),
        F.count("*").alias("attributes"),
    )
