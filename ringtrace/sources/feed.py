"""The link change feed. Delivery is at-least-once, and replayed events are exact duplicates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.ids import has_both_ends
from ringtrace.functions.times import DAY, to_micros, micros_between

FEED_SCHEMA = "event_id bigint, src string, dst string, change_kind string, event_at timestamp, received_at timestamp"

# By default a file stream silently skips files over a week older than the newest one, such as a late-arriving backlog.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def stream_feed(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Read the feed as a stream from the Parquet files that arrive in ``path``."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS | options)
        .parquet(path)
    )


def is_usable() -> Column:
    """Return whether an event is an add or remove with an event time and both endpoints. Never null."""
    return has_both_ends() & F.expr(
        "event_at IS NOT NULL AND (change_kind IN ('add', 'remove')) IS TRUE"
    )


def delay_micros() -> Column:
    """Return the microseconds from event time to arrival; negative if the producer's clock runs ahead."""
    return micros_between("event_at", "received_at")


def is_timely(max_delay: timedelta = DAY) -> Column:
    return delay_micros().between(0, to_micros(max_delay))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid add and remove events. Duplicates are kept, since they do not affect most consumers."""
    return events.filter(is_usable())


def filter_add_events(events: DataFrame) -> DataFrame:
    return filter_valid_events(events).filter("change_kind = 'add'")


def get_latest_link_state(events: DataFrame) -> DataFrame:
    """Return each link's latest event as ``(src, dst, active, last_event_id, changed_at)``, in batch or streaming.

    Events are ordered by event time, then by id, so arrival order and duplicates do not affect the result.
    """
    latest_event = F.expr(
        "max(struct(event_at, event_id, change_kind = 'add' AS active)) AS latest"
    )
    return (
        filter_valid_events(events)
        .groupBy("src", "dst")
        .agg(latest_event)
        .selectExpr(
            "src",
            "dst",
            "latest.active",
            "latest.event_id AS last_event_id",
            "latest.event_at AS changed_at",
        )
    )
