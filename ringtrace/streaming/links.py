"""Streaming jobs that maintain the link and ring tables. Late events are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.maintenance.link_table import LINK_KEY
from ringtrace.maintenance.ring_table import RingTable
from ringtrace.maintenance.splits import DynamicRingTable
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.feed import filter_add_events, get_latest_link_state
from ringtrace.sources.link_files import LinkLines
from ringtrace.streaming.job import (
    StreamJob,
    append_to,
    process_batches_into,
    upsert_into,
)

_LINK_STATE_SCHEMA = (
    "src string, dst string, active boolean, last_event_id bigint, changed_at timestamp"
)


def ingest_link_files(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain ``(src, dst, deliveries)`` for each distinct link in a stream of lines; quarantine rejected lines."""
    parsed = LinkLines(lines)
    counts = parsed.links.groupBy(*LINK_KEY).agg(F.count("*").alias("deliveries"))
    table = KeyedTable(
        lines.sparkSession,
        f"{folder}/links",
        "src string, dst string, deliveries bigint",
        LINK_KEY,
    )
    writers = [
        upsert_into(counts, table),
        append_to(parsed.rejected, folder, "quarantine"),
    ]
    return StreamJob(lines.sparkSession, folder, writers, table.read)


def link_state(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain each link's latest state. Removed links remain as tombstones, so an older add cannot reactivate them."""
    table = KeyedTable(
        feed.sparkSession, f"{folder}/link_state", _LINK_STATE_SCHEMA, LINK_KEY
    )
    return StreamJob(
        feed.sparkSession,
        folder,
        [upsert_into(get_latest_link_state(feed), table)],
        table.read,
    )


def live_rings(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain ``(id, ring)`` over all add events so far, relabelling existing members when rings merge."""
    table = RingTable(feed.sparkSession, f"{folder}/rings")
    writer = process_batches_into(
        filter_add_events(feed).select(*LINK_KEY), table, table.add_links
    )
    return StreamJob(feed.sparkSession, folder, [writer], table.read)


def current_rings(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain ``(id, ring)`` over the currently active links, so removals can split rings."""
    table = DynamicRingTable(feed.sparkSession, folder)
    writer = process_batches_into(get_latest_link_state(feed), table.rings, table.apply)
    return StreamJob(feed.sparkSession, folder, [writer], table.rings.read)
