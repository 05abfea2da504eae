"""Alerts raised from the change feed."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.times import DAY, to_interval_string, micros_between
from ringtrace.operators.links import get_endpoints, exclude_links_by_ids
from ringtrace.plans.files import Folder
from ringtrace.plans.scratch import materialize
from ringtrace.plans.settings import get_shuffle_partitions
from ringtrace.plans.skew import skew_join, top_per_group
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.feed import filter_add_events, filter_valid_events
from ringtrace.streaming.events import RoutedEvents
from ringtrace.streaming.job import StreamJob, process_batches_into

_SHARED_ATTRIBUTE_SCHEMA = "dst string, holders bigint, firsts array<struct<event_at: timestamp, event_id: bigint, src: string>>"
_ATTRIBUTE_VELOCITY_SCHEMA = (
    "attr_id string, window_start timestamp, users bigint, adds bigint"
)
_WATCHLIST_SCHEMA = "id string, ring string, fraud_users bigint"
_RING_HIT_SCHEMA = (
    "event_id bigint, src string, dst string, ring string, fraud_users bigint"
)
_HANDOVER_SCHEMA = """remove_event_id bigint, add_event_id bigint, attr_id string, from_user string, to_user string,
    gap_micros bigint"""


def shared_attribute_alerts(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain ``(attr_id, third_user, reached_at, holders)`` for attributes added by at least three users.

    The state row for an attribute stores its user count and the earliest add of each of its first three users.
    A late add can only move its user earlier, so that row and the batch suffice to update it, even for a hot key.
    """
    spark = feed.sparkSession
    adds = filter_add_events(feed)
    state_table = KeyedTable(
        spark, f"{folder}/sharing", _SHARED_ATTRIBUTE_SCHEMA, ["dst"], locality="dst"
    )

    def update_state(batch_df: DataFrame, batch_id: int) -> None:
        existing = materialize(state_table.lookup(batch_df))
        candidates = (
            batch_df.filter("holders = 0")
            .drop("holders")
            .union(existing.selectExpr("dst", "explode(firsts)"))
        )
        earliest_per_user = candidates.groupBy("dst", "add.src").agg(
            F.min("add").alias("add")
        )
        first_adds = top_per_group(earliest_per_user, "dst", ["add"], 3).groupBy("dst")
        first_adds = first_adds.agg(F.expr("sort_array(collect_list(add)) AS firsts"))
        counts = batch_df.select("dst", "holders").union(
            existing.select("dst", "holders")
        )
        state_table.merge(
            counts.groupBy("dst")
            .agg(F.sum("holders").alias("holders"))
            .join(first_adds, "dst"),
            batch_id,
        )

    def read_alerts() -> DataFrame:
        third_user_exprs = (
            "get(firsts, 2).src AS third_user",
            "get(firsts, 2).event_at AS reached_at",
        )
        return (
            state_table.read()
            .filter("holders >= 3")
            .selectExpr("dst AS attr_id", *third_user_exprs, "holders")
        )

    new_holders = (
        adds.select("dst", "src")
        .distinct()
        .selectExpr("dst", "1L AS holders", "NULL AS add")
    )
    updates = new_holders.union(
        adds.selectExpr("dst", "0L", "struct(event_at, event_id, src)")
    )
    return StreamJob(
        spark,
        folder,
        [process_batches_into(updates, state_table, update_state)],
        read_alerts,
    )


def attribute_velocity(
    feed: DataFrame,
    folder: str,
    window: timedelta = DAY,
    slide: timedelta = timedelta(hours=6),
    min_users: int = 3,
    max_delay: timedelta = DAY,
    disorder: timedelta = DAY,
) -> StreamJob:
    """Maintain ``(attr_id, window_start, users, adds)`` per attribute and sliding window with at least ``min_users``.

    Each add is expanded into two rows per window, one for the event and one for the user. Deduplicating and
    counting them gives exact distinct counts without collecting an attribute's users in one task. Open windows
    are emitted as they are updated.
    """
    routed = RoutedEvents.timely(filter_add_events(feed), max_delay, disorder)
    distinct_keys = (
        routed.events.select(
            "*",
            F.window("event_at", to_interval_string(window), to_interval_string(slide)),
        )
        .selectExpr(
            "window", "dst", "stack(2, event_id, NULL, NULL, src) AS (event_id, src)"
        )
        .distinct()
    )
    alerts = (
        distinct_keys.groupBy("window", "dst")
        .agg(F.count("src").alias("users"), F.count("event_id").alias("adds"))
        .filter(f"users >= {min_users}")
        .selectExpr("dst AS attr_id", "window.start AS window_start", "users", "adds")
    )
    table = KeyedTable(
        feed.sparkSession,
        f"{folder}/velocity",
        _ATTRIBUTE_VELOCITY_SCHEMA,
        ["attr_id", "window_start"],
    )
    return StreamJob(
        feed.sparkSession, folder, [routed.writer(alerts, folder, table)], table.read
    )


def write_watchlist(rings: DataFrame, path: str) -> KeyedTable:
    """Write the ``(id, ring, fraud_users)`` rows of rings with confirmed fraud to a lookup table keyed by ID."""
    table = KeyedTable(
        rings.sparkSession, path, _WATCHLIST_SCHEMA, ["id"], locality="id"
    )
    table.replace(rings.filter("fraud_users > 0"))
    return table


def known_ring_hits(feed: DataFrame, folder: str, watched: KeyedTable) -> StreamJob:
    """Record each add that links a non-member to an ID in a watchlisted ring (see ``write_watchlist``).

    Alerts are upserted by event ID, so replays need no deduplication state and late adds are never dropped.
    """
    alerts_table = KeyedTable(
        feed.sparkSession, f"{folder}/ring_hits", _RING_HIT_SCHEMA, ["event_id"]
    )

    def upsert_hits(batch_df: DataFrame, batch_id: int) -> None:
        ring_members = materialize(watched.lookup(get_endpoints(batch_df)))
        hits = skew_join(
            batch_df.distinct(), ring_members.withColumnRenamed("id", "dst"), "dst"
        )
        alerts_table.merge(
            skew_join(
                hits,
                ring_members.selectExpr("id AS src", "ring"),
                ["src", "ring"],
                "anti",
            ),
            batch_id,
        )

    adds = filter_add_events(feed).select("event_id", "src", "dst")
    return StreamJob(
        feed.sparkSession,
        folder,
        [process_batches_into(adds, alerts_table, upsert_hits)],
        alerts_table.read,
    )


def _lanes(spark: SparkSession, folder: str) -> int:
    """Return the salt count, derived from shuffle partitions and fixed on first start because state depends on it."""
    job_dir = Folder(spark, folder)
    if not job_dir.has("lanes.json"):
        job_dir.publish_json(
            "lanes.json", {"lanes": 2 * math.isqrt(get_shuffle_partitions(spark))}
        )
    return job_dir.read_json("lanes.json")["lanes"]


def attribute_handovers(
    feed: DataFrame,
    folder: str,
    ignored_ids: DataFrame,
    within: timedelta = DAY,
    max_delay: timedelta = DAY,
    disorder: timedelta = DAY,
) -> StreamJob:
    """Record each remove paired with another user's add of the same attribute at most ``within`` later.

    The join is salted: an attribute's adds are hashed across salts, and its rarer removes are replicated to each.
    """
    spark = feed.sparkSession
    num_salts = _lanes(feed.sparkSession, folder)
    routed = RoutedEvents.timely(
        exclude_links_by_ids(filter_valid_events(feed), ignored_ids),
        max_delay,
        disorder,
    )

    def build_join_side(kind: str, user_col: str) -> DataFrame:
        deduplicated = routed.events.filter(f"change_kind = '{kind}'").dropDuplicates(
            ["event_id", "event_at"]
        )
        renames = {
            "event_id": f"{kind}_event_id",
            "dst": f"{kind}_attr",
            "src": user_col,
            "event_at": f"{kind}_at",
        }
        return deduplicated.select(*renames).withColumnsRenamed(renames)

    removes = build_join_side("remove", "from_user").selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS remove_lane"
    )
    adds = build_join_side("add", "to_user").selectExpr(
        "*", f"pmod(hash(add_event_id), {num_salts}) AS add_lane"
    )
    join_condition = F.expr(
        "remove_attr = add_attr AND remove_lane = add_lane AND from_user <> to_user"
        f" AND add_at >= remove_at AND add_at <= remove_at + INTERVAL {to_interval_string(within)}"
    )
    handovers = removes.join(adds, join_condition).select(
        "remove_event_id",
        "add_event_id",
        F.col("add_attr").alias("attr_id"),
        "from_user",
        "to_user",
        micros_between("remove_at", "add_at").alias("gap_micros"),
    )
    table = KeyedTable(
        spark,
        f"{folder}/handovers",
        _HANDOVER_SCHEMA,
        ["remove_event_id", "add_event_id"],
    )
    return StreamJob(
        spark,
        folder,
        [routed.writer(handovers, folder, table).outputMode("append")],
        table.read,
    )
