"""Validity periods and point-in-time queries for user-attribute links."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.plans.ordering import ordered_slices
from ringtrace.plans.skew import skew_join
from ringtrace.sources.feed import filter_valid_events

_LINK_KEY = ["src", "dst"]


def build_validity_periods(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``(src, dst, period_no, valid_from, valid_to)`` from the initial ``links`` and the subsequent ``feed``.

    An initial link has an unknown (null) start time. An add opens a period unless one is already open, and a
    remove closes it. To avoid skew from frequently changing links, events are scanned in slices, and each
    slice derives its initial state from summaries of the preceding slices.
    """
    events = filter_valid_events(feed).selectExpr(
        *_LINK_KEY, "event_at", "event_id", "change_kind = 'add' AS is_add"
    )
    sliced_events = ordered_slices(
        events.distinct(), *_LINK_KEY, "event_at", "event_id"
    )
    existing_links = skew_join(
        links.select(*_LINK_KEY),
        events.select(*_LINK_KEY).distinct(),
        _LINK_KEY,
        "semi",
    ).distinct()

    slice_window = "PARTITION BY src, dst, slice ORDER BY position"
    events_with_state = sliced_events.selectExpr(
        "*", f"lag(is_add) OVER ({slice_window}) AS was_open"
    ).selectExpr(
        "*", f"count_if(is_add AND NOT was_open) OVER ({slice_window}) AS reopened"
    )
    slice_summaries = events_with_state.groupBy(*_LINK_KEY, "slice").agg(
        F.expr("min_by(is_add, position) AS starts_with_add"),
        F.expr("max_by(is_add, position) AS ends_open"),
        F.expr("max(reopened) AS reopened"),
    )
    link_window = "PARTITION BY src, dst ORDER BY slice"
    initial_states = (
        slice_summaries.join(
            existing_links.withColumn("is_stored", F.lit(True)), _LINK_KEY, "left"
        )
        .fillna({"is_stored": False})
        .selectExpr(
            "*",
            f"coalesce(lag(ends_open) OVER ({link_window}), is_stored) AS starts_open",
        )
        .selectExpr(
            *_LINK_KEY,
            "slice",
            "starts_open",
            f"sum(int(starts_with_add AND NOT starts_open) + reopened) OVER ({link_window})"
            " - reopened + int(is_stored) AS first_period",
        )
    )
    boundaries = (
        events_with_state.join(initial_states, [*_LINK_KEY, "slice"])
        .filter("is_add <> coalesce(was_open, starts_open)")
        .selectExpr(
            *_LINK_KEY,
            "int(first_period + reopened) AS period_no",
            "if(is_add, event_at, NULL) AS valid_from",
            "if(is_add, NULL, event_at) AS valid_to",
        )
    )
    periods = boundaries.union(
        links.selectExpr(*_LINK_KEY, "1", "NULL", "NULL")
    ).groupBy(*_LINK_KEY, "period_no")
    return periods.agg(
        F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    )


def links_as_of(periods: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the links valid at ``timestamp``. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    has_ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= timestamp)
    return periods.filter(has_started & ~has_ended).select(*_LINK_KEY)
