"""Data quality monitoring for the change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.times import DAY, to_interval_string, to_micros, utc_date
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.feed import delay_micros, is_usable
from ringtrace.streaming.events import RoutedEvents
from ringtrace.streaming.job import StreamJob


def feed_health(
    feed: DataFrame, folder: str, max_delay: timedelta = DAY, disorder: timedelta = DAY
) -> StreamJob:
    """Maintain daily counts of deliveries and of distinct, invalid, late and early events; quarantine invalid ones."""
    # Replays keep their original ``received_at``, so state can expire on that column regardless of event time.
    events = feed.withWatermark("received_at", to_interval_string(disorder))
    routed = RoutedEvents(
        events, "received_at", {"quarantine": feed.filter(~is_usable())}
    )

    def select_metric_inputs(df: DataFrame, is_event: bool) -> DataFrame:
        return df.select(
            utc_date("received_at").alias("received_on"),
            F.lit(is_event).alias("is_event"),
            is_usable().alias("is_usable"),
            delay_micros().alias("delay"),
        )

    daily_counts = (
        select_metric_inputs(feed, is_event=False)
        .union(select_metric_inputs(routed.first_deliveries, is_event=True))
        .groupBy("received_on")
        .agg(
            F.expr("count_if(NOT is_event) AS deliveries"),
            F.expr("count_if(is_event) AS events"),
            F.expr("count_if(is_event AND NOT is_usable) AS unusable"),
            F.expr(f"count_if(is_event AND delay > {to_micros(max_delay)}) AS late"),
            F.expr("count_if(is_event AND delay < 0) AS early"),
        )
    )
    schema = "received_on date, deliveries bigint, events bigint, unusable bigint, late bigint, early bigint"
    table = KeyedTable(feed.sparkSession, f"{folder}/health", schema, ["received_on"])
    return StreamJob(
        feed.sparkSession,
        folder,
        [routed.writer(daily_counts, folder, table)],
        table.read,
    )
