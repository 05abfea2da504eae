"""Bound streaming state with watermarks without losing events.

State can only expire if the feed is roughly ordered by ``received_at``; each job's ``disorder`` sets the tolerance.
An event that arrives behind the watermark can no longer be counted or distinguished from a replay. It is written to
the ``stragglers`` side output, where it can be inspected or reprocessed by a run with a larger ``disorder``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ringtrace.functions.times import to_interval_string
from ringtrace.plans.concurrency import run_concurrently
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.feed import FEED_SCHEMA, is_timely
from ringtrace.streaming.job import BatchHandler, process_batches_into


def get_side_output_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Return a job's ``stragglers``, ``untimely`` or ``quarantine`` table, keyed by event ID to deduplicate replays."""
    return KeyedTable(spark, f"{folder}/{name}", FEED_SCHEMA, ["event_id"])


@dataclass(frozen=True)
class RoutedEvents:
    """A job's main ``events`` stream, watermarked on the ``clock`` column, and its named side outputs in ``aside``."""

    events: DataFrame
    clock: str
    aside: dict[str, DataFrame]

    @classmethod
    def timely(
        cls, events: DataFrame, max_delay: timedelta, disorder: timedelta
    ) -> RoutedEvents:
        """Keep events received within ``max_delay``, filtering first so bad timestamps cannot advance the watermark."""
        timely = events.filter(is_timely(max_delay)).withWatermark(
            "event_at", to_interval_string(max_delay + disorder)
        )
        return cls(
            timely, "event_at", {"untimely": events.filter(~is_timely(max_delay))}
        )

    @property
    def first_deliveries(self) -> DataFrame:
        return self.events.dropDuplicates(["event_id", self.clock])

    def writer(
        self,
        results: DataFrame,
        folder: str,
        table: KeyedTable,
        handler: BatchHandler | None = None,
    ) -> DataStreamWriter:
        """Build a writer that saves side outputs and writes ``results`` to ``table`` via ``handler`` (default: upsert).

        Spark does not expose the rows a watermark drops, so the same query also emits each batch's events twice, once
        through a stateful operator that drops only those rows. The difference is written to ``stragglers``.
        """
        timestamped = self.events.withColumn("batch_at", F.current_timestamp())
        within_watermark = timestamped.dropDuplicates(
            ["event_id", self.clock, "batch_at"]
        ).drop("batch_at")
        stream = results.selectExpr("'results' AS branch", "struct(*) AS result")
        for name, events in {
            "arrived": self.events,
            "in_time": within_watermark,
            **self.aside,
        }.items():
            stream = stream.unionByName(
                events.selectExpr(f"'{name}' AS branch", "struct(*) AS event"), True
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            def select_branch(name: str) -> DataFrame:
                return batch_df.filter(F.col("branch") == name).select("event.*")

            def write_side_output(name: str, events: DataFrame) -> None:
                side_table = get_side_output_table(table.spark, folder, name)
                if not side_table.has_batch(batch_id) and not events.isEmpty():
                    side_table.merge(events.distinct(), batch_id)

            side_outputs = {name: select_branch(name) for name in self.aside}
            side_outputs["stragglers"] = select_branch("arrived").join(
                select_branch("in_time"), "event_id", "anti"
            )
            run_concurrently(
                table.spark,
                *(
                    partial(write_side_output, *output)
                    for output in side_outputs.items()
                ),
            )
            (handler or table.merge)(
                batch_df.filter("branch = 'results'").select("result.*"), batch_id
            )

        return process_batches_into(stream, table, write_batch)
