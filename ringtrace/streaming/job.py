"""Write streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ringtrace.plans.files import Folder
from ringtrace.plans.scratch import save, scratch_scope
from ringtrace.plans.settings import defaults
from ringtrace.sinks.table import KeyedTable

BatchHandler = Callable[[DataFrame, int], None]

# No job waits for a watermark before emitting, so an empty micro-batch would only evict state sooner.
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On a POSIX filesystem, renames are atomic and Hadoop already keeps checksums. The default checkpoint
# file manager spawns a dozen shell commands per state file there.
_DISK_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A job's stream writers and a function that reads its current result."""

    spark: SparkSession
    folder: str
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the streaming queries with the given trigger, e.g. ``processingTime="1 minute"``."""
        checkpoint_conf = (
            _DISK_CHECKPOINT_CONF if Folder(self.spark, self.folder).is_posix else {}
        )
        with defaults(self.spark, _NO_EMPTY_BATCHES_CONF | checkpoint_conf):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def append_to(stream: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Append a stream to the Parquet table ``name``; the file sink's metadata log prevents duplicate writes."""
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return writer.option("checkpointLocation", f"{folder}/checkpoints/{name}")


def upsert_into(stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the rows updated by each micro-batch of a streaming aggregation into a table."""
    return _write_once_per_batch(stream, table, table.merge)


def process_batches_into(
    stream: DataFrame, table: KeyedTable, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_id)`` per micro-batch; its last step must write ``table`` with that batch ID.

    Each batch is materialized first, so ``handler`` can read it repeatedly in the table's own session, where
    adaptive query execution (AQE) can split skewed joins. A stateful stream disables AQE in its session.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(save(batch_df).read_in(table.spark), batch_id)

    return _write_once_per_batch(stream, table, materialize_and_process)


def _write_once_per_batch(
    stream: DataFrame, table: KeyedTable, handler: BatchHandler
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A batch replayed after a crash must still run, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, batch_id)
            table.tidy()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/checkpoint")
