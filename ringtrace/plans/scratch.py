"""Intermediate tables on shared storage.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. A saved table
survives executor loss, supports column pruning, and gives the optimizer accurate size statistics, so the
next step broadcasts it only if it really is small.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringtrace.plans.files import Folder, TemporaryFolder
from ringtrace.plans.settings import defaults

BROADCAST_BYTES = 64 << 20
# This many rows stay within the byte limit even if their ids are several kilobytes long.
MAX_BROADCAST_ROWS = 10_000

# By default, Spark keeps shuffle files until their plan is garbage collected, so they accumulate across steps.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"

_application_folders: dict[tuple[str, str | None], TemporaryFolder] = {}
_lock = threading.Lock()
_scoped_tables: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_tables")


def _get_application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    key = (context.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            folder = TemporaryFolder(
                spark, checkpoint_dir or tempfile.gettempdir(), "ringtrace"
            )
            folder.remove_at_exit()
            _application_folders[key] = folder
        return _application_folders[key].path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application ends."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables saved within the block on exit, rather than at application shutdown.

    Use this for work that writes all its results elsewhere before the block exits, such as a streaming micro-batch.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_tables.set(folders)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class SavedTable:
    """A materialized table, with its row count and other metrics observed during the write."""

    rows: DataFrame
    totals: dict[str, Any]
    folder: Folder

    @property
    def count(self) -> int:
        return self.totals["count"]

    @property
    def lookup(self) -> DataFrame:
        """The rows as the lookup side of a join, with a broadcast hint if the row count is within the limit."""
        return F.broadcast(self.rows) if self.count <= MAX_BROADCAST_ROWS else self.rows

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the scratch table in another session, so that queries use that session's settings."""
        return spark.read.schema(self.rows.schema).parquet(self.folder.path)

    def discard(self) -> None:
        """Delete the files of a scratch table that is no longer in use."""
        if isinstance(self.folder, TemporaryFolder):
            self.folder.remove()


def write_with_metrics(
    rows: DataFrame, path: str, append_by: Sequence[str] = (), **totals: Column
) -> dict[str, Any]:
    """Write a new Parquet table, and return its row count and ``totals`` without a second pass.

    With ``append_by``, sort within partitions by those columns and append to a table partitioned by the first one.
    The table replaces its upstream shuffles, so Spark deletes their files as soon as the write completes.
    """
    observation = Observation()
    metric_cols = [
        F.expr("count(1) AS count"),
        *(total.alias(name) for name, total in totals.items()),
    ]
    with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows = rows.observe(observation, *metric_cols)
        if append_by:
            writer = (
                rows.sortWithinPartitions(*append_by)
                .write.partitionBy(append_by[0])
                .mode("append")
            )
        else:
            writer = rows.write
        writer.parquet(
            path,
            compression=rows.sparkSession.conf.get(_PARQUET_CODEC_CONF, None) or "zstd",
        )
    return observation.get


def scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Return a new folder on shared storage, deleted when the enclosing ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), prefix)
    _scoped_tables.get([]).append(folder)
    return folder


def save(rows: DataFrame, **totals: Column) -> SavedTable:
    """Write ``rows`` to scratch storage and read them back without lineage."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    metrics = write_with_metrics(rows, folder.path, **totals)
    return SavedTable(
        spark.read.schema(rows.schema).parquet(folder.path), metrics, folder
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute and save ``rows`` once for reuse by multiple downstream steps."""
    return save(rows).rows


def read_union(
    tables: Sequence[SavedTable], spark: SparkSession | None = None
) -> DataFrame:
    """Read the union of scratch tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return (
        (spark or first_df.sparkSession)
        .read.schema(first_df.schema)
        .parquet(*(table.folder.path for table in tables))
    )
