"""The library's session settings."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

ROWS_PER_TASK_CONF = "spark.ringtrace.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
TABLE_BUCKETS_CONF = "spark.ringtrace.tableBuckets"
LABEL_SECRET_CONF = "spark.ringtrace.labelSecret"

# Below this row count, the overhead of an extra task outweighs the benefit.
_MIN_ROWS_PER_TASK = 10_000

_FIXED_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    # Constraint propagation is slow across chained joins and infers no new filters for these rounds.
    "spark.sql.constraintPropagation.enabled": "false",
    # Avoid reshuffling rows partitioned by vertex when joining on the vertex plus another column.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Omit stage ids from class names so that generated code is compiled once and reused across rounds.
    "spark.sql.codegen.useIdInClassName": "false",
}
_fixed_plan_sessions: WeakKeyDictionary[SparkSession, dict[int, SparkSession]] = (
    WeakKeyDictionary()
)
_active_override_counts: WeakKeyDictionary[SparkSession, Counter[str]] = (
    WeakKeyDictionary()
)
_lock = threading.RLock()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key or component assigned to a single task."""
    max_rows = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    if max_rows < 1:
        raise ValueError(f"{ROWS_PER_TASK_CONF} must be positive, not {max_rows}")
    return max_rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new table that supports key lookups."""
    return int(spark.conf.get(TABLE_BUCKETS_CONF, str(get_shuffle_partitions(spark))))


def estimate_task_count(
    spark: SparkSession, row_count: int, max_rows_per_task: int | None = None
) -> int:
    """Estimate the tasks needed to stay within the per-task row limit and, given enough rows, use the whole cluster."""
    min_tasks = math.ceil(
        row_count / max(max_rows_per_task or rows_per_task(spark), _MIN_ROWS_PER_TASK)
    )
    parallelism = min(
        get_shuffle_partitions(spark), math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(min_tasks, parallelism, 2)


def get_label_secret(spark: SparkSession) -> str | None:
    """Return the secret key for opaque labels, if configured."""
    return spark.conf.get(LABEL_SECRET_CONF, None)


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL ``settings`` that the user has not already set.

    Overrides are reference-counted across threads: a setting keeps its first value until the last block using it exits.
    """
    with _lock:
        ref_counts = _active_override_counts.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if not ref_counts[key]:
                spark.conf.set(key, settings[key])
        ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _lock:
            ref_counts.subtract(applied_keys)
            for key in applied_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def get_fixed_plan_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Return a cached child session for long iterative plans with fixed join strategies and ``partitions``.

    Adaptive query execution cannot improve these plans, but would re-optimize them after every stage.
    """
    with _lock:
        sessions = _fixed_plan_sessions.setdefault(spark, {})
        if partitions not in sessions:
            sessions[partitions] = spark.newSession()
        session = sessions[partitions]
        target_conf = (
            spark.conf.getAll
            | _FIXED_PLAN_SETTINGS
            | {"spark.sql.shuffle.partitions": str(partitions)}
        )
        current_conf = session.conf.getAll
        for key in current_conf.keys() - target_conf.keys():
            session.conf.unset(key)
        for key, value in target_conf.items() - current_conf.items():
            session.conf.set(key, value)
        return session
