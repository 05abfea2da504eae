"""Edges partitioned and cached once for iterative message passing."""

from __future__ import annotations

from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.plans.scratch import save
from ringtrace.plans.settings import (
    get_fixed_plan_session,
    rows_per_task,
    estimate_task_count,
)
from ringtrace.plans.skew import salt_hot_keys

_MESSAGE_BYTES_PER_TASK = 512 << 20
# Below the per-task limit, since several salted parts of hubs may hash to the same task.
_MESSAGE_BYTES_PER_PART = 32 << 20


class Adjacency:
    """Edges cached in ``src`` order, so that each round shuffles only the messages.

    A hub's edges are salted across partitions, and its value is replicated to each of them. The cache is
    backed by a saved table, so losing an executor only requires a reread. Use this as a context manager and
    save any results needed after it exits. Rounds run in ``session``, which is tuned for long iterative plans.
    A sender that has the edge column named by ``kind`` follows only edges with a matching value. For large
    messages, pass their maximum size as ``message_bytes`` to reduce the number of edges per task.
    """

    def __init__(
        self,
        edges: DataFrame,
        kind: str | None = None,
        parallelism: int | None = None,
        message_bytes: int = 1,
    ):
        if parallelism is not None and parallelism < 1:
            raise ValueError(f"parallelism must be positive, not {parallelism}")
        spark = edges.sparkSession
        saved_edges = save(edges)
        edges_per_task, edges_per_part = (
            min(rows_per_task(spark), max(byte_budget // message_bytes, 1))
            for byte_budget in (_MESSAGE_BYTES_PER_TASK, _MESSAGE_BYTES_PER_PART)
        )
        # Round up to a power of two so that graphs of similar size share a session.
        self.partitions = num_partitions = (
            parallelism
            or 1
            << (
                estimate_task_count(spark, saved_edges.count, edges_per_task) - 1
            ).bit_length()
        )
        self.session = get_fixed_plan_session(spark, num_partitions)
        self._stored = replace(saved_edges, rows=saved_edges.read_in(self.session))
        salted_edges, self._hubs = salt_hot_keys(self._stored, "src", edges_per_part)
        self._keys = ["id", "part"]
        self._kinds = [kind] if kind else []
        if self._hubs is None:
            salted_edges = salted_edges.drop("part")
            self._keys = ["id"]
        partitioned_edges = salted_edges.withColumnRenamed("src", "id").repartition(
            num_partitions, *self._keys
        )
        self._cached = partitioned_edges.sortWithinPartitions(
            *self._keys, *self._kinds
        ).persist()
        self._edges = self._cached.selectExpr("*", "id AS src").hint("merge")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()
        self._stored.discard()

    def follow(self, senders: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``id`` in ``senders``, joined with the sender's columns."""
        if self._hubs is not None:
            salt = F.expr("explode(sequence(0, coalesce(parts, 1) - 1))")
            hubs = self._hubs.lookup.toDF("id", "parts")
            senders = (
                senders.join(hubs, "id", "left").withColumn("part", salt).drop("parts")
            )
        return self._edges.join(
            senders,
            [*self._keys, *(kind for kind in self._kinds if kind in senders.columns)],
        )
