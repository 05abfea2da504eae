"""Message passing along edges, with consecutive rounds chained into a single linear query plan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ringtrace.operators.adjacency import Adjacency
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import orient_edges
from ringtrace.operators.reducers import Aggregate
from ringtrace.plans.scratch import SavedTable, save
from ringtrace.plans.settings import rows_per_task
from ringtrace.plans.skew import salt_hot_keys

_STATE_COLUMNS = {"id", "value", "previous", "outbox", "idle", "is_own", "part", "lane"}


class MessageNetwork(Adjacency):
    """The oriented edges of a graph, plus a self-loop flagged ``is_own`` for every vertex.

    The self-loop routes a vertex's state into the same aggregation as its messages, so a round reads the state once.
    ``parallelism`` is the number of partitions per round; by default it is derived from the edge count. With
    ``in_lanes``, a hub's incoming edges are salted into buckets (``lane``), for aggregates that buffer all values.
    """

    def __init__(
        self,
        graph: Graph,
        direction: str,
        parallelism: int | None = None,
        in_lanes: bool = False,
        message_bytes: int = 1,
    ):
        if conflicts := _STATE_COLUMNS.intersection(graph.edges.columns):
            raise ValueError(
                f"rename the edge columns {sorted(conflicts)}; programs use these names for vertex state"
            )
        edges = orient_edges(graph.edges, direction).selectExpr("*", "false AS is_own")
        saved_edges = None
        self_loops = graph.vertices.selectExpr(
            "id AS src", "id AS dst", "true AS is_own"
        )
        self._lane_width = max(2, math.isqrt(rows_per_task(edges.sparkSession)))
        self._lanes = 1
        self._resting = None
        if in_lanes:
            edges, hot_keys = salt_hot_keys(
                saved_edges := save(edges), "dst", self._lane_width
            )
            edges = edges.withColumnRenamed("part", "lane")
            self_loops = self_loops.withColumn("lane", F.lit(0))
            self._lanes = (
                hot_keys.rows.agg(F.max("parts")).first()[0] if hot_keys else 1
            )
        super().__init__(
            edges.unionByName(self_loops, allowMissingColumns=True),
            "is_own",
            parallelism,
            message_bytes,
        )
        if saved_edges:
            saved_edges.discard()

    def __exit__(self, *_) -> None:
        self.rest(None)
        super().__exit__()

    def send(self, state: DataFrame, send_condition: str) -> DataFrame:
        """Join each vertex in ``state`` to its self-loop, and to its outgoing edges if it meets ``send_condition``."""
        return self.follow(
            state.selectExpr(
                "*",
                f"explode(if({send_condition}, array(false, true), array(true))) AS is_own",
            )
        )

    def rest(self, state: SavedTable | None) -> None:
        """Cache the saved state of inactive vertices, partitioned so that ``wake`` does not shuffle it."""
        if self._resting is not None:
            self._resting.unpersist()
        self._resting = (
            state
            and state.read_in(self.session).repartition(self.partitions, "id").persist()
        )

    def wake(self, inbox: DataFrame, carry: Sequence[str], round_no: int) -> DataFrame:
        """Restore ``idle`` and the ``carry`` columns for inactive receivers; drop receivers that are not vertices."""
        if self._resting is not None:
            state_expr = f"struct({', '.join(carry)}, {round_no - 1} - last_change AS idle) AS rested"
            joined = inbox.hint("shuffle_hash").join(
                self._resting.selectExpr("id", state_expr), "id", "left"
            )
            restored = {
                name: F.expr(f"if(idle IS NULL, rested.{name}, {name})")
                for name in (*carry, "idle")
            }
            inbox = joined.withColumns(restored).drop("rested")
        return inbox.filter("idle IS NOT NULL")

    def exchange(
        self,
        state: DataFrame,
        round_no: int,
        send_condition: str,
        message: Column,
        combine: Aggregate,
        carry: Sequence[str],
    ) -> DataFrame:
        """Return each vertex's ``carry`` state columns, its ``combined`` messages and whether it ``received`` any."""
        state_columns = [*carry, "idle"]
        num_buckets = self._lanes
        inbox = self.send(state, send_condition).select(
            *map(
                F.expr,
                [
                    "dst AS id",
                    "NOT is_own AS received",
                    "lane" if num_buckets > 1 else "0 AS lane",
                ],
            ),
            *(F.expr(f"if(is_own, {name}, NULL) AS {name}") for name in state_columns),
            F.when(F.expr("NOT is_own"), message).alias("combined"),
        )
        inbox = inbox.filter("NOT received OR combined IS NOT NULL")
        aggs = [
            F.expr(f"{_single_value_agg(name, state.schema[name].dataType)} AS {name}")
            for name in state_columns
        ]
        aggs += [
            combine(F.col("combined")).alias("combined"),
            F.expr("any(received) AS received"),
        ]
        while num_buckets > 1:
            inbox = (
                inbox.groupBy("id", "lane")
                .agg(*aggs)
                .withColumn("lane", F.expr(f"lane DIV {self._lane_width}"))
            )
            num_buckets = math.ceil(num_buckets / self._lane_width)
        return self.wake(inbox.groupBy("id").agg(*aggs), carry, round_no)


def _single_value_agg(column: str, data_type: DataType) -> str:
    """Build a SQL aggregate for a group's only non-null value.

    Structs are aggregated field by field so that Spark can use hash aggregation instead of sort aggregation.
    """
    if not isinstance(data_type, StructType):
        return f"first({column}, true)"
    fields = (
        f"{_single_value_agg(f'{column}.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in data_type
    )
    return f"if(count({column}) > 0, struct({', '.join(fields)}), NULL)"
