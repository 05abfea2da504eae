"""Breadth-first search in undirected graphs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.rounds import ROUNDS_PER_SAVE
from ringtrace.plans.scratch import SavedTable, read_union, save


@dataclass(frozen=True)
class BfsLevels:
    """Visited vertices and their ``distance``, stored with several BFS levels per table."""

    tables: Sequence[SavedTable]

    @property
    def depth(self) -> int:
        return self.tables[-1].totals["depth"]

    def rows(self, spark: SparkSession) -> DataFrame:
        return read_union(self.tables, spark).filter("is_new").drop("is_new")

    def at(self, distance: int) -> DataFrame:
        table = self.tables[max(distance - 1, 0) // ROUNDS_PER_SAVE]
        return table.rows.filter(f"distance = {distance}").drop("is_new")

    def discard(self) -> None:
        for table in self.tables:
            table.discard()


def breadth_first_search(
    network: MessageNetwork,
    sources: DataFrame,
    column_aggs: dict[str, str],
    by: Sequence[str] = (),
    enough: float = float("inf"),
) -> BfsLevels:
    """Search an undirected network from the ``id`` values of ``sources`` until exhausted or at least ``enough`` levels deep.

    ``column_aggs`` maps the other columns of ``sources`` to SQL aggregates over the edges that first reach a vertex.
    Rows with different values in the ``by`` columns belong to independent searches. A step can only revisit
    the last two levels, so older ones are dropped from the state at every save. Unvisited vertices have no state.
    """
    agg_exprs = {**column_aggs, "distance": "min(distance) + 1"}
    columns = [
        F.expr(
            f"if(any(is_own), first({name}) FILTER (WHERE is_own), {agg_expr}) AS {name}"
        )
        for name, agg_expr in agg_exprs.items()
    ]
    keys = [F.expr("dst AS id"), *by]
    is_frontier = F.expr("NOT any(is_own) AS is_front")
    state = sources.selectExpr("*", "0L AS distance", "true AS is_front")
    tables = []
    while True:
        for _ in range(ROUNDS_PER_SAVE):
            state = (
                network.send(state, "is_front")
                .groupBy(*keys)
                .agg(*columns, is_frontier)
            )
        is_new = F.col("distance") > (len(tables) * ROUNDS_PER_SAVE or -1)
        depth = F.expr("coalesce(max(distance), 0)")
        tables.append(
            save(state.drop("is_front").withColumn("is_new", is_new), depth=depth)
        )
        num_rounds = len(tables) * ROUNDS_PER_SAVE
        if not tables[-1].totals["depth"] == num_rounds < enough:
            return BfsLevels(tables)
        state = (
            tables[-1]
            .rows.filter(f"distance >= {num_rounds - 1}")
            .selectExpr("*", f"distance = {num_rounds} AS is_front")
        )
