"""Incremental detection of ring splits by local search around removed links."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.maintenance.ring_table import RingTable
from ringtrace.operators.components import connected_components
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import get_endpoints
from ringtrace.plans.concurrency import run_concurrently
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, with_group_totals
from ringtrace.sinks.table import KeyedTable

_ARC_KEY = ["src", "dst", "is_reverse"]
_INITIAL_DEGREE_LIMIT = 32


class DynamicRingTable:
    """A ring table plus the active links indexed by both endpoints and a cumulative count of links added per id."""

    def __init__(self, spark: SparkSession, folder: str):
        arc_schema = "src string, dst string, is_reverse boolean"
        self.rings = RingTable(spark, f"{folder}/rings")
        self._arcs = KeyedTable(
            spark, f"{folder}/arcs", arc_schema, _ARC_KEY, locality="src"
        )
        self._degrees = KeyedTable(
            spark, f"{folder}/degrees", "id string, count bigint", ["id"], locality="id"
        )

    def apply(self, link_changes: DataFrame, batch_id: int) -> None:
        """Apply a materialized table with the new ``active`` state of each changed link. This is idempotent."""
        added = link_changes.filter("active")
        arcs = link_changes.selectExpr(
            f"stack(2, src, dst, false, dst, src, true) AS ({', '.join(_ARC_KEY)})",
            "active",
        )
        counts = (
            get_endpoints(added)
            .selectExpr("id", "1L AS count")
            .union(self._degrees.lookup(get_endpoints(added)))
        )
        updates = {
            self._arcs: arcs.withColumn("deleted", ~F.col("active")),
            self._degrees: counts.groupBy("id").agg(F.sum("count").alias("count")),
        }
        pending_merges = (
            partial(table.merge, df, batch_id)
            for table, df in updates.items()
            if not table.has_batch(batch_id)
        )
        run_concurrently(self.rings.spark, *pending_merges)

        # A link whose endpoints are not yet in the same ring was never stored, so removing it cannot cause a split.
        removed = link_changes.filter("NOT active").select("src", "dst")
        removed = materialize(
            Graph(self.rings.rings_of(get_endpoints(removed)), removed).triplets()
        )
        self.rings.add_links(added)
        self.rings.reassign(
            self._broken_off(get_endpoints(removed.filter("src_ring = dst_ring"))),
            batch_id,
        )
        for table in updates:
            table.tidy()

    def _broken_off(self, endpoints: DataFrame) -> DataFrame:
        """Return ``(id, ring)`` for the ids split from their ring by link removals at ``endpoints``.

        Components expand one hop at a time from the endpoints and from each ring's root, the id that names it. A
        component that cannot expand is a complete new ring. A ring is resolved once only its root component can still
        expand, so most of a very large ring is never read. Hubs are expanded last, since components can merge at a
        hub without reading its links.
        """
        seeds = (
            self.rings.rings_of(endpoints)
            .selectExpr("explode(array(id, ring)) AS id", "ring")
            .distinct()
        )
        visited = materialize(
            seeds.selectExpr(
                "*", "true AS is_open", "false AS is_linked", "id AS component"
            )
        )
        degree_limit = _INITIAL_DEGREE_LIMIT
        while True:
            unresolved_rings = (
                visited.filter("is_open AND component <> ring")
                .select("ring")
                .distinct()
            )
            frontier = save(
                skew_join(
                    visited.filter("is_open"), unresolved_rings, "ring", "semi"
                ).select("id", "ring")
            )
            if not frontier.count:
                break
            hubs = self._degrees.lookup(frontier.rows).filter(
                F.col("count") > float(degree_limit)
            )
            expanded = materialize(
                frontier.rows.join(hubs, "id", "anti").toDF("src", "ring")
            )
            visited = _expand_visited(
                visited,
                expanded,
                materialize(self._arcs.lookup(expanded).select("src", "dst")),
            )
            degree_limit = 2 * degree_limit
        components = with_group_totals(
            visited,
            "component",
            can_grow=F.max("is_open"),
            has_links=F.max("is_linked"),
        )
        return components.filter("NOT can_grow").selectExpr(
            "id", "if(has_links, component, NULL) AS ring"
        )


def _expand_visited(
    visited: DataFrame, expanded: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Add the neighbours of the ``expanded`` ids to ``visited`` and recompute each id's ``component``."""
    neighbours = skew_join(arcs, expanded, "src").selectExpr(
        "dst", "ring", "true AS is_open", "true AS is_linked"
    )
    closed = expanded.selectExpr("*", "false AS is_open", "false AS is_linked")
    vertices = (
        visited.drop("component").union(neighbours).union(closed).groupBy("id", "ring")
    )
    vertices = vertices.agg(
        F.min("is_open").alias("is_open"), F.max("is_linked").alias("is_linked")
    )
    return materialize(
        vertices.join(
            connected_components(arcs.union(visited.select("component", "id"))), "id"
        )
    )
