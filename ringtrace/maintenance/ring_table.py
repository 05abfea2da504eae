"""Incremental updates to a stored ring table. Only the rings affected by a change are recomputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.ids import is_user, add_scope, strip_scope
from ringtrace.operators.components import connected_components
from ringtrace.operators.links import get_endpoints
from ringtrace.plans.scratch import materialize, scratch_scope
from ringtrace.plans.settings import rows_per_task
from ringtrace.plans.skew import skew_join, top_per_group, with_group_totals
from ringtrace.sinks.table import KeyedTable
from ringtrace.sources.feed import get_latest_link_state


class RingTable(KeyedTable):
    """A table of ``(id, ring)`` for every linked id. Each update gives the same result as a full rebuild.

    Members are stored under a *handle*: the ring name plus the version that assigned it, since a name may be reused
    after a split. Merging rings does not rewrite their members. Instead, a row in the ``renames`` table maps the
    ``former`` handle to the current one. Renames are compacted into the member rows once they exceed the per-task
    row budget.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "id string, ring string", ["id"], locality="id")
        self.renames = KeyedTable(
            spark, f"{path}/renames", "former string, ring string", ["former"]
        )

    def read(self) -> DataFrame:
        return _members(super().read(), self.renames.read()).drop("handle")

    def rings_of(self, ids: DataFrame) -> DataFrame:
        """Look up the rows for ``ids``, reading only the buckets that contain them."""
        return _members(self.lookup(ids), self.renames.read()).drop("handle")

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        super().replace(rows.withColumn("ring", self._new_handle("ring")), batch)
        # No member references an old handle now, so it is safe if the job stops before the renames are cleared.
        if self.renames.stored_rows:
            self.renames.replace(self.renames.read().limit(0))

    def reassign(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert the complete ``(id, ring)`` membership of new rings. Ids with a null ring are deleted."""
        self.merge(
            rows.withColumns(
                {"deleted": F.col("ring").isNull(), "ring": self._new_handle("ring")}
            ),
            batch,
        )

    @scratch_scope()
    def rebuild(self, links: DataFrame, batch: int | None = None) -> None:
        self.replace(connected_components(links).toDF("id", "ring"), batch)

    @scratch_scope()
    def add_links(self, links: DataFrame, batch: int | None = None) -> None:
        """Add links incrementally. Only their endpoints are read, since stored rings capture existing connectivity."""
        if not self.version:
            return self.rebuild(links, batch)
        links = materialize(links.select("src", "dst"))
        existing_renames = self.renames.read()
        members = materialize(
            _members(self.lookup(get_endpoints(links)), existing_renames)
        )
        ring_handles = members.select("ring", "handle").distinct()
        components = connected_components(links.union(members.drop("handle")))
        assignments = skew_join(
            components, ring_handles.toDF("component", "kept"), "component", "left"
        )
        assignments = materialize(
            assignments.select(
                "id", F.coalesce("kept", self._new_handle("component")).alias("ring")
            )
        )

        new_renames = (
            ring_handles.toDF("id", "former")
            .join(assignments, "id")
            .filter("former <> ring")
            .drop("id")
        )
        updated_renames = skew_join(
            existing_renames, new_renames.toDF("ring", "present"), "ring"
        ).drop("ring")
        # Write renames first. If the job then stops, a rerun sees the merged rings and adds their new members.
        self.renames.merge(new_renames.union(updated_renames))
        self.merge(
            assignments.join(get_endpoints(links).distinct(), "id", "semi").join(
                members, "id", "anti"
            ),
            batch,
        )
        if self.renames.stored_rows > rows_per_task(self.spark):
            self.replace(self.read())
        self.renames.tidy()

    def apply_feed(self, links: DataFrame, feed: DataFrame) -> DataFrame:
        """Apply adds and removes to the rings of ``links``; return ``(id, old_ring, new_ring, change_kind)`` rows."""
        return self.apply_changes(
            links,
            materialize(get_latest_link_state(feed).select("src", "dst", "active")),
        )

    def apply_changes(
        self, links: DataFrame, link_changes: DataFrame, batch: int | None = None
    ) -> DataFrame:
        recomputed = materialize(
            _recompute_affected_rings(self.read(), links, link_changes)
        )
        self.reassign(recomputed.selectExpr("id", "new_ring AS ring"), batch)
        kind_expr = "CASE WHEN old_ring IS NULL THEN 'insert' WHEN new_ring IS NULL THEN 'delete' ELSE 'update' END"
        return recomputed.filter("NOT old_ring <=> new_ring").selectExpr(
            "*", f"{kind_expr} AS change_kind"
        )

    def _new_handle(self, name: str) -> Column:
        return add_scope(F.lit(self.version + self.renames.version + 1), name)


def _members(stored_members: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply ``renames`` to return the current ``(id, ring, handle)`` of each stored member."""
    members = skew_join(stored_members, renames.toDF("ring", "present"), "ring", "left")
    resolved = members.selectExpr("id", "coalesce(present, ring) AS handle")
    return resolved.select("id", strip_scope("handle").alias("ring"), "handle")


def _recompute_affected_rings(
    rings: DataFrame, links: DataFrame, link_changes: DataFrame
) -> DataFrame:
    """Return ``(id, old_ring, new_ring)`` for all ids in the rings affected by ``link_changes``.

    ``link_changes`` is a materialized table with the new ``active`` state of each changed link. ``rings`` must predate
    the changes; ``links`` may be from before or after. A removal may split a ring, so a ring that loses a link is
    recomputed from its remaining links. A ring that only gains links is represented as a star graph instead.
    """
    endpoints = link_changes.selectExpr(
        "explode(array(src, dst)) AS id", "active"
    ).distinct()
    affected_rings = (
        rings.join(endpoints, "id")
        .groupBy("ring")
        .agg(F.every("active").alias("is_intact"))
    )
    affected_members = materialize(skew_join(rings, affected_rings, "ring"))

    candidate_links = skew_join(
        links,
        affected_members.filter("NOT is_intact").selectExpr("id AS src"),
        "src",
        "semi",
    )
    remaining_links = skew_join(
        candidate_links, link_changes.filter("NOT active"), ["src", "dst"], "anti"
    ).select("src", "dst")
    star_edges = affected_members.filter("is_intact").select("ring", "id")
    components = connected_components(
        remaining_links.union(link_changes.filter("active").select("src", "dst")).union(
            star_edges
        )
    )
    return components.join(affected_members, "id", "full").selectExpr(
        "id", "ring AS old_ring", "component AS new_ring"
    )


def ring_lineage(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(old_ring, new_ring, users, was_split, was_merged)`` for rings that share users across two snapshots."""
    user_rings = (
        before.filter(is_user("id"))
        .toDF("id", "old_ring")
        .join(after.toDF("id", "new_ring"), "id")
    )
    overlaps = materialize(
        user_rings.groupBy("old_ring", "new_ring").agg(F.count("*").alias("users"))
    )
    merge_flags = overlaps.groupBy("new_ring").agg(F.expr("count(1) > 1 AS was_merged"))
    lineage = skew_join(
        with_group_totals(overlaps, "old_ring", was_split=F.expr("count(1) > 1")),
        merge_flags,
        "new_ring",
    )
    return lineage.select("old_ring", "new_ring", "users", "was_split", "was_merged")


def ring_successors(lineage: DataFrame) -> DataFrame:
    """Return ``(old_ring, new_ring, users, continues)``, mapping each old ring's case to a single successor ring.

    The successor is the new ring that receives the most of its users. If several cases map to one ring, the one
    contributing the most users ``continues`` and the others are merged into it. Ties go to the smaller ring name.
    """
    successors = top_per_group(lineage, "old_ring", [F.desc("users"), "new_ring"], 1)
    with_top_predecessor = with_group_totals(
        successors, "new_ring", strongest=F.expr("min(struct(-users, old_ring))")
    )
    return with_top_predecessor.selectExpr(
        "old_ring", "new_ring", "users", "old_ring = strongest.old_ring AS continues"
    )
