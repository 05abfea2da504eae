"""Minimum label propagation: single steps, round-limited runs and directed runs."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.components import (
    get_member_component_edges,
    connected_components_with_hops,
)
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import DIRECTIONS
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.programs import GraphProgram, run_program
from ringtrace.operators.waves import breadth_first_search
from ringtrace.plans.progress import Progress
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join

# For each direction, a predicate selecting the edge orientations that propagate its labels.
_CARRIES = {"out": "is_along", "in": "NOT is_along", "all": "true"}


class UnsettledWarning(UserWarning):
    """The round limit was reached before convergence, so some connected ids still have different labels."""


def warn_not_converged() -> None:
    message = "the round limit was reached before labels settled, so long chains are left split"
    warnings.warn(message, UnsettledWarning, stacklevel=3)


@dataclass(frozen=True)
class Labelling:
    """Label propagation result. ``labels`` is ``(id, label)``; if ``settled``, these are the exact components.

    ``at_sources``, if available, is the usually much smaller subset of ``labels`` whose ids occur as ``src``.
    """

    labels: DataFrame
    settled: bool
    at_sources: DataFrame | None = None

    def checked(self) -> Labelling:
        """Warn if the labels have not converged, and return ``self``."""
        if not self.settled:
            warn_not_converged()
        return self

    def triplets(self, edges: DataFrame) -> DataFrame:
        """Return ``(src, dst, src_label, dst_label)``. Converged labels match at both endpoints, which saves a join."""
        if not self.settled:
            return Graph(self.labels, edges).triplets()
        labels = self.labels if self.at_sources is None else self.at_sources
        labelled = skew_join(edges, labels.toDF("src", "label"), "src")
        return labelled.selectExpr(
            "src", "dst", "label AS src_label", "label AS dst_label"
        )


def send_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Send each ``(id, label)`` along its outgoing edges and return ``(id, message)`` keyed by destination."""
    messages = skew_join(edges, labels.selectExpr("id AS src", "label"), "src")
    return messages.selectExpr("dst AS id", "label AS message")


def aggregate_min_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("id").agg(F.min("message").alias("message"))


def improved_labels(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return new labels for the ``(id, message)`` candidates that are strictly smaller than the current label."""
    return (
        candidates.join(labels, "id")
        .filter("message < label")
        .selectExpr("id", "message AS label")
    )


def min_value_program(start: Column) -> GraphProgram:
    """Build a program in which every vertex keeps the minimum value it has seen."""
    return GraphProgram(
        start=start,
        message=lambda value, _: value,
        combine=F.min,
        update=lambda value, candidate, _: F.least(value, candidate),
        only_changes_send=True,
    )


def run_label_rounds(
    graph: Graph, rounds: int, direction: str = "all", progress: Progress | None = None
) -> DataFrame:
    """Return ``(id, label, would_change)`` after ``rounds`` rounds; ``would_change`` looks ahead one round."""
    result = run_program(
        graph, min_value_program(F.col("id")), direction, rounds + 1, progress=progress
    )
    return result.rows.selectExpr(
        "id", "previous AS label", "value < previous AS would_change"
    )


def min_labels_within_hops(edges: DataFrame, hops: int) -> Labelling:
    """Label every id with the smallest id at most ``hops`` edges away, in either direction.

    Equivalent to ``hops`` rounds of label propagation, but avoids running them where possible. Graph contraction
    finds the exact components, which are used directly if it also found a short enough path from every member to
    the smallest id. Only the remaining components are searched.
    """
    if hops < 0:
        raise ValueError("the round limit is too small")
    may_exceed_hops = f"hops_at_most > {hops}"
    saved = save(
        connected_components_with_hops(edges),
        doubtful=F.expr(f"count_if({may_exceed_hops})"),
    )
    components = saved.rows
    if saved.totals["doubtful"]:
        candidate_edges = materialize(
            get_member_component_edges(
                edges.select("src", "dst"),
                components,
                components.filter(may_exceed_hops),
            )
        )
        unconverged = save(_get_unconverged_labels(candidate_edges, hops))
        if unconverged.count:
            labels = components.join(unconverged.lookup, "id", "left")
            return Labelling(
                labels.selectExpr("id", "coalesce(label, component) AS label"),
                settled=False,
            )
    label_exprs = "id", "component AS label"
    return Labelling(
        components.selectExpr(*label_exprs),
        True,
        components.filter("is_src").selectExpr(*label_exprs),
    )


def _get_unconverged_labels(edges: DataFrame, hops: int) -> DataFrame:
    """Return ``(id, label)`` for vertices whose smallest id within ``hops`` differs from their ``component``."""
    # A BFS from each component root visits every edge once, and usually proves that propagation would converge.
    with MessageNetwork(Graph.from_links(edges.select("src", "dst")), "all") as network:
        roots = (
            edges.select("component")
            .distinct()
            .selectExpr("component AS id", "component")
        )
        bfs_result = breadth_first_search(
            network, roots, {"component": "min(component)"}, enough=hops + 1
        )
    if bfs_result.depth <= hops:
        return edges.selectExpr("src AS id", "component AS label").limit(0)
    deep_components = (
        bfs_result.rows(edges.sparkSession)
        .filter(f"distance > {hops}")
        .select("component")
        .distinct()
    )
    graph = Graph.from_links(
        skew_join(edges, deep_components, "component", "semi").select("src", "dst")
    )
    labels = run_program(
        graph, min_value_program(F.col("id")), "all", hops
    ).rows.selectExpr("id", "value AS label")
    return skew_join(labels, deep_components.toDF("label"), "label", "anti")


def propagate_directed_labels(
    graph: Graph,
    directions: Sequence[str] = DIRECTIONS,
    max_rounds: int | None = 100,
    start: Column | None = None,
) -> DataFrame:
    """Return ``label_<direction>`` columns with the smallest id, or ``start``, reaching each vertex in that direction.

    All directions share one loop. Each edge is stored once per orientation with a tag. Each vertex holds a struct
    of labels and sends only those that match the edge's tag.
    """
    if not directions or not set(directions) <= set(DIRECTIONS):
        raise ValueError(f"directions must be among {DIRECTIONS}, not {directions!r}")
    edge_filters = {
        f"label_{direction}": _CARRIES[direction] for direction in directions
    }

    def build_struct(field_expr: Callable[[str], Column]) -> Column:
        return F.struct(*(field_expr(name).alias(name) for name in edge_filters))

    program = GraphProgram(
        start=build_struct(lambda _: F.col("id") if start is None else start),
        message=lambda labels, _: build_struct(
            lambda name: F.when(F.expr(edge_filters[name]), labels[name])
        ),
        combine=lambda messages: build_struct(lambda name: F.min(messages[name])),
        update=lambda labels, messages, _: build_struct(
            lambda name: F.least(labels[name], messages[name])
        ),
        only_changes_send=True,
    )
    tagged_edges = graph.edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, is_along)"
    )
    tagged_graph = Graph(
        graph.vertices, tagged_edges.filter(" OR ".join(edge_filters.values()))
    )
    return run_program(tagged_graph, program, "out", max_rounds).rows.select(
        "id", "value.*"
    )


def trace_label_changes(edges: DataFrame) -> DataFrame:
    """Return the label history as ``(id, label, round_no)``, from each vertex's own id in round 0 to convergence."""

    def make_entry(label: Column, round_no: int) -> Column:
        return F.struct(label.alias("label"), F.lit(round_no).alias("round_no"))

    def get_latest_label(history: Column) -> Column:
        return F.element_at(history, -1)["label"]

    def update(history: Column, candidate: Column, round_no: int) -> Column:
        return F.when(
            candidate < get_latest_label(history),
            F.array_append(history, make_entry(candidate, round_no)),
        ).otherwise(history)

    start = F.array(make_entry(F.col("id"), 0))
    program = GraphProgram(
        start,
        lambda history, _: get_latest_label(history),
        F.min,
        update,
        only_changes_send=True,
    )
    result = run_program(
        Graph.from_links(edges.select("src", "dst")), program, "all", max_rounds=None
    )
    return result.rows.selectExpr("id", "inline(value)")
