"""Per-round convergence metrics for minimum-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import trace_label_changes
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join


def propagation_trace(graph: Graph) -> DataFrame:
    """Return ``(round_no, changed, labels, open_edges)`` from round 1 through the first round with no changes.

    All metrics derive from one table of the intervals during which each vertex held a label. A label is eliminated
    when its last vertex drops it, and an edge is closed while its endpoints share a label. These events are
    summed across rounds, so the edges are joined once rather than once per round.
    """
    edges = materialize(graph.edges.select("src", "dst").filter("src <> dst"))
    # A vertex changes at most once per round, which bounds the window partition size.
    interval_end = "lead(round_no) OVER (PARTITION BY id ORDER BY round_no) AS until"
    intervals = materialize(
        trace_label_changes(edges).selectExpr(
            "id", "label", "round_no AS since", interval_end
        )
    )

    src_intervals = skew_join(
        edges, intervals.toDF("src", "label", "src_since", "src_until"), "src"
    )
    closed_edges = (
        skew_join(
            src_intervals,
            intervals.toDF("dst", "label", "dst_since", "dst_until"),
            ["dst", "label"],
        )
        .selectExpr(
            "greatest(src_since, dst_since) AS since",
            "least(src_until, dst_until) AS until",
        )
        .filter("until IS NULL OR since < until")
    )
    label_end_rounds = intervals.groupBy("label").agg(
        F.expr("if(every(until IS NOT NULL), max(until), NULL) AS until")
    )
    events = (
        graph.vertices.selectExpr(
            "1 AS round_no", "0 AS changed", "1 AS labels", "0 AS open_edges"
        )
        .union(edges.selectExpr("1", "0", "0", "1"))
        .union(
            intervals.filter("since > 0").selectExpr(
                "stack(2, since, 1, 0, 0, since + 1, 0, 0, 0)"
            )
        )
        .union(label_end_rounds.selectExpr("until", "0", "-1", "0"))
        .union(closed_edges.selectExpr("stack(2, since, 0, 0, -1, until, 0, 0, 1)"))
        .union(edges.sparkSession.sql("SELECT 1, 0, 0, 0"))
    )
    per_round = (
        events.filter("round_no IS NOT NULL")
        .groupBy("round_no")
        .sum(*events.columns[1:])
    )
    # The unpartitioned windows for the running sums see only one row per round.
    return per_round.toDF(*events.columns).selectExpr(
        "round_no",
        "changed",
        "sum(labels) OVER (ORDER BY round_no) AS labels",
        "sum(open_edges) OVER (ORDER BY round_no) AS open_edges",
    )
