"""Community detection by majority-vote label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.adjacency import Adjacency
from ringtrace.operators.graph import Graph
from ringtrace.operators.links import add_reverse_edges, to_simple_edges
from ringtrace.operators.rounds import run_rounds
from ringtrace.plans.scratch import save
from ringtrace.plans.skew import with_group_totals


def _update_labels_by_vote(adjacency: Adjacency, labels: DataFrame) -> DataFrame:
    """Return ``(id, label)`` with the label that received the most votes at each vertex; ties go to the smallest.

    Each edge adds its integer weight ``votes`` to the label of ``src`` at ``dst``. Every vertex needs a self-loop.
    """
    vote_totals = (
        adjacency.follow(labels)
        .groupBy("dst", "label")
        .agg(F.expr("-sum(votes) AS behind"))
    )
    top_labels = vote_totals.groupBy("dst").agg(
        F.expr("min(struct(behind, label)) AS winner")
    )
    return top_labels.selectExpr("dst AS id", "winner.label")


def propagate_majority_labels(graph: Graph, rounds: int) -> DataFrame:
    """Return ``(id, label)`` after exactly ``rounds`` rounds of label propagation. Labels start as the vertex ids."""
    with Adjacency(graph.edges) as adjacency:

        def step(state: DataFrame, _: int) -> DataFrame:
            # Labels can oscillate indefinitely, so stop on the round limit rather than on convergence.
            return _update_labels_by_vote(adjacency, state).withColumn("idle", F.lit(0))

        return run_rounds(
            graph.vertices.selectExpr("id", "id AS label"), step, rounds
        ).rows.select("id", "label")


def propagate_labels_by_modularity(graph: Graph) -> DataFrame:
    """Propagate labels until modularity stops improving, with no round limit, and return ``(id, label)``.

    Modularity is evaluated every second round, because labels oscillate between the sides of a bipartite graph.
    """
    with Adjacency(graph.edges) as adjacency:
        best_labels, best_score = (
            save(graph.vertices.selectExpr("id", "id AS label")),
            -1.0,
        )
        while True:
            labels = save(
                _update_labels_by_vote(
                    adjacency, _update_labels_by_vote(adjacency, best_labels.rows)
                )
            )
            if (score := _compute_modularity(adjacency, labels.rows)) <= best_score:
                labels.discard()
                return best_labels.read_in(graph.edges.sparkSession)
            best_labels.discard()
            best_labels, best_score = labels, score


def _compute_modularity(symmetric_adjacency: Adjacency, labels: DataFrame) -> float:
    """Return the fraction of edges within communities, minus the fraction expected by chance."""
    arc_counts = (
        symmetric_adjacency.follow(labels)
        .filter("src <> dst")
        .groupBy(F.expr("dst AS id"), F.expr("label AS heard"))
        .count()
    )
    community_degrees = arc_counts.groupBy("heard").agg(F.sum("count").alias("ends"))
    internal_counts = arc_counts.join(labels.toDF("id", "heard"), ["id", "heard"])
    terms = community_degrees.selectExpr("ends", "0L AS within").union(
        internal_counts.selectExpr("0L", "count")
    )
    # Use exact decimal arithmetic so that identical labellings get the same score regardless of row order.
    sum_of_squares = "sum(CAST(ends AS decimal(18, 0)) * ends)"
    return terms.selectExpr(
        f"coalesce(sum(within) / sum(ends) - {sum_of_squares} / pow(sum(ends), 2), 0)"
    ).first()[0]


def label_communities(graph: Graph, rounds: int = 10) -> DataFrame:
    """Return ``(id, community, community_size)``, counting one vote from each vertex and each of its neighbours."""
    edges = add_reverse_edges(to_simple_edges(graph.edges)).union(
        graph.vertices.select("id", "id")
    )
    labels = propagate_majority_labels(
        Graph(graph.vertices, edges.withColumn("votes", F.lit(1))), rounds
    )
    with_sizes = with_group_totals(labels, "label", community_size=F.count("*"))
    return with_sizes.selectExpr("id", "label AS community", "community_size")
