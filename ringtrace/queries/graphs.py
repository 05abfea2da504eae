"""Queries on the numeric graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.operators import communities, labels, structure, trace
from ringtrace.operators.components import connected_components, components_with_sizes
from ringtrace.operators.programs import GraphProgram, run_program
from ringtrace.queries import sql
from ringtrace.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def custom_graph_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user-defined graph program that propagates the maximum id along outgoing edges for ten rounds."""
    max_id_program = GraphProgram(
        start=F.col("id"),
        message=lambda value, round_no: value,
        combine=F.max,
        update=lambda value, message, round_no: F.greatest(value, message),
        only_changes_send=True,
    )
    result = run_program(
        Warehouse(spark, data_dir).numeric_graph,
        max_id_program,
        direction="out",
        max_rounds=10,
    )
    _log.info("ran %d rounds; settled: %s", result.rounds, result.settled)
    return result.rows.selectExpr("id", "value AS final_value", "last_change")


CUSTOM_GRAPH_PROGRAM_SQL = sql.statement(
    sql.GRAPH_CTES,
    sql.propagation_cte("largest", "edges", "vertices", hops=10, largest=True),
    "SELECT id, ring AS final_value, hops AS last_change FROM largest",
)


def propagate_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the minimum id along the edges forward, in reverse, and in both directions."""
    return labels.propagate_directed_labels(Warehouse(spark, data_dir).numeric_graph)


PROPAGATE_DIRECTED_SQL = sql.statement(
    sql.GRAPH_CTES,
    "reversed AS (SELECT dst AS src, src AS dst FROM edges)",
    sql.propagation_cte("along", "edges", "vertices", hops=100),
    sql.propagation_cte("against", "reversed", "vertices", hops=100),
    sql.propagation_cte("either", "neighbours", "vertices", hops=100),
    """SELECT id, along.ring AS label_out, against.ring AS label_in, either.ring AS label_all
    FROM along JOIN against USING (id) JOIN either USING (id)""",
)


def propagate_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels for three rounds, and flag the vertices whose label would change in the next round."""
    return labels.run_label_rounds(Warehouse(spark, data_dir).numeric_graph, rounds=3)


PROPAGATE_BOUNDED_SQL = sql.statement(
    sql.GRAPH_CTES,
    sql.propagation_cte("three", "neighbours", "vertices", hops=3),
    sql.propagation_cte("four", "neighbours", "vertices", hops=4),
    "SELECT id, three.ring AS label, four.ring < three.ring AS would_change FROM three JOIN four USING (id)",
)


def propagation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-round convergence metrics for component labels, to help choose a safe round limit."""
    return trace.propagation_trace(Warehouse(spark, data_dir).numeric_graph)


PROPAGATION_TRACE_SQL = sql.statement(
    sql.GRAPH_CTES,
    "heard AS MATERIALIZED (FROM neighbours UNION ALL SELECT id, id FROM vertices)",
    """states(round_no, id, label, fell) AS (
      SELECT 0, id, id, true FROM vertices
      UNION ALL
      SELECT round_no + 1, dst, min(label), min(label) < min(label) FILTER (src = dst)
      FROM states JOIN heard ON src = id WHERE EXISTS (FROM states WHERE fell) GROUP BY round_no, dst)""",
    """unequal AS (
      SELECT a.round_no, count(*) AS n
      FROM edges JOIN states a ON a.id = src JOIN states b ON b.id = dst AND b.round_no = a.round_no
      WHERE a.label <> b.label GROUP BY ALL)""",
    """SELECT round_no, count(*) FILTER (fell) AS changed, count(DISTINCT label) AS labels,
      coalesce(max(n), 0) AS open_edges
    FROM (FROM states UNION ALL SELECT 1, NULL, NULL, false) LEFT JOIN unequal USING (round_no)
    WHERE round_no > 0 GROUP BY round_no""",
)


def components_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components and their sizes, running to convergence regardless of graph diameter."""
    graph = Warehouse(spark, data_dir).numeric_graph
    return components_with_sizes(graph.vertices, connected_components(graph.edges))


COMPONENTS_CONVERGED_SQL = sql.statement(
    sql.GRAPH_CTES,
    sql.propagation_cte("smallest", "neighbours", "vertices"),
    "SELECT id, ring AS component, count(*) OVER (PARTITION BY ring) AS component_size FROM smallest",
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by degree in each direction, to detect skew before running a graph job."""
    return structure.degree_distribution(Warehouse(spark, data_dir).numeric_graph)


DEGREE_DISTRIBUTION_SQL = sql.statement(
    sql.GRAPH_CTES,
    """degrees(direction, degree) AS (
      SELECT 'out', (SELECT count(*) FROM edges WHERE src = id AND dst <> src) FROM vertices
      UNION ALL SELECT 'in', (SELECT count(*) FROM edges WHERE dst = id AND dst <> src) FROM vertices
      UNION ALL SELECT 'all', (SELECT count(*) FROM neighbours WHERE src = id) FROM vertices)""",
    "SELECT direction, degree, count(*) AS vertices FROM degrees GROUP BY ALL",
)


def vertex_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of each vertex."""
    return structure.vertex_rank(Warehouse(spark, data_dir).numeric_graph)


VERTEX_RANK_SQL = sql.statement(
    sql.GRAPH_CTES,
    "shares AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS share FROM edges)",
    """walk(round_no, id, even, score) AS (
      SELECT 0, id, 1 / count(*) OVER (), 1 / count(*) OVER () FROM vertices
      UNION ALL
      SELECT round_no + 1, id, even, 0.15 * even + 0.85 * (
        coalesce(inflow, 0) + even * (SELECT coalesce(sum(score), 0) FROM walk ANTI JOIN edges ON src = id))
      FROM walk LEFT JOIN (SELECT dst, sum(score * share) AS inflow FROM walk JOIN shares ON src = id GROUP BY dst)
        ON dst = id
      WHERE round_no < 10)""",
    "SELECT id, score FROM walk WHERE round_no = 10",
)


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by label propagation: each vertex adopts the most frequent label in its neighbourhood."""
    return communities.label_communities(Warehouse(spark, data_dir).numeric_graph)


LABEL_COMMUNITIES_SQL = sql.statement(
    sql.GRAPH_CTES,
    "heard AS MATERIALIZED (FROM neighbours UNION ALL SELECT id, id FROM vertices)",
    """states(round_no, id, label) AS (
      SELECT 0, id, id FROM vertices
      UNION ALL
      SELECT round_no + 1, dst, label FROM states JOIN heard ON src = id WHERE round_no < 10
      GROUP BY round_no, dst, label QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, label) = 1)""",
    """SELECT id, label AS community, count(*) OVER (PARTITION BY label) AS community_size
    FROM states WHERE round_no = 10""",
)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number, to distinguish the dense core of a component from its periphery."""
    return structure.core_numbers(Warehouse(spark, data_dir).numeric_graph)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strongly connected components."""
    return structure.strong_components(Warehouse(spark, data_dir).numeric_graph)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient, to distinguish cliques from hubs."""
    return structure.triangle_counts(Warehouse(spark, data_dir).numeric_graph)


TRIANGLE_COUNTS_SQL = sql.statement(
    sql.GRAPH_CTES,
    "rising AS (FROM neighbours WHERE src < dst)",
    """corners AS MATERIALIZED (
      SELECT unnest([a.src, a.dst, b.dst]) AS corner
      FROM rising a JOIN rising b ON b.src = a.dst JOIN rising c ON c.src = a.src AND c.dst = b.dst)""",
    """counted AS (
      SELECT id, (SELECT count(*) FROM neighbours WHERE src = id) AS neighbours,
        (SELECT count(*) FROM corners WHERE corner = id) AS triangles
      FROM vertices)""",
    "SELECT *, triangles / nullif(neighbours * (neighbours - 1) / 2, 0) AS clustering FROM counted",
)
