"""Structural graph metrics: degrees, triangles, k-cores, strongly connected components and PageRank."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.components import components_with_sizes
from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import propagate_directed_labels
from ringtrace.operators.links import (
    restrict_links_to_ids,
    get_endpoints,
    to_simple_edges,
)
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.rounds import run_rounds
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, with_group_totals


def degrees(graph: Graph) -> DataFrame:
    """Return ``(id, out_degree, in_degree, all_degree)``, counting distinct neighbours and ignoring self-loops."""
    pairs = (
        graph.edges.filter("src <> dst")
        .groupBy(F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high"))
        .agg(F.expr("max(int(src < dst)) AS up"), F.expr("max(int(src > dst)) AS down"))
    )
    endpoints = pairs.selectExpr(
        "stack(2, low, up, down, 1, high, down, up, 1) AS (id, leaving, entering, either)"
    )
    by_vertex = endpoints.union(graph.vertices.selectExpr("id", "0", "0", "0")).groupBy(
        "id"
    )
    return by_vertex.sum("leaving", "entering", "either").toDF(
        "id", "out_degree", "in_degree", "all_degree"
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return the degree histogram as ``(direction, degree, vertices)``, including degree 0."""
    unpivot = "stack(3, 'out', out_degree, 'in', in_degree, 'all', all_degree) AS (direction, degree)"
    return (
        degrees(graph)
        .selectExpr(unpivot)
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("vertices"))
    )


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``(id, neighbours, triangles, clustering)``; clustering is null with fewer than two neighbours.

    Edges are oriented towards their higher-degree endpoint. This keeps the adjacency lists of hubs short and bounds
    every list by ``sqrt(2 * edges)``. Each triangle is found exactly once, by intersecting two lists.
    """
    edges = materialize(to_simple_edges(graph.edges))
    vertex_degrees = materialize(
        get_endpoints(edges).groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    oriented = (
        Graph(vertex_degrees, edges)
        .triplets()
        .selectExpr(
            "if(src_neighbours <= dst_neighbours, src, dst) AS src",
            "if(src_neighbours <= dst_neighbours, dst, src) AS dst",
        )
    )
    adjacency = oriented.groupBy("src").agg(F.collect_list("dst").alias("above"))
    triangle_vertices = (
        skew_join(
            adjacency.selectExpr("src", "above", "explode(above) AS dst"),
            adjacency.toDF("dst", "dst_above"),
            "dst",
        )
        .selectExpr("src", "dst", "explode(array_intersect(above, dst_above)) AS third")
        .selectExpr(
            "explode(array(src, dst, third)) AS id",
            "0L AS neighbours",
            "1L AS triangles",
        )
    )
    counts = triangle_vertices.union(vertex_degrees.selectExpr("*", "0L")).union(
        graph.vertices.selectExpr("id", "0L", "0L")
    )
    totals = (
        counts.groupBy("id")
        .sum("neighbours", "triangles")
        .toDF("id", "neighbours", "triangles")
    )
    return totals.selectExpr(
        "*", "try_divide(2D * triangles, neighbours * (neighbours - 1D)) AS clustering"
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, core)``, where ``core`` is the largest k for which the vertex belongs to a k-core."""
    cores = _compute_cores_iteratively(materialize(to_simple_edges(graph.edges)))
    return graph.vertices.join(cores, "id", "left").selectExpr(
        "id", "coalesce(core, 0) AS core"
    )


def _compute_cores_iteratively(edges: DataFrame) -> DataFrame:
    """Start each core estimate at the degree and repeatedly lower it to the h-index of the neighbours' estimates.

    Each vertex keeps a histogram of its neighbours' estimates, so only vertices whose estimate decreased send updates:
    -1 for the old value and +1 for the new one. The histogram size is bounded by the number of distinct degrees.
    """
    vertex_degrees = materialize(get_endpoints(edges).groupBy("id").count())
    initial_state = vertex_degrees.selectExpr(
        "id",
        "count AS core",
        "0L AS previous",
        "CAST(map() AS map<bigint, bigint>) AS tally",
    )
    state_aggs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in ("core", "tally", "idle")
    ]
    deltas = "if(is_own, map(0L, 0L), map(core, 1L, previous, -1L))"
    histogram = "map_zip_with(tally, news, (estimate, old, new) -> coalesce(old, 0) + coalesce(new, 0))"
    h_index = """aggregate(sort_array(map_entries(tally), false), (0L AS voters, 0L AS best), (so_far, next) ->
        (so_far.voters + next.value, greatest(so_far.best, least(next.key, so_far.voters + next.value)))).best"""

    with MessageNetwork(
        Graph(vertex_degrees, edges.select("src", "dst")), "all"
    ) as network:

        def update_cores(state: DataFrame, round_no: int) -> DataFrame:
            messages = network.send(state, "idle = 0").selectExpr(
                "dst AS id",
                f"explode({deltas}) AS (estimate, votes)",
                *(
                    f"if(is_own, {name}, NULL) AS {name}"
                    for name in ("core", "tally", "idle")
                ),
            )
            # Pre-aggregate so that a hub collects one row per estimate rather than one per neighbour.
            by_vertex = (
                messages.groupBy("id", "estimate")
                .agg(F.sum("votes").alias("votes"), *state_aggs)
                .groupBy("id")
            )
            inbox = by_vertex.agg(
                F.expr("map_from_entries(collect_list((estimate, votes))) AS news"),
                *state_aggs,
            )
            return (
                network.wake(inbox, ["core", "tally"], round_no)
                .selectExpr(
                    "id",
                    "core AS previous",
                    "idle",
                    f"map_filter({histogram}, (_, n) -> n > 0) AS tally",
                )
                .selectExpr("*", f"{h_index} AS core")
                .selectExpr(
                    "id",
                    "core",
                    "previous",
                    "tally",
                    "if(core = previous, idle + 1, 0) AS idle",
                )
            )

        return run_rounds(
            initial_state, update_cores, None, rest=network.rest
        ).rows.selectExpr("id", "int(core)")


def strong_components(graph: Graph) -> DataFrame:
    """Return the strongly connected components as ``(id, component, component_size)``.

    Each phase colours a vertex by its minimum-rank ancestor and descendant. If these are the same vertex, it identifies
    the component. An edge between different colours cannot be on a cycle. Ranks are pseudorandom, so the remaining
    edges split into much smaller components regardless of id order.
    """
    remaining_edges = graph.edges.select("src", "dst").filter("src <> dst")
    resolved = []
    for phase in count():
        edges = save(_trim_dead_ends(materialize(remaining_edges)))
        if not edges.count:
            break
        rank = F.expr(f"struct(xxhash64({phase}, id) AS draw, id)")
        colours = propagate_directed_labels(
            Graph.from_links(edges.rows), ("out", "in"), max_rounds=None, start=rank
        )
        colours = materialize(
            colours.selectExpr(
                "id", "label_out.id AS ancestor", "label_in.id AS descendant"
            )
        )
        resolved.append(
            colours.filter("ancestor = descendant").select("id", "ancestor")
        )
        unresolved = Graph(
            colours.filter("ancestor <> descendant"), edges.rows
        ).triplets()
        remaining_edges = unresolved.filter(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        )
        remaining_edges = remaining_edges.select("src", "dst")
    members = reduce(
        lambda acc, df: acc.union(df),
        resolved,
        remaining_edges.toDF("id", "ancestor").limit(0),
    )
    labelled = with_group_totals(members, "ancestor", component=F.min("id"))
    return components_with_sizes(graph.vertices, labelled.select("id", "component"))


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    return restrict_links_to_ids(
        edges,
        get_endpoints(edges, dst=False).intersect(get_endpoints(edges, src=False)),
    )


def vertex_rank(graph: Graph, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Return ``(id, score)`` after exactly ``rounds`` PageRank rounds, redistributing dangling mass uniformly.

    The uniform correction added in each round depends on a global aggregate, which would require an action
    per round. Scores are linear in these corrections, so the rounds instead propagate one unit of mass
    per vertex, and the corrections are computed and applied at the end.
    """
    edges = with_group_totals(
        graph.edges.select("src", "dst"), "src", out_degree=F.count("*")
    )
    with MessageNetwork(Graph(graph.vertices, edges), "out") as network:

        def propagate_flow(state: DataFrame, round_no: int) -> DataFrame:
            flow_cols = [f"flow_{age}" for age in range(round_no)]
            inbox = network.exchange(
                state,
                round_no,
                "true",
                F.expr(f"{flow_cols[-1]} / out_degree"),
                F.sum,
                flow_cols,
            )
            return inbox.selectExpr(
                *state.columns, f"{damping}D * coalesce(combined, 0) AS flow_{round_no}"
            )

        flows = run_rounds(
            graph.vertices.selectExpr("id", "1D AS flow_0"), propagate_flow, rounds
        ).rows.drop("last_change")

    mass = flows.selectExpr(
        *(f"coalesce(sum({flow_col}), 1)" for flow_col in flows.columns[1:])
    ).first()
    # Corrections are ordered newest first; each restores the total score to 1.
    corrections: list[float] = []
    for _ in mass:
        retained_mass = sum(
            correction * mass[age] for age, correction in enumerate(corrections, 1)
        )
        corrections.insert(0, (1 - retained_mass) / mass[0])
    score = " + ".join(
        f"{correction!r}D * flow_{age}" for age, correction in enumerate(corrections)
    )
    return flows.selectExpr("id", f"{score} AS score")
