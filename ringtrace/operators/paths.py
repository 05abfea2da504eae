"""Shortest paths in undirected graphs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import min_value_program
from ringtrace.operators.links import flag_recurring, get_endpoints
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.programs import run_program
from ringtrace.operators.waves import breadth_first_search
from ringtrace.plans.scratch import materialize, read_union, save
from ringtrace.plans.skew import skew_join


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, distance, source, via)`` for every endpoint reachable from ``sources`` (distinct ``id`` values).

    ``source`` is the nearest source, with ties broken by smallest id, and ``via`` is the next hop towards it
    (a source points to itself). Edge weights are the positive ``cost`` column if present, otherwise 1.
    """
    if "cost" in edges.columns:
        return _find_shortest_routes(
            materialize(edges.selectExpr("src", "dst", "bigint(cost)")), sources
        )
    with MessageNetwork(Graph.from_links(edges.select("src", "dst")), "all") as network:
        start = sources.selectExpr("id", "struct(id AS source, id AS via) AS step")
        bfs_result = breadth_first_search(
            network, start, {"step": "min(struct(step.source, src AS via))"}
        )
    return bfs_result.rows(edges.sparkSession).select("id", "distance", "step.*")


def find_nearest_sources_with_leaves(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run ``find_nearest_sources``, optimized for graphs where most ``dst`` are leaves (non-sources that occur once).

    No route passes through a leaf, so leaves are excluded from the rounds and one final join adds their last hop.
    """
    edges = edges.select(
        *(name for name in edges.columns if name in ("src", "dst", "cost"))
    )
    sources = materialize(sources.select("id"))
    core_edges, leaf_edges = split_off_leaves(edges, sources)
    core_routes = find_nearest_sources(core_edges, sources)
    leaf_distance = f"distance + {'bigint(cost)' if 'cost' in edges.columns else 1}"
    leaf_routes = skew_join(
        leaf_edges, core_routes.selectExpr("id AS src", "distance", "source"), "src"
    )
    return core_routes.union(
        leaf_routes.selectExpr("dst", leaf_distance, "source", "src")
    )


def split_off_leaves(
    edges: DataFrame, sources: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized edges that routes from ``sources`` may traverse, and the leaf edges.

    A leaf edge is one whose ``dst`` occurs nowhere else.
    """
    flagged = materialize(flag_recurring(edges, get_endpoints(edges).union(sources)))
    leaf_edges = flagged.filter("NOT may_recur")
    # A self-loop keeps a source in the graph even if all its neighbours are leaves.
    self_loops = (
        skew_join(leaf_edges, sources.toDF("src"), "src", "semi")
        .withColumn("dst", F.col("src"))
        .distinct()
    )
    return materialize(
        flagged.filter("may_recur").union(self_loops).drop("may_recur")
    ), leaf_edges.drop("may_recur")


def _find_shortest_routes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    def make_route(distance: Column, source: Column, via: Column) -> Column:
        return F.struct(
            distance.alias("distance"), source.alias("source"), via.alias("via")
        )

    def extend_route(route: Column, _: int) -> Column:
        return F.when(
            route.isNotNull(),
            make_route(
                route["distance"] + F.col("cost"), route["source"], F.col("src")
            ),
        )

    vertices = Graph.from_links(edges).vertices.join(
        sources.selectExpr("id", "true AS is_source"), "id", "left"
    )
    start = F.when(
        F.col("is_source"),
        make_route(F.lit(0).cast("bigint"), F.col("id"), F.col("id")),
    )
    program = replace(min_value_program(start), message=extend_route)
    routes = run_program(
        Graph(materialize(vertices), edges), program, "all", max_rounds=None
    ).rows
    return routes.filter("value IS NOT NULL").select("id", "value.*")


def reconstruct_paths(routes: DataFrame) -> DataFrame:
    """Add a ``path`` column to the output of ``find_nearest_sources``, listing the ids from the source to each vertex.

    Uses pointer doubling: each pass joins a partial path to the path of its start vertex, so a path of n hops takes
    log n passes. Only incomplete paths are rewritten.
    """
    columns = routes.columns
    incomplete_count = F.expr("count_if(start <> source)")
    initial_paths = routes.selectExpr(
        "*", "via AS start", "if(distance = 0, array(), array(id)) AS rest"
    )
    passes = [save(initial_paths, unfinished=incomplete_count)]
    while passes[-1].totals["unfinished"]:
        incomplete_paths = passes[-1].rows.filter("start <> source")
        all_paths = (
            read_union(passes).filter("start = source").unionByName(incomplete_paths)
        )
        prefixes = all_paths.selectExpr(
            "id AS start", "start AS earlier_start", "rest AS earlier"
        )
        extended_paths = skew_join(incomplete_paths, prefixes, "start").selectExpr(
            *columns, "earlier_start AS start", "concat(earlier, rest) AS rest"
        )
        passes.append(save(extended_paths, unfinished=incomplete_count))
    complete_paths = read_union(passes).filter("start = source")
    return complete_paths.selectExpr(*columns, "array_prepend(rest, source) AS path")
