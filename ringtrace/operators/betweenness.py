"""Betweenness centrality: the fraction of shortest paths between other members that pass through a vertex."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.graph import Graph
from ringtrace.operators.links import (
    get_endpoints,
    add_reverse_edges,
    exclude_links_by_ids,
)
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.numbering import Numbering
from ringtrace.operators.rounds import ROUNDS_PER_SAVE
from ringtrace.operators.waves import breadth_first_search
from ringtrace.plans.scratch import SavedTable, materialize, read_union, save
from ringtrace.plans.settings import (
    rows_per_task,
    get_shuffle_partitions,
    estimate_task_count,
)
from ringtrace.plans.skew import skew_join, top_per_group, with_group_totals

_FEWEST_SOURCES_PER_SWEEP = 32


def compute_member_betweenness(
    edges: DataFrame, members: DataFrame, sources: int, seed: int
) -> DataFrame:
    """Return ``(id, component, score)``: each member's mean share of the shortest paths between two other members.

    ``edges`` is a simple graph, and ``members`` is ``(id, component)`` for a subset of its vertices,
    with at least three rows per component. Components of up to ``sources`` members are scored exactly.
    Larger ones use the paths from that many randomly sampled members to all others. The estimate is unbiased
    and has a standard error below ``0.5 / sqrt(sources)``.

    All paths from a leaf member pass through its only neighbour, its *host*, so leaves are pruned before searching.
    The host counts them in ``targets`` and runs a single search whose ``weight`` is the number of sampled sources
    it represents.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("src", "dst"))
    numbering = Numbering(get_endpoints(edges))
    sampled = top_per_group(
        members, "component", [F.xxhash64(F.lit(seed), "id"), "id"], sources
    )
    member_info = with_group_totals(members, "component", size=F.count("*")).join(
        sampled.select("id", "place"), "id", "left"
    )
    member_info = save(
        numbering.encode(member_info.selectExpr("*", "id AS member"), "id")
    )

    arcs = materialize(add_reverse_edges(numbering.encode(edges, "src", "dst")))
    vertices = arcs.groupBy(F.expr("src AS id")).agg(
        F.expr("if(count(1) = 1, min(dst), NULL) AS host")
    )
    vertices = materialize(vertices)
    hosts = member_info.rows.join(vertices, "id").groupBy(
        F.expr("coalesce(host, id) AS id"), "component"
    )
    host_aggs = map(
        F.expr, ["count(1) AS targets", "count(place) AS weight", "min(place) AS place"]
    )
    hosts = materialize(hosts.agg(*host_aggs))
    arcs = exclude_links_by_ids(arcs, vertices.filter("host IS NOT NULL"))
    arcs = skew_join(arcs, hosts.selectExpr("id AS src", "targets"), "src", "left")

    num_batches, num_partitions = _plan_search_batches(
        hosts, numbering.size / max(member_info.count, 1)
    )
    with MessageNetwork(
        Graph(vertices.filter("host IS NULL"), arcs), "out", num_partitions
    ) as network:
        batch_filters = (
            f"weight > 0 AND pmod(xxhash64(id), {num_batches}) = {batch_id}"
            for batch_id in range(num_batches)
        )
        batch_results = [
            _sweep(network, hosts.filter(batch_filter))
            for batch_filter in batch_filters
        ]

    num_sources = f"least(size, {sources})"
    is_source = "int(place IS NOT NULL)"
    from_leaves = f"(weight - {is_source}) * (size - 2)"
    to_leaves = f"({num_sources} - weight) * (targets - 1)"
    mean_share = f"try_divide(coalesce(share, 0) + {from_leaves} + {to_leaves}, ({num_sources} - {is_source}) * (size - 2))"
    totals = (
        read_union(batch_results, spark)
        .groupBy("id")
        .agg(F.sum("share").alias("share"))
    )
    scored = member_info.rows.join(
        hosts.select("id", "targets", "weight"), "id", "left"
    ).join(totals, "id", "left")
    return scored.selectExpr(
        "member AS id", "component", f"least(1, coalesce({mean_share}, 0)) AS score"
    )


def _plan_search_batches(
    hosts: DataFrame, vertices_per_member: float
) -> tuple[int, int]:
    """Return the number of batches needed to fit all searches on the cluster, and the partitions per batch.

    A search produces one row per vertex of its own component only. Each extra batch repeats all rounds, and most
    rounds shuffle few rows, so partitions are capped at the core count unless the row count requires more.
    """
    spark = hosts.sparkSession
    counts = hosts.groupBy("component").agg(
        F.count("*").alias("hosts"), F.count("place").alias("searches")
    )
    num_pairs, max_searches = counts.selectExpr(
        "coalesce(sum(hosts * searches), 1)", "coalesce(max(searches), 1)"
    ).first()
    num_rows = num_pairs * max(vertices_per_member, 1)
    row_budget = rows_per_task(spark)
    num_batches = max(
        math.ceil(
            min(
                num_rows / (get_shuffle_partitions(spark) * row_budget),
                max_searches / _FEWEST_SOURCES_PER_SWEEP,
            )
        ),
        1,
    )
    num_rows = math.ceil(num_rows / num_batches)
    return num_batches, min(
        estimate_task_count(spark, num_rows),
        max(spark.sparkContext.defaultParallelism, math.ceil(num_rows / row_budget)),
    )


def _sweep(network: MessageNetwork, sources: DataFrame) -> SavedTable:
    """Count shortest paths from the sources, then back-propagate their shares level by level (Brandes' algorithm).

    A source's ``place`` within its component identifies its search. Once a row has propagated its share, it moves
    to place 0, which accumulates the vertex's shares across all searches.
    """
    initial_state = sources.selectExpr("id", "place", "weight", "1D AS paths")
    bfs_levels = breadth_first_search(
        network,
        initial_state,
        {"weight": "max(weight)", "paths": "sum(paths)"},
        by=["place"],
    )
    state = bfs_levels.at(bfs_levels.depth).selectExpr(
        *initial_state.columns, "0D AS share"
    )
    checkpoints = []
    for distance in reversed(range(max(bfs_levels.depth, 1))):
        messages = network.send(state, "place > 0").selectExpr(
            "dst AS id",
            "if(is_own, 0, place) AS place",
            "weight",
            "if(is_own, 1D, NULL) AS paths",
            "if(is_own, share, (weight * coalesce(targets, 0) + share) / paths) AS owed",
        )
        predecessors = (
            bfs_levels.at(distance)
            .filter("distance > 0")
            .selectExpr(*initial_state.columns, "0D")
        )
        aggs = map(
            F.expr,
            [
                "max(weight) AS weight",
                "max(paths) AS paths",
                "max(paths) * sum(owed) AS share",
            ],
        )
        state = (
            messages.filter("owed > 0")
            .union(predecessors)
            .groupBy("id", "place")
            .agg(*aggs)
            .filter("paths IS NOT NULL")
        )
        if distance % ROUNDS_PER_SAVE == 0:
            checkpoints.append(save(state))
            state = checkpoints[-1].rows
    for table in (bfs_levels, *checkpoints[:-1]):
        table.discard()
    return checkpoints[-1]
