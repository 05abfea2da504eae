"""Test graph algorithms against brute-force results on multi-component graphs, with and without hub splitting."""

from itertools import pairwise

import pytest

from ringtrace.operators import betweenness
from ringtrace.operators.betweenness import compute_member_betweenness
from ringtrace.operators.cuts import find_cut_vertices
from ringtrace.operators.graph import Graph
from ringtrace.operators.paths import (
    find_nearest_sources,
    find_nearest_sources_with_leaves,
    reconstruct_paths,
)
from ringtrace.operators.structure import core_numbers, strong_components, vertex_rank
from ringtrace.plans.settings import ROWS_PER_TASK_CONF
from tests import brute
from tests.support import NUMERIC_EDGE_SCHEMA, keyed, settings, collect_tuples

LONG_CYCLE = [*pairwise([*range(-30, 0), -30]), (-8, -40)]
EDGES = brute.generate_mixed_graph(4) + brute.generate_small_graphs(4) + LONG_CYCLE
COMPONENT_BY_VERTEX = brute.components(EDGES)


@pytest.fixture
def graph(frame):
    return Graph.from_lists(
        frame([(v,) for v in [*COMPONENT_BY_VERTEX, 5]], "id bigint"),
        frame(EDGES, NUMERIC_EDGE_SCHEMA),
    )


def test_core_numbers(graph, either_size):
    assert keyed(core_numbers(graph)) == brute.cores(EDGES) | {5: 0}


def test_strong_components(graph, either_size):
    assert keyed(
        strong_components(graph).drop("component_size")
    ) == brute.strong_components(EDGES) | {5: 5}


def test_pagerank_with_split_hub(graph, tiny_tasks):
    successors = {
        v: {dst for src, dst in EDGES if src == v} for v in [*COMPONENT_BY_VERTEX, 5]
    }
    ranks = dict.fromkeys(successors, 1 / len(successors))
    for _ in range(3):
        targets = {v: successors[v] or successors.keys() for v in successors}
        contributions = {
            v: sum(ranks[u] / len(targets[u]) for u in successors if v in targets[u])
            for v in successors
        }
        ranks = {
            v: 0.15 / len(successors) + 0.85 * contributions[v] for v in successors
        }
    assert keyed(vertex_rank(graph, rounds=3)) == pytest.approx(ranks)


def routes(frame, edges, sources):
    return find_nearest_sources(edges, frame([(v,) for v in sources], "id bigint"))


def test_weighted_shortest_paths(frame, either_size):
    weighted_edges = [(*edge, 1 + n % 5) for n, edge in enumerate(EDGES)]
    sources = sorted(COMPONENT_BY_VERTEX)[::15]
    routes_df = routes(
        frame, frame(weighted_edges, f"{NUMERIC_EDGE_SCHEMA}, cost int"), sources
    )
    assert keyed(routes_df.drop("via")) == brute.nearest(weighted_edges, sources)


def test_shortest_paths_follow_edges_from_nearest_source(frame, either_size):
    sources = sorted(COMPONENT_BY_VERTEX)[::25]
    adjacency = brute.neighbours(EDGES)
    rows = collect_tuples(
        reconstruct_paths(routes(frame, frame(EDGES, NUMERIC_EDGE_SCHEMA), sources))
    )
    assert {row[0]: row[1:3] for row in rows} == brute.nearest(
        [(*edge, 1) for edge in EDGES], sources
    )
    for vertex, distance, source, _, path in rows:
        assert (path[0], path[-1], len(path)) == (source, vertex, distance + 1)
        assert all(dst in adjacency[src] for src, dst in pairwise(path))


@pytest.mark.parametrize("has_costs", [False, True], ids=["hops", "costs"])
def test_routes_include_leaves_pruned_before_iteration(frame, has_costs):
    # Source -50 is adjacent only to leaves, source -61 is itself a leaf, and source -70 is isolated.
    edges = [*EDGES, (-50, -51), (-50, -52), (-60, -61), (-60, -62)]
    sources = [*sorted(COMPONENT_BY_VERTEX)[::15], -50, -61]
    weighted_edges = [(*edge, 1 + has_costs * (n % 5)) for n, edge in enumerate(edges)]
    edges_df = (
        frame(weighted_edges, f"{NUMERIC_EDGE_SCHEMA}, cost int")
        if has_costs
        else frame(edges, NUMERIC_EDGE_SCHEMA)
    )
    actual = keyed(
        find_nearest_sources_with_leaves(
            edges_df, frame([(v,) for v in (*sources, -70)], "id bigint")
        )
    )
    assert {vertex: route[:2] for vertex, route in actual.items()} == brute.nearest(
        weighted_edges, sources
    )
    assert [actual[vertex][2] for vertex in (-50, -51, -60, -62)] == [
        -50,
        -50,
        -61,
        -60,
    ]


def make_string_id_graph(frame, members):
    edges = {
        (str(min(edge)), str(max(edge)), str(COMPONENT_BY_VERTEX[edge[0]]))
        for edge in EDGES
        if edge[0] != edge[1]
    }
    return (
        frame(edges, "src string, dst string, component string"),
        frame(
            [(str(v), str(COMPONENT_BY_VERTEX[v])) for v in members],
            "id string, component string",
        ),
    )


def test_cut_vertices(frame, either_size):
    members = {v for v in COMPONENT_BY_VERTEX if v % 4}
    expected = {str(v): pieces for v, pieces in brute.cuts(EDGES, members).items()}
    assert len(expected) > 2
    assert keyed(find_cut_vertices(*make_string_id_graph(frame, members))) == expected


def test_betweenness_is_exact_when_every_member_is_a_source(frame, either_size):
    expected = brute.betweenness(EDGES, set(sorted(COMPONENT_BY_VERTEX)[2:]))
    scores_df = compute_member_betweenness(
        *make_string_id_graph(frame, expected), sources=100, seed=0
    )
    assert keyed(scores_df.drop("component")) == pytest.approx(
        {str(v): score for v, score in expected.items()}
    )


def test_betweenness_batches_small_components_and_deduplicates_leaf_searches(
    spark, frame, monkeypatch
):
    edges = [(-1, leaf) for leaf in range(-101, -1)] + [
        (v, v + offset) for v in range(0, 900, 3) for offset in (1, 2)
    ]
    components = brute.components(edges)
    search_counts = []
    original_sweep = betweenness._sweep
    monkeypatch.setattr(
        betweenness,
        "_sweep",
        lambda network, df: search_counts.append(df.count())
        or original_sweep(network, df),
    )
    members_df = frame(components.items(), "id bigint, component bigint")
    with settings(spark, {ROWS_PER_TASK_CONF: "1000"}):
        scores_df = compute_member_betweenness(
            frame(edges, NUMERIC_EDGE_SCHEMA), members_df, sources=90, seed=0
        )
    assert keyed(scores_df.drop("component")) == dict.fromkeys(components, 0) | {
        hub: 1 for hub, _ in edges
    }
    assert search_counts == [301]
