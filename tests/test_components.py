from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ringtrace.operators import components, kernels, labels
from ringtrace.operators.components import (
    connected_components,
    connected_components_with_hops,
)
from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import (
    propagate_directed_labels,
    trace_label_changes,
    run_label_rounds,
    min_labels_within_hops,
)
from ringtrace.operators.programs import run_program
from ringtrace.operators.skeleton import LeafFoldedGraph
from ringtrace.plans.scratch import save
from ringtrace.plans.settings import ROWS_PER_TASK_CONF
from ringtrace.sources.synthetic import generate_links
from tests import brute, samples
from tests.support import NUMERIC_EDGE_SCHEMA, keyed, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def sample_graph(frame):
    return Graph(
        frame([(v,) for v in samples.VERTICES], "id bigint"),
        frame(samples.EDGES, NUMERIC_EDGE_SCHEMA),
    )


def test_sample_links_form_two_rings(frame):
    rings = keyed(connected_components(frame(samples.LINKS)))
    assert Counter(rings.values()) == {"0162-1:handy": 38, "0162-10:handy": 11}


def test_empty_input_returns_no_components(frame):
    result = connected_components(frame([]))
    assert (result.dtypes, result.count()) == (
        [("id", "string"), ("component", "string")],
        0,
    )


def test_ids_excluded_from_output_still_connect_and_label_components(frame):
    result = connected_components(
        frame([("b", "a"), ("c", "a"), ("c", "d")]), only=F.col("is_src")
    )
    assert keyed(result) == {"b": "a", "c": "a"}


def test_generated_users_form_separate_components(spark):
    rings = keyed(connected_components(generate_links(spark.range(500))))
    assert Counter(Counter(rings.values()).values()) == {6: 500}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_long_ordered_chain_and_hub_contract_in_few_levels(spark, frame, adaptive):
    edges = [
        *pairwise(range(3000)),
        *((9999, spoke) for spoke in range(5000, 6500)),
        *brute.generate_mixed_graph(1),
    ]
    levels = []

    def save_level(df, **totals):
        levels.append(save(df, **totals))
        return levels[-1]

    with settings(
        spark,
        {
            ROWS_PER_TASK_CONF: "200",
            "spark.sql.adaptive.enabled": adaptive,
            **NO_COALESCE_CONF,
        },
    ):
        assert keyed(
            connected_components(frame(edges, NUMERIC_EDGE_SCHEMA), keep=save_level)
        ) == brute.components(edges)
    assert 2 < len(levels) < 9


def test_hop_counts_are_upper_bounds_on_shortest_paths(spark, frame):
    edges = [*pairwise(range(120)), *brute.generate_mixed_graph(5)]
    with settings(spark, {ROWS_PER_TASK_CONF: "30", **NO_COALESCE_CONF}):
        actual = keyed(
            connected_components_with_hops(frame(edges, NUMERIC_EDGE_SCHEMA))
        )
    adjacency = brute.neighbours(edges)
    assert {v: row[0] for v, row in actual.items()} == brute.components(edges)
    assert all(
        hops >= brute.shortest_distances(adjacency, component)[v]
        for v, (component, hops, _) in actual.items()
    )
    assert {v for v, row in actual.items() if row[2]} == {src for src, _ in edges}


@pytest.mark.parametrize("hops", [2, 9])
def test_round_limit_returns_min_id_within_hops(frame, either_size, hops):
    edges = brute.generate_mixed_graph(2)
    labelling = min_labels_within_hops(frame(edges, NUMERIC_EDGE_SCHEMA), hops)
    expected = brute.min_vertex_within_hops(edges, hops)
    assert keyed(labelling.labels) == expected
    assert labelling.settled == (expected == brute.components(edges)) == (hops == 9)


def test_labels_and_pending_changes_after_one_round(sample_graph):
    rows = keyed(run_label_rounds(sample_graph, 1))
    assert [rows[v][0] for v in samples.VERTICES] == [
        1,
        1,
        2,
        2,
        3,
        6,
        6,
        8,
        8,
        8,
        5,
        11,
        10,
        9,
        1,
        1,
    ]
    assert [v for v in samples.VERTICES if rows[v][1]] == [3, 4, 5, 11, 12, 13, 14]


@pytest.mark.parametrize("budget", ["4", "1000"])
def test_labels_by_direction(spark, sample_graph, budget):
    with settings(spark, {ROWS_PER_TASK_CONF: budget}):
        rows = keyed(propagate_directed_labels(sample_graph))
    forward, backward, undirected = zip(*(rows[v] for v in samples.VERTICES))
    assert forward == (1, 1, 1, 1, 1, 6, 6, 8, 8, 8, 1, 1, 8, 8, 1, 16)
    assert backward == (*range(1, 16), 1)
    assert undirected == (1, 1, 1, 1, 1, 6, 6, 8, 8, 8, 1, 1, 8, 8, 1, 1)


@pytest.mark.parametrize("hops", [0, 3])
def test_round_limited_propagation_labels_all_directions_in_one_run(
    frame, hops, monkeypatch
):
    edges = brute.generate_small_graphs(hops)
    calls = []
    monkeypatch.setattr(
        labels, "run_program", lambda *args: calls.append(1) or run_program(*args)
    )
    forward, backward = (
        brute.min_vertex_within_hops(
            [edge[::direction] for edge in edges], hops, directed=True
        )
        for direction in (1, -1)
    )
    undirected = brute.min_vertex_within_hops(edges, hops)
    actual = keyed(
        propagate_directed_labels(
            Graph.from_links(frame(edges, NUMERIC_EDGE_SCHEMA)), max_rounds=hops
        )
    )
    assert (actual, len(calls)) == (
        {v: (forward[v], backward[v], undirected[v]) for v in undirected},
        1,
    )
    assert (
        keyed(min_labels_within_hops(frame(edges, NUMERIC_EDGE_SCHEMA), hops).labels)
        == undirected
    )


def test_replaying_label_changes_reconstructs_each_round(frame, tiny_tasks):
    edges = brute.generate_mixed_graph(3) + brute.generate_small_graphs(3)
    changes = sorted(
        collect_tuples(trace_label_changes(frame(edges, NUMERIC_EDGE_SCHEMA))),
        key=lambda change: change[2],
    )
    for rounds in range(9):
        assert {
            v: label for v, label, change_round in changes if change_round <= rounds
        } == brute.min_vertex_within_hops(edges, rounds)


def test_leaf_folding_preserves_degrees_and_component_labels(frame):
    folded_graph = LeafFoldedGraph(frame(samples.LINKS))
    adjacency = brute.neighbours(samples.LINKS)
    degrees = keyed(folded_graph.vertices.select("id", "degree"))
    assert degrees == {
        v: len(neighbours) for v, neighbours in adjacency.items() if len(neighbours) > 1
    }
    assert (
        keyed(folded_graph.components).items()
        <= brute.components(samples.LINKS).items()
    )


def test_large_partition_is_merged_in_small_blocks(spark, frame, monkeypatch):
    edges = [
        *pairwise(range(1000, 3000)),
        *((9999, spoke) for spoke in range(5000, 6500)),
        *brute.generate_mixed_graph(1),
    ]
    original_kernel = kernels.pieces

    def size_limited_kernel(block, measure):
        if len(block.src) > 500:
            raise MemoryError(f"a block of {len(block.src)} edges")
        return original_kernel(block, measure)

    monkeypatch.setattr(kernels, "pieces", size_limited_kernel)
    monkeypatch.setattr(kernels, "BLOCK_BYTES", 20_000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert keyed(
            connected_components(frame(edges * 2, NUMERIC_EDGE_SCHEMA))
        ) == brute.components(edges)


def test_few_wide_bridge_rows_trigger_extra_contraction_level(
    spark, frame, monkeypatch
):
    edges = list(pairwise(f"{n:0500}" for n in range(300)))
    levels = []

    def save_level(df, **totals):
        levels.append(save(df, **totals))
        return levels[-1]

    monkeypatch.setattr(components, "_LAST_LEVEL_BYTES", 100_000)
    with settings(spark, NO_COALESCE_CONF):
        assert keyed(
            connected_components(frame(edges), keep=save_level)
        ) == brute.components(edges)
    assert levels[0].totals["bridges"] > 100 >= levels[-1].totals["bridges"]


def test_many_narrow_bridge_rows_trigger_extra_contraction_level(
    spark, frame, monkeypatch
):
    edges, levels = list(pairwise(range(6000))), []

    def save_level(df, **totals):
        levels.append(save(df, **totals))
        return levels[-1]

    monkeypatch.setattr(components, "_LAST_LEVEL_BYTES", 100_000)
    with settings(spark, NO_COALESCE_CONF):
        assert keyed(
            connected_components(frame(edges, NUMERIC_EDGE_SCHEMA), keep=save_level)
        ) == dict.fromkeys(range(6000), 0)
    assert levels[0].totals["bridges"] > 1500 >= levels[-1].totals["bridges"]
