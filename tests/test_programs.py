from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ringtrace.operators import graph as graphs
from ringtrace.operators import rounds
from ringtrace.operators.adjacency import Adjacency
from ringtrace.operators.graph import BipartiteGraph, Graph
from ringtrace.operators.labels import (
    improved_labels,
    send_labels,
    aggregate_min_messages,
    min_value_program,
)
from ringtrace.operators.links import get_endpoints, add_reverse_edges, orient_edges
from ringtrace.operators.programs import (
    GraphProgram,
    gather_sum_apply,
    run_program,
    scatter_gather,
    vertex_centric,
)
from ringtrace.operators.views import edge_table, node_table, select_user_vertices
from ringtrace.plans.scratch import save
from tests import brute, samples
from tests.support import (
    NUMERIC_EDGE_SCHEMA,
    bag,
    keyed,
    measure_shuffled_rows,
    collect_tuples,
)


@pytest.fixture
def chain(frame):
    """Build the path graph 0 -> 1 -> ... -> 7, with vertex value = id and edge length = src + 1."""
    edges = frame(
        [(src, dst, dst) for src, dst in pairwise(range(8))],
        f"{NUMERIC_EDGE_SCHEMA}, length bigint",
    )
    return Graph(frame([(v, v) for v in range(8)], "id bigint, value bigint"), edges)


def test_program_converges_after_first_round_without_updates(chain, spark):
    result = run_program(chain, min_value_program(F.col("id")))
    assert (result.rounds, result.settled) == (8, True)
    assert keyed(result.rows.select("id", "value", "last_change")) == {
        v: (0, v) for v in range(8)
    }
    assert (
        result.rows.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_max_rounds_stops_program_before_convergence(chain):
    result = run_program(chain, min_value_program(F.col("id")), max_rounds=2)
    assert (result.rounds, result.settled) == (2, False)
    assert keyed(result.rows.select("id", "value")) == {
        v: max(0, v - 2) for v in range(8)
    }


def test_program_can_use_round_number_and_edge_columns(chain):
    program = GraphProgram(
        start=F.lit(0).cast("bigint"),
        message=lambda _, round_no: F.col("length") * round_no,
        combine=F.sum,
        update=lambda value, message, round_no: (
            value + message if round_no < 3 else value
        ),
    )
    result = run_program(chain, program, direction="in")
    assert (result.rounds, result.settled) == (3, True)
    assert keyed(result.rows.select("id", "value")) == {
        **{v: 3 * (v + 1) for v in range(7)},
        7: 0,
    }


def test_endpoint_missing_from_vertices_is_excluded_and_relays_no_messages(frame):
    graph = Graph(
        frame([(1,), (3,)], "id bigint"), frame([(1, 2), (2, 3)], NUMERIC_EDGE_SCHEMA)
    )
    result = run_program(graph, min_value_program(F.col("id")), "all", max_rounds=3)
    assert keyed(result.rows.select("id", "value")) == {1: 1, 3: 3}


def test_gather_receives_all_messages_including_duplicates(frame):
    vertices = frame([(1, 5), (2, 7), (3, 0)], "id bigint, value int")
    graph = Graph(vertices, frame([(1, 3), (1, 3), (2, 3)], NUMERIC_EDGE_SCHEMA))
    result = scatter_gather(
        graph,
        lambda value: value,
        F.collect_list,
        lambda _, messages: F.size(messages),
        max_rounds=2,
    )
    assert keyed(result.rows.select("id", "value")) == {1: 5, 2: 7, 3: 3}


def test_first_superstep_only_sends_messages(chain):
    def compute_hops_from_zero(value, message, superstep):
        if superstep == 1:
            return F.when(value == 0, 0), F.when(value == 0, 1)
        return message, message + 1

    result = vertex_centric(chain, compute_hops_from_zero, F.min, max_supersteps=4)
    assert (result.rounds, result.settled) == (4, False)
    assert keyed(result.rows) == {v: v if v < 4 else None for v in range(8)}


def test_round_shuffles_senders_but_not_edges(spark, chain):
    with Adjacency(chain.edges) as adjacency:
        messages = adjacency.follow(spark.range(3).selectExpr("id + 1 AS id"))
        assert len(messages.collect()) == 3
        plan = messages._jdf.queryExecution().executedPlan().toString()
    plan_above_edge_scan = plan[: plan.index("InMemoryTableScan")]
    assert (
        "SortMergeJoin" in plan_above_edge_scan
        and "Exchange" not in plan_above_edge_scan
    )


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffled row count of each DataFrame passed to `rounds.save`."""
    shuffled_row_counts = []

    def measure_and_save(df, **metrics):
        shuffled_row_counts.append(measure_shuffled_rows(df))
        return save(df, **metrics)

    monkeypatch.setattr(rounds, "save", measure_and_save)
    return shuffled_row_counts


@pytest.fixture
def pairs_and_a_tail(spark, frame):
    """Build edges for 20,000 paired vertices that converge in one round, plus a chain that takes nine."""
    pairs = spark.range(100, 20_100, 2).selectExpr("id AS src", "id + 1 AS dst")
    return pairs.union(frame(pairwise(range(10)), NUMERIC_EDGE_SCHEMA))


CONVERGED_TAIL_LABELS = dict.fromkeys(range(10), 0) | {
    vertex: vertex - vertex % 2 for vertex in range(100, 20_100)
}


def test_late_rounds_shuffle_only_the_frontier(pairs_and_a_tail, shuffles):
    result = run_program(
        Graph.from_links(pairs_and_a_tail), min_value_program(F.col("id")), "all"
    )
    assert (
        keyed(result.rows.select("id", "value")) == CONVERGED_TAIL_LABELS
        and result.rounds == 10
    )
    last_changes = keyed(
        result.rows.filter("id IN (3, 9, 100, 101)").select("id", "last_change")
    )
    assert last_changes == {3: 3, 9: 9, 100: 0, 101: 1}
    assert shuffles[0] > 100_000 and shuffles[1] < 100


def test_inactive_vertex_is_reactivated_by_smaller_label_from_distant_vertex(
    frame, tiny_tasks
):
    star_edges = [(1, leaf) for leaf in range(100, 160)]
    edges = [
        *pairwise([0, *range(40, 54), 1]),
        *star_edges,
        *pairwise([100, *range(2, 9)]),
    ]
    result = run_program(
        Graph.from_links(frame(edges, NUMERIC_EDGE_SCHEMA)),
        min_value_program(F.col("id")),
        "all",
        19,
    )
    current, previous = (brute.min_vertex_within_hops(edges, hops) for hops in (19, 18))
    assert keyed(result.rows.select("id", "value", "previous")) == {
        v: (current[v], previous[v]) for v in current
    }


def test_hub_edges_are_split_across_partitions(frame, tiny_tasks):
    with Adjacency(frame([("hub", str(i)) for i in range(200)])) as adjacency:
        rows_per_partition = bag(
            adjacency.follow(frame([("hub",)], "id string")).select(
                F.spark_partition_id()
            )
        )
    assert rows_per_partition.total() == 200 and len(rows_per_partition) > 1


def test_rejects_edge_column_that_collides_with_vertex_state(chain):
    with pytest.raises(ValueError, match="rename"):
        run_program(
            Graph(chain.vertices, chain.edges.toDF("src", "dst", "value")),
            min_value_program(F.col("id")),
        )


def test_orient_edges_rejects_unknown_direction(frame):
    with pytest.raises(ValueError, match="direction"):
        orient_edges(frame([]), "sideways")


def test_add_reverse_edges_keeps_duplicates_and_doubles_self_loops(frame):
    assert bag(add_reverse_edges(frame([("a", "b"), ("a", "b"), ("c", "c")]))) == {
        ("a", "b"): 2,
        ("b", "a"): 2,
        ("c", "c"): 2,
    }


@pytest.mark.parametrize(
    "src, dst, ends", [(True, False, "a"), (False, True, "b"), (False, False, "")]
)
def test_get_endpoints_returns_requested_sides(frame, src, dst, ends):
    assert collect_tuples(get_endpoints(frame([("a", "b")]), src, dst)) == [
        (endpoint,) for endpoint in ends
    ]


def test_user_projection_edge_counts_for_sample_links(frame):
    edge_counts = bag(
        BipartiteGraph.from_links(frame([*samples.LINKS, ("a", "b"), ("b", "c")]))
        .project_users()
        .edges
    )
    assert (edge_counts.total(), len(edge_counts)) == (26, 22)


def test_user_projection_is_complete_for_hub_with_duplicate_links(frame, tiny_tasks):
    link_counts = {f"u{i}": 1 for i in range(20)} | {"u0": 30, "u1": 2}
    links = frame(
        [(user, "hub") for user, count in link_counts.items() for _ in range(count)]
    )
    expected = {
        (a, b): link_counts[a] * link_counts[b]
        for a in link_counts
        for b in link_counts
        if a != b
    }
    assert bag(BipartiteGraph.from_links(links).project_users().edges) == expected


def test_node_table_splits_ids_into_name_and_type(frame):
    rings = frame(
        [("a", "r"), ("a:", "r"), ("a:b:c", "r"), (":b", "r")], "id string, ring string"
    )
    assert bag(node_table(rings).drop("ring")) == {
        ("a", None): 2,
        ("a", "b"): 1,
        ("", "b"): 1,
    }
    with pytest.raises(Exception, match="id without a type"):
        node_table(rings, strict=True).collect()


def test_edge_table_can_keep_types(frame):
    links = frame([("a:user", "1:card")])
    assert collect_tuples(edge_table(links)) + collect_tuples(
        edge_table(links, keep_types=True)
    ) == [("a", "1"), ("a:user", "1:card")]


def test_default_user_suffix_does_not_require_colon(frame):
    ids = frame([("x:superuser",), ("y:user",), ("user:card",)], "id string")
    assert (
        select_user_vertices(ids).count(),
        select_user_vertices(ids, ":user").count(),
    ) == (2, 1)


def test_hashed_labels_are_regenerated_on_collision(frame, monkeypatch):
    original_opaque_label = graphs.opaque_label
    monkeypatch.setattr(
        graphs, "opaque_label", lambda *args: original_opaque_label(*args).substr(1, 1)
    )
    labels = keyed(
        graphs.seed_hashed_labels(
            frame([(f"id{i}",) for i in range(20)], "id string"), "made-up key"
        )
    )
    assert len(set(labels.values())) == 20
