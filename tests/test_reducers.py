"""Tests for custom message reducers and for resuming graph programs from checkpoints."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ringtrace.analytics import exposure
from ringtrace.analytics.exposure import nearest_fraud_users
from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import run_label_rounds, min_value_program
from ringtrace.operators.programs import (
    gather_sum_apply,
    run_program,
    scatter_gather,
    vertex_centric,
)
from ringtrace.operators.reducers import Reducer, top_k_per_key
from ringtrace.plans.progress import (
    CheckpointMismatchError,
    Progress,
    Stopped,
    signature,
)
from ringtrace.plans.settings import ROWS_PER_TASK_CONF
from tests import brute
from tests.support import NUMERIC_EDGE_SCHEMA, keyed, settings, collect_tuples


def gcd(one, other):
    def euclid_step(pair, _):
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(92)), F.array(one, other), euclid_step
    )[0]


def test_custom_reducer_matches_brute_force_on_hub_split_across_tasks(
    frame, tiny_tasks
):
    rng = random.Random(0)
    edges = [*brute.generate_mixed_graph(6), *((spoke, 0) for spoke in range(1, 300))]
    values = {
        vertex: 6 * math.prod(rng.choices([2, 3, 5, 7], k=12))
        for vertex in brute.components(edges)
    }
    graph = Graph(
        frame(values.items(), "id bigint, value bigint"),
        frame(edges, NUMERIC_EDGE_SCHEMA),
    )
    result = gather_sum_apply(
        graph, lambda value: value, Reducer(gcd), gcd, max_rounds=2
    )
    for _ in range(2):
        values = {
            v: math.gcd(value, *(values[src] for src, dst in edges if dst == v))
            for v, value in values.items()
        }
    assert (
        keyed(result.rows.select("id", "value")) == values
        and len(set(values.values())) > 20
    )


def test_hub_messages_are_reduced_exactly_once_across_partitions(spark):
    def merge(one, other):
        partition_ids = F.array_distinct(
            F.concat(one["tasks"], other["tasks"], F.array(F.spark_partition_id()))
        )
        return F.struct(
            (one["total"] + other["total"]).alias("total"), partition_ids.alias("tasks")
        )

    vertices = spark.range(2001).selectExpr(
        "id", "struct(id AS total, CAST(array() AS array<int>) AS tasks) AS value"
    )
    graph = Graph(
        vertices, spark.range(6000).selectExpr("1 + id % 2000 AS src", "0L AS dst")
    )
    with settings(spark, {ROWS_PER_TASK_CONF: "10000"}):
        result = scatter_gather(
            graph,
            lambda value: value,
            Reducer(merge),
            lambda _, message: message,
            "out",
            1,
            parallelism=5,
        )
    hub_value = result.rows.filter("id = 0").first().value
    assert (hub_value.total, sorted(hub_value.tasks)) == (
        3 * sum(range(2001)),
        list(range(5)),
    )


def test_combiner_can_merge_maps(frame):
    def compute(value, counts, superstep):
        return (
            (value, F.create_map(value, F.lit(1)))
            if superstep == 1
            else (counts[7], F.when(F.lit(False), counts))
        )

    merge_counts = Reducer(
        lambda one, other: F.map_zip_with(
            one, other, lambda _, a, b: F.coalesce(a + b, a, b)
        )
    )
    vertices = frame([(1, 7), (2, 7), (3, 8), (4, 0)], "id bigint, value int")
    graph = Graph(
        vertices, frame([(1, 4), (1, 4), (2, 4), (3, 4)], NUMERIC_EDGE_SCHEMA)
    )
    assert keyed(
        vertex_centric(graph, compute, merge_counts, max_supersteps=3).rows
    ) == {1: 7, 2: 7, 3: 8, 4: 3}


def test_nearest_fraud_users_matches_brute_force_shortest_paths(frame):
    links = brute.generate_skewed_links(3) + list(
        pairwise(["u1:user", *(f"c{i}:user" for i in range(7))])
    )
    fraud_users = ["u2:user", "u11:user", "u30:user", "c5:user", "clone3:user"]
    adjacency = brute.neighbours(links)
    reports = [
        (user, "fraud")
        for user in (*fraud_users, fraud_users[0], "a1:mail", "unlinked:user", None)
    ] + [("u3:user", None)]
    result = nearest_fraud_users(
        frame(links), frame(reports, "user_id string, verdict string"), max_hops=4
    )
    distances = {
        user: brute.shortest_distances(adjacency, user) for user in fraud_users
    }
    assert Counter(collect_tuples(result)) == Counter(
        (vertex, rank, user, hops)
        for vertex in adjacency
        for rank, (hops, user) in enumerate(
            sorted((distances[user].get(vertex, 99), user) for user in fraud_users)[:3],
            start=1,
        )
        if hops <= 4
    )


def test_fraud_search_prunes_leaves_and_fraud_free_rings_before_iterating(
    frame, monkeypatch
):
    cards = [f"{i}:card" for i in range(50)]
    captured_graphs = []
    links = [
        ("f:user", "x:mail"),
        ("u:user", "x:mail"),
        *(("u:user", card) for card in cards),
        ("g:user", "y:mail"),
    ]
    links += [
        ("self:user", "self:user"),
        *((f"clean{i}:user", "z:post") for i in range(50)),
    ]
    reports = frame(
        [(f"{name}:user", "fraud") for name in ("f", "g", "self")],
        "user_id string, verdict string",
    )
    monkeypatch.setattr(
        exposure,
        "run_program",
        lambda graph, *args: captured_graphs.append(graph) or run_program(graph, *args),
    )
    assert keyed(nearest_fraud_users(frame(links), reports, max_hops=3)) == {
        **{
            vertex: (1, "f:user", hops)
            for hops, vertex in enumerate(["f:user", "x:mail", "u:user"])
        },
        **dict.fromkeys(cards, (1, "f:user", 3)),
        **{
            "g:user": (1, "g:user", 0),
            "y:mail": (1, "g:user", 1),
            "self:user": (1, "self:user", 0),
        },
    }
    assert [
        (graph.vertices.count(), graph.edges.count()) for graph in captured_graphs
    ] == [(5, 2)]


def test_resumed_fraud_search_reuses_checkpointed_rings_and_rejects_changed_links(
    spark, frame, tmp_path, monkeypatch
):
    def run(links, should_stop=None):
        reports = frame([("0:user", "fraud")], "user_id string, verdict string")
        return nearest_fraud_users(
            frame(links),
            reports,
            1,
            7,
            progress=Progress(spark, str(tmp_path), should_stop),
        )

    chain = [f"{i}:user" for i in range(9)]
    with pytest.raises(Stopped):
        run(pairwise(chain), lambda _: True)
    monkeypatch.delattr(exposure, "split_off_leaves")
    assert keyed(run(pairwise(chain))) == {
        vertex: (1, "0:user", hops) for hops, vertex in enumerate(chain[:8])
    }
    with pytest.raises(CheckpointMismatchError):
        run([*pairwise(chain), ("3:user", "new:card")])


@pytest.fixture
def star_behind_a_chain(frame):
    """Build a chain ending in a star that becomes inactive long before the minimum id arrives and reactivates it."""
    edges = [
        *pairwise([0, *range(40, 53), 1]),
        *((1, leaf) for leaf in range(100, 160)),
    ]
    return Graph.from_links(frame(edges, NUMERIC_EDGE_SCHEMA))


def test_run_resumed_after_every_checkpoint_matches_uninterrupted_run(
    spark, star_behind_a_chain, tmp_path, tiny_tasks
):
    def run(checkpoint_store=None):
        return run_program(
            star_behind_a_chain,
            min_value_program(F.col("id")),
            "all",
            progress=checkpoint_store,
        )

    # Simulate a partial checkpoint left by a crash mid-write.
    (tmp_path / "table-torn").mkdir()
    (tmp_path / "table-torn" / "part-0.parquet").write_text("half written")
    stopped_rounds = []
    for _ in range(3):
        with pytest.raises(Stopped):
            run(
                Progress(
                    spark,
                    str(tmp_path),
                    lambda round_no: stopped_rounds.append(round_no) or True,
                )
            )
    resumed, uninterrupted = (
        run(checkpoint_store := Progress(spark, str(tmp_path), lambda _: True)),
        run(),
    )
    assert stopped_rounds == [6, 12, 18] and "resting" in checkpoint_store.recall(12)
    assert (keyed(resumed.rows), resumed.rounds, resumed.settled) == (
        keyed(uninterrupted.rows),
        16,
        True,
    )
    assert keyed(resumed.rows)[159] == (0, 0, 15)


def test_checkpoint_retains_one_state_table_and_rejects_mismatched_run(
    spark, frame, star_behind_a_chain, tmp_path
):
    checkpoint_store = Progress(spark, str(tmp_path))
    assert keyed(run_label_rounds(star_behind_a_chain, 7, progress=checkpoint_store))[
        47
    ] == (1, True)
    assert len(list(tmp_path.glob("table-*"))) == 1
    modified_graph = Graph(
        star_behind_a_chain.vertices, star_behind_a_chain.edges.filter("src <> 45")
    )
    for run_args in (
        (modified_graph, 7, "all"),
        (star_behind_a_chain, 7, "in"),
        (star_behind_a_chain, 2, "all"),
    ):
        with pytest.raises(CheckpointMismatchError):
            run_label_rounds(*run_args, checkpoint_store)


def test_checkpoint_rejects_changed_program_but_accepts_rebuilt_expressions(
    spark, frame, tmp_path
):
    def run(program):
        return run_program(
            graph, program, "all", max_rounds=2, progress=Progress(spark, str(tmp_path))
        )

    graph = Graph.from_links(frame([(12, 18), (18, 27)], NUMERIC_EDGE_SCHEMA))
    program = replace(
        min_value_program(F.col("id")), combine=Reducer(gcd), update=Reducer(gcd).update
    )
    for _ in range(2):
        assert keyed(run(program).rows.select("id", "value")) == {12: 3, 18: 3, 27: 3}
    for overrides in (
        {"combine": F.min},
        {"message": lambda value, n: value * n},
        {"update": lambda _, message, __: message},
    ):
        with pytest.raises(CheckpointMismatchError):
            run(replace(program, **overrides))


def test_signature_distinguishes_limits_literals_and_lambda_variable_order(spark):
    def compute_signatures():
        exprs = [top_k_per_key(limit, "key")(F.col("list")) for limit in (2, 3)] + [
            F.lit("x_1"),
            F.lit("x_2"),
        ]
        exprs += [
            F.zip_with("a", "b", lambda a, b: a - b),
            F.zip_with("a", "b", lambda a, b: b - a),
        ]
        return list(map(signature, exprs))

    assert (
        compute_signatures() == compute_signatures()
        and len(set(compute_signatures())) == 6
    )
