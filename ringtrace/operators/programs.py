"""Iterative graph programs with user-defined rules.

Rules are functions from Columns to Columns. They are called when the plan is built, not per row, so every round
is a join and an aggregation inside the JVM. Converged vertices are deactivated, so shuffle size in later rounds
scales with the few vertices that still change and their edges, not with the size of the graph.

All programs accept two options that do not affect the result. ``parallelism`` is the number of partitions per round.
With ``progress``, an interrupted run resumes from its last checkpoint. The checkpoint directory is rejected if the
graph, the initial values, the direction or the rules for the first two rounds differ.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.operators.graph import Graph
from ringtrace.operators.links import orient_edges
from ringtrace.operators.network import MessageNetwork
from ringtrace.operators.reducers import (
    Aggregate,
    PythonAggregate,
    Reducer,
    as_aggregate,
)
from ringtrace.operators.rounds import IterationResult, run_rounds
from ringtrace.plans.progress import Progress, signature
from ringtrace.plans.settings import rows_per_task


@dataclass(frozen=True)
class GraphProgram:
    """The rules that define a graph program. ``round_no`` starts at 1.

    ``start`` is a vertex's initial value, an expression over the vertex columns.
    ``message(value, round_no)`` is the message sent along an edge; it may use edge columns. Null sends nothing.
    ``combine(message)`` aggregates a vertex's messages using built-in aggregates, a pairwise ``Reducer``, or
    a grouped aggregate ``pandas_udf`` or ``arrow_udf``, which runs as a ``PythonAggregate``.
    ``update(value, combined, round_no)`` is the next value of a vertex that received at least one message.

    By default, all vertices send in every round. For idempotent rules such as minimum and maximum, set
    ``only_changes_send``: the result is the same, and far fewer messages are shuffled.
    """

    start: Column
    message: Callable[[Column, int], Column]
    combine: Aggregate
    update: Callable[[Column, Column, int], Column]
    only_changes_send: bool = False


def run_program(
    graph: Graph,
    program: GraphProgram,
    direction: str = "out",
    max_rounds: int | None = 100,
    parallelism: int | None = None,
    progress: Progress | None = None,
) -> IterationResult:
    """Run a program until it converges or reaches ``max_rounds`` (None for no limit).

    The output columns are ``id``, ``value``, ``previous`` (the value one round earlier) and ``last_change``
    (0 if never changed). Endpoints missing from the vertex table are excluded and do not forward messages.
    """
    initial_state = graph.vertices.select(
        "id", program.start.alias("value")
    ).selectExpr("*", "value AS previous")
    value = F.col("value")
    combined = F.col("combined")
    received = F.col("received")
    send_condition = "idle = 0" if program.only_changes_send else "true"
    combine = as_aggregate(program.combine)

    def build_round_exprs(round_no: int) -> tuple[Column, Column]:
        updated = F.when(received, program.update(value, combined, round_no)).otherwise(
            value
        )
        return program.message(value, round_no), updated

    if progress:
        rules_signature = signature(
            combine(combined), *build_round_exprs(1), *build_round_exprs(2)
        )
        progress.claim(
            initial_state,
            graph.edges,
            direction=direction,
            sends=send_condition,
            rules=rules_signature,
        )

    with _build_network(combine, graph, direction, parallelism) as network:

        def step(state: DataFrame, round_no: int) -> DataFrame:
            message, updated = build_round_exprs(round_no)
            inbox = network.exchange(
                state, round_no, send_condition, message, combine, ["value"]
            )
            return inbox.withColumn("updated", updated).selectExpr(
                "id",
                "updated AS value",
                "value AS previous",
                "if(updated <=> value, idle + 1, 0) AS idle",
            )

        if program.only_changes_send:
            return run_rounds(
                initial_state, step, max_rounds, rest=network.rest, progress=progress
            )
        # When all vertices send, a rule that depends on the round number could reactivate a converged graph.
        return run_rounds(
            initial_state, step, max_rounds, rounds_per_save=1, progress=progress
        )


def _build_network(
    combine: Aggregate, graph: Graph, direction: str, parallelism: int | None
) -> MessageNetwork:
    """Build a network in which ``combine`` never buffers more values than fit in one task."""
    is_python = isinstance(combine, PythonAggregate)
    if is_python and not combine.in_parts:
        in_degrees = orient_edges(graph.edges, direction).groupBy("dst").count()
        if hub := in_degrees.where(
            F.col("count") > rows_per_task(in_degrees.sparkSession)
        ).first():
            raise ValueError(
                f"{hub['count']} edges lead to {hub['dst']!r}, too many for an aggregate that needs all its values at"
                " once; use a Reducer, or a PythonAggregate with in_parts"
            )
    use_salting = combine.in_parts if is_python else isinstance(combine, Reducer)
    return MessageNetwork(graph, direction, parallelism, use_salting)


def scatter_gather(
    graph: Graph,
    scatter: Callable[[Column], Column],
    gather: Aggregate,
    update: Callable[[Column, Column], Column],
    direction: str = "out",
    max_rounds: int | None = 100,
    parallelism: int | None = None,
    progress: Progress | None = None,
) -> IterationResult:
    """Run a scatter-gather iteration, starting from the vertex column ``value``.

    Changed vertices send ``scatter(value)``; receivers ``gather`` their messages and apply ``update(value, gathered)``.
    """
    program = GraphProgram(
        start=F.col("value"),
        message=lambda value, _: scatter(value),
        combine=gather,
        update=lambda value, gathered, _: update(value, gathered),
        only_changes_send=True,
    )
    return run_program(graph, program, direction, max_rounds, parallelism, progress)


def gather_sum_apply(
    graph: Graph,
    gather: Callable[[Column], Column],
    total: Aggregate,
    apply: Callable[[Column, Column], Column],
    direction: str = "out",
    max_rounds: int | None = 100,
    parallelism: int | None = None,
    progress: Progress | None = None,
) -> IterationResult:
    """Run ``gather(value)`` on each changed neighbour, reduce with ``total``, then ``apply(summed, value)``.

    If ``apply`` returns null, the vertex keeps its value. Initial values come from the vertex column ``value``.
    """

    def update(value: Column, summed: Column) -> Column:
        return F.coalesce(apply(summed, value), value)

    return scatter_gather(
        graph, gather, total, update, direction, max_rounds, parallelism, progress
    )


def vertex_centric(
    graph: Graph,
    compute: Callable[[Column, Column, int], tuple[Column, Column]],
    combine: Aggregate,
    max_supersteps: int = 100,
    parallelism: int | None = None,
    progress: Progress | None = None,
) -> IterationResult:
    """Run a Pregel-style ``compute(value, combined, superstep)``, which returns the new value and outgoing message.

    In superstep 1, every vertex computes with a null message; after that, only vertices that received a message do.
    Messages follow out-edges, so k supersteps propagate a value k - 1 hops. The run ends when no messages are sent.
    The output columns are ``id`` and ``value``.
    """
    value = F.col("value")
    combined = F.col("combined")
    received = F.col("received")
    initial_value, initial_outbox = compute(value, F.lit(None), 1)
    initial_state = graph.vertices.select(
        "id", initial_value.alias("value"), initial_outbox.alias("outbox")
    )
    combine = as_aggregate(combine)
    if progress:
        rules_signature = signature(
            combine(combined),
            *compute(value, combined, 2),
            *compute(value, combined, 3),
        )
        progress.claim(initial_state, graph.edges, rules=rules_signature)

    with _build_network(combine, graph, "out", parallelism) as network:

        def step(state: DataFrame, round_no: int) -> DataFrame:
            new_value, outbox = compute(value, combined, round_no + 1)
            computed = {
                "value": F.when(received, new_value).otherwise(value),
                "outbox": F.when(received, outbox),
            }
            inbox = network.exchange(
                state,
                round_no,
                "outbox IS NOT NULL",
                F.col("outbox"),
                combine,
                ["value"],
            )
            idle_expr = "if(outbox IS NULL, idle + 1, 0) AS idle"
            return inbox.withColumns(computed).selectExpr(
                "id", "value", "outbox", idle_expr
            )

        result = run_rounds(
            initial_state,
            step,
            max_supersteps - 1,
            rest=network.rest,
            progress=progress,
        )
    return IterationResult(
        result.rows.select("id", "value"), result.rounds + 1, result.settled
    )
