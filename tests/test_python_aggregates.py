"""Tests for graph programs that aggregate messages with a pandas or Arrow UDF."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ringtrace.operators.graph import Graph
from ringtrace.operators.programs import (
    GraphProgram,
    gather_sum_apply,
    run_program,
    scatter_gather,
    vertex_centric,
)
from ringtrace.operators.reducers import PythonAggregate
from ringtrace.plans.progress import signature
from ringtrace.plans.settings import ROWS_PER_TASK_CONF
from tests import brute
from tests.support import NUMERIC_EDGE_SCHEMA, keyed, settings

EDGES = [*brute.generate_mixed_graph(6), *((spoke, 0) for spoke in range(1, 300))]
VALUES = {
    vertex: 6 * math.prod(random.Random(vertex).choices([2, 3, 5, 7], k=9))
    for vertex in brute.components(EDGES)
}


@pytest.fixture
def graph(frame):
    return Graph(
        frame(VALUES.items(), "id bigint, value bigint"),
        frame(EDGES, NUMERIC_EDGE_SCHEMA),
    )


@pytest.fixture
def median(spark):
    def lower_median(values: pd.Series) -> int:
        return values.quantile(interpolation="lower")

    return F.pandas_udf(lower_median, "bigint")


def group_messages_by_vertex(values: dict) -> dict:
    return {
        vertex: [values[src] for src, dst in EDGES if dst == vertex]
        for vertex in values
    }


def test_pandas_aggregate_receives_all_messages_per_vertex(graph, median):
    program, expected = (
        GraphProgram(
            F.col("value"),
            lambda value, _: value,
            median,
            lambda _, message, __: message,
        ),
        VALUES,
    )
    for _ in range(2):
        expected = {
            vertex: statistics.median_low(messages or [expected[vertex]])
            for vertex, messages in group_messages_by_vertex(expected).items()
        }
    assert (
        keyed(run_program(graph, program, max_rounds=2).rows.select("id", "value"))
        == expected
        != VALUES
    )


def test_partial_aggregation_keeps_hub_messages_within_task_row_limit(spark, graph):
    @F.pandas_udf("bigint")
    def gcd_udf(values: pd.Series) -> int:
        if len(values) > 100:
            raise MemoryError("more values than the budget of a task")
        return np.gcd.reduce(values.to_numpy())

    with settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        gcd_agg = PythonAggregate(gcd_udf, in_parts=True)
        result = gather_sum_apply(
            graph,
            lambda value: value,
            gcd_agg,
            lambda aggregated, _: aggregated,
            max_rounds=1,
        )
    expected = {
        vertex: math.gcd(*messages) or VALUES[vertex]
        for vertex, messages in group_messages_by_vertex(VALUES).items()
    }
    assert keyed(result.rows.select("id", "value")) == expected and expected[0] == 6


def test_rejects_message_group_exceeding_task_row_limit(graph, median, tiny_tasks):
    with pytest.raises(ValueError, match="in_parts"):
        scatter_gather(graph, lambda value: value, median, lambda _, message: message)


def test_arrow_combiner_never_receives_null_or_empty_input(frame):
    @F.arrow_udf("string")
    def min_string_udf(values: pa.Array) -> pa.Scalar:
        if values.null_count or not len(values):
            raise ValueError("called without a message")
        return pc.min(values)

    def compute(value, message, superstep):
        return (
            (value, value)
            if superstep == 1
            else (F.least(value, message), F.when(~(value <= message), message))
        )

    vertices = frame(
        [(1, "b"), (2, "c"), (3, "d"), (4, None), (5, "a")], "id bigint, value string"
    )
    graph = Graph(
        vertices, frame([(1, 2), (2, 3), (4, 3), (4, 5)], NUMERIC_EDGE_SCHEMA)
    )
    assert keyed(vertex_centric(graph, compute, min_string_udf).rows) == {
        1: "b",
        2: "b",
        3: "b",
        4: None,
        5: "a",
    }


def test_checkpoint_signature_is_stable_across_aggregate_instances(median):
    assert (
        len({signature(PythonAggregate(median)(F.col("value"))) for _ in range(2)}) == 1
    )


def test_rejects_non_aggregate_udf(spark):
    with pytest.raises(TypeError):
        PythonAggregate(F.udf(abs))
