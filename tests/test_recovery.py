from ringtrace.operators.components import connected_components
from ringtrace.operators.graph import Graph
from ringtrace.operators.labels import run_label_rounds
from tests.support import NUMERIC_EDGE_SCHEMA, keyed, losing_workers

CHAINS_OF_TEN = [(vertex, vertex + 1) for vertex in range(50) if vertex % 10 < 9]


def test_connected_components_recovers_from_executor_loss(spark, frame):
    with losing_workers(spark):
        components = keyed(
            connected_components(frame(CHAINS_OF_TEN, NUMERIC_EDGE_SCHEMA))
        )
    assert components == {vertex: vertex - vertex % 10 for vertex in range(50)}


def test_label_propagation_recovers_from_executor_loss(spark, frame):
    with losing_workers(spark):
        labels = keyed(
            run_label_rounds(
                Graph.from_links(frame(CHAINS_OF_TEN, NUMERIC_EDGE_SCHEMA)), 7
            ).select("id", "label")
        )
    assert labels == {vertex: vertex - min(vertex % 10, 7) for vertex in range(50)}
