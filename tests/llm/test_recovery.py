import pytest

import corpus_pipeline
from ringtrace.llm import queries
from tests.support import bag, losing_workers


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.exact_copies,
        queries.documents_without_repeated_lines,
        queries.embedding_neighbours,
        queries.token_alignment,
        queries.similar_documents,
    ],
)
def test_worker_loss_does_not_change_results(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    baseline = bag(job(spark, data_dir))
    assert baseline
    with losing_workers(spark):
        assert bag(job(spark, data_dir)) == baseline
