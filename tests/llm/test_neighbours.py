import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ringtrace.llm import queries
from ringtrace.llm.kmeans_tree import KMeansTree
from ringtrace.llm.neighbours import build_index, calibrate, nearest_neighbours, search
from ringtrace.plans.scratch import materialize
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def table(spark):
    def create_df(rows):
        schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )

    return create_df


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def collect_neighbours_by_query(result) -> dict[int, list[int]]:
    by_query = defaultdict(list)
    for query_id, rank, vec_id, *_ in sorted(collect_tuples(result)):
        by_query[query_id].append(vec_id)
        assert rank == len(by_query[query_id])
    return by_query


def recall(neighbours: dict[int, list[int]], vectors: np.ndarray, k: int) -> float:
    return np.mean(
        [
            len(set(ids) & set(find_exact_neighbours(vectors, query_id, k))) / k
            for query_id, ids in neighbours.items()
        ]
    )


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    return (
        rng.choice(centres, count) + 0.4 * rng.normal(size=(count, 16))
    ) * rng.uniform(0.5, 2, (count, 1))


def test_traversal_visits_each_leaf_once_and_best_leaf_early():
    vectors = generate_clustered_vectors(2000)
    tree = KMeansTree(vectors, branching=4, leaf_size=20, seed=0)
    leaves = tree.leaves_of(vectors)
    order = list(tree.best_bins(vectors[0]))
    assert sorted(order) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert order.index(leaves[(vectors @ vectors[0]).argmax()]) < len(order) / 10


def test_calibrated_recall_generalises_to_held_out_queries(table):
    vectors = generate_clustered_vectors(5000)
    df = table(enumerate(vectors.tolist()))
    index = build_index(df, leaf_size=16, sample_size=2000)
    query_df = df.filter("vec_id % 10 = 0")
    assert index.leaf_rows.sum() == len(vectors)
    low_recall, high_recall = (
        calibrate(index, df.filter("vec_id % 10 = 1"), 10, target)
        for target in (0.5, 0.95)
    )
    assert (
        low_recall.leaf_visits
        < high_recall.leaf_visits
        < np.count_nonzero(index.leaf_rows) / 5
    )
    assert (
        recall(
            collect_neighbours_by_query(
                search(index, query_df, 10, high_recall.leaf_visits)
            ),
            vectors,
            10,
        )
        >= 0.93
    )


def test_scanned_fraction_decreases_as_index_grows(table):
    scanned_fractions = []
    for count in (2000, 20_000):
        vectors = np.random.default_rng(2).normal(size=(count, 12))
        df = materialize(table(enumerate(vectors.tolist())))
        index = build_index(df, leaf_size=16, sample_size=2000)
        visits = calibrate(index, df.filter("vec_id >= 100"), 10).leaf_visits
        assert index.leaf_rows.sum() == count and index.leaf_rows.max() <= 32
        assert (
            recall(
                collect_neighbours_by_query(
                    search(index, df.filter("vec_id < 100"), 10, visits)
                ),
                vectors,
                10,
            )
            >= 0.9
        )
        scanned_counts = [
            index.leaf_rows[list(index.tree.best_bins(query))[:visits]].sum()
            for query in vectors[:100]
        ]
        scanned_fractions.append(np.mean(scanned_counts) / count)
    assert scanned_fractions[1] < 0.7 * scanned_fractions[0]
    assert (
        20_000
        < build_index(
            df, leaf_size=16, sample_size=200, max_bytes=60_000
        ).tree.centres.nbytes
        <= 60_000
    )


def test_exhaustive_search_is_exact_with_many_duplicates_across_blocks(table):
    vectors = generate_clustered_vectors(450)
    vectors[::3] = 2 * vectors[0]
    df = table(enumerate(vectors.tolist()))
    result = search(
        build_index(df, leaf_size=8),
        df.filter("vec_id % 4 = 0"),
        7,
        leaf_visits=10**6,
        block_rows=50,
    )
    assert collect_neighbours_by_query(result) == {
        query_id: find_exact_neighbours(vectors, query_id, 7)
        for query_id in range(0, 450, 4)
    }


def test_handles_blocks_without_rows_or_queries(table):
    df = table((vec_id, [1.0]) for vec_id in range(6))
    result = search(build_index(df), df, 1, leaf_visits=1, block_rows=1)
    assert collect_neighbours_by_query(result) == {0: [1]} | dict.fromkeys(
        range(1, 6), [0]
    )


def test_search_visits_more_leaves_until_it_has_k_candidates(table):
    df = table(enumerate(generate_clustered_vectors(200).tolist()))
    neighbours = collect_neighbours_by_query(
        search(build_index(df, leaf_size=2), df, 15, leaf_visits=1)
    )
    assert len(neighbours) == 200 and {len(ids) for ids in neighbours.values()} == {15}


def test_handles_edge_case_rows(table, cluttered):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0, 1.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    df = cluttered(
        table(
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, start=10)]
        )
    )
    result = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10"), k=20)
    assert sorted(row[:4] for row in collect_tuples(result)) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (1, 4, 4, -1),
    ]


def test_vectors_longer_than_sampled_ones_are_scored_without_truncation(table):
    df = table(
        [
            *((vec_id, [1.0 + vec_id / 500]) for vec_id in range(500)),
            (500, [1.0, 5.0]),
            (501, [0.5, 7.0]),
        ]
    )
    index = build_index(df, sample_size=4, max_bytes=0)
    assert not index.tree.centres[:, 1:].any()
    assert list(
        collect_tuples(search(index, df.filter("vec_id = 500"), 1, leaf_visits=1))
    ) == [(500, 1, 501, 35.5)]


def test_empty_and_single_row_inputs_return_no_neighbours(table):
    empty, single_row = table([]), table([(1, [1.0])])
    for df, query_df in (
        (empty, empty),
        (empty, single_row),
        (single_row, empty),
        (single_row, single_row),
    ):
        assert nearest_neighbours(df, query_df, k=3).collect() == []


def test_query_reaches_90_percent_recall_with_exact_scores(spark, corpus_dir, given):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(given("embeddings"), key=lambda row: row["vec_id"])
        ]
    )
    result = queries.embedding_neighbours(spark, corpus_dir).toArrow()
    neighbours = collect_neighbours_by_query(result)
    assert (
        list(neighbours) == list(range(0, len(vectors), 20))
        and recall(neighbours, vectors, 20) >= 0.9
    )
    for query_id, _, vec_id, score, *_ in collect_tuples(result):
        assert score == pytest.approx(
            math.fsum(vectors[query_id] * vectors[vec_id]), abs=1e-14
        )
