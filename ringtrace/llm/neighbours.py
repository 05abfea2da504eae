"""Approximate maximum inner product search using a k-means tree with calibrated recall.

Input tables have an integer ``vec_id`` and an array ``embedding``. A row is excluded from both queries and candidates
if its id is null, or its vector is null, all zeros, or contains a null or non-finite value. Shorter vectors are
zero-padded. Duplicate rows are treated as separate rows, but a query never matches a row with the same id.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringtrace.llm.batches import rows_to_batches, make_batch_udf, map_arrow_partitions
from ringtrace.llm.kmeans_tree import KMeansTree
from ringtrace.llm.rows import bounded_sample, broadcast_if_small, uniform
from ringtrace.plans.scratch import BROADCAST_BYTES, SavedTable, save
from ringtrace.plans.skew import skew_join, top_per_group

_QUERIES_PER_CHUNK = 256
_PAIRS_PER_CHUNK = 8192
# Recall on the sampled queries must exceed the target by this many standard errors.
_SAFETY_MARGIN = 2
_GROWTH_FACTOR = 1.1
_NODE_OVERHEAD_BYTES = 16
# Clusters are unbalanced, so a tree has about this many nodes per ``leaf_size`` rows.
_NODES_PER_FULL_LEAF = 2
_RESULT_SCHEMA = (
    "query_no bigint, query_id bigint, vec_id bigint, score double, leaf int"
)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid ``rows`` as (vec_id, vector, leaf), and the row count of each leaf, indexed by node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray


class Calibration(NamedTuple):
    leaf_visits: int
    recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors_df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _number_queries(queries: DataFrame) -> SavedTable:
    return save(
        _filter_valid_vectors(queries).withColumn(
            "query_no", F.monotonically_increasing_id()
        )
    )


def _to_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, truncated to ``dimensions`` (indexed vectors are zero beyond that)."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_size: int = 64,
    sample_size: int = 32_768,
    seed: int = 0,
    max_bytes: int = BROADCAST_BYTES,
) -> VectorIndex:
    """Fit a k-means tree with about ``leaf_size`` rows per leaf and assign every row to a leaf.

    The top levels are fitted on at most ``sample_size`` vectors. Executors then split each oversized leaf using up to
    ``sample_size`` of its own rows, so the tree scales with the table. Because the tree is sent to every task, its size
    is capped at ``max_bytes``; tables that would exceed the cap get larger leaves instead.
    """
    valid_df = _filter_valid_vectors(vectors)
    row_count, dimensions = valid_df.selectExpr("count(1)", "max(size(vector))").first()
    sample = bounded_sample(
        valid_df, row_count, sample_size, uniform(F.lit(seed), "vec_id", "vector")
    ).toArrow()
    tree = KMeansTree(
        _to_matrix(sample["vector"], dimensions) if len(sample) else np.zeros((1, 1)),
        branching,
        leaf_size,
        seed,
    )
    max_nodes = max_bytes // (tree.centres[0].nbytes + _NODE_OVERHEAD_BYTES)
    leaf_size, attempted_leaves = (
        max(leaf_size, _NODES_PER_FULL_LEAF * row_count // max(max_nodes, 1)),
        set(),
    )
    while True:
        assigned, leaf_rows = _assign_leaves(valid_df, tree)
        oversized = sorted(
            set(np.flatnonzero(leaf_rows > 2 * leaf_size).tolist()) - attempted_leaves
        )
        if not oversized or row_count <= sample_size:
            return VectorIndex(tree, assigned.rows, leaf_rows)
        nodes_per_row = (max_nodes - len(tree.children)) / leaf_rows[oversized].sum()

        def fit_subtree(group: pa.Table) -> pa.Table:
            n_rows = leaf_rows[leaf := group["leaf"][0].as_py()]
            samples_per_leaf = math.ceil(leaf_size * min(1, sample_size / n_rows))
            subtree = KMeansTree(
                _to_matrix(group["vector"], dimensions),
                branching,
                samples_per_leaf,
                seed,
                nodes_per_row * n_rows,
            )
            return pa.table({"leaf": [leaf], "subtree": [cloudpickle.dumps(subtree)]})

        distinct_df = (
            assigned.rows.where(f"leaf IN ({str(oversized)[1:-1]})")
            .select("leaf", "vector")
            .distinct()
        )
        sampled_df = top_per_group(
            distinct_df, "leaf", [uniform(F.lit(seed), "vector")], sample_size
        )
        subtrees = sorted(
            sampled_df.groupBy("leaf")
            .applyInArrow(fit_subtree, "leaf bigint, subtree binary")
            .collect()
        )
        tree.graft({leaf: cloudpickle.loads(subtree) for leaf, subtree in subtrees})
        attempted_leaves.update(oversized)
        assigned.discard()


def _assign_leaves(df: DataFrame, tree: KMeansTree) -> tuple[SavedTable, np.ndarray]:
    def find_leaves(batch: pa.ListArray) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(batch, tree.dimensions)))

    assigned = save(
        df.withColumn(
            "leaf", make_batch_udf(df.sparkSession, find_leaves, "int")("vector")
        )
    )
    leaf_rows = np.zeros(len(tree.children), np.int64)
    for leaf, count in assigned.rows.groupBy("leaf").count().collect():
        leaf_rows[leaf] = count
    return assigned, leaf_rows


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    probes: int = 256,
) -> Calibration:
    """Increase the number of leaf visits until recall@k reaches the target ``recall``.

    Ground truth comes from a brute-force search for a sample of at most ``probes`` queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    numbered = _number_queries(queries)
    sample = bounded_sample(
        numbered.rows, numbered.count, probes, uniform("vec_id", "vector")
    ).toArrow()
    search_fn = partial(
        _brute_force_search, queries=sample, dimensions=index.tree.dimensions, k=k
    )
    true_leaves = defaultdict(list)
    for query_no, leaf in (
        _top_k_per_query(map_arrow_partitions(index.rows, search_fn, _RESULT_SCHEMA), k)
        .select("query_no", "leaf")
        .collect()
    ):
        true_leaves[query_no].append(leaf)
    # For each sampled query, the number of leaf visits needed to reach each of its true neighbours.
    required_visits = []
    for query_no, query in zip(
        sample["query_no"].to_pylist(),
        _to_matrix(sample["vector"], index.tree.dimensions),
    ):
        if query_no in true_leaves:
            visit_by_leaf = {
                leaf: visit
                for visit, leaf in enumerate(index.tree.best_bins(query), start=1)
            }
            required_visits.append(
                np.array([visit_by_leaf[leaf] for leaf in true_leaves[query_no]])
            )
    visits = 1
    while True:
        recalls = np.array(
            [np.mean(required <= visits) for required in required_visits] or [1.0]
        )
        if (
            recalls.mean() - _SAFETY_MARGIN * recalls.std() / math.sqrt(len(recalls))
            >= recall
        ):
            return Calibration(visits, float(recalls.mean()))
        visits = math.ceil(visits * _GROWTH_FACTOR)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the ``k`` largest inner products in each query's best leaves as ``(query_id, rank, vec_id, score)``.

    A query visits more than ``leaf_visits`` leaves if they contain at most ``k`` rows. Ties go to the smaller id.
    Small leaves are combined and large ones split into *shards*, and a hot shard's queries are salted into *lanes*,
    so each task compares about ``block_rows`` rows with at most as many queries, regardless of skew on either side.
    """
    spark = queries.sparkSession
    first_shard, shard_counts = _assign_shards(index.leaf_rows, block_rows)

    def get_shard_ids(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            first_shard[leaves.to_numpy()]
            + hashes.to_numpy() % shard_counts[leaves.to_numpy()]
        )

    router = _QueryRouter(
        index.tree,
        index.leaf_rows.tolist(),
        first_shard.tolist(),
        shard_counts.tolist(),
        leaf_visits,
        k,
    )
    numbered_df = _number_queries(queries).rows
    routes_df = save(
        map_arrow_partitions(
            numbered_df, router, "query_no bigint, shard bigint, leaves array<int>"
        )
    ).rows
    lane_counts = save(
        routes_df.groupBy("shard").agg(
            F.expr(f"ceil(count(1) / {block_rows}) AS lanes")
        ),
        blocks=F.sum("lanes"),
    )
    query_df = skew_join(
        skew_join(routes_df, numbered_df, "query_no"),
        broadcast_if_small(lane_counts),
        "shard",
    )
    query_df = query_df.withColumn("lane", F.expr("pmod(xxhash64(query_no), lanes)"))
    location_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    index_df = index.rows.withColumn(
        "shard", make_batch_udf(spark, get_shard_ids, "bigint")("leaf", location_hash)
    )
    index_df = skew_join(index_df, broadcast_if_small(lane_counts), "shard").withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )

    def group_by_block(df: DataFrame):
        return (
            df.drop("lanes")
            .repartition(lane_counts.totals["blocks"] or 1, "shard", "lane")
            .groupBy("shard", "lane")
        )

    dimensions = index.tree.dimensions
    empty_result = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA)).empty_table()

    def search_block(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return (
            pa.concat_tables(
                map(pa.table, _search_top_k(query_block, candidates, dimensions, k))
            )
            if query_block and candidates
            else empty_result
        )

    matches_df = (
        group_by_block(query_df)
        .cogroup(group_by_block(index_df))
        .applyInArrow(search_block, _RESULT_SCHEMA)
    )
    return _top_k_per_query(matches_df, k).selectExpr(
        "query_id", "place AS rank", "vec_id", "score"
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search an index, adding ``leaf_visits`` and ``calibrated_recall`` columns to the result."""
    index = build_index(vectors)
    calibration = calibrate(index, queries, k, recall)
    matches_df = search(index, queries, k, calibration.leaf_visits)
    return matches_df.withColumns(
        {
            "leaf_visits": F.lit(calibration.leaf_visits),
            "calibrated_recall": F.lit(calibration.recall),
        }
    )


def _top_k_per_query(matches_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches_df, "query_no", [F.desc("score"), "vec_id"], k)


def _assign_shards(
    leaf_rows: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count, splitting cumulative row counts into ``block_rows`` blocks."""
    return (leaf_rows.cumsum() - leaf_rows) // block_rows, -(-leaf_rows // block_rows)


@dataclass(frozen=True)
class _QueryRouter:
    """Routes each query to the shards that contain its best leaves."""

    tree: KMeansTree
    leaf_rows: list[int]
    first_shard: list[int]
    shards: list[int]
    leaf_visits: int
    k: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return rows_to_batches(
            {"query_no": query_no, "shard": shard, "leaves": leaves}
            for batch in batches
            for query_no, query in zip(
                batch["query_no"].to_pylist(),
                _to_matrix(batch["vector"], self.tree.dimensions),
            )
            for shard, leaves in self._leaves_by_shard(query).items()
        )

    def _leaves_by_shard(self, query: np.ndarray) -> dict[int, list[int]]:
        by_shard, row_count = defaultdict(list), 0
        for visit, leaf in enumerate(self.tree.best_bins(query), start=1):
            for offset in range(self.shards[leaf]):
                by_shard[self.first_shard[leaf] + offset].append(leaf)
            row_count += self.leaf_rows[leaf]
            if visit >= self.leaf_visits and row_count > self.k:
                break
        return by_shard


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, dimensions: int, k: int
) -> Iterator[dict]:
    for batch in batches:
        yield from _search_top_k(queries, pa.table(batch), dimensions, k)


def _prune_candidates(
    candidates: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, leaves and vectors sorted by leaf, dropping duplicates that cannot reach the top ``k``.

    Among identical vectors, only the k + 1 smallest ids are kept.
    """
    candidates = candidates.sort_by("leaf")
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"], dimensions)
    ids_by_vector = pd.Series(ids).groupby(
        pd.Series([vector.tobytes() for vector in vectors]), sort=False
    )
    keep_mask = ids_by_vector.rank(method="dense").to_numpy() <= k + 1
    return ids[keep_mask], candidates["leaf"].to_numpy()[keep_mask], vectors[keep_mask]


def _search_top_k(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> Iterator[dict]:
    """Yield each query's top ``k`` matches within its ``leaves``, or among all candidates if that column is absent."""
    ids, leaves, vectors = _prune_candidates(candidates, dimensions, k)
    # Matrix multiplication sums in an unspecified order, so use it only to shortlist, allowing for worst-case rounding.
    error_bound = (
        4 * dimensions * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    )
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_CHUNK):
        query_vectors = _to_matrix(batch["vector"], dimensions)
        query_ids = batch["vec_id"].to_numpy()
        if "leaves" in batch.schema.names:
            approx_scores = _masked_inner_products(
                batch["leaves"], query_vectors, leaves, vectors
            )
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        thresholds = np.maximum(
            kth_scores - error_bound * np.linalg.norm(query_vectors, axis=1),
            np.finfo(float).min,
        )
        query_idx, row_idx = np.nonzero(approx_scores >= thresholds[:, None])
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            scores[chunk] = (
                query_vectors[query_idx[chunk]] * vectors[row_idx[chunk]]
            ).cumsum(axis=1)[:, -1]
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
        ]
        yield {
            "query_no": batch["query_no"].to_numpy()[query_idx[top_k]],
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[row_idx[top_k]],
            "score": scores[top_k],
            "leaf": leaves[row_idx[top_k]],
        }


def _masked_inner_products(
    query_leaves: pa.ListArray,
    queries: np.ndarray,
    leaves: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the rows in the leaves it visits; all other entries are ``-inf``."""
    products = np.full((len(queries), len(vectors)), -np.inf)
    query_idx = np.repeat(
        np.arange(len(queries)), query_leaves.value_lengths().to_numpy()
    )
    for leaf, positions in (
        pd.Series(query_idx).groupby(query_leaves.flatten().to_numpy()).indices.items()
    ):
        leaf_slice = slice(*leaves.searchsorted([leaf, leaf + 1]))
        products[query_idx[positions], leaf_slice] = (
            queries[query_idx[positions]] @ vectors[leaf_slice].T
        )
    return products
