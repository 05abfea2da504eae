"""Map-side combiner for connected components: merges the vertices connected within a task before the next shuffle.

A task processes one block of rows at a time. A block's result depends only on its set of rows, so task retries are
deterministic, provided that input spanning multiple blocks is sorted.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, pa.Array | np.ndarray]

BLOCK_BYTES = 32 << 20
THIN_OUT_ROWS = 4_000_000
# Per-edge memory overhead of the vertex index arrays, regardless of id length.
WORKING_BYTES_PER_ROW = 64
_OUTPUT_BATCH_BYTES = 1 << 20
_UNREACHED = 1 << 62


class Arcs:
    """Directed edges between vertex indices, indexed by source vertex."""

    def __init__(self, size: int, tails: np.ndarray, heads: np.ndarray):
        self.size = size
        self.tails = tails
        self.heads = heads
        # Sorting bit-packed (tail, position) integers is faster than argsort.
        self._by_tail = np.sort(tails << 32 | np.arange(len(tails))) & 0xFFFFFFFF
        self._degree = np.bincount(tails, minlength=size)
        self._end = np.cumsum(self._degree)

    def leaving(self, vertices: np.ndarray) -> np.ndarray:
        """Return the indices of all outgoing arcs of the given vertices."""
        degree = self._degree[vertices]
        offsets = np.repeat(self._end[vertices] - np.cumsum(degree), degree)
        return self._by_tail[np.arange(len(offsets)) + offsets]


class EdgeBlock:
    """A block of a task's edges, with ids dictionary-encoded by rank so that index order matches id order."""

    def __init__(self, table: pa.Table):
        self._table = table.drop_columns(["src", "dst"])
        endpoints = pa.chunked_array(table["src"].chunks + table["dst"].chunks)
        if pa.types.is_string(endpoints.type):
            endpoints = endpoints.cast(pa.large_string())
        encoded = endpoints.dictionary_encode().combine_chunks()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        self.ids = encoded.dictionary.take(order)
        self.size = len(order)
        rank = np.empty(self.size, dtype=np.int64)
        rank[order] = np.arange(self.size)
        self.src, self.dst = np.split(rank[encoded.indices.to_numpy()], 2)

    def column(self, name: str) -> np.ndarray:
        return self._table[name].to_numpy()

    @cached_property
    def both_ways(self) -> Arcs:
        return Arcs(
            self.size,
            np.concatenate([self.src, self.dst]),
            np.concatenate([self.dst, self.src]),
        )


def _read_next_block(
    batches: Iterator[pa.RecordBatch], remaining_bytes: float
) -> list[pa.RecordBatch]:
    """Read batches until ``remaining_bytes`` is used up, deduplicating the buffer whenever it has too many rows."""
    buffer = []
    row_count = 0
    dedup_threshold = THIN_OUT_ROWS
    for batch in filter(len, batches):
        buffer.append(batch)
        row_count += len(batch)
        remaining_bytes -= batch.nbytes + WORKING_BYTES_PER_ROW * len(batch)
        if remaining_bytes <= 0:
            break
        if row_count > dedup_threshold:
            distinct = (
                pa.Table.from_batches(buffer)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            buffer = distinct.cast(batch.schema).to_batches()
            row_count = len(distinct)
            dedup_threshold = max(dedup_threshold, 2 * len(distinct))
    return buffer


def make_arrow_task(
    kernel: Callable[[EdgeBlock], Columns],
    schema: pa.Schema,
    block_bytes: float = math.inf,
) -> Callable:
    """Wrap a kernel for ``mapInArrow``, applying it to each partition in blocks of about ``block_bytes``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while buffer := _read_next_block(batches, block_bytes):
            block = EdgeBlock(pa.Table.from_batches(buffer))
            buffer.clear()
            # Arrow's pool retains freed memory, leaving it unavailable to NumPy and the worker's next task.
            pa.default_memory_pool().release_unused()
            yield from _emit_batches(
                pa.record_batch(kernel(block)).select(schema.names), schema
            )
            del block
            pa.default_memory_pool().release_unused()

    return process_partition


def _emit_batches(
    result: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode rows in small batches, since a long id repeated on every row can use far more memory than the block."""
    batch_ids = (
        np.cumsum(sum(map(_estimate_value_bytes, result.columns)))
        // _OUTPUT_BATCH_BYTES
    )
    for row_indices in np.split(
        np.arange(len(result)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        yield from pa.Table.from_batches([result.take(row_indices)]).cast(
            schema
        ).to_batches()


def _estimate_value_bytes(values: pa.Array) -> np.ndarray:
    """Estimate the decoded size of each value in bytes."""
    if pa.types.is_dictionary(values.type):
        return _estimate_value_bytes(values.dictionary)[values.indices.to_numpy()]
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).to_numpy()
    return np.full(len(values), 8)


def _distinct(indices: np.ndarray) -> np.ndarray:
    sorted_indices = np.sort(indices)
    return sorted_indices[np.diff(sorted_indices, prepend=-1) > 0]


def find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the pairs and return the smallest connected index for each index below ``size``."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def _compute_distances(arcs: Arcs, cost: np.ndarray, sources: np.ndarray) -> np.ndarray:
    distance = np.full(arcs.size, _UNREACHED)
    frontier = sources
    distance[sources] = 0
    while len(frontier):
        outgoing = arcs.leaving(frontier)
        target = arcs.heads[outgoing]
        candidate = distance[arcs.tails[outgoing]] + cost[outgoing]
        is_shorter = candidate < distance[target]
        np.minimum.at(distance, target[is_shorter], candidate[is_shorter])
        frontier = _distinct(target[is_shorter])
    return distance


def pieces(block: EdgeBlock, measure: bool = False) -> Columns:
    """Return each vertex's local component (the smallest connected id) and whether it is a ``src`` in this block.

    If ``measure`` is set, also return the ``cost`` of the shortest path to that id.
    """
    root = find_roots(block.size, block.src, block.dst)
    component_ids = pa.DictionaryArray.from_arrays(root, block.ids)
    columns = {
        "id": block.ids,
        "piece": component_ids,
        "is_src": np.bincount(block.src, minlength=block.size) > 0,
    }
    if measure:
        columns["cost"] = _compute_distances(
            block.both_ways, np.tile(block.column("cost"), 2), _distinct(root)
        )
    return columns
