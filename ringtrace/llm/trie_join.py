"""Self-join of 64-bit fingerprints on Hamming distance, using a dual-tree traversal of a binary trie.

Nodes are visited in pairs, and a pair is pruned along with its subtrees once the number of differing bits exceeds the
distance threshold. Spark traverses the upper levels to decide which fingerprints share a partition; the lower levels
are traversed within each task.

Very few pairs can be pruned near the root. The bits are therefore split into more blocks than the allowed number of
mismatches, with one trie for each combination of blocks that could match exactly. Those blocks form the trie's prefix
(the ``lead`` mask), so only fingerprints with the same prefix need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import map_arrow_partitions
from ringtrace.llm.rows import broadcast_if_small
from ringtrace.operators.kernels import find_roots
from ringtrace.plans.scratch import SavedTable, save
from ringtrace.plans.settings import rows_per_task, estimate_task_count
from ringtrace.plans.skew import skew_join

_LEVELS_PER_ROUND = 4
_PAIRS_PER_CHUNK = 1 << 16
# Cost is superlinear in a node pair's row count, so each pair is capped at a task's rows divided by this value.
_PAIRS_PER_TASK = 32
# The key is symmetric in the two nodes. A hash collision between pairs only causes extra comparisons.
_PAIR_KEY_EXPR = "xxhash64(lead, least(own, other), greatest(own, other)) AS pair"


def hamming_links(
    fingerprints: SavedTable, max_bits: int, lead_blocks: int = 2
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect distinct ``fingerprint`` values within Hamming distance ``max_bits``.

    A dense cluster has quadratically many edges, so each task emits only a star graph per component it finds, which
    preserves the connected components. Increasing ``lead_blocks`` gives more tries with less work in each and does not
    change the result.
    """
    if max_bits < 0 or lead_blocks < 0 or not 0 < max_bits + lead_blocks <= 64:
        raise ValueError(
            "max_bits and lead_blocks must not be negative, and add up to between 1 and 64"
        )
    spark = fingerprints.rows.sparkSession
    prefix_masks = _prefix_masks(max_bits, lead_blocks)
    rows = fingerprints.rows.select(
        "fingerprint",
        F.explode(F.lit(prefix_masks).cast("array<bigint>")).alias("lead"),
    )
    rows = rows.selectExpr(
        "*", "fingerprint & lead AS own", "fingerprint & lead AS other"
    ).selectExpr("*", _PAIR_KEY_EXPR)

    max_rows_per_pair = max(2, rows_per_task(spark) // _PAIRS_PER_TASK)
    ready_dfs = []
    total_rows = fingerprints.count * len(prefix_masks)
    for shift in range(64 - _LEVELS_PER_ROUND, -1, -_LEVELS_PER_ROUND):
        skewed_pairs = save(
            rows.groupBy("pair")
            .count()
            .filter(f"count > {max_rows_per_pair}")
            .select("pair")
        )
        if not skewed_pairs.count:
            break
        ready_dfs.append(
            skew_join(rows, broadcast_if_small(skewed_pairs), "pair", "anti")
        )
        expanded = save(
            _expand_node_pairs(
                skew_join(rows, broadcast_if_small(skewed_pairs), "pair", "semi"),
                shift,
                max_bits,
            )
        )
        rows = expanded.rows
        total_rows = total_rows + expanded.count

    candidates = reduce(DataFrame.unionByName, ready_dfs, rows).selectExpr(
        "pair",
        "CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END AS side",
        "fingerprint",
    )
    candidates = candidates.repartition(estimate_task_count(spark, total_rows), "pair")
    return map_arrow_partitions(
        candidates,
        partial(_link_partition, max_bits=max_bits),
        "src bigint, dst bigint",
    )


def _prefix_masks(max_bits: int, lead_blocks: int) -> list[int]:
    block_count = max_bits + lead_blocks
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            64 * block // block_count for block in range(block_count + 1)
        )
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(block_masks, lead_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _expand_node_pairs(rows: DataFrame, shift: int, max_bits: int) -> DataFrame:
    """Reassign each fingerprint from its node pair to the non-empty descendant pairs within ``max_bits``."""
    fanout = 1 << _LEVELS_PER_ROUND
    paths = rows.selectExpr(
        "*",
        f"explode(transform(sequence(0L, {fanout - 1}L), b -> b << {shift})) AS path",
    )
    descendants = paths.filter("(path & lead) = 0").selectExpr(
        "fingerprint",
        "lead",
        f"own | (fingerprint & ({fanout - 1}L << {shift})) AS own",
        "other | path AS other",
    )
    descendants = descendants.filter(f"bit_count(own ^ other) <= {max_bits}")
    reversed_pairs = (
        descendants.select("lead", "other", "own")
        .distinct()
        .toDF("lead", "own", "other")
    )
    return skew_join(
        descendants, reversed_pairs, ["lead", "own", "other"], "semi"
    ).selectExpr("*", _PAIR_KEY_EXPR)


class Tries:
    """Path-compressed binary tries, one for each sorted run of ``keys`` beginning at an offset in ``starts``.

    Nodes are numbered breadth-first, starting with the roots. A node covers ``keys[low:high]``, which differ only in
    the bits of its ``open`` mask. Its children are ``child`` and ``child + 1``; ``child`` is 0 for a leaf.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        self.keys = keys
        low = starts
        high = np.append(starts[1:], len(keys))
        levels, parents, node_count = [], [], 0
        while len(low):
            is_internal = high - low > 1
            parents.append(node_count + np.flatnonzero(is_internal))
            node_count += len(low)
            levels.append(
                (
                    low,
                    high,
                    np.where(
                        is_internal, node_count + 2 * (is_internal.cumsum() - 1), 0
                    ),
                )
            )
            split = self._first_of_second_child(low[is_internal], high[is_internal])
            low = np.column_stack([low[is_internal], split]).ravel()
            high = np.column_stack([split, high[is_internal]]).ravel()
        self.low, self.high, self.child = map(np.concatenate, zip(*levels))
        self.bits = keys[self.low]
        self.open = np.zeros(node_count, np.uint64)
        for nodes in reversed(parents):
            left = self.child[nodes]
            right = self.child[nodes] + 1
            self.open[nodes] = (
                self.open[left]
                | self.open[right]
                | (self.bits[left] ^ self.bits[right])
            )

    def _first_of_second_child(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Binary search each range for the first key sharing a longer prefix with its last key than with its first."""
        first = self.keys[low]
        last = self.keys[high - 1]
        high = high - 1
        while (high - low > 1).any():
            middle = (low + high) // 2
            in_right_child = (self.keys[middle] ^ last) < (self.keys[middle] ^ first)
            low = np.where(in_right_child, low, middle)
            high = np.where(in_right_child, middle, high)
        return high

    def connect(self, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
        """Traverse the node pairs depth-first and return, for each key, the index of the first key in its component."""
        components = np.arange(len(self.keys))
        node_components = self._node_groups(components)
        stack = [(left, right)]
        edges = []
        pending_edge_count = 0
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_CHUNK:
                half = len(left) // 2
                stack += [(left[:half], right[:half]), (left[half:], right[half:])]
                continue
            min_distance = np.bitwise_count(
                (self.bits[left] ^ self.bits[right])
                & ~(self.open[left] | self.open[right])
            )
            # Skip pairs whose keys already all belong to the same component.
            is_candidate = (min_distance <= max_bits) & (
                node_components[left] != node_components[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            # Compare the first keys of internal nodes as well as leaves, so dense clusters are merged early.
            is_match = np.bitwise_count(self.bits[left] ^ self.bits[right]) <= max_bits
            edges.append(self.low[np.stack([left[is_match], right[is_match]])])
            pending_edge_count += edges[-1].shape[1]
            larger = np.where(
                self.high[left] - self.low[left] > self.high[right] - self.low[right],
                left,
                right,
            )
            smaller = left + right - larger
            child = self.child[larger]
            is_internal = child > 0
            if is_internal.any():
                stack.append(
                    (
                        (child[is_internal, None] + [0, 1]).ravel(),
                        smaller[is_internal].repeat(2),
                    )
                )
            if 4 * pending_edge_count >= len(components) or not stack:
                components = find_roots(len(components), *components[np.hstack(edges)])[
                    components
                ]
                node_components = self._node_groups(components)
                edges = []
                pending_edge_count = 0
        return components

    def _node_groups(self, components: np.ndarray) -> np.ndarray:
        """Return each node's component if all its keys share one, or a unique negative id otherwise."""
        run_ids = np.cumsum(np.diff(components, prepend=0) != 0)
        return np.where(
            run_ids[self.low] == run_ids[self.high - 1],
            components[self.low],
            -1 - np.arange(len(self.low)),
        )


def _link_partition(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[dict]:
    if not (buffered_batches := list(batches)):
        return
    pair, side, keys = (
        column.to_numpy() for column in pa.Table.from_batches(buffered_batches).columns
    )
    order = np.lexsort((keys.view(np.uint64), side, pair))
    pair = pair[order]
    side = side[order]
    keys = keys[order]
    starts = np.flatnonzero(
        np.append(True, (pair[1:] != pair[:-1]) | (side[1:] != side[:-1]))
    )
    tries = Tries(keys.view(np.uint64), starts)
    # A self-pair expands to all sibling pairs in its subtree. Like siblings, the roots of sides 1 and 2 are adjacent.
    left_siblings = tries.child[(tries.child > 0) & (side[tries.low] == 0)]
    left = np.concatenate([np.flatnonzero(side[starts] == 1), left_siblings])
    components = tries.connect(left, left + 1, max_bits)
    is_non_root = keys != keys[components]
    yield {"src": keys[components[is_non_root]], "dst": keys[is_non_root]}
