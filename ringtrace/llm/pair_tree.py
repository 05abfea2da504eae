"""Byte-pair merging with a segment tree over the byte positions of each piece.

Each leaf stores the rank of the pair starting at its position in the high bits and the position in the low bits. Each
internal node stores the minimum of its children, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves: those of the two merged tokens and of the preceding active token. A piece of n bytes takes O(n log n).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np

NO_TOKEN = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1
_NO_PAIR = NO_TOKEN << 32
# With fewer pieces than this, scalar operations are faster than vectorised ones.
_MIN_VECTORISED_PIECES = 8


class PairRanks:
    """Maps a pair of adjacent tokens to the rank of their merged token, or ``NO_TOKEN`` if there is none."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        sorted_entries = [
            *sorted(self._by_pair.items()),
            (_NO_PAIR | NO_TOKEN, NO_TOKEN),
        ]
        self._pairs, self._ranks = np.array(sorted_entries).T.copy()

    def of_one(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, NO_TOKEN)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_TOKEN)


class _Forest(NamedTuple):
    """Segment trees for equal-width pieces and doubly linked lists of their active tokens, stored in flat arrays."""

    nodes: Any
    token: Any
    before: Any
    after: Any


def _merge_best_pair(
    forest: _Forest, piece, width: int, rank_fn: Callable, min_fn: Callable
) -> None:
    """Merge the lowest-ranked pair in one piece, or in each piece of an array."""
    nodes, tokens, prev_links, next_links = forest
    token_offset = piece * width
    tree_offset = 2 * piece * width
    best_pair = nodes[tree_offset + 1]
    left_pos = token_offset + (best_pair & _POSITION_MASK)
    prev_pos = prev_links[left_pos]
    right_pos = next_links[left_pos]
    next_pos = next_links[right_pos]
    tokens[left_pos], tokens[right_pos] = best_pair >> 32, NO_TOKEN
    next_links[left_pos], prev_links[next_pos] = next_pos, left_pos
    for pos, rank in (
        (right_pos, NO_TOKEN),
        (left_pos, rank_fn(tokens[left_pos], tokens[next_pos])),
        (prev_pos, rank_fn(tokens[prev_pos], tokens[left_pos])),
    ):
        node = width + pos - token_offset
        value = rank << 32 | pos - token_offset
        nodes[tree_offset + node] = value
        for _ in range(width.bit_length() - 1):
            node, value = node >> 1, min_fn(value, nodes[tree_offset + (node ^ 1)])
            nodes[tree_offset + node] = value


def merge_pairs(tokens: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply merges to each row of ``tokens`` until no mergeable pair remains. Vacated positions become ``NO_TOKEN``.

    The width must be a power of two, and each row must end in at least one ``NO_TOKEN``.
    """
    n_pieces, width = tokens.shape
    nodes = np.full((n_pieces, 2 * width), _NO_PAIR)
    nodes[:, width:-1] = pair_ranks.of_many(
        tokens[:, :-1], tokens[:, 1:]
    ) << 32 | np.arange(width - 1)
    level = width
    while level := level // 2:
        children = nodes[:, 2 * level : 4 * level]
        nodes[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    # The linked lists are circular, so a piece's trailing padding also acts as a sentinel before its first token.
    positions = np.arange(tokens.size).reshape(tokens.shape)
    forest = _Forest(
        nodes.ravel(),
        tokens.flatten(),
        np.roll(positions, 1, 1).ravel(),
        np.roll(positions, -1, 1).ravel(),
    )

    pending = np.flatnonzero(nodes[:, 1] < _NO_PAIR)
    while len(pending) >= _MIN_VECTORISED_PIECES:
        _merge_best_pair(forest, pending, width, pair_ranks.of_many, np.minimum)
        pending = pending[nodes[pending, 1] < _NO_PAIR]
    scalar_forest = _Forest(*map(memoryview, forest))
    for piece in pending.tolist():
        while nodes[piece, 1] < _NO_PAIR:
            _merge_best_pair(scalar_forest, piece, width, pair_ranks.of_one, min)
    return forest.token.reshape(tokens.shape)
