"""Intersect the token end offsets of two tokenizations using galloping search, vectorized over a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ringtrace.llm.token_models import Tokens

# End offsets per lane. All lanes advance in lockstep, so longer texts do not need more iterations.
_LANE_LENGTH = 64


class Matches(NamedTuple):
    """Index pairs into two ``Tokens``. The pairs for text i are in the slice ``starts[i]:starts[i + 1]``."""

    a: np.ndarray
    b: np.ndarray
    starts: np.ndarray


def galloping_search(
    values: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each key, return the lowest index in ``[first, last]`` whose value is at least the key.

    Each range must be sorted ascending, with ``values[last] >= key``. The step size doubles until the key is reached,
    then a binary search narrows the final interval.
    """
    low, high, step = first.copy(), first.copy(), 1
    below_key = np.flatnonzero(values[high] < keys)
    while len(below_key):
        prev_high = high[below_key]
        low[below_key] = prev_high + 1
        high[below_key] = probe = np.minimum(prev_high + step, last[below_key])
        below_key = below_key[values[probe] < keys[below_key]]
        step = 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = values[middle] < keys[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        active = active[low[active] < high[active]]
    return low


def _concat_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ranges of ``counts[i]`` integers from ``starts[i]``. Return the values and the range offsets."""
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts), offsets


def intersect(a: Tokens, b: Tokens) -> tuple[Matches, Matches]:
    """Given two tokenizations of the same texts, return token pairs with equal end offsets and pairs that overlap."""
    ends = np.concatenate([a.ends, b.ends])
    a_counts = np.diff(a.starts)
    b_counts = np.diff(b.starts)
    text_starts = np.stack([a.starts[:-1], b.starts[:-1] + len(a.ends)])
    short_first, long_first = np.where(
        a_counts <= b_counts, text_starts, text_starts[::-1]
    )
    short_counts = np.minimum(a_counts, b_counts)
    short_indices, offsets = _concat_ranges(short_first, short_counts)

    lane_counts = -(-short_counts // _LANE_LENGTH)
    text_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
    positions = (
        offsets[text_ids]
        + _LANE_LENGTH * _concat_ranges(np.zeros_like(lane_counts), lane_counts)[0]
    )
    keys = ends[short_indices]
    long_indices = np.empty_like(short_indices)
    cursor = long_first[text_ids]
    long_last = long_first + np.maximum(a_counts, b_counts) - 1
    for _ in range(_LANE_LENGTH):
        key = keys[positions]
        long_indices[positions] = found = galloping_search(
            ends, key, cursor, long_last[text_ids]
        )
        has_next = positions + 1 < offsets[text_ids + 1]
        positions = positions[has_next] + 1
        text_ids = text_ids[has_next]
        cursor = (found + (ends[found] == key))[has_next]

    def build_matches(
        left: np.ndarray, right: np.ndarray, starts: np.ndarray
    ) -> Matches:
        return Matches(
            np.minimum(left, right), np.maximum(left, right) - len(a.ends), starts
        )

    # Each token in the shorter list overlaps the range from the previous token's search result to its own.
    # The range starts one token later if the previous token ended on a shared boundary.
    is_common = ends[long_indices] == keys
    common = np.flatnonzero(is_common)
    overlap_starts = np.roll(long_indices + is_common, 1)
    overlap_starts[offsets[:-1][short_counts > 0]] = long_first[short_counts > 0]
    overlap_indices, link_offsets = _concat_ranges(
        overlap_starts, overlap_counts := long_indices - overlap_starts + 1
    )
    return (
        build_matches(
            short_indices[common],
            long_indices[common],
            np.searchsorted(common, offsets),
        ),
        build_matches(
            np.repeat(short_indices, overlap_counts),
            overlap_indices,
            link_offsets[offsets],
        ),
    )
