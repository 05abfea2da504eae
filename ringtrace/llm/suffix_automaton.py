"""Find all maximal repetitions (runs) in a sequence using a suffix automaton backed by a link-cut forest.

A state's *colour* is the end position of the latest occurrence of its substrings. Appending a word recolours every
state on the suffix-link path from the new state to the root. That path consists of a few single-colour segments, which
are exactly the preferred paths visited by a link-cut access, so processing n words takes O(n log n) time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence


class ColouredForest:
    """A link-cut forest storing each preferred path's colour at its splay tree root. Node 0 is the null sentinel."""

    def __init__(self, size: int):
        self._left, self._right, self._up, self._colour = ([0] * size for _ in range(4))

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on the same preferred path as ``node``."""
        self._splay(node)
        left_subtree = self._left[new_node] = self._left[node]
        self._up[left_subtree], self._up[new_node], self._left[node] = (
            new_node,
            node,
            new_node,
        )

    def grow(self, parent: int, leaf: int, colour: int) -> Iterator[tuple[int, int]]:
        """Link a new leaf and recolour its path to the root; yield each segment's deepest node and previous colour."""
        right = self._right
        parents = self._up
        colours = self._colour
        parents[leaf], child = parent, leaf
        while node := parents[child]:
            self._splay(node)
            yield node, colours[node]
            # The deeper part of the old preferred path becomes a separate path and keeps its colour.
            colours[right[node]] = colours[node]
            right[node], child = child, node
        self._splay(leaf)
        colours[leaf] = colour

    def _splay(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        ancestor = node
        while left[parent := parents[node]] == node or right[parent] == node:
            ancestor = parents[parent]
            if left[ancestor] == parent or right[ancestor] == parent:
                self._rotate(
                    parent
                    if (left[ancestor] == parent) == (left[parent] == node)
                    else node
                )
            else:
                ancestor = parent
            self._rotate(node)
        self._colour[node] = self._colour[ancestor]

    def _rotate(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        parent = parents[node]
        grandparent = parents[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node], parents[inner_child], parents[parent], parents[node] = (
            parent,
            parent,
            node,
            grandparent,
        )
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node


class SuffixAutomaton:
    """A suffix automaton built incrementally over ``words``, with its suffix links mirrored in a ``ColouredForest``.

    State i represents the first i words, and clones are numbered after these prefix states. The transition from i to
    i + 1 is implicit in ``words``, so only other transitions are stored and most prefix states need no table.
    """

    def __init__(self, words: Sequence[Hashable]):
        self._words = words
        self._moves = defaultdict(dict)
        self._link = [-1] + [0] * len(words)
        self._longest = list(range(len(words) + 1))
        self._forest = ColouredForest(2 * len(words) + 1)

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """Append all words, yielding ``(length, previous_end, end)`` of each recoloured segment's longest substring."""
        max_lengths = self._longest
        grow = self._forest.grow
        for end in max_lengths[1:]:
            for deepest_state, previous_end in grow(self._append(end), end, end):
                yield max_lengths[deepest_state], previous_end, end

    def _append(self, end: int) -> int:
        """Add the state for the first ``end`` words and return its suffix link."""
        words, link = self._words, self._link
        word, state = words[end - 1], link[end - 1]
        while state >= 0:
            next_state = (
                state + 1
                if state < end and words[state] == word
                else self._moves[state].setdefault(word, end)
            )
            if next_state != end:
                is_continuous = self._longest[next_state] == self._longest[state] + 1
                link[end] = (
                    next_state
                    if is_continuous
                    else self._split(state, word, next_state)
                )
                break
            state = link[state]
        return link[end]

    def _split(self, state: int, word: Hashable, next_state: int) -> int:
        """Clone ``next_state``, redirect transitions into it from ``state`` and its suffixes, and return the clone."""
        transitions = self._moves
        link = self._link
        clone = len(self._link)
        transitions[clone] = dict(transitions.get(next_state, ()))
        if next_state < len(self._words):
            transitions[clone][self._words[next_state]] = next_state + 1
        self._longest.append(self._longest[state] + 1)
        link.append(link[next_state])
        link[next_state] = clone
        self._forest.insert_above(next_state, clone)
        while state in transitions and transitions[state].get(word) == next_state:
            transitions[state][word] = clone
            state = link[state]
        return clone


def find_maximal_repetitions(words: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every maximal run at least twice as long as its smallest period.

    If a segment's longest substring is at least as long as the distance to its previous end, the two occurrences are
    adjacent or overlap, so a square (tandem repeat) of that period ends here. The substring extends back to the start
    of the run, so each subsequent square in the run yields the same start and extends the run by one word.
    """
    run_ends = {}
    for length, previous_end, end in SuffixAutomaton(words).repeats():
        if end - previous_end <= length:
            run_ends[previous_end - length, end - previous_end] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]
