"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash


def edit_distance(source: Sequence, target: Sequence) -> int:
    previous = list(range(len(target) + 1))
    for row, left in enumerate(source, start=1):
        current = [row]
        for column, right in enumerate(target, start=1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left != right),
                )
            )
        previous = current
    return previous[-1]


def inject_typos(text: str, max_edits: int, alphabet: str, rng: random.Random) -> str:
    """Return a synthetically corrupted copy of ``text`` within edit distance ``max_edits``."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def runs(words: Sequence, min_words: int) -> list[tuple[int, int, int]]:
    """Find repeated runs as ``(start, length, period)`` by trying every period, keeping the smallest for each span."""
    vocab = {}
    token_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in matches[
            matches[:, 1] - matches[:, 0] >= max(min_words - period, period)
        ].tolist():
            periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def summarize_repeated_runs(words: list[str]) -> tuple:
    repeated_runs = runs(words, 12)
    dropped_positions = {
        i
        for start, length, period in repeated_runs
        for i in range(start + period, start + length)
    }
    longest = min(
        repeated_runs, key=lambda run: (-run[1], run[0], run[2]), default=None
    )
    return (
        len(repeated_runs),
        *((*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4),
        sha256(
            "".join(
                f"{start},{length},{period}\n"
                for start, length, period in repeated_runs
            )
        ),
        sha256(
            " ".join(word for i, word in enumerate(words) if i not in dropped_positions)
        ),
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
