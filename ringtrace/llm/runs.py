"""Detect and collapse periodic runs of words, such as repetition loops in generated text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from ringtrace.llm.batches import make_row_udf, to_utf8_bytes
from ringtrace.llm.rows import pack_columns, unpack_rows
from ringtrace.llm.suffix_automaton import find_maximal_repetitions

_RESULT_SCHEMA = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: binary>"
_ODD_MULTIPLIER = 0x5851F42D4C957F2D


def collapse_runs(
    docs: DataFrame, min_words: int = 12, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``n_words``, ``runs`` and ``collapsed`` text for every row, including duplicates.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of at least ``min_words``
    words that contains its smallest period at least twice and cannot be extended in either direction. ``runs`` lists
    all runs as ``(start, length, period)``, sorted by start and then period; they may overlap. ``collapsed`` drops the
    words after each run's first period and joins the rest with spaces. Null or blank text has no runs and becomes "".
    No shuffle is required. Each text is loaded in full, using 150 to 500 bytes of memory per repeated word.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    collapse_udf = make_row_udf(
        docs.sparkSession, partial(_collapse_text, min_words=min_words), _RESULT_SCHEMA
    )
    runs_df = docs.select(
        pack_columns(carry), collapse_udf(to_utf8_bytes("text")).alias("found")
    )
    result_df = runs_df.selectExpr(
        "row", "found.n_words", "found.runs", "string(found.kept) AS collapsed"
    )
    return unpack_rows(result_df, "n_words", "runs", "collapsed")


def find_runs(words: Sequence[bytes], min_words: int) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run of at least ``min_words`` words, sorted by start, then period."""
    return [
        (offset + start, length, period)
        for offset, end in _find_repeated_ranges(words, min_words)
        for start, length, period in find_maximal_repetitions(words[offset:end])
        if length >= min_words
    ]


def _find_repeated_ranges(words: Sequence[bytes], min_words: int) -> list[list[int]]:
    """Return the maximal word ranges covered by repeated n-grams, where n is half the minimum run length.

    A run shifted by one period matches itself over at least half its length. Every run therefore lies within one such
    range, and the suffix automaton can skip the rest of the text. A hash collision only widens a range.
    """
    if len(words) < min_words:
        return []
    ngram_size = (min_words + 1) // 2
    ngram_hashes = word_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _ODD_MULTIPLIER + word_hashes[shift:]
    sorted_hashes = np.sort(ngram_hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated_hashes):
        return []
    is_covered = np.convolve(
        np.isin(ngram_hashes, repeated_hashes), np.ones(ngram_size, bool)
    )
    ranges = np.flatnonzero(np.diff(is_covered, prepend=False, append=False)).reshape(
        -1, 2
    )
    return ranges[ranges[:, 1] - ranges[:, 0] >= min_words].tolist()


def _collapse_text(
    text: bytes, min_words: int
) -> tuple[int, list[tuple[int, int, int]], bytes]:
    words = text.split()
    runs = find_runs(words, min_words)
    keep_mask = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return len(words), runs, b" ".join(compress(words, keep_mask))
