"""Corpus-wide removal of exact and near-duplicate lines, by character or word edit distance.

Two lines are within k edits if and only if deleting characters from either, at k positions in total, makes them equal.
Each line therefore emits its *deletion neighbourhood* as hashed join keys. A key encodes both the remaining characters
and the positions of the k gaps; a gap replaces one character, or none if the deletion is in the other line. All lines
that share a key are thus near-duplicates, and each only needs to be compared with the earliest.
The same applies to words, and character and word keys are processed in a single join.

A neighbourhood is many times larger than its line, so it is emitted only once per distinct line. Lines that share none
of their k + 1 segments with another line cannot have a near-duplicate and are pruned first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import (
    map_arrow_partitions,
    make_row_udf,
    batches_to_rows,
    to_utf8_bytes,
)
from ringtrace.llm.rows import pack_columns, identity, broadcast_if_small, unpack_rows
from ringtrace.plans.scratch import SavedTable, materialize, save
from ringtrace.plans.settings import estimate_task_count
from ringtrace.plans.skew import skew_join, top_per_group, with_group_totals

_HAS_CONTENT = r"RLIKE '\\S'"
_GAP = np.uint64(0x110001)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_KEYS_PER_BATCH = 1 << 18


def _shifted_code_points(line: bytes) -> np.ndarray:
    """Return the line's code points, each incremented by one so that NUL still contributes to the hash."""
    return np.frombuffer(
        line.decode(errors="replace").encode("utf-32-le"), "<u4"
    ) + np.uint64(1)


def _words(line: bytes) -> np.ndarray:
    return np.array(line.split(), object)


def _word_hashes(line: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, line.split()), np.uint64)


@dataclass(frozen=True)
class _EditUnit:
    """Edit granularity (character or word): its value and length columns, and functions to slice, tokenise and hash."""

    column: str
    size: str
    cut: str
    exact: Callable[[bytes], np.ndarray]
    numeric: Callable[[bytes], np.ndarray]


_CHARACTERS = _EditUnit(
    "line", "n_chars", "substr", _shifted_code_points, _shifted_code_points
)
_WORDS = _EditUnit("words", "n_words", "slice", _words, _word_hashes)


@dataclass(frozen=True)
class _EditThreshold:
    """Near-duplicate threshold: both lines have at least ``shortest`` units and differ by at most ``edits`` edits."""

    unit: _EditUnit
    edits: int
    shortest: int


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 0,
    max_word_edits: int = 0,
    min_words: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines and return ``(doc_id, text, n_lines, n_removed)``.

    Two lines are near-duplicates if both have at least ``min_chars`` code points and are within ``max_edits`` code
    point edits, or if both have at least ``min_words`` words and are within ``max_word_edits`` word edits. An edit is
    an insertion, deletion or substitution, and words are split on ASCII whitespace. The minimum lengths prevent chance
    matches between short lines. Character edits also handle scripts without spaces, and split or merged words.

    Lines are split on line feeds and ordered by document id, then position. A line is removed even if the earlier line
    it matches is also removed. Blank lines are always kept. Null text stays null and, like empty text, has no lines.
    Rows with the same id and text are deduplicated; different texts with the same id are ordered by hash. With k edits,
    a candidate line of n characters or words generates about (2n)^k / k! keys.

    The ``carry`` columns come first in the result. For duplicate rows, they are taken deterministically from one row.
    """
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    bounds = [
        _EditThreshold(_CHARACTERS, max_edits, min_chars),
        _EditThreshold(_WORDS, max_word_edits, min_words),
    ]
    bounds = [bound for bound in bounds if bound.edits]
    texts = docs.select(identity(), "text")
    lines = texts.selectExpr(
        "identity", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    lines = lines.filter(f"line {_HAS_CONTENT}").selectExpr(
        "struct(identity, line_no) AS place", "line"
    )
    lines = lines.withColumn("words", _split_words()).selectExpr(
        "*", "length(line) n_chars", "size(words) n_words"
    )
    segments = F.array(*map(_segment_keys, bounds)).cast("array<array<bigint>>")

    # Drop exact duplicates first, by hash and without the text: one line may occur in a third of all documents.
    hashed = lines.select(
        F.unhex(F.md5("line")).alias("digest"), "place", segments.alias("segments")
    )
    first_occurrences = hashed.groupBy("digest").agg(
        F.expr("min(struct(place, segments)) AS first")
    )
    first_occurrences = materialize(first_occurrences.select("first.*"))
    retained = first_occurrences.select("place")
    if bounds:
        positions = _find_candidate_positions(first_occurrences)
        candidates = _lookup_lines(texts, positions).join(
            broadcast_if_small(positions), "place"
        )
        retained = retained.join(
            broadcast_if_small(save(_find_near_duplicate_lines(candidates, bounds))),
            "place",
            "anti",
        )
    if not carry:
        return _rebuild_texts(texts, retained)
    rebuilt = _rebuild_texts(
        docs.select(identity(), "text", pack_columns(carry)), retained
    )
    return unpack_rows(rebuilt, "doc_id", "text", "n_lines", "n_removed")


def _split_words() -> Column:
    """Split the ``line`` column into words. Splitting on a single literal character is much faster than a regex."""
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        "\t\v\f\r",
        F.col("line"),
    )
    return F.array_remove(F.split(normalised, " "), "")


def _segment_keys(bound: _EditThreshold) -> Column:
    """Hash a line's segments into blocking keys, so that any two lines within ``bound`` share at least one key.

    The shorter line is split into k + 1 segments. At least one segment is unedited and has, on each side, no more edits
    than segments, which limits how far it can shift in the longer line.
    """
    keys = []
    n_segments = bound.edits + 1
    unit = bound.unit
    for length_diff in range(n_segments):
        shorter_len = f"({unit.size} - {length_diff}L)"
        for idx in range(n_segments):
            start, end = (
                f"(greatest({shorter_len}, 0) * {boundary} DIV {n_segments})"
                for boundary in (idx, idx + 1)
            )
            n_after = bound.edits - idx
            for shift in range(
                max(-idx, length_diff - n_after), min(idx, length_diff + n_after) + 1
            ):
                segment = f"{unit.cut}({unit.column}, greatest({start} + {shift + 1}, 1), {end} - {start})"
                keys.append(f"xxhash64({shorter_len}, {idx}, {segment})")
    return F.expr(
        f"if({unit.size} < {bound.shortest}, array(), array_distinct(array({', '.join(keys)})))"
    )


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. Nearly all keys are unique, so count the keys alone first."""
    duplicate_keys = save(df.groupBy("key").count().filter("count > 1").select("key"))
    # Use a plain join: the next shuffle is on other columns, so skewed keys can be split and no extra hash is shuffled.
    return df.join(broadcast_if_small(duplicate_keys), "key", "semi")


def _find_candidate_positions(first_occurrences: DataFrame) -> SavedTable:
    """Return the ``place`` of each near-duplicate candidate, with the indices of the ``bounds`` it may match under."""
    by_bound = first_occurrences.selectExpr(
        "place", "posexplode(segments) AS (bound, keys)"
    )
    candidates = _filter_duplicate_keys(
        by_bound.selectExpr("place", "bound", "explode(keys) AS key")
    )
    return save(candidates.groupBy("place").agg(F.collect_set("bound").alias("bounds")))


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return positions.groupBy("place.identity").agg(
        F.collect_list("place.line_no").alias("numbers")
    )


def _lookup_lines(texts: DataFrame, positions: SavedTable) -> DataFrame:
    """Look up the ``line`` at each ``place``, deduplicated so that lines from duplicate rows do not self-match."""
    line_numbers = broadcast_if_small(
        replace(positions, rows=_collect_line_numbers(positions.rows))
    )
    with_lines = texts.join(line_numbers, "identity").selectExpr(
        "identity", "numbers", r"split(text, '\n') AS lines"
    )
    selected = with_lines.selectExpr(
        "identity",
        "inline(transform(numbers, at -> struct(at, lines[at]))) AS (line_no, line)",
    )
    return selected.selectExpr("struct(identity, line_no) AS place", "line").distinct()


def _find_near_duplicate_lines(
    lines: DataFrame, bounds: Sequence[_EditThreshold]
) -> DataFrame:
    """Given distinct ``lines``, return the positions of those that are near-duplicates of an earlier line."""
    spark = lines.sparkSession
    max_edits = max(bound.edits for bound in bounds)
    saved = save(
        lines.select(
            F.monotonically_increasing_id().alias("number"),
            "place",
            to_utf8_bytes("line").alias("line"),
            "bounds",
        ),
        keys=F.expr(
            f"sum(pow(2 * length(line) + {max_edits}, {max_edits})) / factorial({max_edits})"
        ),
    )
    texts = saved.rows.select("number", "line")
    positions = saved.rows.select("number", "place")
    n_partitions = min(
        estimate_task_count(spark, int(saved.totals["keys"] or 0)), saved.count + 1
    )
    repartitioned = saved.rows.select("number", "line", "bounds").repartition(
        n_partitions, "number"
    )
    variants = map_arrow_partitions(
        repartitioned,
        partial(_emit_variants, bounds=bounds),
        "number bigint, key bigint",
    )
    shared_variants = materialize(
        skew_join(_filter_duplicate_keys(variants), positions, "number")
    )
    is_near_duplicate = make_row_udf(
        spark, partial(_within_any_threshold, bounds=bounds), "boolean"
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = skew_join(
            pairs.select("number", "place", "earlier").distinct(), texts, "number"
        )
        pairs = skew_join(pairs, texts.toDF("earlier", "earlier_line"), "earlier")
        checked = pairs.select(
            "number", "place", is_near_duplicate("line", "earlier_line").alias("near")
        )
        return checked.groupBy("number", "place").agg(F.max("near").alias("near"))

    candidate_pairs = with_group_totals(
        shared_variants, "key", earlier=F.min_by("number", "place")
    ).filter("earlier <> number")
    first_pass = save(
        verify_pairs(candidate_pairs), refuted=F.expr("count_if(NOT near)")
    )
    results = first_pass.rows
    if first_pass.totals["refuted"]:
        # These lines were paired with their key's earliest line by a hash collision, which may mask a true match.
        false_positives = shared_variants.join(
            first_pass.rows.filter("NOT near"), "number", "semi"
        )
        others = shared_variants.selectExpr(
            "key", "number AS earlier", "place AS earlier_place"
        )
        results = results.union(
            verify_pairs(
                false_positives.join(others, "key").filter("earlier_place < place")
            )
        )
    return results.filter("near").select("place")


def _rebuild_texts(texts: DataFrame, retained: DataFrame) -> DataFrame:
    line_numbers = _collect_line_numbers(retained)
    # Saving makes the key's fields nullable. Matching the key types lets deduplication and the join share one shuffle.
    keyed = texts.withColumn(
        "identity", F.col("identity").cast(line_numbers.schema["identity"].dataType)
    )
    carry = texts.drop("identity", "text").columns
    deduplicated = (
        top_per_group(keyed, "identity", [F.to_json("row")], 1)
        if carry
        else keyed.dropDuplicates(["identity"])
    )
    joined = deduplicated.join(line_numbers, "identity", "left")
    with_lines = joined.selectExpr(
        "*", r"if(text = '', array(), split(text, '\n')) AS lines"
    )
    blank_indices = f"array_compact(transform(lines, (line, number) -> if(line {_HAS_CONTENT}, NULL, number)))"
    return with_lines.withColumn(
        "numbers",
        F.expr(f"sort_array(concat(coalesce(numbers, array()), {blank_indices}))"),
    ).selectExpr(
        *carry,
        "identity.doc_id",
        r"array_join(transform(numbers, number -> lines[number]), '\n') AS text",
        "coalesce(array_size(lines), 0L) AS n_lines",
        "coalesce(array_size(lines) - array_size(numbers), 0L) AS n_removed",
    )


def _variant_keys(
    symbols: np.ndarray, n_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of all variants with ``n_gaps`` gaps at or after ``start``, in O(1) time per variant."""
    if n_gaps > 1:
        for pos in range(start, len(symbols) + 1):
            for gap_end in range(pos, min(pos + 1, len(symbols)) + 1):
                yield from _variant_keys(
                    np.concatenate([symbols[:pos], [_GAP], symbols[gap_end:]]),
                    n_gaps - 1,
                    pos + 1,
                )
        return
    powers = np.full(len(symbols) + 1, _BASE).cumprod()
    prefix_hashes = np.append(np.uint64(0), (symbols * powers[:-1]).cumsum())
    suffix_hashes = (prefix_hashes[-1] - prefix_hashes)[start:]
    prefix_with_gap = (prefix_hashes + _GAP * powers)[start:]
    yield np.concatenate(
        [
            prefix_with_gap[:-1] + suffix_hashes[1:],
            prefix_with_gap + suffix_hashes * _BASE,
        ]
    )


def _neighbourhood_keys(
    line: bytes, bounds: Sequence[_EditThreshold]
) -> Iterator[np.ndarray]:
    for bound in bounds:
        if len(symbols := bound.unit.numeric(line)) >= bound.shortest:
            yield from _variant_keys(symbols, bound.edits)


def _emit_variants(
    batches: Iterator[pa.RecordBatch], bounds: Sequence[_EditThreshold]
) -> Iterator[dict]:
    line_ids, keys, n_buffered = [], [], 0
    for line_id, line, bound_indices in batches_to_rows(batches):
        for chunk in _neighbourhood_keys(line, [bounds[i] for i in bound_indices]):
            line_ids.append(np.full(len(chunk), line_id))
            keys.append(chunk.view(np.int64))
            if (n_buffered := n_buffered + len(chunk)) >= _KEYS_PER_BATCH:
                yield {"number": np.concatenate(line_ids), "key": np.concatenate(keys)}
                line_ids, keys, n_buffered = [], [], 0
    if keys:
        yield {"number": np.concatenate(line_ids), "key": np.concatenate(keys)}


def _within_edit_budget(left: np.ndarray, right: np.ndarray, budget: int) -> bool:
    min_len = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_len] != right[:min_len])
    if not len(mismatches):
        return abs(len(left) - len(right)) <= budget
    left = left[mismatches[0] :]
    right = right[mismatches[0] :]
    suffix_pairs = ((left[1:], right[1:]), (left[1:], right), (left, right[1:]))
    return budget > 0 and any(
        _within_edit_budget(*pair, budget - 1) for pair in suffix_pairs
    )


def _within_any_threshold(
    left: bytes, right: bytes, bounds: Sequence[_EditThreshold]
) -> bool:
    for bound in bounds:
        left_units = bound.unit.exact(left)
        right_units = bound.unit.exact(right)
        if min(
            len(left_units), len(right_units)
        ) >= bound.shortest and _within_edit_budget(
            left_units, right_units, bound.edits
        ):
            return True
    return False


def within_edit_distance(left: bytes, right: bytes, max_edits: int) -> bool:
    """Check whether two UTF-8 lines are within Levenshtein distance ``max_edits``, in time linear in their length."""
    return _within_edit_budget(
        _shifted_code_points(left), _shifted_code_points(right), max_edits
    )
