"""Build hashed word-shingle sets for documents, with lossless pruning of sets that cannot match any other."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import make_row_udf, to_utf8_bytes
from ringtrace.llm.rows import identity, broadcast_if_small
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, with_group_totals

_SUMMARY_SCHEMA = (
    "struct<size: bigint, digest: binary, n_levels: int, pieces: array<bigint>>"
)
# The low bits of each bucket signature in ``pieces`` encode its partitioning level.
_LEVEL_BITS = 6


@dataclass(frozen=True)
class ShingleSets:
    """Materialized shingle tables. Rows with identical sets share a ``set_id``, which is null for the empty set.

    ``members`` has ``(doc_id, size, set_id, first_id)`` for every row, where ``first_id`` is the set's smallest doc_id.
    ``contents`` has ``(set_id, size, shingles)`` for each set, except those pruned because they cannot match any other.
    """

    members: DataFrame
    contents: DataFrame


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64).view(np.int64)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> ShingleSets:
    """Summarise all texts, then build full shingle sets in a second pass for candidates that may meet ``threshold``."""
    spark = docs.sparkSession
    summary_udf = make_row_udf(
        spark,
        partial(_summarise_shingles, shingle_words=shingle_words, threshold=threshold),
        _SUMMARY_SCHEMA,
    )
    summaries = docs.select(
        identity(), summary_udf(to_utf8_bytes("text")).alias("summary")
    )
    # Once saved, ``serial`` distinguishes identical rows and is stable across task retries.
    summaries = save(
        summaries.selectExpr(
            "identity", "summary.*", "monotonically_increasing_id() AS serial"
        )
    )
    rows = with_group_totals(
        summaries.rows.drop("pieces"),
        "digest",
        first=F.min(F.struct("identity", "serial")),
    )
    id_columns = {
        "set_id": F.expr("if(size > 0, first.serial, NULL)"),
        "first_id": F.col("first.identity.doc_id"),
    }
    rows = materialize(rows.withColumns(id_columns).drop("digest", "first"))

    duplicates = broadcast_if_small(
        save(rows.filter("serial <> set_id").select("serial"))
    )
    distinct_sets = rows.filter("serial = set_id")
    unmatchable_sets = _find_unmatchable_sets(
        summaries.rows.join(duplicates, "serial", "anti"), distinct_sets, threshold
    )
    candidates = save(
        distinct_sets.join(unmatchable_sets, "set_id", "anti").select(
            "identity", "set_id", "size"
        )
    )
    summaries.discard()

    texts = skew_join(
        docs.select(identity(), to_utf8_bytes("text").alias("text")),
        broadcast_if_small(candidates),
        "identity",
    )
    hashes_udf = make_row_udf(
        spark, partial(shingle_hashes, shingle_words=shingle_words), "array<bigint>"
    )
    contents = texts.dropDuplicates(["set_id"]).select(
        "set_id", "size", hashes_udf("text").alias("shingles")
    )
    return ShingleSets(
        rows.select("identity.doc_id", "size", "set_id", "first_id"),
        materialize(contents),
    )


def _max_differences(size: int, threshold: Fraction) -> int:
    """Return the maximum size of the symmetric difference between a set of this size and any set it matches."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _summarise_shingles(
    text: bytes, shingle_words: int, threshold: Fraction
) -> tuple[int, bytes, int, np.ndarray]:
    """Return the size, digest, level count and bucket signatures of a text's shingle set.

    Each level partitions the hash space into 2 ** level equal buckets, with one signature per non-empty bucket.
    Two sets are compared at the first level whose bucket count exceeds the differences allowed by the smaller set.
    """
    hashes = shingle_hashes(text, shingle_words)
    if not (size := len(hashes)):
        return 0, b"", 0, hashes
    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    min_level, max_level = (
        _max_differences(set_size, threshold).bit_length()
        for set_size in (min_match_size, size)
    )
    signatures = []
    for level in range(min_level, max_level + 1):
        buckets = hashes.view(np.uint64) >> 1 >> (63 - level)
        bucket_starts = np.concatenate(
            [[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1]
        )
        signatures.append(np.add.reduceat(hashes, bucket_starts) << _LEVEL_BITS | level)
    return (
        size,
        xxhash.xxh3_128_digest(hashes),
        len(signatures),
        np.concatenate(signatures),
    )


def _find_unmatchable_sets(
    summaries: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ids of sets whose unique signatures exceed the allowed differences at every one of their levels.

    A signature unique to one set implies a difference from every other set. There are several times fewer signatures
    than shingles, and they prune most sets in a typical corpus. A hash collision only keeps an extra set in the join.
    """
    signatures = summaries.selectExpr("serial", "explode(pieces) AS piece")
    frequencies = signatures.groupBy("piece").agg(
        F.min("serial").alias("set_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy("set_id", F.expr(f"int(piece & {2**_LEVEL_BITS - 1}) AS level"))
        .count()
    )
    max_diff_expr = f"size * {threshold.denominator - threshold.numerator} DIV {threshold.numerator}"
    failed_levels = unique_counts.join(sets, "set_id").filter(
        f"count > least({max_diff_expr}, shiftleft(1L, level) - 1)"
    )
    return (
        failed_levels.groupBy("set_id", "n_levels")
        .count()
        .filter("count = n_levels")
        .select("set_id")
    )
