"""Exact deduplication by a 128-bit content hash, verified byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import to_utf8_bytes
from ringtrace.llm.rows import (
    identity,
    broadcast_if_small,
    row_tiebreaker,
    pack_rows,
    unpack_rows,
)
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, top_per_group, with_group_totals

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from the text."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]", "")


def longest_first() -> Column:
    """Return a sort key preferring the duplicate with the most code points, which usually preserves formatting best."""
    return -F.length(F.coalesce("text", F.lit("")))


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, prefer: Column | None = None
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Rows with equal normalised text are duplicates.

    Exactly one row per group is kept, even among identical rows: the first when ordered by ``prefer`` (an expression
    over column names) and then by id, both ascending with nulls last. Null and empty texts form one group.
    """
    unique_rows, candidates = _split_unique_and_duplicates(docs, normalise, prefer)
    # Materialize the serial number so that it identifies duplicate rows consistently across task retries.
    candidates = materialize(
        candidates.withColumn("serial", F.monotonically_increasing_id())
    )
    min_sort_key = F.min(F.struct("rank", "identity", row_tiebreaker(), "serial"))
    groups = with_group_totals(
        _with_content_digest(candidates, normalise),
        ["digest", "content"],
        first=min_sort_key,
        size=F.count("*"),
    )
    marked = unique_rows.selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    ).union(
        groups.selectExpr(
            "row", "first.identity.doc_id", "size", "serial = first.serial"
        )
    )
    return unpack_rows(marked, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, prefer: Column | None = None
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their columns unchanged."""
    unique_rows, candidates = _split_unique_and_duplicates(docs, normalise, prefer)
    deduplicated = top_per_group(
        _with_content_digest(candidates, normalise),
        ["digest", "content"],
        ["rank", "identity", row_tiebreaker()],
        1,
    )
    return unpack_rows(unique_rows.union(deduplicated.select("row")))


def _with_content_digest(rows: DataFrame, normalise: Normaliser | None) -> DataFrame:
    """Add ``content`` (the normalised text as bytes) and its 128-bit ``digest`` to packed rows."""
    text = F.coalesce("row.text", F.lit(""))
    rows = rows.withColumn(
        "content", to_utf8_bytes(normalise(text) if normalise else text)
    )
    # A non-nullable join key avoids an inferred null filter that would compute the hash a second time.
    return rows.withColumn("digest", F.coalesce(F.unhex(F.md5("content")), F.lit(b"")))


def _split_unique_and_duplicates(
    docs: DataFrame, normalise: Normaliser | None, prefer: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with a unique hash, and the duplicate candidates with their ``rank`` and ``identity``."""
    hashed = _with_content_digest(pack_rows(docs), normalise).drop("content")
    # Aggregate only the hashes. Full texts are compared only when their hash occurs more than once.
    duplicate_digests = broadcast_if_small(
        save(hashed.groupBy("digest").count().filter("count > 1").select("digest"))
    )
    # Add ranks after the joins, so that both have the same input columns and can reuse one shuffle.
    unique_rows, candidates = (
        skew_join(hashed, duplicate_digests, "digest", how).select("row")
        for how in ("anti", "semi")
    )
    prefer = F.lit(0) if prefer is None else prefer
    rank = F.struct(prefer.isNull().alias("last"), prefer.alias("value")).alias("rank")
    return unique_rows, pack_rows(unpack_rows(candidates), rank, identity())
