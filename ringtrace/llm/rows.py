"""Helpers for identifying document rows and passing their columns through an operator unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.plans.scratch import BROADCAST_BYTES, SavedTable

_KEY_ROW_BYTES = 128


def identity() -> Column:
    """Build a compact non-null key that sorts by ``doc_id`` (nulls last) and distinguishes texts sharing an id."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    ).alias("identity")


def pack_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select ``extra_cols`` alongside it, avoiding name collisions."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def pack_columns(names: Sequence[str]) -> Column:
    """Build a ``row`` struct as in ``pack_rows``, but from only the named columns. Dots in names are literal."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in names)).alias(
        "row"
    )


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, which replace any columns with the same names."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *result_cols
    )


def row_tiebreaker() -> Column:
    """Build a final tie-breaking sort key for packed rows from all columns except ``text``, regardless of type."""
    return F.to_json(F.col("row").dropFields("text"))


def broadcast_if_small(keys: SavedTable) -> DataFrame:
    """Add a broadcast hint if the table's measured row count fits the limit. Assumes a few fixed-width columns."""
    return (
        F.broadcast(keys.rows)
        if keys.count * _KEY_ROW_BYTES <= BROADCAST_BYTES
        else keys.rows
    )


def skew_aware_join(
    rows: DataFrame, lookup: SavedTable, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Join ``rows`` to a narrow, fixed-width lookup table whose ``frequency_col`` is each key's count in ``rows``.

    The most frequent keys are broadcast, up to the broadcast limit, and only rows with other keys are shuffled. This
    keeps a hot key from overloading one task, and the shuffle grows gradually once the table exceeds the limit. In that
    case ``rows`` is scanned twice.
    """
    max_broadcast_rows = BROADCAST_BYTES // _KEY_ROW_BYTES
    if lookup.count <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup.rows), list(keys))
    # Bucket frequencies by bit length, so there are at most 64 buckets.
    bit_length = F.length(F.bin(frequency_col))
    buckets = sorted(lookup.rows.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in buckets)
    is_hot = bit_length > next(
        (
            bits
            for (bits, _), size in zip(buckets, running_totals)
            if size > max_broadcast_rows
        ),
        0,
    )
    hot_keys_df = F.broadcast(lookup.rows.filter(is_hot))
    cold_joined_df = rows.join(hot_keys_df, list(keys), "anti").join(
        lookup.rows.filter(~is_hot), list(keys)
    )
    return rows.join(hot_keys_df, list(keys)).unionByName(cold_joined_df)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    rows: DataFrame, count: int, size: int, sample_key: Column
) -> DataFrame:
    """Sample at most ``size`` of ``count`` rows by smallest ``sample_key``, prefiltering to keep the sort small."""
    return (
        rows.filter(sample_key < (1.1 * size + 100) / max(count, 1))
        .orderBy(sample_key)
        .limit(size)
    )
