"""Bloom filter pruning to avoid shuffling rows whose join key cannot match.

The other side of the join may be too large to broadcast, so a size-bounded Bloom filter of its keys is broadcast
instead. More keys only send more false positives to the exact join, so the filter never affects results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.plans.scratch import MAX_BROADCAST_ROWS, materialize

_BITS_PER_KEY = 12
_PAGE_WORDS = 512
# Pages are 4 KB each, so the filter never exceeds 32 MB.
_MOST_PAGES = 8192


def split_by_possible_match(
    rows: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys``, which has ``count`` rows.

    Rows are compared on all columns of ``keys``, which must be integers or plain strings. Each output rescans ``rows``.
    Small key sets are broadcast directly. If the keys would saturate the filter, all rows are possible matches.
    """
    if count <= MAX_BROADCAST_ROWS:
        return tuple(
            rows.join(F.broadcast(keys), keys.columns, how).select(*rows.columns)
            for how in ("semi", "anti")
        )
    num_pages = min(math.ceil(count * _BITS_PER_KEY / (64 * _PAGE_WORDS)), _MOST_PAGES)
    num_words = num_pages * _PAGE_WORDS
    if count > 32 * num_words:
        return rows, rows.limit(0)
    # Match the key types, since equal numbers of different widths hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    ).alias("_digest")
    word_index = f"int(shiftrightunsigned(_digest, 18) % {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
    )
    zero_words = rows.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = zero_words.union(
        keys.select(key_hash).selectExpr(word_index, bitmask)
    ).selectExpr(f"word DIV {_PAGE_WORDS} AS _page", "*")
    merged_words = (
        word_masks.repartition("_page")
        .groupBy("_page", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    filter_pages = merged_words.groupBy("_page").agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
    )
    hashed = rows.select("*", key_hash)
    bloom_filter = F.broadcast(materialize(filter_pages))
    # With an inner join plus a filter, Spark would push a downstream semi or anti join, and its shuffle, ahead of it.
    may_match = F.expr(
        f"_page = {word_index} DIV {_PAGE_WORDS} AND (({bitmask}) & ~_words[{word_index} % {_PAGE_WORDS}]) = 0"
    )
    return hashed.join(bloom_filter, may_match, "semi").drop("_digest"), hashed.join(
        bloom_filter, may_match, "anti"
    ).drop("_digest")
