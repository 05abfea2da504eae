"""Align two tokenizations of the same texts, for distillation between models with different vocabularies.

Token boundaries shared by both tokenizers split a text into *groups*. An A token and a B token are *linked* if their
byte ranges overlap. Link frequencies across the corpus determine the best matching B token for each A token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import make_iterator_udf, to_utf8_bytes
from ringtrace.llm.galloping import Matches, intersect
from ringtrace.llm.rows import pack_columns, skew_aware_join, unpack_rows
from ringtrace.llm.token_models import (
    Encoders,
    TokenModel,
    Tokens,
    concat_string_ranges,
)
from ringtrace.plans.scratch import materialize, save

# Output fields supported by ``align_tokens``. Token positions are zero-based within each text.
FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "group_ends": "array<struct<a: int, b: int>>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
}

# Keep chunks small: the intermediate arrays use about 100x the memory of the input text.
_BYTES_AT_A_TIME = 1 << 19
# The separator before an id: within one side, at the start of side B, between groups, and at the start of the text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    a: TokenModel,
    b: TokenModel,
    fields: Sequence[str] = tuple(FIELDS),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and the requested alignment ``fields`` for every row, including duplicates.

    Each text is prefixed with a space and tokenized in full. ``group_ends`` holds the positions of each group's last
    tokens, and ``links`` the positions of all overlapping tokens. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``,
    and ``id_pairs`` counts the links per id pair. Texts that are null, empty, or do not round-trip byte for byte
    through both tokenizers get zeros and empty values.
    """
    fields_ddl = ", ".join(f"{name}: {FIELDS[name]}" for name in fields)
    align_udf = make_iterator_udf(
        docs.sparkSession,
        partial(_align_batches, models=(a, b), fields=list(fields)),
        f"struct<{fields_ddl}>",
    )
    return unpack_rows(
        docs.select(
            pack_columns(passthrough_cols),
            align_udf(to_utf8_bytes("text")).alias("found"),
        ).select("row", "found.*"),
        *fields,
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count the rows in which each id pair is linked, returning ``(a_id, b_id, n_documents, is_best)``.

    Duplicate rows are counted separately. ``is_best`` marks the most frequent pair for each A id, including ties.
    """
    counts = materialize(
        aligned.select(_explode_id_pairs())
        .filter("a_id >= 0")
        .groupBy("a_id", "b_id")
        .count()
    )
    # Window partitions are bounded: each A id has at most one row per token in vocabulary B.
    is_best = "count = max(count) OVER (PARTITION BY a_id) AS is_best"
    return counts.selectExpr("a_id", "b_id", "count AS n_documents", is_best)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with scores based on corpus-wide link frequencies. Rows without links score zero.

    ``n_best`` counts the links that ``count_id_pairs`` marks as best; ``count_sum`` sums all links' document counts.
    """
    packed_row = pack_columns([name for name in aligned.columns if name != "id_pairs"])
    # Materialize the serial number so that it identifies duplicate rows consistently across task retries.
    rows = materialize(
        aligned.select(
            packed_row, "id_pairs", F.monotonically_increasing_id().alias("serial")
        )
    )
    pair_counts = save(count_id_pairs(rows))
    links_with_counts = skew_aware_join(
        rows.select("serial", _explode_id_pairs()),
        pair_counts,
        ["a_id", "b_id"],
        "n_documents",
    )
    totals = links_with_counts.groupBy("serial").agg(
        F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
        F.expr("sum(n_links * n_documents) AS count_sum"),
    )
    scored = rows.join(totals, "serial", "left").fillna(0, ["n_best", "count_sum"])
    return unpack_rows(scored, "n_best", "count_sum")


def _explode_id_pairs() -> Column:
    # inline_outer avoids an inferred filter on the scan. The null row emitted for an empty array matches nothing.
    return F.inline_outer("id_pairs")


def _align_batches(
    batches: Iterator[pa.Array], models: Sequence[TokenModel], fields: list[str]
) -> Iterator[pa.Array]:
    encoders = numerals = None
    for texts in _chunk_by_bytes(batches):
        if encoders is None:
            encoders = Encoders(*models)
            id_strings = [
                f"{separator}{token_id}"
                for token_id in range(encoders.id_limit)
                for separator in _SEPARATORS
            ]
            numerals = pa.array(id_strings, pa.large_string())
        yield _build_alignment_struct(*encoders.encode(texts), numerals, fields)


def _chunk_by_bytes(batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    for batch in batches:
        chunk, chunk_bytes = [], 0
        for text in batch.to_pylist():
            chunk.append(text)
            if (chunk_bytes := chunk_bytes + len(text)) >= _BYTES_AT_A_TIME:
                yield chunk
                chunk, chunk_bytes = [], 0
        if chunk:
            yield chunk


def _build_alignment_struct(
    a: Tokens, b: Tokens, numerals: pa.Array, fields: list[str]
) -> pa.StructArray:
    group_ends, links = intersect(a, b)
    field_builders = {
        "n_a": partial(np.diff, a.starts),
        "n_b": partial(np.diff, b.starts),
        "n_groups": partial(np.diff, group_ends.starts),
        "n_links": partial(np.diff, links.starts),
        "a_ids": partial(pa.ListArray.from_arrays, a.starts, a.ids),
        "b_ids": partial(pa.ListArray.from_arrays, b.starts, b.ids),
        "group_ends": partial(_relative_positions, a, b, group_ends),
        "links": partial(_relative_positions, a, b, links),
        "groups": partial(_format_groups, a, b, group_ends, numerals),
        "id_pairs": partial(_id_pairs, a, b, links),
    }
    return pa.StructArray.from_arrays(
        [field_builders[name]() for name in fields], fields
    )


def _to_list_array(offsets: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(
        [column.astype(np.int32) for column in columns.values()], list(columns)
    )
    return pa.ListArray.from_arrays(offsets, structs)


def _relative_positions(a: Tokens, b: Tokens, pairs: Matches) -> pa.ListArray:
    counts = np.diff(pairs.starts)
    return _to_list_array(
        pairs.starts,
        a=pairs.a - a.starts[:-1].repeat(counts),
        b=pairs.b - b.starts[:-1].repeat(counts),
    )


def _format_groups(a: Tokens, b: Tokens, ends: Matches, numerals: pa.Array) -> pa.Array:
    """Format each text's groups by interleaving the A and B ids and looking up their separator-prefixed strings."""
    a_offsets = np.concatenate([[0], ends.a + 1])
    b_offsets = np.concatenate([[0], ends.b + 1])
    codes = np.empty(len(a.ids) + len(b.ids), np.int32)
    starts = a.starts + b.starts
    codes[np.arange(len(a.ids)) + b_offsets[:-1].repeat(np.diff(a_offsets))] = (
        a.ids * len(_SEPARATORS)
    )
    codes[np.arange(len(b.ids)) + a_offsets[1:].repeat(np.diff(b_offsets))] = (
        b.ids * len(_SEPARATORS)
    )
    codes[a_offsets[1:] + b_offsets[:-1]] += _SEPARATORS.index("|")
    codes[a_offsets[:-1] + b_offsets[:-1]] += _SEPARATORS.index(";")
    codes[starts[:-1][np.diff(starts) > 0]] += _SEPARATORS.index(
        ""
    ) - _SEPARATORS.index(";")
    return concat_string_ranges(numerals.take(codes), starts)[0]


def _id_pairs(a: Tokens, b: Tokens, links: Matches) -> pa.ListArray:
    id_bits = int(max(a.ids.max(initial=0), b.ids.max(initial=0))).bit_length()
    text_prefixes = np.arange(len(links.starts)) << 2 * id_bits
    keys = (
        text_prefixes[:-1].repeat(np.diff(links.starts))
        | a.ids[links.a].astype(np.int64) << id_bits
        | b.ids[links.b]
    )
    keys, counts = np.unique(keys, return_counts=True)
    mask = (1 << id_bits) - 1
    return _to_list_array(
        np.searchsorted(keys, text_prefixes),
        a_id=keys >> id_bits & mask,
        b_id=keys & mask,
        n_links=counts,
    )
