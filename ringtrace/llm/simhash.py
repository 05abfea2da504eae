"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import make_row_udf, to_utf8_bytes
from ringtrace.llm.rows import (
    identity,
    broadcast_if_small,
    row_tiebreaker,
    pack_rows,
    unpack_rows,
)
from ringtrace.llm.trie_join import hamming_links
from ringtrace.operators.components import connected_components
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, top_per_group, with_group_totals

_HASH_SEED = 42
# The largest chunk that cannot overflow a 16-bit counter.
_SHINGLES_PER_CHUNK = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text without words has fingerprint 0.
    """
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
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicate rows.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are null. Texts without words get no special handling.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_bits)
    return grouped.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` group, with its columns unchanged.

    Ties are broken by text hash, then by the remaining columns if the texts are identical.
    """
    by_identity = _with_group_representatives(docs, shingle_words, max_bits).groupBy(
        "identity", F.expr("identity = leader AS leads")
    )
    # Most documents are their group's representative and occur once. Look up only the rest, so few texts are shuffled.
    duplicates = save(
        by_identity.count().filter("NOT leads OR count > 1"),
        repeated_leaders=F.count_if("leads"),
    )
    rows = pack_rows(docs, identity())
    deduplicated = skew_join(rows, broadcast_if_small(duplicates), "identity", "anti")
    if duplicates.totals["repeated_leaders"]:
        tied_rows = skew_join(
            rows, broadcast_if_small(duplicates).filter("leads"), "identity", "semi"
        )
        deduplicated = deduplicated.union(
            top_per_group(tied_rows, "identity", [row_tiebreaker()], 1).drop("place")
        )
    return unpack_rows(deduplicated)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, with the smallest identity in its group as ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_row_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(
        docs.select(
            identity(), fingerprint_udf(to_utf8_bytes("text")).alias("fingerprint")
        )
    )
    # Deduplicate fingerprints so that each enters the self-join only once.
    distinct = save(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(hamming_links(distinct, max_bits)).toDF(
        "fingerprint", "component"
    )
    components = with_group_totals(
        materialize(components.join(distinct.rows, "fingerprint")),
        "component",
        leader=F.min("first"),
    )
    representatives = distinct.rows.join(
        components.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return skew_join(
        fingerprints,
        representatives.selectExpr("fingerprint", "coalesce(leader, first) AS leader"),
        "fingerprint",
    )
