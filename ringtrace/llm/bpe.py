"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ringtrace.llm.batches import make_batch_udf, to_utf8_bytes
from ringtrace.llm.pair_tree import NO_TOKEN, PairRanks, merge_pairs
from ringtrace.llm.rows import pack_rows, unpack_rows

# Pre-tokenization regex used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Keep chunks small: the intermediate arrays use about 30x the memory of the input texts or ids.
_BYTES_AT_A_TIME = 2 << 20


def _apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, byte_sizes: np.ndarray
) -> pa.Array:
    """Apply ``func`` to ``values`` in chunks of a few megabytes, based on ``byte_sizes``. Values are never split."""
    boundaries = np.flatnonzero(np.diff(byte_sizes.cumsum() // _BYTES_AT_A_TIME)) + 1
    return pa.concat_arrays(
        [
            func(values[start:end])
            for start, end in pairwise([0, *boundaries, len(values)])
        ]
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values.astype(np.int32)
    )


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._split = regex.compile(pattern)
        if self._split.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = PairRanks(ranks)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a local file with a base64 token and its rank on each line. The file is only needed on the driver."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, given as UTF-8 bytes, into token ids."""
        return _apply_in_chunks(
            self._encode_texts, texts, pc.binary_length(texts).to_numpy()
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize and encode the texts, running BPE only once per distinct piece."""
        pieces_per_text = [
            pa.array(
                self._split.findall(text.decode(errors="replace"), concurrent=False),
                pa.binary(),
            )
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(pieces_per_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, pieces_per_text)])), ids.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        known_indices = np.flatnonzero(vocab_ids != NO_TOKEN)
        order = [known_indices]
        ids = [_to_list_array(vocab_ids[known_indices], np.ones_like(known_indices))]
        # Bucket pieces by tree width (the next power of two above their length) to vectorize the merges.
        widths = np.where(
            vocab_ids == NO_TOKEN, 1 << np.frexp(lengths)[1].astype(np.int64), 0
        )
        for width in np.unique(widths[widths > 0]).tolist():
            bucket_indices = np.flatnonzero(widths == width)
            piece_bytes = np.frombuffer(
                b"".join(pieces.take(bucket_indices).to_numpy(zero_copy_only=False)),
                np.uint8,
            )
            tokens = np.full((len(bucket_indices), width), NO_TOKEN)
            tokens[np.arange(width) < lengths[bucket_indices, None]] = self._of_byte[
                piece_bytes
            ]
            tokens = merge_pairs(tokens, self._pairs)
            order.append(bucket_indices)
            ids.append(
                _to_list_array(
                    tokens[tokens != NO_TOKEN], (tokens != NO_TOKEN).sum(axis=1)
                )
            )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(order)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A list that is null or contains a null or unknown id decodes to null."""
        byte_sizes = (
            ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            * ids.type.value_type.byte_width
        )
        return _apply_in_chunks(self._decode_lists, ids, byte_sizes)

    def _decode_lists(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = pa.array(
            np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without a shuffle. Null and empty texts produce an empty array.

    Each match of the split pattern is encoded independently. The lowest-ranked pair merges first, leftmost on ties.
    Special tokens are treated as ordinary text. Invalid UTF-8 is replaced with U+FFFD.
    """
    return docs.withColumn(
        "token_ids",
        make_batch_udf(docs.sparkSession, vocabulary.encode, "array<int>")(
            to_utf8_bytes("text")
        ),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; null if the array is null or contains a null or unknown id.

    The result is binary because a slice of token ids may end partway through a multi-byte character.
    """
    return encoded.withColumn(
        "decoded",
        make_batch_udf(encoded.sparkSession, vocabulary.decode, "binary")("token_ids"),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF. Chaining ``encode`` and ``decode`` would make Spark run the encoder twice."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_batch_udf(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return unpack_rows(
        pack_rows(docs, round_trip_udf(to_utf8_bytes("text")).alias("both")).select(
            "row", "both.*"
        ),
        "token_ids",
        "decoded",
    )
