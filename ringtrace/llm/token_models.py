"""A common interface to pretrained byte-level and SentencePiece tokenizers, returning token ids and end byte offsets."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, count, islice
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

# Returns the token ids of each text, encoded with a leading space.
Encode = Callable[[list[str]], list[list[int]]]

# An interior space not preceded by whitespace. Tokenizers start a new token here regardless of the preceding text.
_WORD_SEPARATOR = re.compile(r" (?<=[^\s▁] )(?=.)", re.DOTALL)
_MAX_CACHED_CHARACTERS = 5_000_000
_WORDS_PER_CALL = 4096
# Tokenizing words individually takes about twice as long as tokenizing them in phrases of this length.
_WORDS_PER_PHRASE = 16


@dataclass(frozen=True)
class TokenModel:
    """The contents of a tokenizer file, serialized with each task so that executors do not need a local copy."""

    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(Path(path).read_bytes())

    def load(self) -> tuple[Encode, list[bytes]]:
        """Return the encode function and the bytes of each token id. Special tokens are encoded as plain text."""
        raise NotImplementedError


class ByteLevelModel(TokenModel):
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    def load(self) -> tuple[Encode, list[bytes]]:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        # The vocabulary stores printable Latin-1 bytes as themselves and maps the rest to code points starting at 256.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(printable_bytes)), start=256)
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                tokenizer.encode(f" {text}", add_special_tokens=False).ids
                for text in texts
            ]

        return encode, [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]


class PieceModel(TokenModel):
    """A SentencePiece model that adds its own leading space (dummy prefix)."""

    def load(self) -> tuple[Encode, list[bytes]]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)

        def token_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return lambda texts: processor.encode(texts, num_threads=1), list(
            map(token_to_bytes, range(len(processor)))
        )


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts, where text i occupies the slice ``starts[i]:starts[i + 1]``.

    ``ends`` holds each token's end byte offset within its text.
    """

    ids: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


def concat_string_ranges(
    values: pa.Array, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return zero-copy concatenations of the large strings between consecutive ``starts``, and the original offsets."""
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
    buffers = [None, pa.py_buffer(offsets[starts]), values.buffers()[2]]
    return pa.Array.from_buffers(values.type, len(starts) - 1, buffers), offsets


class _WordTokenCache:
    """A per-model cache of each word's token ids, with words indexed in insertion order."""

    def __init__(self, encode: Encode, vocabulary: list[bytes]):
        self._encode = encode
        self._spellings = pa.array(vocabulary, pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self._ids, self._starts = array("i"), array("q", [0])

    def learn(self, words: Sequence[str], phrases: list[str]) -> None:
        """Cache ``words`` by encoding the ``phrases`` they form and splitting the ids at each word's end byte offset.

        If the phrases do not round-trip through the model, byte offsets are unreliable, so encode each word separately.
        """
        ids = np.fromiter(chain.from_iterable(self._encode(phrases)), np.int32)
        decoded, offsets = concat_string_ranges(
            self._spellings.take(ids), np.array([0, len(ids)])
        )
        if decoded[0].as_py() == " ".join(["", *phrases]).encode():
            byte_lengths = np.fromiter(map(len, map(str.encode, words)), np.int64) + 1
            ends = np.searchsorted(offsets, np.cumsum(byte_lengths))
        else:
            encoded = self._encode(list(words))
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            ends = np.cumsum(list(map(len, encoded)))
        self._starts.extend((ends + len(self._ids)).tolist())
        self._ids.frombytes(ids.tobytes())

    def tokens(
        self, word_indices: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[Tokens, list[bytes]]:
        """Return the tokens and decoded bytes of the texts that ``text_offsets`` delimits in ``word_indices``."""
        cached_tokens = pa.LargeListArray.from_arrays(
            np.frombuffer(self._starts, np.int64), np.frombuffer(self._ids, np.int32)
        )
        word_tokens = cached_tokens.take(word_indices)
        ids = word_tokens.values.to_numpy()
        starts = word_tokens.offsets.to_numpy()[text_offsets]
        decoded, offsets = concat_string_ranges(self._spellings.take(ids), starts)
        return (
            Tokens(
                ids,
                offsets[1:] - np.repeat(offsets[starts[:-1]], np.diff(starts)),
                starts,
            ),
            decoded.to_pylist(),
        )


class Encoders:
    """Runs several tokenizers within one task, caching recent words so that most are encoded only once."""

    def __init__(self, *models: TokenModel):
        encoders, vocabularies = zip(*(model.load() for model in models))
        self._lexicons = list(map(_WordTokenCache, encoders, vocabularies))
        self.id_limit = max(map(len, vocabularies))
        tokens_with_spaces = (
            f"{token.decode(errors='replace')}."
            for token in chain(*vocabularies)
            if b" " in token[1:]
        )
        self._words_are_apart = not any(map(_WORD_SEPARATOR.search, tokens_with_spaces))
        self._forget()

    def encode(self, texts: list[bytes]) -> list[Tokens]:
        """Return each model's tokens for the texts, each encoded with a leading space.

        A text has no tokens if it is empty or if any model fails to round-trip it.
        """
        words = [
            self._words(text.decode(errors="replace")) if text else [] for text in texts
        ]
        word_indices = self._learn(chain.from_iterable(words))
        text_offsets = np.cumsum([0, *map(len, words)])
        tokens, decoded = zip(
            *(cache.tokens(word_indices, text_offsets) for cache in self._lexicons)
        )
        valid_texts = [
            text if set(decodings) == {b" " + text} else b""
            for text, *decodings in zip(texts, *decoded)
        ]
        return list(tokens) if valid_texts == texts else self.encode(valid_texts)

    def _words(self, text: str) -> list[str]:
        return _WORD_SEPARATOR.split(text) if self._words_are_apart else [text]

    def _phrases(self, words: Sequence[str]) -> Iterator[str]:
        """Yield the words in order, joining each batch into a phrase if it splits back into the same words."""
        for batch in map(list, batched(words, _WORDS_PER_PHRASE)):
            phrase = " ".join(batch)
            yield from [phrase] if self._words(phrase) == batch else batch

    def _forget(self) -> None:
        self._numbers, self._characters = defaultdict(count().__next__), 0
        for cache in self._lexicons:
            cache.forget()

    def _learn(self, words: Iterator[str]) -> np.ndarray:
        """Add unseen words to every model's cache and return the cache index of each word."""
        if self._characters > _MAX_CACHED_CHARACTERS:
            self._forget()
        cached_count = len(self._numbers)
        word_indices = np.fromiter(map(self._numbers.__getitem__, words), np.int64)
        new_words = list(
            islice(reversed(self._numbers), len(self._numbers) - cached_count)
        )
        for batch in batched(reversed(new_words), _WORDS_PER_CALL):
            self._characters += sum(map(len, batch))
            phrases = list(self._phrases(batch))
            for cache in self._lexicons:
                cache.learn(batch, phrases)
        return word_indices
