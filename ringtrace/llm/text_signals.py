"""Text feature extraction for the quality model: ratios for the heuristics and hashed features for the scorer."""

from __future__ import annotations

import re
import string
from collections import Counter
from zlib import crc32

import numpy as np

NUM_FEATURES = 1 << 16
HASHED_FEATURES_SCHEMA = "index array<int>, value array<float>, trust double"
MEASURES_SCHEMA = """words bigint, letters double, capitals double, symbols double, plain_words double, short_words double,
    stutters double, echoes double, top_word double, repeated_pairs double"""

# Word shapes use "a" for lowercase or non-ASCII letters, "A" for uppercase, "0" for digits and "#" for symbols.
_CHAR_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
}
_PUNCTUATION = ".,;:!?'\"()-"
_CHAR_TO_SHAPE = {char: char for char in _PUNCTUATION} | {
    char: shape for shape, chars in _CHAR_CLASSES.items() for char in chars
}
_SHAPE_TABLE = "".join(
    _CHAR_TO_SHAPE.get(chr(byte), "#" if byte < 0x80 else "a") for byte in range(256)
).encode()
_PLAIN_WORD = re.compile(rb"""["'(]?([Aa]a*(?:['-][Aa]a*)*)[.,;:!?]?["')]?[.,;:]?""")
_SHORT_WORD_BYTES = 3
_HALF_CONFIDENCE_WORDS = 20


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.lower().split()), np.uint64)


def measures(text: bytes) -> dict:
    """Return the word count and, if it is non-zero, the following ratios.

    - ``letters``, ``symbols``: fraction of non-whitespace bytes in each class.
    - ``capitals``: fraction of letters that are uppercase.
    - ``plain_words``: fraction of words shaped like ordinary prose.
    - ``short_words``: fraction of words that are plain and short, a language-independent proxy for stop words.
    - ``stutters``: fraction of words equal to the previous word.
    - ``echoes``: fraction of words equal to either of the previous two.
    - ``top_word``: relative frequency of the most common word.
    - ``repeated_pairs``: repeated bigrams per word.
    """
    word_hashes = _word_hashes(text)
    if not len(word_hashes):
        return {"words": 0}
    shapes = text.translate(_SHAPE_TABLE)
    non_space_count = len(shapes) - shapes.count(b" ")
    uppercase_count = shapes.count(b"A")
    letter_count = uppercase_count + shapes.count(b"a")
    shape_matches = (
        (_PLAIN_WORD.fullmatch(shape), count)
        for shape, count in Counter(shapes.split()).items()
    )
    plain_word_counts = [
        (len(match[1]), count) for match, count in shape_matches if match
    ]
    equals_previous = word_hashes[1:] == word_hashes[:-1]
    bigrams = np.sort(word_hashes[1:] << 32 | word_hashes[:-1])
    counts = {
        "plain_words": sum(count for _, count in plain_word_counts),
        "short_words": sum(
            count for length, count in plain_word_counts if length <= _SHORT_WORD_BYTES
        ),
        "stutters": np.count_nonzero(equals_previous),
        "echoes": np.count_nonzero(
            equals_previous[1:] | (word_hashes[2:] == word_hashes[:-2])
        ),
        "top_word": np.unique(word_hashes, return_counts=True)[1].max(),
        "repeated_pairs": np.count_nonzero(bigrams[1:] == bigrams[:-1]),
    }
    return {
        "words": len(word_hashes),
        "letters": letter_count / non_space_count,
        "capitals": uppercase_count / max(letter_count, 1),
        "symbols": shapes.count(b"#") / non_space_count,
        **{name: count / len(word_hashes) for name, count in counts.items()},
    }


def hashed_features(text: bytes) -> dict:
    """Hash the text's words, word shapes and repeat distances into a sparse vector with an L2 norm of about 1.

    ``trust`` is a confidence weight that grows from 0 to 1 with the word count, since short texts lack most features
    regardless of their quality.
    """
    word_hashes = _word_hashes(text)
    if not len(word_hashes):
        return {
            "index": np.zeros(0, np.int32),
            "value": np.zeros(0, np.float32),
            "trust": 0.0,
        }
    # After sorting by word and position, adjacent differences give the distance to each word's next occurrence.
    occurrences = np.sort(
        word_hashes << 32 | np.arange(len(word_hashes), dtype=np.uint64)
    )
    distances = np.where(
        occurrences[1:] >> 32 == occurrences[:-1] >> 32, np.diff(occurrences), 0
    )
    # Collapse runs of the same character class so that shapes are independent of word length and language.
    shapes = np.frombuffer(text.translate(_SHAPE_TABLE), np.uint8)
    collapsed_shapes = (
        shapes[np.append(True, shapes[1:] != shapes[:-1])].tobytes().split()
    )
    feature_counts = Counter(
        {b"shape " + shape: n for shape, n in Counter(collapsed_shapes).items()}
    )
    feature_counts.update(
        {
            b"again %d" % bucket: n
            for bucket, n in enumerate(np.bincount(np.frexp(distances)[1]).tolist())
            if n
        }
    )
    feature_hashes = np.fromiter(map(crc32, feature_counts), np.uint64).repeat(
        list(feature_counts.values())
    )
    index, counts = np.unique(
        np.concatenate([word_hashes, feature_hashes]).astype(np.int32)
        & (NUM_FEATURES - 1),
        return_counts=True,
    )
    confidence = len(word_hashes) / (len(word_hashes) + _HALF_CONFIDENCE_WORDS)
    return {
        "index": index,
        "value": np.sqrt(counts / counts.sum(), dtype=np.float32),
        "trust": confidence,
    }
