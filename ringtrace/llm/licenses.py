"""Fuzzy matching of short licence notices.

A phrase that allows k edits is split into k + 1 seeds. At least one seed must match exactly, so a single Aho-Corasick
pass finds every candidate, and the fuzzy matcher only runs on a small window around each seed hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from ringtrace.llm.batches import make_row_udf, to_utf8_bytes
from ringtrace.llm.rows import pack_columns, unpack_rows

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALISATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_IS_WORD_BYTE = np.frombuffer(_NORMALISATION_TABLE, np.uint8) != ord(" ")
_CHARACTERS_PER_EDIT = 10
_MAX_DEFAULT_EDITS = 3

_SCAN_SCHEMA = """n_words bigint, notices array<struct<
    label: string, phrase: string, edits: int, word: bigint, start: bigint, end: bigint, found: string>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the licence ``label``. By default it allows one edit per ten characters, up to three.

    ``ending`` is the suffix that distinguishes the licence in a short phrase, and must match exactly. Letters prepended
    to the suffix or the whole phrase count as a different word, not a typo: "cc by and" does not match "cc by nd".
    ``name`` is a short keyword that distinguishes the licence in a longer phrase. It must match a whole word exactly.
    """

    label: str
    phrase: str
    max_edits: int | None = None
    ending: str = ""
    name: str = ""


# Standard names and opening phrases of common licences.
COMMON_NOTICES = (
    Notice("agpl", "gnu affero general public license", name="gnu"),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("apache-2", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("cc-by", "cc by 4 0", max_edits=1, ending="4 0"),
    Notice("cc-by-nc", "cc by nc", max_edits=1, ending="nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd", max_edits=1, ending="nd"),
    Notice("cc-by-sa", "cc by sa", max_edits=1, ending="sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0 universal", name="cc0"),
    Notice("epl", "eclipse public license"),
    Notice("gpl", "gnu general public license", name="gnu"),
    Notice("lgpl", "gnu lesser general public license", name="gnu"),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("mit", "under the mit license", name="mit"),
    Notice("mpl", "mozilla public license"),
    Notice("public-domain", "released into the public domain"),
)


class _Match(NamedTuple):
    edits: int
    start: int
    end: int


def _numbers(text: str) -> list[str]:
    return [word for word in text.split(" ") if word.isdigit()]


def _normalise_phrase(phrase: str) -> str:
    return b" ".join(phrase.encode().translate(_NORMALISATION_TABLE).split()).decode()


def _name_pattern(phrase: str, name: str) -> re.Pattern:
    """Compile a regex that matches ``name`` as a word, even if concatenated with an adjacent word of the phrase."""
    words = ["", *phrase.split(" "), ""]
    if name not in words:
        raise ValueError(f"{name!r} is no word of {phrase!r}")
    idx = words.index(name)
    return re.compile(
        f"(?:^| )(?:{words[idx - 1]})?{name}(?:{words[idx + 1]})?(?: |$)"
        if name
        else ""
    )


class _CompiledNotice:
    """A notice compiled for searching normalised text, which has a single space on each side of every word."""

    def __init__(self, notice: Notice):
        self.label = notice.label
        self.text = _normalise_phrase(notice.phrase)
        self._ending = _normalise_phrase(notice.ending)
        if not self.text.endswith(self._ending):
            raise ValueError(f"{notice.phrase!r} does not end in {notice.ending!r}")
        self._name = _name_pattern(self.text, _normalise_phrase(notice.name))
        default_edits = min(len(self.text) // _CHARACTERS_PER_EDIT, _MAX_DEFAULT_EDITS)
        self.max_edits = default_edits if notice.max_edits is None else notice.max_edits
        if not 0 <= self.max_edits < len(self.text):
            raise ValueError(f"{notice.phrase!r} needs more characters than edits")
        self._patterns = [
            regex.compile(f" (?:{regex.escape(self.text)}){{e<={edits}}} ")
            for edits in range(self.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into ``max_edits + 1`` seeds and yield each with the offset of its last character."""
        n_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.text) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield self.text[start:end], end - 1

    def matches(self, text: str, expected_starts: set[int]) -> list[_Match]:
        """Return all exact matches near ``expected_starts``, plus fuzzy matches that do not overlap a better match."""
        shifts = range(-self.max_edits, self.max_edits + 1)
        starts = {start + shift for start in expected_starts for shift in shifts}
        candidates = (
            self._match_at(text, start)
            for start in starts
            if start > 0 and text[start - 1 : start] == " "
        )
        selected, covered = [], set()
        for match in sorted(filter(None, candidates)):
            if not match.edits or covered.isdisjoint(range(match.start, match.end)):
                selected.append(match)
                covered.update(range(match.start, match.end))
        return selected

    def _match_at(self, text: str, start: int) -> _Match | None:
        window = text[start - 1 : start + len(self.text) + self.max_edits + 1]
        for edits, pattern in enumerate(self._patterns):
            if (match := pattern.match(window)) and self._means_the_same(
                match[0][1:-1]
            ):
                return _Match(edits, start, start + match.end() - 2)
        return None

    def _means_the_same(self, candidate: str) -> bool:
        prefix = candidate.removesuffix(self._ending)
        expected_prefix = self.text.removesuffix(self._ending)
        if self._ending and candidate != self.text:
            if (
                not candidate.endswith(self._ending)
                or expected_prefix in prefix
                or prefix[-1:].isdigit()
            ):
                return False
        return _numbers(prefix) == _numbers(expected_prefix) and bool(
            self._name.search(candidate)
        )


class NoticeScanner:
    """Scans a text for all notices in a single pass."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("give at least one notice")
        self._phrases = [_CompiledNotice(notice) for notice in dict.fromkeys(notices)]
        seed_index = defaultdict(list)
        for phrase_idx, phrase in enumerate(self._phrases):
            for seed, offset in phrase.seeds():
                seed_index[seed].append((phrase_idx, offset))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def __call__(self, text: bytes) -> dict:
        words = text.translate(_NORMALISATION_TABLE).split()
        normalised = b" ".join([b"", *words, b""]).decode(errors="replace")
        expected_starts = defaultdict(set)
        for seed_end, postings in self._seeds.iter(normalised):
            for phrase_idx, offset in postings:
                expected_starts[self._phrases[phrase_idx]].add(seed_end - offset)
        matches = [
            (phrase, match)
            for phrase, starts in expected_starts.items()
            for match in phrase.matches(normalised, starts)
        ]
        return {
            "n_words": len(words),
            "notices": (
                _map_matches_to_text(matches, normalised, text.decode(errors="replace"))
                if matches
                else []
            ),
        }


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of every word, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE.take(code_points, mode="clip"), prepend=False, append=False
        )
    ).reshape(-1, 2)


def _map_matches_to_text(
    matches: list[tuple[_CompiledNotice, _Match]], normalised: str, text: str
) -> list[dict]:
    """Map match offsets from ``normalised`` to the original ``text``, which has the same words in the same order."""
    normalised_starts = _word_spans(normalised)[:, 0].copy()
    spans = _word_spans(text)
    notices = []
    for phrase, match in matches:
        first_word, last_word = (
            normalised_starts.searchsorted([match.start, match.end - 1], "right") - 1
        )
        start = int(spans[first_word, 0])
        end = int(spans[last_word, 1])
        location = {
            "word": int(first_word),
            "start": start,
            "end": end,
            "found": text[start:end],
        }
        notices.append(
            {
                "label": phrase.label,
                "phrase": phrase.text,
                "edits": match.edits,
                **location,
            }
        )
    return sorted(
        notices, key=lambda notice: (notice["start"], notice["label"], notice["phrase"])
    )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, ``n_words`` and ``notices`` per row, including duplicates, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. A notice matches whole words within its maximum
    character edit distance, ignoring ASCII case and separators. Numbers must match exactly, since "version 1" is not
    a typo for "version 2". A notice's ``ending`` and ``name`` must also match exactly.

    Matches are sorted by position. Each has a ``label``, ``phrase``, ``edits``, the zero-based index of its first
    ``word``, and the ``found`` text with its ``start`` and ``end`` offsets in code points.
    Overlapping fuzzy matches of a phrase are resolved by fewest edits, then leftmost position. Null or empty text has
    no words and no matches.
    """
    scan_udf = make_row_udf(docs.sparkSession, NoticeScanner(notices), _SCAN_SCHEMA)
    scanned = docs.select(
        pack_columns(carry), scan_udf(to_utf8_bytes("text")).alias("scan")
    )
    return unpack_rows(scanned.select("row", "scan.*"), "n_words", "notices")
