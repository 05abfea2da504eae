import random
import re

import pytest

from ringtrace.llm import queries
from ringtrace.llm.licenses import COMMON_NOTICES, Notice, NoticeScanner, scan_licenses
from tests.llm.brute import ascii_lower, edit_distance, inject_typos
from tests.support import keyed

BASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def found(text: str, notices=COMMON_NOTICES) -> list[tuple]:
    matches = NoticeScanner(notices)(text.encode())["notices"]
    assert all(
        text[match["start"] : match["end"]] == match["found"] for match in matches
    )
    return [
        (match["label"], match["edits"], match["word"], match["found"])
        for match in matches
    ]


def test_case_and_punctuation_do_not_count_as_edits():
    assert found("Größe 😀: Under the\n MIT-License.") == [
        ("mit", 0, 2, "Under the\n MIT-License")
    ]


def test_fuzzy_matches_report_edit_distance_and_span():
    # The typos are intentional, synthetic test data.
    assert found("It is under teh MIT license") == [
        ("mit", 2, 2, "under teh MIT license")
    ]
    assert found("All rights reservéd; al rights reservéd") == [
        ("all-rights-reserved", 1, 0, "All rights reservéd")
    ]
    assert found("GNU Genral PublicLicense") == [
        ("gpl", 2, 0, "GNU Genral PublicLicense")
    ]


def test_other_versions_other_licences_and_partial_words_do_not_match():
    assert found("Apache License, Version 1.1 and Apache License Version 20") == []
    assert found("acc by nc, cc by ncx, CC BY-ND") == [("cc-by-nd", 0, 6, "CC BY-ND")]


def test_short_phrases_allow_one_edit_outside_distinguishing_characters():
    # The typos are intentional, synthetic test data.
    assert found("Licensed under CC BYNC 4.0") == [("cc-by-nc", 1, 2, "CC BYNC")]
    labels = {
        "CCBY-ND": "cc-by-nd",
        "CC BI-SA": "cc-by-sa",
        "CX BY-NC": "cc-by-nc",
        "CC BY4.0": "cc-by",
    }
    for text, label in labels.items():
        assert found(text) == [(label, 1, 0, text)]
    for text in (
        "CC BY-NA",
        "CC BY-N",
        "CC BY and more",
        "cc by USA",
        "CC BY 3.0",
        "CC BY 14.0",
        "CC BY14.0",
    ):
        assert found(text) == []


def test_short_licence_name_requires_exact_match_but_context_allows_typos():
    for name in ("MPL", "Vim", "NIST", "site", "GPL", "MITx", "SMIT", "MIT-0"):
        assert found(f"under the {name} license") == []
    for text in (
        "under the MIT licence",
        "under the MITLicense",
        "under theMIT license",
    ):
        assert found(text) == [("mit", 1, 0, text)]


def test_notice_does_not_match_when_licence_name_is_replaced():
    keywords = "mit gnu affero lesser apache eclipse mozilla cc0 nc nd sa noncommercial sharealike all".split()
    other_keywords = "mpl gpl bsd isc vim nist zlib sun ibm php library academic common apple noderivatives some no".split()
    for notice in COMMON_NOTICES:
        words = notice.phrase.split()
        for keyword in set(keywords).intersection(words):
            for replacement in {*keywords, *other_keywords} - {keyword}:
                text = " ".join(
                    replacement if word == keyword else word for word in words
                )
                assert notice.label not in [label for label, *_ in found(text)], text


def test_reports_overlapping_exact_matches():
    assert [
        word_index
        for _, _, word_index, _ in found("la la la la", [Notice("song", "la la", 1)])
    ] == [0, 1, 2]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_seed_filtering_matches_brute_force_ngram_search(max_edits):
    rng = random.Random(max_edits)
    phrase = "abba cab éca bc"
    scanner = NoticeScanner([Notice("x", phrase, max_edits)])
    for _ in range(400):
        words = inject_typos(f"ab {phrase} c", rng.randrange(6), "abcé ", rng).split()
        ngrams = {
            (i, " ".join(words[i:j]))
            for i in range(len(words))
            for j in range(i + 1, len(words) + 1)
        }
        best = min((edit_distance(ngram, phrase), i) for i, ngram in ngrams)
        matches = scanner(" ".join(words).encode())["notices"]
        assert all(
            match["edits"] == edit_distance(match["found"], phrase) for match in matches
        )
        assert min(((m["edits"], m["word"]) for m in matches), default=None) == (
            best if best[0] <= max_edits else None
        )


def test_handles_edge_case_rows(documents, cluttered):
    rows = [
        (None, None),
        (1, ""),
        (2, "cc by nc"),
        (2, "cc by nc"),
        (3, "word " * 500_000 + "CC BY-NC"),
    ]
    scanned = scan_licenses(cluttered(documents(rows))).collect()
    assert [
        (row.doc_id, row.n_words, [notice.word for notice in row.notices])
        for row in scanned
    ] == [
        (None, 0, []),
        (1, 0, []),
        (2, 3, [0]),
        (2, 3, [0]),
        (3, 500_003, [500_000]),
    ]
    assert scan_licenses(documents([])).isEmpty()


def test_report_counts_base_phrase_occurrences(spark, corpus_dir, given):
    report = keyed(queries.license_report(spark, corpus_dir))
    for doc in given("documents"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(doc["text"]))
        ngrams = (
            (i, " ".join(words[i : i + size]))
            for size in (3, 4)
            for i in range(len(words) - size + 1)
        )
        matches = {i: BASE_LABELS[ngram] for i, ngram in ngrams if ngram in BASE_LABELS}
        *base_fields, labels, score, _ = report[doc["doc_id"]]
        position_bounds = min(matches, default=None), max(matches, default=None)
        assert base_fields == [
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(labels.split(",")) and score == (
            1 if labels else 0
        )
    assert {"mit", "gpl", ""} <= {row[5] for row in report.values()}
