import random
from collections import Counter
from functools import cache
from os.path import commonprefix

import numpy as np
import pytest

from ringtrace.llm import lines, queries
from ringtrace.llm.lines import deduplicate_lines, within_edit_distance
from tests.llm.brute import edit_distance, inject_typos
from tests.support import bag, keyed, settings, measure_shuffled_rows


def deduplicate_lines_brute_force(texts: dict[int, str], is_near_duplicate) -> dict:
    seen_lines, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        all_lines, retained_lines = text.split("\n"), []
        for line in all_lines:
            if not line.strip() or not any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.add(line)
        cleaned[doc_id] = (
            "\n".join(retained_lines),
            len(all_lines),
            len(all_lines) - len(retained_lines),
        )
    return cleaned


def one_edit_apart(left, right) -> bool:
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def generate_near_duplicate_texts(seed: int) -> dict[int, str]:
    rng = random.Random(seed)
    pool = [
        "".join(rng.choices("abé😀", k=length))
        for length in (1, 2, 3, 5, 8, 9, 12, 13, 20, 21)
    ]
    for _ in range(150):
        pool.append(inject_typos(rng.choice(pool), rng.randrange(5), "abé😀 ", rng))
    rng.shuffle(pool)
    return {doc_id: "\n".join(pool[doc_id::20]) for doc_id in range(20)}


def test_keeps_first_occurrence_and_all_blank_lines(documents):
    first = "Hello, world\n\nTerms of use\n \nTerms of use"
    second = "Terms of use\n\nTerm of use\nHello world"
    docs = documents([(2, second), (1, first)])
    assert keyed(deduplicate_lines(docs)) == {
        1: ("Hello, world\n\nTerms of use\n ", 5, 1),
        2: ("", 4, 3),
    }


def test_shared_deletion_variant_does_not_imply_duplicate(documents):
    assert keyed(deduplicate_lines(documents([(1, "xxxxab\nxxxxba")])))[1] == (
        "xxxxab\nxxxxba",
        2,
        0,
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_character_level_deduplication_matches_brute_force(documents, max_edits):
    texts = generate_near_duplicate_texts(max_edits)
    expected = deduplicate_lines_brute_force(
        texts, lambda left, right: edit_distance(left, right) <= max_edits
    )
    assert keyed(deduplicate_lines(documents(texts.items()), max_edits)) == expected


@pytest.mark.parametrize("max_word_edits, min_words", [(1, 5), (2, 1)])
def test_word_level_deduplication_matches_brute_force(
    documents, max_word_edits, min_words
):
    # Expand each character of the near-duplicate lines into a word.
    def expand_to_words(line: str) -> str:
        return (" " if len(line) % 2 else "\t ").join(char * 3 for char in line)

    def is_near_duplicate(left: str, right: str) -> bool:
        words = left.split(), right.split()
        return left == right or (
            min(map(len, words)) >= min_words
            and edit_distance(*words) <= max_word_edits
        )

    texts = {
        doc_id: "\n".join(map(expand_to_words, text.split("\n")))
        for doc_id, text in generate_near_duplicate_texts(4).items()
    }
    cleaned = deduplicate_lines(
        documents(texts.items()), 0, max_word_edits=max_word_edits, min_words=min_words
    )
    assert keyed(cleaned) == deduplicate_lines_brute_force(texts, is_near_duplicate)


def test_query_drops_near_duplicates_but_requires_exact_match_for_short_lines(
    spark, documents, tmp_path
):
    # The lines are synthetic and their typos are intentional.
    originals = [
        "the quick fox jumps over the dog",
        "And.",
        "See you soon",
        "春眠不覚暁処処聞啼鳥夜来風雨声",
    ]
    duplicates = [
        "the nimble fox jumps over the dog",
        "the quick fox jumps over the lazy dog",
        "quick fox jumps over the dog",
        "the quick foxjumps over the dog",
        "春眠不覚暁処処聞啼鳥夜来風雨音",
        "And.",
    ]
    distinct = ["Und.", "See you later", "the slow fox walks over the dog"]
    documents(
        [(1, "\n".join(originals)), (2, "\n".join(duplicates + distinct))]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    cleaned = queries.documents_without_repeated_lines(spark, str(tmp_path))
    assert keyed(cleaned) == {
        1: ("\n".join(originals), 4, 0),
        2: ("\n".join(distinct), 9, 6),
    }


def test_hash_collisions_cause_no_false_positives_or_negatives(documents, monkeypatch):
    # With base 1, all variants made of the same characters collide.
    monkeypatch.setattr(lines, "_BASE", np.uint64(1))
    texts = generate_near_duplicate_texts(7) | {
        30: "zzzzzzzzbca\nzzzzzzzzabc\nzzzzzzzzabd"
    }
    expected = deduplicate_lines_brute_force(
        texts, lambda left, right: edit_distance(left, right) <= 1
    )
    assert keyed(deduplicate_lines(documents(texts.items()))) == expected


def test_bounded_edit_distance_matches_full_edit_distance():
    rng = random.Random(1)
    for _ in range(1000):
        left, right = ("".join(rng.choices("aé", k=rng.randrange(7))) for _ in range(2))
        bound = rng.randrange(4)
        assert within_edit_distance(left.encode(), right.encode(), bound) == (
            edit_distance(left, right) <= bound
        )


def test_long_repeated_character_lines_are_compared_without_truncation(documents):
    line = "=" * 100_000
    cleaned = deduplicate_lines(
        documents([(1, line), (2, line + "="), (3, line + "xyz"), (4, "é" + line[1:])])
    )
    assert keyed(cleaned.select("doc_id", "n_removed")) == {1: 0, 2: 1, 3: 0, 4: 1}


def test_handles_edge_case_rows(documents, cluttered):
    rows = [
        (None, "shared line"),
        (1, None),
        (2, ""),
        (3, "shared line"),
        (3, "shared line"),
        (3, "another\n"),
    ]
    assert bag(deduplicate_lines(cluttered(documents(rows)))) == Counter(
        [
            (None, "", 1, 1),
            (1, None, 0, 0),
            (2, "", 0, 0),
            (3, "shared line", 1, 0),
            (3, "another\n", 2, 0),
        ]
    )
    assert deduplicate_lines(documents([])).isEmpty()


def test_preserves_passthrough_columns_and_collapses_duplicate_rows(frame, cluttered):
    rows = [(1, "same", "web"), (1, "same", "books"), (2, "same\nown line", None)]
    docs = cluttered(frame(rows, "doc_id bigint, text string, source string"))
    result = deduplicate_lines(
        docs, max_edits=0, carry=("source", "a.b", "text", "tags")
    )
    assert result.columns == [
        "source",
        "a.b",
        "tags",
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
    ]
    assert bag(result.drop("tags")) == {
        ("books", "a.b", 1, "same", 1, 0): 1,
        (None, "a.b", 2, "own line", 2, 1): 1,
    }


def test_duplicate_rows_do_not_remove_their_own_lines(documents):
    rows = [(1, "page 1 of 9")] * 3 + [(2, "page 2 of 9")] * 2
    assert keyed(deduplicate_lines(documents(rows))) == {
        1: ("page 1 of 9", 1, 0),
        2: ("", 1, 1),
    }


def test_duplicate_rows_do_not_change_result_without_broadcast(
    documents, no_broadcasts
):
    texts = generate_near_duplicate_texts(5)
    expected = deduplicate_lines_brute_force(
        texts, lambda left, right: edit_distance(left, right) <= 1
    )
    assert keyed(deduplicate_lines(documents([*texts.items()] * 2))) == expected


def test_shuffles_texts_only_once(spark, documents):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffled_rows(
                deduplicate_lines(
                    documents((doc_id, "same") for doc_id in range(100)), 0
                )
            )
            == 100 + 1
        )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    split_words = cache(lambda line: line.encode().split())

    def is_near_duplicate(left: str, right: str) -> bool:
        checks = ((left, right), 11), ((split_words(left), split_words(right)), 5)
        return left == right or any(
            min(map(len, pair)) >= min_len and one_edit_apart(*pair)
            for pair, min_len in checks
        )

    expected = deduplicate_lines_brute_force(
        keyed(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        is_near_duplicate,
    )
    assert any(n_removed for _, _, n_removed in expected.values())
    assert keyed(queries.documents_without_repeated_lines(spark, data_dir)) == expected
