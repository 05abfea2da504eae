import tracemalloc
from collections import Counter
from itertools import product

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from ringtrace.llm.queries import periodic_run_report
from ringtrace.llm.runs import collapse_runs, find_runs
from ringtrace.llm.suffix_automaton import find_maximal_repetitions
from tests.llm import brute
from tests.support import bag, collect_tuples


def test_maximal_repetitions_match_brute_force_on_all_short_sequences():
    for alphabet, length in (("ab", 11), ("abc", 7)):
        for words in product(alphabet, repeat=length):
            assert find_maximal_repetitions(words) == brute.runs(words, 2)


def test_finds_nested_repetitions_in_fibonacci_word():
    previous, words = "b", "a"
    while len(words) < 2000:
        previous, words = words, words + previous
    assert find_maximal_repetitions(words) == brute.runs(words, 2)


@pytest.mark.parametrize(("lead", "bytes_per_word"), [("", 200), ("x", 550)])
def test_long_periodic_run_uses_bounded_memory_per_word(lead, bytes_per_word):
    words = lead + "abc" * 5000
    tracemalloc.start()
    try:
        assert find_maximal_repetitions(words) == [(len(lead), 15_000, 3)]
        assert tracemalloc.get_traced_memory()[1] < bytes_per_word * len(words)
    finally:
        tracemalloc.stop()


@settings(max_examples=300, deadline=None)
@for_all(
    st.lists(st.tuples(st.text("abcde", min_size=1, max_size=9), st.integers(1, 5))),
    st.integers(2, 15),
)
def test_skipping_non_repeating_words_does_not_miss_runs(patterns, min_words):
    words = [
        letter.encode() for pattern, repeats in patterns for letter in pattern * repeats
    ]
    assert find_runs(words, min_words) == brute.runs(words, min_words)


def test_collapses_run_to_first_period(documents):
    text = "Start:\n" + "buy it\tnow " * 4 + "buy it. " + "Ha " + "ha " * 11
    [(_, n_words, runs, collapsed)] = collect_tuples(
        collapse_runs(documents([(1, text)]))
    )
    assert (n_words, runs) == (27, ({"start": 1, "length": 13, "period": 3},))
    assert collapsed == "Start: buy it now it. Ha" + " ha" * 11


def test_run_report_handles_edge_case_rows(documents, cluttered):
    tied = "a b " * 6 + "x " + "c " * 12
    nested = ("a " * 13 + "b ") * 3
    texts = [None, "", " \n", "one", tied, tied, nested, "é\xa0é " * 12]
    texts += ["a b c d e f g " * 2, "a b c d e " * 2 + "a"]
    rows = [*enumerate(texts), (4, tied), (None, nested)]
    expected = Counter(
        (doc_id, *brute.summarize_repeated_runs(brute.split_words(text)))
        for doc_id, text in rows
    )
    assert bag(periodic_run_report(cluttered(documents(rows)))) == expected
    assert not bag(periodic_run_report(documents([])))


def test_finds_run_at_end_of_very_long_text(documents):
    text = " ".join(map(str, range(300_000))) + " tick tock" * 50_000
    [(_, n_words, runs, collapsed)] = collect_tuples(
        collapse_runs(documents([(1, text)]))
    )
    assert (n_words, runs) == (
        400_000,
        ({"start": 300_000, "length": 100_000, "period": 2},),
    )
    assert collapsed.endswith(" 299999 tick tock")


def test_passthrough_columns_are_kept_unless_they_collide_with_output_columns(
    documents, cluttered
):
    docs = cluttered(documents([(1, "no no no")])).withColumnRenamed("key", "runs")
    result = collapse_runs(docs, min_words=3, carry=("row", "a.b", "runs", "text"))
    assert result.columns == ["row", "a.b", "text", "n_words", "runs", "collapsed"]
    assert collect_tuples(result.drop("runs")) == [("row", "a.b", "no no no", 3, "no")]
    with pytest.raises(ValueError):
        collapse_runs(docs, min_words=1)
