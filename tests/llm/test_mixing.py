import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringtrace.llm import queries
from ringtrace.llm.mixing import mix_sources, poisson_steps, repetition_rates
from tests.support import keyed, collect_tuples

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
RATE_SCHEMA = "source string, rate double"


@pytest.fixture(scope="module")
def two_sources(frame):
    return frame(
        [
            (doc_id, "123456789", "web" if doc_id % 10 else "books")
            for doc_id in range(4000)
        ],
        SOURCED_DOCUMENT_SCHEMA,
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 7.5, 900, 1e6])
def test_poisson_steps_match_cdf(mean):
    cdf_table = poisson_steps(mean)
    expected_cdf = 0.0
    for count, step in enumerate(cdf_table["steps"], start=cdf_table["least"]):
        expected_cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        assert step == pytest.approx(expected_cdf, abs=1e-7)
    assert expected_cdf == pytest.approx(1, abs=1e-7)


def test_rates_scale_each_source_to_target_share(two_sources):
    weighted_rates = repetition_rates(
        two_sources, {"web": 1, "books": 3, "absent": 9}, epochs=2
    )
    assert keyed(weighted_rates) == {
        "web": (36_000, 0.25, pytest.approx(5 / 9)),
        "books": (4000, 0.75, 15),
    }
    temperature_rates = repetition_rates(two_sources, temperature=2)
    assert keyed(temperature_rates.select("source", "share")) == pytest.approx(
        {"web": 0.75, "books": 0.25}
    )


def test_copy_counts_follow_poisson_distribution(two_sources, frame):
    mixed = mix_sources(two_sources, frame([("web", 1.5), ("books", 0.0)], RATE_SCHEMA))
    copy_counts = Counter(doc_id for doc_id, _, _ in collect_tuples(mixed))
    assert not any(doc_id % 10 == 0 for doc_id in copy_counts)
    histogram = Counter(copy_counts.values()) + Counter({0: 3600 - len(copy_counts)})
    for count in range(5):
        expected = 3600 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)


def test_row_order_is_random_and_depends_only_on_seed(two_sources):
    rates = repetition_rates(two_sources)
    order = [row[0] for row in collect_tuples(mix_sources(two_sources, rates))]
    assert order == [
        row[0] for row in collect_tuples(mix_sources(two_sources.repartition(7), rates))
    ]
    assert order != [
        row[0] for row in collect_tuples(mix_sources(two_sources, rates, seed=1))
    ]
    assert sum(left < right for left, right in zip(order, order[1:])) == pytest.approx(
        len(order) / 2, rel=0.05
    )


def test_small_source_with_high_rate_is_fully_upsampled(frame):
    mixed = mix_sources(
        frame([(1, "x", "rare")], SOURCED_DOCUMENT_SCHEMA),
        frame([("rare", 20_000.0)], RATE_SCHEMA),
        with_draws=True,
    )
    draws = sorted(collect_tuples(mixed.select("copy_no", "copies")))
    assert draws == [(copy_no, len(draws)) for copy_no in range(len(draws))]
    assert len(draws) == pytest.approx(20_000, abs=600)


def test_handles_nulls_long_texts_and_duplicate_rows(frame):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "long " * 200_000, "a"),
        (3, "twice", "a"),
        (3, "twice", "a"),
    ]
    docs = frame(rows, SOURCED_DOCUMENT_SCHEMA)
    rates = repetition_rates(docs, {None: 2, "a": 3}, epochs=12, size=F.lit(1))
    assert keyed(rates.select("source", "rate")) == pytest.approx({None: 12, "a": 12})
    copy_counts = Counter(collect_tuples(mix_sources(docs, rates)))
    assert copy_counts.keys() == set(rows) and copy_counts[rows[-1]] % 2 == 0


def test_extra_columns_pass_through(frame, cluttered):
    docs = cluttered(frame([(1, "x", "a")], SOURCED_DOCUMENT_SCHEMA))
    assert mix_sources(docs, repetition_rates(docs, epochs=20)).first() == docs.first()


def test_empty_input_and_zero_weights_return_no_rows(frame, two_sources):
    for docs, weights in (
        (frame([], SOURCED_DOCUMENT_SCHEMA), None),
        (two_sources, {"web": 0}),
    ):
        assert mix_sources(docs, repetition_rates(docs, weights)).isEmpty()
    with pytest.raises(ValueError):
        repetition_rates(two_sources, {"web": -1})


def test_query_approximately_preserves_corpus_size(spark, corpus_dir, given):
    assert queries.source_mix(spark, corpus_dir).count() == pytest.approx(
        len(given("documents")), rel=0.1
    )
