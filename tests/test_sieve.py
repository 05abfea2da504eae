"""Tests for prefiltering one side of a join by the other side's join keys."""

import pytest
from ringtrace.plans import sieve
from ringtrace.plans.sieve import split_by_possible_match
from tests.support import bag


@pytest.mark.parametrize(
    "count, most_pages, most_passing",
    [(50, 9, 50), (12_000, 9, 14_000), (20_000, 1, 60_000)],
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, count, most_pages, most_passing
):
    monkeypatch.setattr(sieve, "_MOST_PAGES", most_pages)
    df = spark.range(60_000).selectExpr(
        "id % 2 AS parity", "if(id < 59990, id, NULL) AS key"
    )
    candidates, unmatched = map(
        bag,
        split_by_possible_match(
            df, spark.range(count).selectExpr("int(id) AS key"), count
        ),
    )
    assert candidates + unmatched == bag(df)
    assert all(key is None or key >= count for _, key in unmatched)
    assert candidates.total() <= most_passing
