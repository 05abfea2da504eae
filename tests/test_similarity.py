"""Tests that similarity searches match brute force exactly without generating all pairs of a hub's neighbours."""

from collections import Counter
from itertools import combinations

import pytest

from ringtrace.analytics.overlap import reused_attribute_pairs
from ringtrace.analytics.similarity import most_similar_users, similar_user_pairs
from ringtrace.analytics.spelling import near_duplicate_attributes
from ringtrace.analytics.variants import rings_with_strong_evidence
from tests import brute
from tests.support import keyed, collect_tuples

LINKS = brute.generate_skewed_links(0)
ATTRIBUTES_BY_USER = brute.group_attributes_by_user(LINKS)


def similarity(a: str, b: str) -> float:
    return len(ATTRIBUTES_BY_USER[a] & ATTRIBUTES_BY_USER[b]) / len(
        ATTRIBUTES_BY_USER[a] | ATTRIBUTES_BY_USER[b]
    )


@pytest.mark.parametrize("crowd, subset_limit", [(1, 2), (6, 4), (12, 12)])
def test_most_similar_users_matches_brute_force_across_hub_thresholds(
    frame, crowd, subset_limit
):
    expected = []
    for user in ATTRIBUTES_BY_USER:
        candidates = sorted(
            (-similarity(user, other), other)
            for other in ATTRIBUTES_BY_USER.keys() - {user}
            if ATTRIBUTES_BY_USER[user] & ATTRIBUTES_BY_USER[other]
        )
        expected += [
            (
                user,
                rank,
                other,
                len(ATTRIBUTES_BY_USER[user] & ATTRIBUTES_BY_USER[other]),
                -negated_score,
            )
            for rank, (negated_score, other) in enumerate(candidates[:5], 1)
        ]
    assert sorted(
        collect_tuples(most_similar_users(frame(LINKS), 5, crowd, subset_limit))
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_user_pairs_matches_brute_force(frame, tiny_tasks, threshold):
    expected = [
        (a, b, similarity(a, b))
        for a, b in combinations(sorted(ATTRIBUTES_BY_USER), 2)
        if similarity(a, b) >= threshold
    ]
    assert (
        sorted(collect_tuples(similar_user_pairs(frame(LINKS), threshold))) == expected
    )


@pytest.mark.parametrize("min_holders", [2, 3])
def test_reused_attribute_pair_counts_include_high_degree_users(
    frame, tiny_tasks, min_holders
):
    user_counts = Counter(
        attr for attrs in ATTRIBUTES_BY_USER.values() for attr in attrs
    )
    pair_counts = Counter(
        pair
        for attrs in ATTRIBUTES_BY_USER.values()
        for pair in combinations(sorted(attrs), 2)
    )
    expected = [
        (a, b, count, user_counts[a], user_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_holders
    ]
    assert sorted(
        collect_tuples(reused_attribute_pairs(frame(LINKS), min_holders))
    ) == sorted(expected)


def test_strong_evidence_rings_connect_users_sharing_multiple_attributes(frame):
    strong_edges = [
        (a, b)
        for a in ATTRIBUTES_BY_USER
        for b in ATTRIBUTES_BY_USER
        if a == b or len(ATTRIBUTES_BY_USER[a] & ATTRIBUTES_BY_USER[b]) > 1
    ]
    assert keyed(
        rings_with_strong_evidence(frame(LINKS)).drop("ring_users")
    ) == brute.components(strong_edges)


@pytest.mark.parametrize(
    "search, rows",
    [
        (most_similar_users, 5 * 40_001),
        (similar_user_pairs, 0),
        (reused_attribute_pairs, 0),
        (rings_with_strong_evidence, 40_001),
    ],
)
def test_avoids_quadratic_join_for_user_and_attribute_hubs(spark, search, rows):
    # A self-join of either hub's 40,000 neighbours would produce 800 million pairs.
    links = spark.range(40_000).selectExpr(
        "stack(3, 'u' || id, 'placeholder', 'u' || id, 'own' || id, 'guest', 'own' || id) AS (src, dst)"
    )
    assert search(links).count() == rows


def test_avoids_quadratic_join_for_large_attribute_sets_sharing_a_hub(spark):
    # All 30,000 users have distinct attribute sets, so a self-join on the hub would produce 900 million rows.
    links = spark.range(30_000).selectExpr(
        "string(id) AS src", "explode(array(-1, id, id + 1, id + 2)) AS dst"
    )
    result = most_similar_users(
        links.selectExpr("src", "string(dst)"), top=3, crowd=1, subset_limit=2
    )
    assert sorted(collect_tuples(result.filter("user_id = '50'").drop("user_id"))) == [
        (1, "49", 3, 3 / 5),
        (2, "51", 3, 3 / 5),
        (3, "48", 2, 2 / 6),
    ]


def test_avoids_quadratic_join_for_long_repeated_character_string(frame):
    repeated_chars = "a" * 20_000
    assert (
        near_duplicate_attributes(
            frame([("u", f"{repeated_chars}:mail"), ("u", f"{repeated_chars}a:mail")])
        ).count()
        == 1
    )
