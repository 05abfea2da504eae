"""Test that approximate, sampled and heuristic results meet their documented guarantees."""

import re
import string
from collections import Counter, defaultdict

import pytest

from ringtrace.analytics import anatomy, profile, rings
from ringtrace.operators.graph import seed_hashed_labels
from ringtrace.operators.network import MessageNetwork
from ringtrace.queries import catalog
from ringtrace.sources.warehouse import Warehouse
from tests import brute
from tests.support import bag, keyed, collect_tuples

QUERIES = catalog()


@pytest.fixture(scope="module", params=["odd", "tangled"])
def data(request, spark, warehouses):
    return Warehouse(spark, warehouses[request.param])


@pytest.fixture(scope="module")
def run(data):
    return lambda name: QUERIES[name](data.spark, data.folder)


def users_by_ring(links) -> dict:
    members = defaultdict(set)
    for vertex, ring in brute.components(links).items():
        if vertex.endswith("user"):
            members[ring].add(vertex)
    return members


def all_users(links) -> set:
    return set().union(*users_by_ring(links).values())


def test_betweenness_is_within_tolerance_when_sources_are_sampled(frame):
    n_users = 900
    links = [
        (f"{endpoint}:user", f"{child}:card")
        for child in range(1, n_users)
        for endpoint in (child, (child - 1) // 2)
    ]
    subtree_sizes = [1] * n_users
    for child in range(n_users - 1, 0, -1):
        subtree_sizes[(child - 1) // 2] += subtree_sizes[child]
    scores = keyed(anatomy.betweenness_scores(frame(links)).drop("ring"))
    for user in range(n_users):
        branch_sizes = [
            n_users - subtree_sizes[user],
            *subtree_sizes[2 * user + 1 : 2 * user + 3],
        ]
        expected = 1 - sum(size * (size - 1) for size in branch_sizes) / (
            (n_users - 1) * (n_users - 2)
        )
        assert scores[f"{user}:user"] == pytest.approx(
            expected, abs=0.05 if expected else 0
        )


def test_hub_sketch_messages_are_spread_across_partitions(spark, monkeypatch):
    links = spark.range(40_000).selectExpr("id || ':user' AS src", "'hub:post' AS dst")
    original_follow = MessageNetwork.follow
    message_counts = []

    def follow_spy(network, senders):
        messages = original_follow(network, senders)
        partition_ids = messages.filter("src = 'hub:post'").selectExpr(
            "spark_partition_id() AS task"
        )
        message_counts.append(keyed(partition_ids.groupBy("task").count()).values())
        return messages

    monkeypatch.setattr(MessageNetwork, "follow", follow_spy)
    assert all(
        36_000 < reach < 44_000
        for reach in keyed(anatomy.estimate_user_reach(links, hops=2)).values()
    )
    assert sum(message_counts[-1]) == 40_001 and max(message_counts[-1]) < 30_000


def test_estimates_reach_through_hub(spark):
    links = spark.range(5000).selectExpr("id || ':user' AS src", "'hub:post' AS dst")
    assert all(
        4500 < reach < 5500
        for reach in keyed(anatomy.estimate_user_reach(links)).values()
    )


def test_community_detection_separates_households_linked_by_shared_account(frame):
    households = {
        f"h{household:02}m{member}:user": household
        for household in range(30)
        for member in range(2 + household % 3)
    }
    links = [
        (user, f"{household}:{attribute_type}")
        for user, household in households.items()
        for attribute_type in ("post", "handy")
    ]
    links += [("guest:user", f"{household}:post") for household in range(30)] + [
        ("x:user", "y:card"),
        ("y:user", "y:card"),
    ]
    communities = keyed(
        anatomy.detect_ring_communities(frame(links)).select("user_id", "community")
    )
    del communities["guest:user"]
    assert (
        len(set(communities.values()))
        == len(set(zip(map(households.get, communities), communities.values())))
        == 30
    )
    assert communities.keys() == households.keys()


def test_communities_have_high_modularity_and_few_closely_linked_singletons(
    spark, data_root
):
    data = Warehouse(spark, str(data_root / "sf0.01"))
    communities = keyed(
        anatomy.detect_ring_communities(data.links).select("user_id", "community")
    )
    # Each attribute gives each of its users one unit of edge weight, split evenly across its other users.
    strength = Counter()
    internal_weight = 0.0
    closely_linked_users = set()
    adjacency = brute.neighbours(collect_tuples(data.links))
    for users in (
        neighbours & communities.keys()
        for vertex, neighbours in adjacency.items()
        if vertex not in communities
    ):
        users = [user for user in users if len(adjacency[user]) < 100]
        if len(users) > 1:
            for community, n_members in Counter(map(communities.get, users)).items():
                strength[community] += n_members
                internal_weight += n_members * (n_members - 1) / (len(users) - 1)
            closely_linked_users.update(users if len(users) <= 4 else ())
    assert (
        internal_weight / strength.total()
        - sum((weight / strength.total()) ** 2 for weight in strength.values())
        > 0.5
    )
    sizes = Counter(communities.values())
    assert sum(
        sizes[communities[user]] == 1 for user in closely_linked_users
    ) < 0.1 * len(closely_linked_users)


def test_hashed_label_characters_are_uniform_at_every_position(spark):
    labels = keyed(
        seed_hashed_labels(spark.range(200_000).selectExpr("'user' || id AS id"))
    )
    for char_counts in map(Counter, zip(*labels.values())):
        assert set(char_counts) == set(string.ascii_letters + string.digits)
        assert max(char_counts.values()) < 1.15 * min(char_counts.values())


def test_sampling_keeps_whole_rings_and_ignores_row_order(frame):
    links = [
        (f"{n}{suffix}:user", f"{n}:card") for n in range(1000) for suffix in "aab"
    ]
    links += [(f"alone{n}:user", f"{n}:bank") for n in range(100)]
    sample = bag(rings.sample_rings(frame(links), seed=7))
    sampled_rings = {ring for _, _, ring in sample}
    assert 60 < len(sampled_rings) < 140
    assert sample == {
        (src, dst, dst): 1
        for src, dst in links
        if dst in sampled_rings and dst.endswith("card")
    }
    assert sample == bag(rings.sample_rings(frame(links[::-1]), seed=7))
    assert sample != bag(rings.sample_rings(frame(links), seed=8))


def test_heavy_hitter_estimates_are_within_error_bound(spark):
    skewed_user = "'u' || floor(60000 / (pmod(hash(id), 60000) + 1)) AS src"
    links = spark.range(0, 60_000, 1, 3).selectExpr(skewed_user, "'a' || id AS dst")
    exact_counts = Counter(
        endpoint for link in collect_tuples(links) for endpoint in link
    )
    error_bound = exact_counts.total() / 400
    estimates = keyed(profile.find_heavy_hitters(links, one_in=200))
    assert {
        vertex for vertex, count in exact_counts.items() if count > 2 * error_bound
    } <= estimates.keys()
    assert all(
        0 <= exact_counts[vertex] - estimate <= error_bound <= exact_counts[vertex]
        for vertex, estimate in estimates.items()
    )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicate_events(spark):
    events = spark.range(90_000).selectExpr(
        "'u' || id % 40000 AS src",
        "'a' || id AS dst",
        "'add' AS change_kind",
        "timestamp_seconds(id div 30000 * 86400) AS event_at",
    )
    estimates = sorted(collect_tuples(profile.distinct_by_day(events)))
    exact_counts = [
        (30_000, 30_000, min(40_000, 30_000 * day), 30_000 * day) for day in (1, 2, 3)
    ]
    assert [row[1:] for row in estimates] == [
        pytest.approx(row, rel=0.05) for row in exact_counts
    ]
    assert (
        sorted(
            collect_tuples(profile.distinct_by_day(events.union(events).repartition(5)))
        )
        == estimates
    )
