import json
import math
import random
from collections import Counter
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pytest

from ringtrace.learning import embeddings, fraud_model, logistic, ring_shapes
from ringtrace.learning.link_prediction import evaluate_link_recall, predict_links
from ringtrace.learning.routes import COST_SCALE, cheapest_routes
from ringtrace.operators.links import get_shared_links
from ringtrace.plans.scratch import save
from ringtrace.sources.feed import FEED_SCHEMA
from ringtrace.sources.warehouse import SCHEMAS, Warehouse
from tests import brute, samples
from tests.support import at, event, keyed, collect_tuples

CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
SHAPE_SCHEMA = ", ".join(
    ["ring string", *(f"{feature} double" for feature in ring_shapes.SHAPE_FEATURES)]
)


def auc(scores: dict, positives: set) -> float:
    pairs = [
        (scores[positive], scores[negative])
        for positive in positives
        for negative in scores.keys() - positives
    ]
    return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)


def test_area_under_roc_gives_ties_half_weight(frame):
    scores_df = frame(
        [(0.9, True), (0.5, True), (0.5, False), (0.1, False)],
        "score double, label boolean",
    )
    assert (
        logistic.area_under_roc(scores_df),
        logistic.area_under_roc(scores_df.filter("label")),
    ) == (0.875, None)


def test_classifier_matches_shared_attribute_baseline_without_label_leakage(
    spark, data_root, tmp_path
):
    warehouse = Warehouse(spark, str(data_root / "sf0.01"))
    reports_df = warehouse.table("fraud_reports")
    result = fraud_model.score_users(
        warehouse.links, reports_df, CUTOFF, str(tmp_path / "all")
    )
    scores = keyed(result.scores.filter("held_out").drop("held_out"))
    fraud_users = {
        row[1]
        for row in collect_tuples(
            reports_df.filter("verdict = 'fraud' AND reported_at IS NOT NULL")
        )
    } & scores.keys()

    attrs_by_user = brute.group_attributes_by_user(collect_tuples(warehouse.links))
    attr_degrees = Counter(attr for attrs in attrs_by_user.values() for attr in attrs)
    baseline_scores = {
        user: sum(attr_degrees[attr] > 1 for attr in attrs_by_user[user])
        for user in scores
    }
    assert auc(scores, fraud_users) > auc(baseline_scores, fraud_users) - 0.02
    assert result.held_out_auc == pytest.approx(auc(scores, fraud_users), abs=1e-3)
    assert (
        json.loads((tmp_path / "all" / "evaluation.json").read_text())["held_out_auc"]
        == result.held_out_auc
    )

    train_reports_df = reports_df.filter(reports_df.reported_at < CUTOFF)
    train_only_result = fraud_model.score_users(
        warehouse.links, train_reports_df, CUTOFF, str(tmp_path / "blind")
    )
    train_only_scores = keyed(train_only_result.scores.drop("held_out"))
    assert {user: train_only_scores[user] for user in scores} == pytest.approx(
        scores, abs=1e-6
    )


def test_classifier_returns_neutral_scores_without_labels(frame, tmp_path):
    result = fraud_model.score_users(
        frame(samples.LINKS), frame([], SCHEMAS["fraud_reports"]), CUTOFF, str(tmp_path)
    )
    assert (
        set(keyed(result.scores).values()) == {(0.5, False)}
        and result.held_out_auc is None
    )


def test_regularized_loss_gradient_is_zero_at_fitted_type_weights(frame):
    links = brute.generate_skewed_links(1)
    attrs_by_user = brute.group_attributes_by_user(links)
    attr_degrees = Counter(attr for _, attr in set(links))
    is_fraud = {
        user: len(attrs_by_user[user]) > 3 for user in [*attrs_by_user, "unlinked:user"]
    }
    reports = [
        (0, user, "fraud" if fraud else "cleared", None)
        for user, fraud in is_fraud.items()
    ]
    reports += [
        (0, "guest:user", "cleared", None),
        (0, None, "fraud", None),
        (0, "open:user", None, None),
    ]
    types_df = frame([("card",), ("mail",), ("bank",)], "attr_type string")
    odds_ratios = keyed(
        fraud_model.attribute_type_weights(
            frame(links), frame(reports, SCHEMAS["fraud_reports"]), types_df
        )
    )

    gradient = {feature: math.log(ratio) for feature, ratio in odds_ratios.items()}
    for user in is_fraud:
        active_features = {"intercept"} | {
            attr.split(":")[1] for attr in attrs_by_user[user] if attr_degrees[attr] > 1
        } & odds_ratios.keys()
        probability = 1 - 1 / (
            1 + math.prod(odds_ratios[feature] for feature in active_features)
        )
        for feature in active_features:
            gradient[feature] += probability - is_fraud[user]
    assert gradient == pytest.approx(
        dict.fromkeys(["intercept", "card", "mail", "bank"], 0), abs=1e-8
    )


def generate_random_shapes(count: int) -> np.ndarray:
    sizes = np.random.default_rng(0).geometric(0.15, (count, 3))
    return np.log(np.cumsum(sizes, axis=1) + 1)


def make_shape_df(frame, points):
    return frame(
        [(f"{i:04}", *map(float, point)) for i, point in enumerate(points)],
        SHAPE_SCHEMA,
    )


def collect_values_sorted_by_ring(df) -> np.ndarray:
    return np.array([value for _, value in sorted(collect_tuples(df))])


def test_shape_features_of_sample_rings(frame):
    shapes = keyed(
        ring_shapes.ring_shapes(frame([*samples.LINKS, ("alone:user", "x:card")]))
    )
    sizes = {ring: np.exp(point).round().tolist() for ring, point in shapes.items()}
    assert sizes == {"0162-1:handy": [8, 31, 9], "0162-10:handy": [2, 10, 2]}


@pytest.mark.parametrize(
    "points",
    [
        generate_random_shapes(200),
        generate_random_shapes(50)[:, [0, 1, 1]],
        generate_random_shapes(2),
        generate_random_shapes(1),
    ],
)
def test_anomaly_scores_ignore_zero_variance_directions(frame, points):
    centred = points - points.mean(axis=0)
    precision = np.linalg.pinv(centred.T @ centred / len(points), rcond=1e-10)
    expected = 1 + np.einsum("ij,jk,ik->i", centred, precision, centred)
    assert collect_values_sorted_by_ring(
        ring_shapes.anomaly_scores(make_shape_df(frame, points))
    ) == pytest.approx(expected)


def test_rings_are_assigned_to_nearest_centroid(frame):
    points = generate_random_shapes(400)
    clusters = ring_shapes.cluster_shapes(make_shape_df(frame, points))
    centroids = np.array([row[1:4] for row in sorted(collect_tuples(clusters.means))])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5
        and (
            squared_distances.argmin(axis=1)
            == collect_values_sorted_by_ring(clusters.rings)
        ).all()
    )
    assert (
        squared_distances.min(axis=1).sum()
        < ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_one_cluster_per_distinct_shape_when_fewer_than_k(frame):
    points = [(2, 2, 2), (1, 1, 1), (2, 2, 2)]
    assert collect_values_sorted_by_ring(
        ring_shapes.cluster_shapes(make_shape_df(frame, points)).rings
    ).tolist() == [1, 0, 1]


def test_embeddings_separate_rings_and_identify_fraud_lookalikes(frame):
    links = [
        (f"home{n}-{k}:user", attr)
        for n in range(20)
        for k in range(2)
        for attr in (f"{n}:post", f"{n}{k}:card")
    ]
    links += [
        (f"pool{n}-{k}:user", f"p{n}:{attr_type}")
        for n in range(4)
        for k in range(6)
        for attr_type in ("bank", "card")
    ]
    embeddings_df = embeddings.user_embeddings(frame(links))
    vectors = {user: np.array(vector) for user, vector in keyed(embeddings_df).items()}
    for user, vector in vectors.items():
        nearest_user = max(
            vectors.keys() - {user}, key=lambda other: vectors[other] @ vector
        )
        assert nearest_user.split("-")[0] == user.split("-")[
            0
        ] and vector @ vector == pytest.approx(1)

    reports_df = frame(
        [(n, f"pool{n}-0:user", "fraud", None) for n in range(2)],
        SCHEMAS["fraud_reports"],
    )
    similarities = keyed(embeddings.fraud_lookalikes(embeddings_df, reports_df))
    assert "pool0-0:user" not in similarities
    assert (
        auc(similarities, {user for user in similarities if user.startswith("pool")})
        > 0.95
    )


def test_users_without_shared_attributes_have_identical_embeddings(frame):
    unshared_links = [
        (f"{name}:user", f"{name}:{attr_type}")
        for name in ("ann", "bob", "cy")
        for attr_type in ("card", "post")
    ]
    vectors = keyed(
        embeddings.user_embeddings(frame([*samples.LINKS, *unshared_links]))
    )
    assert len({vectors[user] for user, _ in unshared_links}) == 1


def test_similarity_held_out_auc_is_at_least_shared_attribute_baseline(
    spark, data_root
):
    warehouse = Warehouse(spark, str(data_root / "sf0.01"))
    reports_df = warehouse.table("fraud_reports").filter("verdict IS NOT NULL")
    train_reports_df = reports_df.filter(reports_df.reported_at < CUTOFF)
    test_reports = collect_tuples(reports_df.filter(reports_df.reported_at >= CUTOFF))
    similarities = keyed(
        embeddings.fraud_lookalikes(
            embeddings.user_embeddings(warehouse.links), train_reports_df
        )
    )
    held_out_users = {row[1] for row in test_reports} - {
        row[1] for row in collect_tuples(train_reports_df)
    } & similarities.keys()
    fraud_users = {row[1] for row in test_reports if row[2] == "fraud"} & held_out_users

    attrs_by_user = brute.group_attributes_by_user(collect_tuples(warehouse.links))
    attr_degrees = Counter(attr for attrs in attrs_by_user.values() for attr in attrs)
    baseline_scores = {
        user: sum(attr_degrees[attr] > 1 for attr in attrs_by_user[user])
        for user in held_out_users
    }
    assert auc(
        {user: similarities[user] for user in held_out_users}, fraud_users
    ) >= auc(baseline_scores, fraud_users)


def test_cheapest_routes_match_brute_force(frame):
    links = brute.generate_skewed_links(2)
    attr_degrees = Counter(attr for _, attr in set(links))
    shared_attrs = {
        user: {attr for attr in attrs if attr_degrees[attr] > 1}
        for user, attrs in brute.group_attributes_by_user(links).items()
    }
    endpoint_costs = {
        user: i % 3 * COST_SCALE for i, user in enumerate(sorted(shared_attrs))
    }

    def enumerate_routes(user: str, other: str):
        for via, attrs in shared_attrs.items():
            for first_attr, second_attr in product(
                shared_attrs[user] & attrs, shared_attrs[other] & attrs
            ):
                fanouts = (
                    attr_degrees[first_attr] - 1,
                    len(attrs) - 1,
                    attr_degrees[second_attr] - 1,
                )
                yield sum(
                    int(COST_SCALE * math.log(fanout)) for fanout in fanouts
                ) + endpoint_costs[other], other, via

    expected = []
    for user in shared_attrs:
        best_routes = (
            min(enumerate_routes(user, other), default=None)
            for other in shared_attrs
            if not shared_attrs[user] & shared_attrs[other]
        )
        expected += [
            (user, "only", other, via, cost)
            for cost, other, via in sorted(filter(None, best_routes))[:2]
        ]
    endpoints_df = frame(
        [(user, "only", cost) for user, cost in endpoint_costs.items()],
        "src string, lane string, cost bigint",
    )
    assert (
        sorted(
            collect_tuples(
                cheapest_routes(get_shared_links(frame(links)), endpoints_df, top=2)
            )
        )
        == sorted(expected)
        != []
    )


def test_finds_routes_through_hubs_without_enumerating_user_pairs(spark):
    links_df = spark.range(20_000).selectExpr(
        "string(id) AS src", "string(id % 2) AS dst"
    )
    links_df = links_df.union(spark.sql("SELECT 'both', explode(array('0', '1'))"))
    endpoints_df = links_df.selectExpr("src", "'only' AS lane", "0L AS cost").distinct()
    target_by_user = keyed(
        cheapest_routes(get_shared_links(links_df), endpoints_df, top=1).select(
            "src", "other"
        )
    )
    assert target_by_user == {str(i): str(1 - i % 2) for i in range(20_000)}


def test_route_search_deduplicates_users_with_identical_shared_attributes(
    spark, monkeypatch
):
    links_df = spark.range(2000).selectExpr(
        "string(id) AS src", "string(id % 2) AS dst"
    )
    saved_tables = []
    links_df = links_df.union(spark.sql("SELECT 'both', explode(array('0', '1'))"))
    endpoints_df = links_df.selectExpr("src", "'only' AS lane", "0L AS cost").distinct()

    def spy_save(df, **metrics):
        saved_tables.append(save(df, **metrics))
        return saved_tables[-1]

    monkeypatch.setattr("ringtrace.learning.routes.save", spy_save)
    routes_df = cheapest_routes(get_shared_links(links_df), endpoints_df, top=1)
    assert keyed(routes_df.select("src", "other")) == {
        str(i): str(1 - i % 2) for i in range(2000)
    }
    assert sum(table.count for table in saved_tables) < 10


def test_recall_counts_all_future_user_pairs_and_ignores_removed_links(frame):
    links = [
        ("a", "1"),
        ("m", "1"),
        ("m", "2"),
        ("b", "2"),
        ("c", "2"),
        *((user, f"own-{user}") for user in "bcz"),
    ]
    future_events = [
        event(2 + i, "a", f"own-{user}", "add", 20) for i, user in enumerate("bcz")
    ]
    feed_df = frame(
        [
            event(1, "c", "2", "remove", 0),
            *future_events,
            event(9, "a", "fresh", "add", 20),
        ],
        FEED_SCHEMA,
    )
    assert evaluate_link_recall(frame(links), feed_df, at(10)) == (1, 3)


def test_link_prediction_learns_triadic_closure_for_new_accounts(frame):
    rng, links, events = random.Random(0), [], []
    for group in range(81):
        old_user = f"old{group}"
        middle_user = f"middle{group}"
        third_user = f"third{group}"
        minute = 3000 * group
        links += [
            (old_user, f"x{group}"),
            (middle_user, f"x{group}"),
            (middle_user, f"y{group}"),
            (old_user, f"z{group}"),
        ]
        events.append(event(2 * group, third_user, f"y{group}", "add", minute))
        if group % 2:
            links.append((third_user, f"own{group}"))
        elif group < 80 and rng.random() < 0.9:
            events.append(
                event(2 * group + 1, third_user, f"z{group}", "add", minute + 10)
            )
    events.append((999, "old0", None, "add", None, at(0)))

    prediction = predict_links(frame(links), frame(events, FEED_SCHEMA))
    pairs = keyed(prediction.pairs)
    attrs_by_user = brute.group_attributes_by_user(
        links + [row[1:3] for row in events[:-1]]
    )
    assert prediction.held_out_auc > 0.9
    assert all(
        not attrs_by_user[user] & attrs_by_user[row[1]] for user, row in pairs.items()
    )
    assert pairs["third80"][:3] == (1, "old80", "middle80")
    assert pairs["third80"][3] > 0.5 > pairs["third79"][3]
