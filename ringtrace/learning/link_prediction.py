"""Link prediction for users who are likely to share an attribute next.

A new connection forms when a user *adopts* an attribute that another user already holds. A model trained on the feed
estimates each user's adoption probability, and the random walks in ``learning.routes`` estimate whose attribute it will
be. A pair's score is the probability of its best route times the larger of the two users' adoption probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.times import DAY, to_micros
from ringtrace.learning import logistic
from ringtrace.learning.routes import COST_SCALE, cheapest_routes
from ringtrace.maintenance.link_table import links_after
from ringtrace.operators.links import get_shared_links, split_recurring
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join, top_per_group
from ringtrace.sources.feed import filter_add_events

FEATURES = (
    "is_new",
    "has_adopted",
    "signed_up_in_feed",
    "first_attributes",
    "first_shared",
)

# Sentinel timestamp, in microseconds, for links that predate the feed.
_MIN_TIMESTAMP = -(1 << 62)


@dataclass(frozen=True)
class Prediction:
    """Predicted ``pairs`` with the columns ``(user_id, place, other_user, go_between, score)``.

    ``held_out_auc`` is the ROC AUC of the adoption probabilities over all users, or None without test examples.
    """

    pairs: DataFrame
    held_out_auc: float | None


def predict_links(
    links: DataFrame,
    feed: DataFrame,
    top: int = 5,
    new_user_window: timedelta = DAY,
    test_fraction: float = 0.25,
) -> Prediction:
    """Predict each user's ``top`` likeliest new neighbours among users they share nothing with after applying the feed.

    All routes are considered, including those through high-degree attributes. An account counts as new for
    ``new_user_window``. The last ``test_fraction`` of the feed's time range is held out to evaluate the model.
    """
    probabilities, auc = _adoption_probabilities(
        links, feed, to_micros(new_user_window), test_fraction
    )
    # The source user adopts in the 'own' lane, and the route's target user adopts in the 'other' lane.
    lanes_expr = f"stack(2, 'own', 0L, 'other', bigint(-{COST_SCALE} * ln(chance))) AS (lane, cost)"
    targets = probabilities.selectExpr("src", lanes_expr)
    routes = cheapest_routes(get_shared_links(links_after(links, feed)), targets, top)
    negated_score = f"-exp(-cost / {COST_SCALE}) * if(lane = 'own', chance, 1) AS doubt"
    best_route = F.expr(f"min(struct({negated_score}, go_between)) AS best")
    candidates = (
        routes.join(probabilities, "src").groupBy("src", "other").agg(best_route)
    )
    pairs = top_per_group(candidates, "src", ["best.doubt", "other"], top).selectExpr(
        "src AS user_id",
        "place",
        "other AS other_user",
        "best.go_between",
        "-best.doubt AS score",
    )
    return Prediction(pairs, auc)


def evaluate_link_recall(
    links: DataFrame, feed: DataFrame, cutoff: datetime, top: int = 5
) -> tuple[int, int]:
    """Predict from events before ``cutoff`` and return ``(hits, total)`` over the adoptions that follow.

    An adoption is an existing user adding an attribute that only other users held at the cutoff. It is a hit if the
    user is paired with one of those holders in either direction. The total includes adoptions with no route.
    """
    train_events = feed.filter(F.col("event_at") < cutoff)
    snapshot = materialize(links_after(links, train_events).distinct())
    adoptions = (
        filter_add_events(feed)
        .filter(F.col("event_at") >= cutoff)
        .select("src", "dst")
        .subtract(snapshot)
    )
    for key in ("src", "dst"):
        adoptions = skew_join(adoptions, snapshot.select(key).distinct(), key, "semi")
    adoptions = save(adoptions)
    predicted_pairs = predict_links(links, train_events, top).pairs
    predicted_pairs = predicted_pairs.selectExpr(
        "stack(2, user_id, other_user, other_user, user_id) AS (src, other)"
    )
    predicted_links = (
        skew_join(snapshot, adoptions.rows.select("dst"), "dst", "semi")
        .toDF("other", "dst")
        .join(predicted_pairs, "other")
    )
    return (
        adoptions.rows.join(predicted_links, ["src", "dst"], "semi").count(),
        adoptions.count,
    )


def _adoption_probabilities(
    links: DataFrame, feed: DataFrame, new_user_micros: int, test_fraction: float
) -> tuple[DataFrame, float | None]:
    """Return adoption probabilities at the end of the feed as ``(src, chance)``, and the held-out ROC AUC."""
    feed_links = filter_add_events(feed).selectExpr(
        "src", "dst", "unix_micros(event_at) AS since"
    )
    initial_links = links.selectExpr("src", "dst", f"{_MIN_TIMESTAMP}L")
    # An attribute that occurs once cannot be duplicated, shared or adopted, so its row only needs to be counted.
    recurring, singletons = split_recurring(feed_links.union(initial_links))
    deduplicated = materialize(
        recurring.groupBy("src", "dst").agg(F.min("since").alias("since"))
    )
    add_counts = save(
        deduplicated.union(singletons).groupBy("src", "since").count(),
        start=F.expr(f"coalesce(min(nullif(since, {_MIN_TIMESTAMP})), 0)"),
        end=F.expr("greatest(max(since), 0)"),
    )
    start = add_counts.totals["start"]
    end = add_counts.totals["end"]
    cutoff = end - int(test_fraction * (end - start))
    sign_up_aggs = F.expr("min(since) AS joined_at"), F.expr(
        "ln(min_by(count, since)) AS first_attributes"
    )
    sign_ups = materialize(add_counts.rows.groupBy("src").agg(*sign_up_aggs))
    attribute_stats = deduplicated.groupBy("dst").agg(
        F.expr("min(since) AS first_given"),
        F.expr(f"count_if(since = {_MIN_TIMESTAMP}) AS old"),
        F.expr("count(1) AS holders"),
    )
    shared_links = skew_join(deduplicated, attribute_stats.filter("holders > 1"), "dst")
    shared_links = skew_join(shared_links, sign_ups.select("src", "joined_at"), "src")
    is_adoption = "since > greatest(joined_at, first_given)"
    sharing_features = shared_links.groupBy("src").agg(
        F.expr(
            "log1p(count_if(since = joined_at AND (since > first_given OR old > 1))) AS first_shared"
        ),
        F.expr(
            f"any({is_adoption} AND since <= joined_at + {new_user_micros}) AS while_new"
        ),
        F.expr(
            f"count_if({is_adoption} AND since > joined_at + {new_user_micros} AND since <= {cutoff}) AS until_cutoff"
        ),
        F.expr(
            f"any({is_adoption} AND since > greatest(joined_at + {new_user_micros}, {cutoff})) AS after_cutoff"
        ),
    )
    users = materialize(
        sign_ups.join(sharing_features, "src", "left").fillna(0).fillna(False)
    )

    def build_examples(
        user_filter: str, label: str, is_new: str = "false", has_adopted: str = "false"
    ) -> DataFrame:
        flags = {
            "is_new": is_new,
            "has_adopted": has_adopted,
            "signed_up_in_feed": f"joined_at > {_MIN_TIMESTAMP}",
        }
        features = (f"int({condition}) AS {name}" for name, condition in flags.items())
        return users.filter(user_filter).selectExpr("*", *features, f"{label} AS label")

    # Each user yields up to three examples: while new, once established, and after adopting as an established user.
    is_established = f"joined_at + {new_user_micros} <= {cutoff}"
    train_examples = (
        build_examples(
            f"{is_established} AND joined_at > {_MIN_TIMESTAMP}",
            "while_new",
            is_new="true",
        )
        .union(build_examples(is_established, "until_cutoff > 0"))
        .union(
            build_examples("until_cutoff > 0", "until_cutoff > 1", has_adopted="true")
        )
    )
    model = logistic.fit(train_examples, FEATURES, regularization=0.001)
    test_examples = build_examples(f"joined_at > {cutoff}", "while_new", is_new="true")
    test_examples = test_examples.union(
        build_examples("true", "after_cutoff", has_adopted="until_cutoff > 0")
    )
    current_features = build_examples(
        "true",
        "NULL",
        f"joined_at + {new_user_micros} > {end}",
        "until_cutoff > 0 OR after_cutoff",
    )
    probabilities = logistic.with_score(current_features, FEATURES, model).selectExpr(
        "src", "score AS chance"
    )
    return probabilities, logistic.area_under_roc(
        logistic.with_score(test_examples, FEATURES, model)
    )
