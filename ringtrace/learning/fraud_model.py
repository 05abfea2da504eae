"""Fraud classification trained on analyst verdicts. ``src`` is a user and ``dst`` is an attribute."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.fraud import aggregate_verdicts
from ringtrace.functions.ids import ATTRIBUTE_TYPES, id_type
from ringtrace.learning import logistic
from ringtrace.operators.links import get_shared_links
from ringtrace.plans.files import Folder
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import skew_join, with_group_totals

# Each feature is log1p of an aggregate over the user's shared links. Only other holders' verdicts are used.
_SHARING_FEATURES = {
    "shared": "count(1)",
    **{
        f"shared_{attr_type}": f"count_if(attr_type = '{attr_type}')"
        for attr_type in ATTRIBUTE_TYPES
    },
    "shared_closely": "count_if(holders <= 4 AND (total_load - load) / (holders - 1) <= 20)",
    "most_holders": "max(holders - 1)",
    "fraud_contact": "sum((fraud_holders - fraud) / (holders - 1))",
    "cleared_contact": "sum((cleared_holders - cleared) / (holders - 1))",
}
FEATURES = ("attributes", *_SHARING_FEATURES)


@dataclass(frozen=True)
class ScoringResult:
    """Scores as ``(user_id, score, held_out)`` and the held-out AUC, which is None unless both classes are present."""

    scores: DataFrame
    held_out_auc: float | None


def user_features(links: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``id`` and ``FEATURES`` for every user. A user's own verdict never leaks into their features."""
    labels = verdicts.selectExpr("id AS src", "is_fraud")
    labelled_links = skew_join(
        with_group_totals(get_shared_links(links), "src", load=F.count("*")),
        labels,
        "src",
        "left",
    )
    # Split each verdict across the user's shared attributes, so a shared account's verdict barely affects others.
    labelled_links = materialize(
        labelled_links.selectExpr(
            "*",
            "int(is_fraud IS TRUE) / load AS fraud",
            "int(is_fraud IS FALSE) / load AS cleared",
        )
    )
    links_with_totals = with_group_totals(
        labelled_links,
        "dst",
        total_load=F.sum("load"),
        fraud_holders=F.sum("fraud"),
        cleared_holders=F.sum("cleared"),
    )
    sharing_features = links_with_totals.withColumn(
        "attr_type", id_type("dst")
    ).groupBy("src")
    sharing_features = sharing_features.agg(
        *(
            F.expr(f"log1p({expr}) AS {name}")
            for name, expr in _SHARING_FEATURES.items()
        )
    )
    attribute_counts = links.groupBy("src").agg(
        F.expr("log1p(count(DISTINCT dst)) AS attributes")
    )
    return (
        attribute_counts.join(sharing_features, "src", "left")
        .fillna(0.0)
        .withColumnRenamed("src", "id")
    )


def score_users(
    links: DataFrame, reports: DataFrame, cutoff: datetime, output_path: str
) -> ScoringResult:
    """Train on verdicts before ``cutoff``, score every user, and evaluate on users first labelled at or after it.

    Write ``model`` and ``evaluation.json`` to ``output_path``. Scoring uses the reloaded model, so the scores
    match what downstream jobs will get.
    """
    train_labels = materialize(
        aggregate_verdicts(reports.filter(F.col("reported_at") < cutoff))
    )
    test_labels = aggregate_verdicts(
        reports.filter(F.col("reported_at") >= cutoff)
    ).selectExpr("id", "is_fraud AS later_label")
    users = user_features(links, train_labels).join(
        train_labels.selectExpr("id", "is_fraud AS label"), "id", "left"
    )
    is_held_out = F.expr("label IS NULL AND later_label IS NOT NULL")
    users = materialize(
        users.join(test_labels, "id", "left").withColumn("held_out", is_held_out)
    )

    logistic.fit(users.filter("label IS NOT NULL"), FEATURES).save(
        f"{output_path}/model"
    )
    scored = logistic.with_score(
        users, FEATURES, LogisticRegressionModel.load(f"{output_path}/model")
    )
    auc = logistic.area_under_roc(
        scored.filter("held_out").selectExpr("score", "later_label AS label")
    )
    Folder(links.sparkSession, output_path).publish_json(
        "evaluation.json", {"held_out_auc": auc, "features": FEATURES}
    )
    return ScoringResult(scored.selectExpr("id AS user_id", "score", "held_out"), auc)


def attribute_type_weights(
    links: DataFrame, reports: DataFrame, attribute_types: DataFrame
) -> DataFrame:
    """Return ``(feature, odds_ratio)`` with the fraud odds ratio for sharing each attribute type.

    Every user with a verdict is a training example, including users without links. The model is a logistic regression
    with an L2 penalty of half the sum of all squared weights. Features are binary, so Spark aggregates the examples
    into one row of counts per combination of types. The number of combinations does not depend on the data size, and
    the weights are solved exactly from those counts.
    """
    types = sorted(
        row.attr_type for row in attribute_types.select("attr_type").collect()
    )
    shared_types = (
        get_shared_links(links)
        .withColumn("attr_type", id_type("dst"))
        .filter(F.col("attr_type").isin(types))
    )
    shared_types = shared_types.groupBy(F.expr("src AS id")).agg(
        F.sort_array(F.collect_set("attr_type")).alias("types")
    )
    patterns = (
        aggregate_verdicts(reports).join(shared_types, "id", "left").groupBy("types")
    )
    patterns = patterns.agg(
        F.count("*").alias("users"), F.count_if("is_fraud").alias("frauds")
    ).collect()

    design = np.array(
        [
            [1, *(attr_type in (row.types or ()) for attr_type in types)]
            for row in patterns
        ],
        dtype=float,
    )
    user_counts, fraud_counts = (
        np.array([row[name] for row in patterns], dtype=float)
        for name in ("users", "frauds")
    )
    weights = _fit_penalized_logistic(
        design.reshape(-1, len(types) + 1), user_counts, fraud_counts
    )
    odds_ratios = pa.table(
        {"feature": ["intercept", *types], "odds_ratio": np.exp(weights)}
    )
    return links.sparkSession.createDataFrame(odds_ratios)


def _fit_penalized_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimize the strictly convex L2-penalized log loss with Newton steps, damped so no logit moves by more than 1."""
    weights = np.zeros(design.shape[1])
    for _ in range(500):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probabilities - successes) + weights
        hessian = (
            design.T * (trials * probabilities * (1 - probabilities))
        ) @ design + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / np.abs(design @ step).max(initial=1)
        if np.abs(step).max() < 1e-12:
            break
    return weights
