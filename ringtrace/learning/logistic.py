"""Logistic regression helpers for numeric feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.algebra import weighted_sum

_AUC_BINS = 100_000


def fit(
    examples: DataFrame, feature_cols: Sequence[str], regularization: float = 0.01
) -> LogisticRegressionModel:
    """Fit a model to the boolean ``label`` column, adding one all-zero example per class to handle empty input."""
    placeholders = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", *("0" for _ in feature_cols)
    )
    df = examples.selectExpr("double(label)", *feature_cols).union(placeholders)
    training = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    return LogisticRegression(regParam=regularization, tol=1e-4).fit(training)


def with_score(
    df: DataFrame, feature_cols: Sequence[str], model: LogisticRegressionModel
) -> DataFrame:
    """Add a ``score`` column with the predicted probability."""
    logit = f"{model.intercept}D + {weighted_sum(model.coefficients.toArray(), feature_cols)}"
    return df.selectExpr("*", f"1 / (1 + exp(-({logit}))) AS score")


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` against ``label``, or None if either class is missing.

    Ties count as half. Scores must be between 0 and 1 and are grouped into bins of width 0.00001.
    """
    histogram = scored.groupBy(F.expr(f"floor(score * {_AUC_BINS}) AS step")).agg(
        F.expr("double(count_if(label)) AS hits"),
        F.expr("count_if(NOT label) AS misses"),
    )
    ranked = histogram.selectExpr(
        "*", "sum(misses) OVER (ORDER BY step) - misses / 2 AS beaten"
    )
    return ranked.selectExpr(
        "try_divide(sum(hits * beaten), sum(hits) * sum(misses))"
    ).first()[0]
