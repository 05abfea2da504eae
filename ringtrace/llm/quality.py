"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping labelling functions each vote good or junk on a text, or abstain. Expectation-maximisation estimates each
function's class-conditional vote probabilities from their agreement across the corpus (Dawid and Skene, 1979). The
posteriors are soft labels for a linear model on hashed features, which also scores texts where all functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import make_row_udf, to_utf8_bytes
from ringtrace.llm.rows import bounded_sample, pack_columns, uniform, unpack_rows
from ringtrace.llm.text_signals import (
    NUM_FEATURES,
    HASHED_FEATURES_SCHEMA,
    MEASURES_SCHEMA,
    hashed_features,
    measures,
)
from ringtrace.plans.scratch import materialize
from ringtrace.plans.skew import repartition_small_scan

JUNK, GOOD, ABSTAIN = 0, 1, 2
# The corpus is aggregated into counts per vote pattern, and n labelling functions produce up to 3 ** n patterns.
MAX_LABELLING_FUNCTIONS = 12

_TOLERANCE = 1e-7
_MAX_EM_ITERATIONS = 1000
_TRAINING_STEPS = 150
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic defined by SQL predicates on the ``text_signals.measures`` columns. Abstains if neither is true."""

    name: str
    junk_if: str
    good_if: str


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "fluent",
        "words = 0 OR words >= 3 AND plain_words - echoes < 0.5",
        "plain_words - echoes > 0.7",
    ),
    LabellingFunction(
        "plain_words", "words >= 3 AND plain_words < 0.6", "plain_words > 0.8"
    ),
    LabellingFunction(
        "short_words",
        "words >= 30 AND short_words < 0.1",
        "short_words BETWEEN 0.2 AND 0.6",
    ),
    LabellingFunction("letters", "words >= 5 AND letters < 0.75", "letters > 0.9"),
    LabellingFunction("symbols", "symbols > 0.06", "symbols < 0.02"),
    LabellingFunction("capitals", "words >= 5 AND capitals > 0.5", "capitals < 0.2"),
    LabellingFunction("echoes", "words >= 10 AND echoes > 0.3", "echoes < 0.15"),
    LabellingFunction("stutters", "words >= 10 AND stutters > 0.3", "stutters < 0.1"),
    LabellingFunction("top_word", "words >= 30 AND top_word > 0.3", "top_word < 0.2"),
    LabellingFunction(
        "varied",
        "words >= 10 AND plain_words * (1 - repeated_pairs) < 0.4",
        "plain_words - repeated_pairs > 0.6",
    ),
)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and ``vote_rates[labeller, vote, true_label]``, which is P(vote | true label)."""

    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to the distinct vote patterns and their document counts."""
        # Initially one junk vote outweighs several good votes, because each heuristic detects only one kind of junk.
        p_good = 0.5 ** (2 * (patterns == JUNK).sum(axis=1))
        # Pseudo-counts that assume every labeller is mostly correct prevent label switching.
        pseudo_counts = np.array([[2, 0.1], [1, 2], [1, 1]])
        one_hot_votes = patterns[:, :, None] == [JUNK, GOOD, ABSTAIN]
        for _ in range(_MAX_EM_ITERATIONS):
            class_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
            vote_counts = (
                np.einsum("plv,pt->lvt", one_hot_votes, class_counts) + pseudo_counts
            )
            model = cls(
                (class_counts[:, GOOD].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=1, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        log_ratios = np.log(self.vote_rates[..., GOOD] / self.vote_rates[..., JUNK])
        prior = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.vote_rates[:, [JUNK, GOOD]] * [
            1 - self.good_share,
            self.good_share,
        ]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer with log-odds ``prior + trust * (weights @ features - usual)``.

    ``trust`` is the text's confidence weight, and ``usual`` is the training mean of ``weights @ features``.
    """

    labels: LabelModel
    weights: np.ndarray
    prior: float
    usual: float

    def score(self, text: bytes) -> float:
        features = hashed_features(text)
        centred_score = self.weights[features["index"]] @ features["value"] - self.usual
        return (
            float(_sigmoid(self.prior + features["trust"] * centred_score))
            if features["trust"]
            else 0.0
        )


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    training_docs: int = 10_000,
    training_bytes: int = 64 << 20,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the scorer on a sample of at most ``training_docs``.

    To fit in driver memory, the sample ends with the text that brings it to ``training_bytes``. Texts are not truncated.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"give between 1 and {MAX_LABELLING_FUNCTIONS} labellers")
    spark = docs.sparkSession
    vote_exprs = (
        f"CASE WHEN {lf.junk_if} THEN {JUNK} WHEN {lf.good_if} THEN {GOOD} ELSE {ABSTAIN} END"
        for lf in labellers
    )
    vote_array_expr = f"CAST(array({', '.join(vote_exprs)}) AS array<tinyint>) AS votes"

    def with_votes(df: DataFrame) -> DataFrame:
        measures_df = df.select(
            "text",
            make_row_udf(spark, measures, MEASURES_SCHEMA)("text").alias("measured"),
        )
        return measures_df.select("text", "measured.*").selectExpr(
            "text", vote_array_expr
        )

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )

    texts_df = docs.select(
        to_utf8_bytes("text").alias("text"), uniform("doc_id", "text").alias("draw")
    )
    patterns = with_votes(texts_df).groupBy("votes").count().orderBy("votes").toArrow()
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(to_vote_matrix(patterns), counts)

    sampled_df = bounded_sample(
        texts_df, int(counts.sum()), training_docs, F.col("draw")
    )
    byte_offset = F.expr(
        "sum(length(text)) OVER (ORDER BY draw ROWS UNBOUNDED PRECEDING) - length(text)"
    )
    train_df = repartition_small_scan(
        materialize(
            sampled_df.withColumn("before", byte_offset).filter(
                F.col("before") < training_bytes
            )
        )
    )
    features = make_row_udf(spark, hashed_features, HASHED_FEATURES_SCHEMA)(
        "text"
    ).alias("features")
    examples = (
        with_votes(train_df)
        .select(F.xxhash64("text").alias("hash"), "votes", features)
        .toArrow()
        .sort_by("hash")
    )
    return QualityModel(
        label_model,
        *_fit_scorer(
            examples["features"].combine_chunks(),
            label_model.posterior(to_vote_matrix(examples)),
        ),
    )


def _fit_scorer(
    features: pa.StructArray, targets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit a logistic regression on soft targets using gradient descent with Nesterov momentum."""
    lengths = features.field("index").value_lengths().to_numpy()
    targets, confidence, lengths = (
        column[lengths > 0]
        for column in (targets, features.field("trust").to_numpy(), lengths)
    )
    prior = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    weights = lookahead = np.zeros(NUM_FEATURES)
    if not len(targets):
        return weights, prior, 0.0
    indices = features.field("index").flatten().to_numpy().astype(np.intp)
    values = features.field("value").flatten().to_numpy()
    # Centred features keep the bias at the prior and have low variance, which allows a large learning rate.
    mean = np.bincount(indices, values, NUM_FEATURES) / len(targets)
    learning_rate = 4 / max(1 - mean @ mean, 0.1)
    for step in range(_TRAINING_STEPS):
        centred_scores = (
            np.add.reduceat(lookahead[indices] * values, lengths.cumsum() - lengths)
            - lookahead @ mean
        )
        errors = (
            confidence
            * (_sigmoid(prior + confidence * centred_scores) - targets)
            / len(targets)
        )
        gradient = (
            np.bincount(indices, errors.repeat(lengths) * values, NUM_FEATURES)
            - errors.sum() * mean
        )
        prev_weights = weights
        weights = lookahead - learning_rate * (gradient + _WEIGHT_DECAY * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights, prior, float(weights @ mean)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, ``quality_score`` and ``kept`` for every row, including duplicates.

    The score is the probability that the text is good, or 0 for a text with no words. ``kept`` is true when the score
    is at least ``threshold``. No shuffle is required.
    """
    score = make_row_udf(docs.sparkSession, model.score, "double")(
        to_utf8_bytes("text")
    )
    scored_df = docs.select(pack_columns(carry), score.alias("quality_score"))
    return unpack_rows(
        scored_df.withColumn("kept", F.col("quality_score") >= threshold),
        "quality_score",
        "kept",
    )
