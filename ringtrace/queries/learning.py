"""Queries that train a model on the warehouse data and apply it."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ringtrace.learning import embeddings, fraud_model, link_prediction, ring_shapes
from ringtrace.plans.scratch import scratch_path
from ringtrace.sources.warehouse import Warehouse

HOLDOUT_START = datetime(2025, 3, 1, tzinfo=UTC)

_log = logging.getLogger(__name__)


def fraud_user_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on verdicts from before March 2025, and score all users."""
    warehouse = Warehouse(spark, data_dir)
    model_path = scratch_path(spark, "model")
    result = fraud_model.score_users(
        warehouse.links, warehouse.table("fraud_reports"), HOLDOUT_START, model_path
    )
    _log.info("held-out area under the ROC curve: %s", result.held_out_auc)
    return result.scores


def attribute_type_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much sharing each attribute type increases the odds of fraud."""
    warehouse = Warehouse(spark, data_dir)
    return fraud_model.attribute_type_weights(
        warehouse.links,
        warehouse.table("fraud_reports"),
        warehouse.table("attribute_types"),
    )


def ring_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rings into five clusters by their structural features, and write the cluster means."""
    clusters = ring_shapes.cluster_shapes(
        ring_shapes.ring_shapes(Warehouse(spark, data_dir).trusted_links)
    )
    clusters.means.write.parquet(scratch_path(spark, "cluster-means"))
    return clusters.rings


def ring_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each ring from its structural features."""
    return ring_shapes.anomaly_scores(
        ring_shapes.ring_shapes(Warehouse(spark, data_dir).trusted_links)
    )


def hidden_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each user, the five other users most likely to share an attribute with them next."""
    warehouse = Warehouse(spark, data_dir)
    prediction = link_prediction.predict_links(
        warehouse.links, warehouse.table("link_events")
    )
    _log.info("held-out area under the ROC curve: %s", prediction.held_out_auc)
    return prediction.pairs


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a low-dimensional embedding of each user's structural role and position in the link graph."""
    return embeddings.user_embeddings(Warehouse(spark, data_dir).links)


def fraud_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users without a fraud verdict by their embedding similarity to known fraudulent users."""
    warehouse = Warehouse(spark, data_dir)
    return embeddings.fraud_lookalikes(
        embeddings.user_embeddings(warehouse.links), warehouse.table("fraud_reports")
    )
