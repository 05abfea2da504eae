"""Unsupervised anomaly detection and clustering of ring shapes.

The shape of a multi-user ring is the feature vector (ln users, ln(1 + attributes), ln(1 + shared attributes)).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.rings import ring_summary
from ringtrace.functions.algebra import centre_columns, squared_norm, weighted_sum
from ringtrace.plans.scratch import materialize

SHAPE_FEATURES = ["log_users", "log_attributes", "log_shared"]

# Variances below this fraction of max(largest variance, 1) are treated as rounding noise.
_MIN_VARIANCE = 1e-12
_MAX_INITIALIZATIONS = 10


def ring_shapes(links: DataFrame) -> DataFrame:
    """Return ``ring`` and ``SHAPE_FEATURES`` for every ring with at least two users."""
    rings = ring_summary(links).filter("users > 1")
    return rings.selectExpr(
        "ring", "ln(users)", "ln(1 + attributes)", "ln(1 + shared_attributes)"
    ).toDF("ring", *SHAPE_FEATURES)


def anomaly_scores(shapes: DataFrame) -> DataFrame:
    """Return ``(ring, score)``, where the score is 1 plus the squared Mahalanobis distance from the mean shape.

    Zero-variance directions are ignored.
    """
    shapes = materialize(shapes)
    moments = [f"avg({name})" for name in SHAPE_FEATURES] + [
        f"covar_pop({a}, {b})" for a in SHAPE_FEATURES for b in SHAPE_FEATURES
    ]
    mean, *covariance = np.array(
        [value or 0.0 for value in shapes.selectExpr(*moments).first()]
    ).reshape(-1, len(SHAPE_FEATURES))
    variances, eigenvectors = np.linalg.eigh(covariance)
    has_variance = variances > _MIN_VARIANCE * max(variances.max(), 1)
    whitening = (eigenvectors[:, has_variance] / np.sqrt(variances[has_variance])).T
    squared_distance = squared_norm(
        weighted_sum(direction, centre_columns(SHAPE_FEATURES, mean))
        for direction in whitening
    )
    return shapes.selectExpr("ring", f"1 + {squared_distance} AS score")


@dataclass(frozen=True)
class ShapeClusters:
    """``rings`` holds ``(ring, cluster)``; ``means`` holds each cluster's mean ``SHAPE_FEATURES`` and ring count."""

    rings: DataFrame
    means: DataFrame


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5, seed: int = 0
) -> ShapeClusters:
    """Cluster rings with k-means, numbering the clusters in ascending order of user count.

    There are far fewer distinct shapes than rings, so the model is fitted on distinct shapes weighted by ring count.
    Fewer clusters are returned if there are too few shapes, or if every initialization leaves a cluster empty.
    """
    shapes = materialize(shapes)
    shape_counts = materialize(shapes.groupBy(*SHAPE_FEATURES).count())
    points = VectorAssembler(inputCols=SHAPE_FEATURES, outputCol="features").transform(
        shape_counts
    )
    centroids = shape_counts.select(*SHAPE_FEATURES).limit(num_clusters + 1).collect()
    if len(centroids) > num_clusters:
        # A poor initialization can leave a cluster empty, so retry with the next seed.
        for attempt in range(_MAX_INITIALIZATIONS):
            model = KMeans(
                k=num_clusters,
                weightCol="count",
                maxIter=300,
                tol=0.0,
                seed=seed + attempt,
            ).fit(points)
            centroids = [
                centroid
                for centroid, size in zip(
                    model.clusterCenters(), model.summary.clusterSizes
                )
                if size
            ]
            if len(centroids) == num_clusters:
                break

    distances = [
        squared_norm(centre_columns(SHAPE_FEATURES, centroid))
        for centroid in sorted(map(tuple, centroids))
    ]
    with_distances = shapes.selectExpr(
        "*", f"CAST(array({', '.join(distances)}) AS array<double>) AS gaps"
    )
    assigned = with_distances.selectExpr(
        "*", "int(array_position(gaps, array_min(gaps)) - 1) AS cluster"
    )
    means = assigned.groupBy("cluster").agg(
        *(F.avg(name).alias(name) for name in SHAPE_FEATURES),
        F.count("*").alias("rings"),
    )
    return ShapeClusters(assigned.select("ring", "cluster"), means)
