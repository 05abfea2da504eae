"""Low-dimensional embeddings of each user's structural role and position in the link graph."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.analytics.fraud import fraud_ids
from ringtrace.functions.algebra import centre_columns, squared_norm, weighted_sum
from ringtrace.functions.ids import ATTRIBUTE_TYPES, id_type
from ringtrace.operators.links import get_shared_links
from ringtrace.plans.scratch import SavedTable, materialize, save
from ringtrace.plans.skew import skew_join, with_group_totals

# Per-user structural features, defined as aggregates over the user's shared links.
_FEATURE_EXPRS = {
    "shared": "count(1)",
    "partners": "sum(holders - 1)",
    **{
        f"shared_{attr_type}": f"count_if(attr_type = '{attr_type}')"
        for attr_type in ATTRIBUTE_TYPES
    },
}


def user_embeddings(
    links: DataFrame, role_dim: int = 8, position_dim: int = 16, seed: int = 0
) -> DataFrame:
    """Return ``(user_id, embedding)`` for every ``src``, L2-normalized so that dot products are cosine similarities.

    The first ``role_dim`` values are the principal components of the user's and their neighbours' structural
    features, so members of similarly structured rings get similar embeddings. The remaining ``position_dim`` values
    are a random signature averaged over the user's neighbours and their neighbours, so nearby users get similar
    embeddings. These are zero for a user without neighbours, whose embedding therefore does not depend on their id.
    Embeddings are computed with joins and aggregations, so no vocabulary or model grows with the graph.
    """
    weighted_links = materialize(
        with_group_totals(get_shared_links(links), "src", weight=F.expr("1 / count(1)"))
    )
    sharing_features = weighted_links.withColumn("attr_type", id_type("dst")).groupBy(
        "src"
    )
    sharing_features = sharing_features.agg(
        *(F.expr(f"log1p({expr}) AS {name}") for name, expr in _FEATURE_EXPRS.items())
    )
    attribute_counts = links.groupBy("src").agg(
        F.expr("log1p(count(DISTINCT dst)) AS attributes")
    )
    user_features = materialize(
        attribute_counts.join(sharing_features, "src", "left").fillna(0.0)
    )

    signature = {
        f"place_{i}": f"xxhash64({seed}, {i}, src) / pow(2, 63)"
        for i in range(position_dim)
    }
    neighbour_means = materialize(
        _aggregate_neighbour_features(
            user_features.withColumns(
                {name: F.expr(expr) for name, expr in signature.items()}
            ),
            weighted_links,
        )
    )
    neighbour_features = neighbour_means.selectExpr(
        "src", *(f"{name} AS near_{name}" for name in user_features.columns[1:])
    )
    features = user_features.join(neighbour_features, "src", "left").fillna(0.0)
    roles = _principal_components(
        save(features, **{name: F.avg(name) for name in features.columns[1:]}), role_dim
    )

    users = roles.join(
        _aggregate_neighbour_features(
            neighbour_means.select("src", *signature), weighted_links
        ),
        "src",
        "left",
    ).fillna(0.0)
    embedding_cols = users.columns[1:]
    for cols in (embedding_cols[:role_dim], embedding_cols[role_dim:], embedding_cols):
        with_norm = users.withColumn(
            "length", F.expr(f"greatest(sqrt({squared_norm(cols)}), 1e-9)")
        )
        users = with_norm.withColumns(
            {name: F.expr(f"{name} / length") for name in cols}
        )
    return users.selectExpr(
        "src AS user_id",
        f"CAST(array({', '.join(embedding_cols)}) AS array<float>) AS embedding",
    )


def _aggregate_neighbour_features(
    users: DataFrame, weighted_links: DataFrame
) -> DataFrame:
    """For each user with shared attributes, average every feature over the holders of those attributes.

    Holders are weighted by inverse degree, so a shared account does not make unrelated users look similar.
    """
    columns = users.columns[1:]
    by_attribute = skew_join(weighted_links, users, "src").groupBy("dst")
    by_attribute = by_attribute.agg(
        *(F.expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in columns)
    )
    return (
        skew_join(weighted_links, by_attribute, "dst")
        .groupBy("src")
        .avg(*columns)
        .toDF(*users.columns)
    )


def _principal_components(users: SavedTable, k: int) -> DataFrame:
    """Return ``src`` and the top ``k`` principal components of the other columns, centred on ``users.totals``."""
    columns = users.rows.columns[1:]
    loadings = np.zeros((k, len(columns)))
    if users.count > 1:
        vectors = VectorAssembler(inputCols=columns, outputCol="traits").transform(
            users.rows
        )
        loadings = PCA(k=k, inputCol="traits").fit(vectors).pc.toArray().T
    centred = centre_columns(columns, [users.totals[name] or 0.0 for name in columns])
    components = (
        f"{weighted_sum(loading, centred)} AS role_{i}"
        for i, loading in enumerate(loadings)
    )
    return users.rows.selectExpr("src", *components)


def fraud_lookalikes(embeddings: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``(user_id, likeness)`` for users without a fraud verdict, with ``likeness`` between -1 and 1.

    Likeness is the cosine similarity between a user's embedding and the direction that best separates fraud users from
    the rest (Fisher's linear discriminant), which down-weights dimensions with high variance across all users.
    """
    fraud_users = fraud_ids(reports).selectExpr("id AS user_id", "true AS is_fraud")
    users = embeddings.join(fraud_users, "user_id", "left")
    users = save(
        users,
        size=F.expr("coalesce(max(size(embedding)), 0)"),
        frauds=F.count("is_fraud"),
    )
    dims = [f"embedding[{i}]" for i in range(users.totals["size"])]
    mean_diff_expr = "coalesce(avg(if(is_fraud, col, NULL)) - avg(col), 0)"
    moments = map(
        F.expr,
        [mean_diff_expr, "avg(col)", *(f"avg(double(col) * {dim})" for dim in dims)],
    )
    dim_stats = (
        users.rows.selectExpr("*", "posexplode(embedding)")
        .groupBy("pos")
        .agg(*moments)
        .collect()
    )
    _, mean_diffs, means, *second_moments = (
        np.array(sorted(dim_stats)).reshape(len(dims), len(dims) + 3).T
    )
    covariance = np.array(second_moments).reshape(len(dims), len(dims)) - np.outer(
        means, means
    )
    # Regularize more with fewer fraud users, as their mean difference along low-variance axes is more likely noise.
    direction = np.linalg.solve(
        covariance + np.eye(len(dims)) / max(users.totals["frauds"], 1), mean_diffs
    )
    similarity = weighted_sum(direction / (np.linalg.norm(direction) or 1), dims)
    return users.rows.filter("is_fraud IS NULL").selectExpr(
        "user_id", f"{similarity} AS likeness"
    )
