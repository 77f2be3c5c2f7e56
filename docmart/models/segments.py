"""User segmentation by session activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.lists import length_or_zero
from docmart.functions.predicates import all_not_null
from docmart.functions.shop import has_purchase
from docmart.session import checkpointed, run_concurrently

# K-means can converge to a poor local optimum, such as a single-outlier cluster, so keep the best of several runs.
KMEANS_RESTARTS = 3

_FEATURE_COLUMNS = ("sessions", "mean_pages", "mean_actions", "purchase_sessions")


def segment_users(sessions: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's activity metrics and ``segment``, numbered from 0 in descending order of segment size.

    K-means runs on the log-transformed, standardized metrics, so that a single very active account does not
    dominate the clustering.
    """
    users_df = checkpointed(
        sessions.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.avg(length_or_zero("pages_visited")).alias("mean_pages"),
            F.avg(length_or_zero("actions")).alias("mean_actions"),
            F.count_if(has_purchase()).alias("purchase_sessions"),
        )
    )
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    feature_stats = users_df.agg(
        *[
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in log_features
        ]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(log_features, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return users_df.withColumn("segment", F.lit(0))

    features_df = users_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    fit_fns = [
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=200, tol=2e-3).fit, features_df
        )
        for seed in range(KMEANS_RESTARTS)
    ]
    model = min(
        run_concurrently(users_df.sparkSession, fit_fns),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    cluster_sizes = model.summary.clusterSizes
    clusters_by_size = sorted(
        range(len(cluster_sizes)), key=lambda cluster: -cluster_sizes[cluster]
    )
    segment = F.array_position(F.lit(clusters_by_size), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *users_df.columns, segment.cast("int").alias("segment")
    )
