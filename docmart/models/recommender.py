"""Product recommendations based on clusters of products viewed in the same sessions.

The ``aisle`` column holds the cluster ID. All views are used and no product pairs are generated, so the cost
is linear in the number of views.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import RECOMMENDATIONS
from docmart.functions.shop import products_viewed
from docmart.functions.times import timestamp_or_now
from docmart.operators.combine import union_all
from docmart.operators.joins import skew_safe_join
from docmart.operators.normalize import add_timestamp
from docmart.operators.ranking import top_rows
from docmart.operators.running import with_row_number
from docmart.session import checkpointed
from docmart.sources.warehouse import Warehouse

# Number of times labels propagate from products to sessions and back. Each pass produces coarser clusters.
LABEL_PROPAGATION_PASSES = 3
# Added to a cluster's viewer count to down-weight clusters with few views.
SHRINKAGE = 5
# Weight of global popularity, expressed as an equivalent number of products viewed by the user.
POPULARITY_WEIGHT = 10

_RANKS_PER_ROW = 10_000
# Target number of votes aggregated per task.
_VOTES_PER_TASK = 500_000


def recommend_products(
    sessions: DataFrame, train_before: datetime, count: int = 5
) -> DataFrame:
    """Recommend the top ``count`` unseen products for each user with a product view before ``train_before``.

    Each viewed product votes for the products in its clusters, weighted by their share of the cluster's viewers.
    A global cluster of all products applies to every user and acts as a popularity fallback. If a user has viewed
    n products in a cluster, only its n + ``count`` most viewed products need to be considered as candidates.
    """
    training_df = sessions.filter(
        F.col("user_id").isNotNull()
        & (F.col("start_time") < timestamp_or_now(train_before))
    )
    product = F.explode(F.array_distinct(products_viewed())).alias("product")
    views = checkpointed(training_df.select("session_id", "user_id", product))
    user_products_df = checkpointed(views.select("user_id", "product").distinct())
    users_df = user_products_df.groupBy("user_id").agg(
        F.count("*").alias("products_seen")
    )

    clusters_df = checkpointed(_cluster_products(views))
    is_global_cluster = F.col("aisle").isNull()
    user_clusters_df = (
        skew_safe_join(user_products_df, clusters_df, ["product"])
        .groupBy("user_id", "aisle")
        .agg(F.count("*").alias("seen_here"))
    )
    user_clusters_df = checkpointed(user_clusters_df)
    max_rank = F.col("seen_here") + count
    num_partitions = _estimate_num_partitions(user_clusters_df, max_rank)
    ranks_df = _explode_ranks(user_clusters_df, max_rank, num_partitions)
    cluster_candidates_df = skew_safe_join(
        ranks_df,
        _rank_products_by_cluster(user_products_df, clusters_df),
        ["aisle", "place"],
        "inner",
    )
    weight = F.when(is_global_cluster, POPULARITY_WEIGHT).otherwise(F.col("seen_here"))
    votes_df = cluster_candidates_df.select(
        "user_id", "product", (weight * F.col("share")).alias("score")
    )
    candidates_df = (
        union_all([votes_df, user_products_df.withColumn("is_seen", F.lit(True))])
        .repartition(num_partitions, "user_id", "product")
        .groupBy("user_id", "product")
        .agg(
            F.round(F.sum("score"), 12).alias("score"),
            F.count("is_seen").alias("times_seen"),
        )
        .filter(F.col("times_seen") == 0)
    )
    top_products_df = top_rows(
        candidates_df, ["user_id"], [F.desc("score"), "product"], count
    )
    recommendations_df = top_products_df.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product"))).alias("best")
    )
    return users_df.join(recommendations_df, "user_id", "left").select(
        "user_id",
        "products_seen",
        F.coalesce("best.product", F.array()).alias("recommended_products"),
    )


def upsert_recommendations(
    warehouse: Warehouse, recommendations_df: DataFrame, made_at: datetime | None = None
) -> None:
    """Upsert recommendations into ``user_recommendations``, leaving other users' rows unchanged."""
    updates_df = add_timestamp(
        recommendations_df, RECOMMENDATIONS.time_field, made_at
    ).select(RECOMMENDATIONS.columns.names)
    with warehouse.transaction() as transaction:
        transaction.replace_keys(
            RECOMMENDATIONS.table, updates_df.select(RECOMMENDATIONS.key), updates_df
        )


def _cluster_products(views: DataFrame) -> DataFrame:
    """Assign each ``product`` one cluster (``aisle``) per label propagation pass, plus null for the global cluster.

    In each pass, a session takes the most frequent label of its products, then a product takes the most frequent
    label of its sessions, by weighted vote.
    """

    def propagate_labels(
        labels_df: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        votes_df = (
            skew_safe_join(views, labels_df, [source_key])
            .groupBy(target_key, "label")
            .agg(F.sum("weight").alias("votes"))
        )
        # Single-product sessions carry almost no co-occurrence signal, so they get a much lower weight.
        weight = F.when(
            F.lit(target_key == "session_id") & (F.sum("votes") > 1), 100
        ).otherwise(1)
        top_label = F.max_by("label", F.struct("votes", "label"))
        return votes_df.groupBy(target_key).agg(
            top_label.alias("label"), weight.alias("weight")
        )

    products_df = views.select("product").distinct()
    labels_df, cluster_dfs = products_df.withColumns(
        {"label": F.xxhash64("product"), "weight": F.lit(1)}
    ), [products_df]
    for iteration in range(LABEL_PROPAGATION_PASSES):
        labels_df = checkpointed(
            propagate_labels(
                propagate_labels(labels_df, "product", "session_id"),
                "session_id",
                "product",
            )
        )
        cluster_dfs.append(
            labels_df.select(
                "product", F.xxhash64(F.lit(iteration), "label").alias("aisle")
            )
        )
    return union_all(cluster_dfs)


def _rank_products_by_cluster(
    user_products_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Return each cluster's products with their rank (``place``) by distinct viewers and their viewer ``share``."""
    viewer_counts_df = checkpointed(
        clusters_df.join(
            user_products_df.groupBy("product").agg(
                (-F.count("*")).alias("most_first")
            ),
            "product",
        )
    )
    totals_df = viewer_counts_df.groupBy("aisle").agg(
        (SHRINKAGE - F.sum("most_first")).alias("total")
    )
    ranked_df = skew_safe_join(
        with_row_number(
            viewer_counts_df, ["aisle"], ["most_first", "product"], "place"
        ),
        totals_df,
        ["aisle"],
    )
    return ranked_df.select(
        "aisle",
        "place",
        "product",
        (-F.col("most_first") / F.col("total")).alias("share"),
    )


def _estimate_num_partitions(user_clusters_df: DataFrame, votes_per_row: Column) -> int:
    """Estimate the partition count from the total number of votes, with at least one partition per core.

    Spark would size partitions by the compressed input, which greatly underestimates the memory the votes need.
    """
    (total_votes,) = user_clusters_df.agg(F.zeroifnull(F.sum(votes_per_row))).first()
    return max(
        total_votes // _VOTES_PER_TASK + 1,
        user_clusters_df.sparkSession.sparkContext.defaultParallelism,
    )


def _explode_ranks(
    user_clusters_df: DataFrame, max_rank: Column, num_partitions: int
) -> DataFrame:
    """Explode each row into ranks (``place``) 1 to ``max_rank``, splitting long ranges across partitions."""
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW))
    chunks_df = user_clusters_df.withColumn(
        "first", F.explode(chunk_starts)
    ).repartition(num_partitions, "user_id", "aisle", "first")
    return chunks_df.withColumn(
        "place",
        F.explode(
            F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
        ),
    )
