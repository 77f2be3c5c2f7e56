"""Reports on product reviews, recommendations and co-views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.entities import WAITING_STATUSES
from docmart.functions.numbers import hundredths_to_decimal, parse_int, divide_and_round
from docmart.functions.predicates import all_not_null
from docmart.functions.shop import product_shown, products_viewed
from docmart.operators.baskets import get_top_co_occurrences

STAR_RATINGS = range(1, 6)


def summarize_ratings(reviews: DataFrame) -> DataFrame:
    """Summarize reviews per product. Star counts and the average use only approved integer ratings from 1 to 5."""
    is_approved = F.col("moderation_status") == "approved"
    rating, stars = F.col("rating"), F.col("stars")
    return (
        reviews.filter(all_not_null("product_id"))
        .withColumn("rating", parse_int(rating.cast("string")))
        .withColumn("stars", F.when(is_approved & rating.isin(*STAR_RATINGS), rating))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_approved).alias("approved"),
            *[
                F.count_if(stars == value).alias(f"stars_{value}")
                for value in STAR_RATINGS
            ],
            hundredths_to_decimal(
                divide_and_round(F.sum(stars) * 100, F.count(stars))
            ).alias("avg_rating"),
        )
    )


def summarize_flag_outcomes(review_documents: DataFrame) -> DataFrame:
    """Count moderation statuses and reversed decisions per current flag. Unflagged reviews are grouped under null."""
    status = F.col("moderation_status")
    is_approved = status == "approved"
    is_rejected = status == "rejected"
    latest_reviews = (
        review_documents.filter(all_not_null("review_id"))
        .groupBy("review_id")
        .agg(
            F.max_by(F.struct(status, "flags"), "seq").alias("last"),
            (F.bool_or(is_approved) & F.bool_or(is_rejected)).alias("reversed"),
        )
    )
    flag = F.explode_outer(F.array_distinct(F.array_compact("last.flags"))).alias(
        "flag"
    )
    return (
        latest_reviews.select(flag, "last.moderation_status", "reversed")
        .groupBy("flag")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(status.isin(*WAITING_STATUSES)).alias("waiting"),
            F.count_if(is_approved).alias("approved"),
            F.count_if(is_rejected).alias("rejected"),
            F.count_if("reversed").alias("reversed"),
        )
        .withColumn(
            "rejection_rate",
            F.try_divide("rejected", F.col("approved") + F.col("rejected")),
        )
    )


def count_recommendation_hits(
    recommendations: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count the users each product was recommended to, and how many viewed it in a session started since then.

    Only a user's latest view of a product matters, so both sides of the join are unique on (user_id, product_id).
    """
    recommended_products = (
        recommendations.filter(all_not_null("last_updated"))
        .withColumn("product_id", F.explode(F.array_distinct("recommended_products")))
        .filter(all_not_null("product_id"))
    )
    last_views = (
        sessions.select(
            "user_id", "start_time", F.explode("pages_visited").alias("page")
        )
        .withColumn("product_id", product_shown(F.col("page")))
        .filter(all_not_null("user_id", "start_time", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.max("start_time").alias("last_view"))
    )
    is_hit = F.col("last_view") >= F.col("last_updated")
    return (
        recommended_products.join(last_views, ["user_id", "product_id"], "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("recommended_to"), F.count_if(is_hit).alias("viewed_by")
        )
        .withColumn("hit_rate", F.col("viewed_by") / F.col("recommended_to"))
    )


def get_top_co_viewed_products(sessions: DataFrame, top_n: int = 5) -> DataFrame:
    """For each product, return the ``top_n`` products most often viewed in the same session."""
    baskets = sessions.select("session_id", F.array_distinct(products_viewed())).toDF(
        "basket", "items"
    )
    co_views = get_top_co_occurrences(baskets, top_n).select(
        "item", "rank", "partner", "together"
    )
    return co_views.toDF("product_id", "partner_rank", "partner_id", "sessions")
