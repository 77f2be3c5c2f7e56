"""Entry points that train and apply each model on a data folder. Naive datetimes are treated as UTC."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docmart.entities import REVIEWS, SESSIONS, TICKETS
from docmart.models import predictions, recommender, segments
from docmart.plans.tables import get_current_values
from docmart.session import checkpointed
from docmart.sources.data_folder import DataFolder


def learn_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 2, 10)
) -> DataFrame:
    """Return the top five unseen products per user, best first, and upsert them into the recommendations table."""
    data_folder = DataFolder(spark, data_dir)
    recommendations_df = checkpointed(
        recommender.recommend_products(data_folder.stored(SESSIONS), train_before)
    )
    recommender.upsert_recommendations(
        data_folder.new_warehouse(), recommendations_df, made_at=train_before
    )
    return recommendations_df


def predict_purchase(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Predict each stored session's purchase probability from its first pages."""
    return predictions.predict_purchase_probability(
        DataFolder(spark, data_dir).stored(SESSIONS), train_before
    )


def predict_review_rejection(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Predict each review's rejection risk from data available at submission, to prioritize the moderation queue."""
    columns = ("user_id", "review_text", "rating", "submitted_at", "moderation_status")
    reviews = get_current_values(
        REVIEWS, DataFolder(spark, data_dir).documents(REVIEWS), *columns
    )
    return predictions.predict_rejection_risk(reviews, train_before)


def predict_ticket_issue(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 2, 10)
) -> DataFrame:
    """Predict each stored ticket's issue type, for routing tickets and imputing missing types."""
    return predictions.predict_issue_types(
        DataFolder(spark, data_dir).stored(TICKETS), train_before
    )


def predict_resolution_hours(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Predict each ticket's resolution time in hours from data available at creation."""
    columns = ("issue_type", "created_at", "status", "messages", "updated_at")
    tickets = get_current_values(
        TICKETS, DataFolder(spark, data_dir).documents(TICKETS), *columns
    )
    return predictions.estimate_resolution_hours(tickets, train_before)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their activity in the stored sessions."""
    return segments.segment_users(DataFolder(spark, data_dir).stored(SESSIONS))
