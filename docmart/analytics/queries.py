"""Query entry points that run the analytics reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.analytics import estimates, navigation, products, support, traffic, users
from docmart.entities import EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS, Entity
from docmart.plans.cleaning import fill_missing_start_times
from docmart.plans.tables import get_current_values
from docmart.sources.data_folder import DataFolder


def _load_current_values(
    spark: SparkSession, data_dir: str, entity: Entity, *columns: str
) -> DataFrame:
    return get_current_values(
        entity, DataFolder(spark, data_dir).documents(entity), *columns
    )


def support_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored tickets and their handling hours by issue type and status, with subtotals."""
    return support.summary(DataFolder(spark, data_dir).stored(TICKETS))


def ticket_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored ticket's first response time and whether the user is awaiting a reply."""
    return support.compute_response_times(DataFolder(spark, data_dir).stored(TICKETS))


def support_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of stored tickets per issue type."""
    return support.compute_daily_backlog(DataFolder(spark, data_dir).stored(TICKETS))


def ticket_preceding_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored ticket to its user's most recently started session as of ticket creation."""
    data = DataFolder(spark, data_dir)
    return support.join_preceding_sessions(data.stored(TICKETS), data.stored(SESSIONS))


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticket's status history from its documents, since a load would overwrite earlier statuses."""
    return support.build_status_history(DataFolder(spark, data_dir).documents(TICKETS))


def top_pages_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most visited pages in the stored sessions."""
    return users.get_top_pages(DataFolder(spark, data_dir).stored(SESSIONS))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per user from sessions, tickets, reviews and recommendations."""
    data = DataFolder(spark, data_dir)
    reviews = _load_current_values(spark, data_dir, REVIEWS, "user_id")
    return users.build_user_profiles(
        data.stored(SESSIONS),
        data.stored(TICKETS),
        reviews,
        data.stored(RECOMMENDATIONS),
    )


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions, active users, new users and rolling 7-day users from the session documents."""
    sessions = _load_current_values(
        spark, data_dir, SESSIONS, "user_id", "start_time", "end_time"
    )
    return users.compute_daily_activity(fill_missing_start_times(sessions))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new users."""
    return users.retention(DataFolder(spark, data_dir).stored(SESSIONS))


def user_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's time online without double-counting overlapping sessions."""
    return users.compute_online_time(DataFolder(spark, data_dir).stored(SESSIONS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by sessions whose user id changed between versions."""
    return users.group_linked_accounts(DataFolder(spark, data_dir).documents(SESSIONS))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly peak concurrency of stored sessions."""
    return traffic.compute_hourly_peak_concurrency(
        DataFolder(spark, data_dir).stored(SESSIONS)
    )


def event_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day, event type and page."""
    return traffic.aggregate_page_traffic(DataFolder(spark, data_dir).documents(EVENTS))


def event_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly event volume against the trailing week to detect spikes and tracking errors."""
    return traffic.score_volume_spikes(
        _load_current_values(spark, data_dir, EVENTS, "event_type", "timestamp")
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored sessions reaching each funnel step from the home page to checkout, per device."""
    return navigation.compute_funnel(DataFolder(spark, data_dir).stored(SESSIONS))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits."""
    return navigation.count_page_transitions(
        _load_current_values(spark, data_dir, SESSIONS, "pages_visited")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the page transition graph."""
    return navigation.importance(
        _load_current_values(spark, data_dir, SESSIONS, "pages_visited")
    )


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching checkout from each page within ten clicks."""
    return navigation.compute_checkout_reachability(
        _load_current_values(spark, data_dir, SESSIONS, "pages_visited")
    )


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's review count, star counts and average rating."""
    return products.summarize_ratings(
        _load_current_values(
            spark, data_dir, REVIEWS, "product_id", "rating", "moderation_status"
        )
    )


def moderation_flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review rejection rate and number of reversed decisions per moderation flag."""
    return products.summarize_flag_outcomes(
        DataFolder(spark, data_dir).documents(REVIEWS)
    )


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who viewed each product after it was recommended to them."""
    data = DataFolder(spark, data_dir)
    return products.count_recommendation_hits(
        data.stored(RECOMMENDATIONS), data.stored(SESSIONS)
    )


def product_co_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often viewed in the same session."""
    return products.get_top_co_viewed_products(
        _load_current_values(spark, data_dir, SESSIONS, "pages_visited")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week, month and overall from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    return estimates.active_users(
        estimates.write_daily_user_sketches(
            data.new_warehouse(), data.documents(SESSIONS)
        )
    )


def approx_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per device."""
    return estimates.estimate_session_length_percentiles(
        DataFolder(spark, data_dir).stored(SESSIONS)
    )


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visits for frequent pages, including every page with at least 0.2% of visits and none below 0.1%."""
    return estimates.estimate_frequent_pages(
        _load_current_values(spark, data_dir, SESSIONS, "pages_visited")
    )


def approx_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap for each pair of collections, as a cheap integrity check in the absence of foreign keys."""
    data = DataFolder(spark, data_dir)
    user_entities = (SESSIONS, TICKETS, RECOMMENDATIONS, REVIEWS)
    return estimates.estimate_user_overlap(
        {entity.dataset: data.documents(entity) for entity in user_entities}
    )
