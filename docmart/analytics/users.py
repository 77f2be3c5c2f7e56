"""Reports on user profiles, activity, retention, time online and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.entities import DEVICES
from docmart.functions.numbers import decimal_sum
from docmart.functions.predicates import all_not_null
from docmart.functions.shop import device_label, has_purchase, is_open
from docmart.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from docmart.operators.combine import union_all
from docmart.operators.graph import connected_components
from docmart.operators.joins import skew_safe_join
from docmart.operators.ranking import top_elements
from docmart.operators.running import running_max, with_running_aggregates

DAYS_PER_WEEK = 7


def get_top_pages(sessions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's ``top_n`` most visited pages. The first matches the favourite page in the activity mart."""
    ranked = top_elements(sessions, "user_id", "pages_visited", top_n)
    return ranked.select("user_id", "rank", "element", "occurrences").toDF(
        "user_id", "page_rank", "page", "visits"
    )


def build_user_profiles(
    sessions: DataFrame,
    tickets: DataFrame,
    reviews: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """Build one row per user found in any of the four tables, using a union and aggregation instead of joins."""
    facts = union_all(
        [
            sessions.select(
                "user_id",
                "start_time",
                device_label().alias("device"),
                has_purchase().alias("purchase"),
            ),
            tickets.select("user_id", is_open().eqNullSafe(True).alias("open_ticket")),
            reviews.select("user_id", F.lit(True).alias("review")),
            recommendations.select(
                "user_id", F.array_size("recommended_products").alias("recommended")
            ),
        ]
    )
    device_counts = {
        device: F.count_if(F.col("device") == device) for device in sorted(DEVICES)
    }
    max_count = F.nullif(F.greatest(*device_counts.values()), F.lit(0))
    return (
        facts.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("device").alias("sessions"),
            F.count_if("purchase").alias("purchase_sessions"),
            F.max("start_time").alias("last_start"),
            F.coalesce(
                *[
                    F.when(count == max_count, device)
                    for device, count in device_counts.items()
                ]
            ).alias("main_device"),
            F.count("open_ticket").alias("tickets"),
            F.count_if("open_ticket").alias("open_tickets"),
            F.count("review").alias("reviews"),
            F.zeroifnull(F.max("recommended")).alias("recommended"),
        )
    )


def compute_daily_activity(sessions: DataFrame) -> DataFrame:
    """Compute exact counts of sessions, active users, new users and rolling 7-day users for each day with a session.

    Sessions are first aggregated to one row per user and day. Each row contributes to the rolling count for
    seven days or until the user's next active day, whichever comes first, so no user is double-counted.
    """
    day = F.col("day")
    user_days = (
        sessions.filter(all_not_null("start_time"))
        .groupBy("user_id", utc_date("start_time").alias("day"))
        .agg(F.count("*").alias("sessions"))
    )
    user_window = Window.partitionBy("user_id").orderBy(day)
    spans = user_days.withColumns(
        {
            "is_first": F.lag(day).over(user_window).isNull(),
            "span": F.least(
                F.date_diff(F.lead(day).over(user_window), day), F.lit(DAYS_PER_WEEK)
            ),
        }
    )
    is_active_day = F.col("offset") == 0
    has_user_id = F.col("user_id").isNotNull()
    return (
        spans.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(F.date_add(day, "offset").alias("day"))
        .agg(
            F.sum(F.when(is_active_day, F.col("sessions"))).alias("sessions"),
            F.count_if(is_active_day & has_user_id).alias("users"),
            F.count_if(is_active_day & has_user_id & F.col("is_first")).alias(
                "new_users"
            ),
            F.count_if(has_user_id).alias("users_7d"),
        )
        .filter(all_not_null("sessions"))
    )


def retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly cohort retention: the share of each week's new users who start a session in each later week."""
    user_weeks = (
        sessions.filter(all_not_null("user_id", "start_time"))
        .select("user_id", F.trunc(utc_date("start_time"), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_later = (
        (F.date_diff("week", "cohort_week") / DAYS_PER_WEEK)
        .cast("int")
        .alias("weeks_later")
    )
    return (
        user_weeks.groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_online_time(sessions: DataFrame) -> DataFrame:
    """Compute each user's time online, merging overlapping or adjacent sessions into continuous intervals."""
    start = F.col("start_time")
    end = F.col("end_time")
    prev_max_end = F.col("covered_until")
    order_cols = ["start_time", "session_id"]
    spans = sessions.filter(F.col("user_id").isNotNull() & (end > start)).select(
        "user_id", *order_cols, end
    )
    spans = with_running_aggregates(
        spans,
        ["user_id"],
        order_cols,
        include_current=False,
        covered_until=running_max(end),
    )
    is_new_interval = prev_max_end.isNull() | (start > prev_max_end)
    spans = with_running_aggregates(
        spans,
        ["user_id"],
        order_cols,
        stretch_start=running_max(F.when(is_new_interval, start)),
    )
    non_overlapping_micros = F.greatest(
        micros_between(F.greatest(start, prev_max_end), end), F.lit(0)
    )
    return spans.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.count_if(is_new_interval).alias("stretches"),
        (
            decimal_sum(micros_between(start, end)).cast("double") / MICROS_PER_SECOND
        ).alias("summed_seconds"),
        (F.sum(non_overlapping_micros) / MICROS_PER_SECOND).alias("online_seconds"),
        (F.max(micros_between("stretch_start", end)) / MICROS_PER_SECOND).alias(
            "longest_seconds"
        ),
    )


def group_linked_accounts(session_versions: DataFrame) -> DataFrame:
    """Find connected components of users who share sessions, returning each user's group id and group size.

    The group id is the smallest user id in the component. Each user of a session is linked only to that
    session's smallest user id, which gives the same components as linking every pair.
    """
    session_users = session_versions.filter(all_not_null("session_id", "user_id"))
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("neighbour"), F.max("user_id").alias("largest"))
        .filter(F.col("neighbour") < F.col("largest"))
        .drop("largest")
    )
    edges = skew_safe_join(
        session_users, shared_sessions, ["session_id"], "inner"
    ).select(F.col("user_id").alias("node"), "neighbour")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    users = (
        session_versions.filter(all_not_null("user_id")).select("user_id").distinct()
    )
    return users.join(components, "user_id", "left").select(
        "user_id",
        F.coalesce("smallest", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
