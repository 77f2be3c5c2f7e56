"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.predicates import all_not_null
from docmart.functions.shop import device_label
from docmart.functions.times import seconds_between, utc_date
from docmart.operators.combine import union_all
from docmart.session import checkpointed
from docmart.sources.warehouse import Warehouse

DAILY_USER_SKETCHES = "daily_user_sketches"

# Distinct-count sketches use 2 ** 14 buckets, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# This many counters bounds the error in a page's count to about 0.02% of total visits.
MAX_TRACKED_PAGES = 10_000
# A single task merges all partial sketches, so cap their number. One per file split would be far too many.
MAX_SKETCH_TASKS = 8_192


def write_daily_user_sketches(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Upsert each day's row count and HyperLogLog user sketch, keyed by day.

    Returns the full sketch table, including previously stored days.
    """
    daily_sketches = checkpointed(
        sessions.filter(all_not_null("user_id", "start_time"))
        .coalesce(MAX_SKETCH_TASKS)
        .groupBy(utc_date("start_time").alias("day"))
        .agg(
            F.count("*").alias("source_rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K).alias("users"),
        )
    )
    with warehouse.transaction() as transaction:
        transaction.replace_keys(
            DAILY_USER_SKETCHES, daily_sketches.select("day"), daily_sketches
        )
    return transaction.read(DAILY_USER_SKETCHES)


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall by merging the daily sketches."""
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "source_rows", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def estimate_session_length_percentiles(
    sessions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles in seconds, per device and overall (device 'all')."""
    valid = sessions.filter(all_not_null("start_time", "end_time")).coalesce(
        MAX_SKETCH_TASKS
    )
    durations = valid.select(
        device_label().alias("device"),
        seconds_between("start_time", "end_time").alias("seconds"),
    )
    estimates = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    by_device = durations.rollup("device").agg(
        F.count("*").alias("sessions"), estimates.alias("seconds")
    )
    rows = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "seconds")
    return by_device.select(
        F.coalesce("device", F.lit("all")).alias("device"), "sessions", F.inline(rows)
    ).select("device", "percentile", "sessions", "seconds")


def estimate_frequent_pages(
    sessions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return pages with an estimated visit share of at least ``min_share``, in one pass without shuffling by page."""
    visits = sessions.select(F.explode("pages_visited").alias("page")).filter(
        all_not_null("page")
    )
    top_pages = F.call_function(
        "approx_top_k",
        F.col("page"),
        F.lit(MAX_TRACKED_PAGES),
        F.lit(MAX_TRACKED_PAGES),
    )
    return (
        visits.coalesce(MAX_SKETCH_TASKS)
        .agg(top_pages.alias("leaders"), F.count("*").alias("total_visits"))
        .select(F.inline("leaders").alias("page", "visits_estimate"), "total_visits")
        .filter(F.col("visits_estimate") >= F.col("total_visits") * min_share)
    )


def estimate_user_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct and shared user counts for each pair of tables using Theta sketches."""
    user_hashes = union_all(
        df.filter(all_not_null("user_id")).select(F.xxhash64("user_id").alias(name))
        for name, df in tables.items()
    ).coalesce(MAX_SKETCH_TASKS)
    sketches = user_hashes.agg(
        *[F.theta_sketch_agg(name, HLL_LG_CONFIG_K).alias(name) for name in tables]
    )

    def estimate_overlap(left: str, right: str) -> Column:
        left_users = F.theta_sketch_estimate(left)
        right_users = F.theta_sketch_estimate(right)
        shared_users = F.theta_sketch_estimate(F.theta_intersection(left, right))
        return F.struct(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            left_users.alias("left_users"),
            right_users.alias("right_users"),
            F.least(shared_users, left_users, right_users).alias("shared_users"),
        )

    return sketches.select(
        F.inline(
            F.array(
                *[estimate_overlap(*pair) for pair in combinations(sorted(tables), 2)]
            )
        )
    )
