"""Test that skew-safe operators match their naive equivalents and spread hot keys across partitions."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docmart.operators import joins
from docmart.operators.baskets import get_top_co_occurrences
from docmart.operators.running import (
    running_max,
    lowest,
    with_row_number,
    with_running_aggregates,
    total,
)
from docmart.session import session_settings, written
from docmart.streaming import purchase_tickets
from tests.helpers import assert_rows_equal, column, make_df, get_physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 50).when(row_id % 3 != 0, row_id % 97)
    value = F.when(row_id % 5 != 0, F.hash(row_id) % 100)
    return spark.range(1200, numPartitions=6).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(
        column(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_null_safe_join_for_large_table(
    spark, skewed, as_if_large, how
):
    labels = [(50, "hot"), (50, "twice"), (None, "none"), (7, "cold"), (-1, "unused")]
    lookup_df = make_df(spark, "key bigint, label string", labels)
    assert_rows_equal(
        joins.skew_safe_join(skewed, lookup_df, ["key"], how),
        rows(joins.null_safe_join(skewed, lookup_df, ["key"], how)),
    )


def test_skew_safe_join_keeps_hot_key_spread_across_partitions(skewed, as_if_large):
    key_counts_df = skewed.groupBy("key").count()
    assert (
        largest_partition_fraction(joins.null_safe_join(skewed, key_counts_df, ["key"]))
        >= 0.5
    )
    assert (
        largest_partition_fraction(joins.skew_safe_join(skewed, key_counts_df, ["key"]))
        < 0.2
    )


@pytest.mark.parametrize(
    ("threshold", "is_split"), [("1MB", False), ("10k", True), ("-1", True)]
)
def test_skew_safe_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, threshold, is_split
):
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("wide")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Union"
            in get_physical_plan(joins.skew_safe_join(skewed, lookup_df, ["key"]))
        ) == is_split


def test_salted_join_spreads_hot_user_hour_across_partitions(spark, as_if_large):
    def make_hot_bucket_df(id_col):
        return spark.range(200).select(
            F.col("id").alias(id_col),
            F.lit("guest").alias("user_id"),
            F.lit(1).alias("hour"),
        )

    pairs_df = purchase_tickets._salted_bucket_join(
        written(make_hot_bucket_df("ticket_id")),
        written(make_hot_bucket_df("session_id")),
    )
    assert (
        pairs_df.select("ticket_id", "session_id").distinct().count()
        == pairs_df.count()
        == 200 * 200
    )
    assert largest_partition_fraction(pairs_df) < 0.3


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(
    skewed, as_if_large, keys, include_current
):
    value = F.col("value")
    frame_end = 0 if include_current else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum(value).over(window)),
        F.max(value).over(window),
        F.min(value).over(window),
    )
    aggregates = {"sum": total(value), "max": running_max(value), "min": lowest(value)}
    assert_rows_equal(
        with_running_aggregates(
            skewed, keys, ["id"], include_current=include_current, **aggregates
        ),
        rows(expected_df),
    )


def test_row_number_spreads_hot_key_across_partitions(skewed, as_if_large):
    assert (
        largest_partition_fraction(with_row_number(skewed, ["key"], ["id"], "place"))
        < 0.25
    )


@pytest.mark.parametrize("small_basket", [1, 6, 100])
def test_top_co_occurrences_are_exact_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(small_basket)
    baskets = [
        rng.sample(range(60), size)
        for size in [*rng.choices(range(7), k=60), 9, 25, 40, 40]
    ]
    baskets += [baskets[-1], list(range(100, 130))]
    co_occurrences = defaultdict(Counter)
    for item, partner in (
        pair for basket in baskets for pair in permutations(basket, 2)
    ):
        co_occurrences[item][partner] += 1
    expected = [
        (item, partner, counts[partner], rank)
        for item, counts in co_occurrences.items()
        for rank, (_, partner) in enumerate(
            sorted((-count, other) for other, count in counts.items())[:3], start=1
        )
    ]
    baskets_df = make_df(spark, "basket int, items array<int>", enumerate(baskets))
    assert_rows_equal(get_top_co_occurrences(baskets_df, 3, small_basket), expected)


def test_top_co_occurrences_avoid_pair_explosion_for_huge_basket(spark):
    huge_basket_df = (
        spark.range(1)
        .select("id", F.sequence(F.lit(1), F.lit(100_000)))
        .toDF("basket", "items")
    )
    partner_counts_df = (
        get_top_co_occurrences(huge_basket_df, 2).groupBy("partner").count()
    )
    assert_rows_equal(partner_counts_df, [(1, 99_999), (2, 99_999), (3, 2)])
