"""Check that each approximate query stays within its documented error bound of the exact result."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from docmart.analytics import estimates
from tests import by_hand
from tests.helpers import dataset, rows


def test_approx_active_users(result, data_dir):
    users_by_period = defaultdict(list)
    for row in dataset(data_dir, "session_docs"):
        if row["user_id"] is not None and row["start_time"]:
            day = row["start_time"].date()
            period_starts = {
                "day": day,
                "week": day - timedelta(day.weekday()),
                "month": day.replace(day=1),
                "all": None,
            }
            for period in period_starts.items():
                users_by_period[period].append(row["user_id"])
    records = rows(result)
    assert Counter((row["grain"], row["period_start"]) for row in records) == Counter(
        users_by_period.keys()
    )
    for row in records:
        users = users_by_period[row["grain"], row["period_start"]]
        assert row["source_rows"] == len(users)
        assert row["users_estimate"] == pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_approx_session_lengths(result, data_dir):
    durations_by_device = defaultdict(list)
    for row in dataset(data_dir, "stored_sessions"):
        if row["start_time"] and row["end_time"]:
            device = next(
                (
                    name
                    for name in ("mobile", "desktop", "tablet")
                    if row[f"device_{name}"]
                ),
                "other",
            )
            for group in (device, "all"):
                durations_by_device[group].append(
                    (row["end_time"] - row["start_time"]).total_seconds()
                )
    records = rows(result)
    expected = [
        (device, percentile)
        for device in sorted(durations_by_device)
        for percentile in (50, 90, 99)
    ]
    assert sorted((row["device"], row["percentile"]) for row in records) == expected
    for row in records:
        sorted_durations = sorted(durations_by_device[row["device"]])
        min_rank = max(
            math.floor(len(sorted_durations) * (row["percentile"] - 0.5) / 100), 1
        )
        max_rank = math.ceil(len(sorted_durations) * (row["percentile"] + 0.5) / 100)
        assert row["sessions"] == len(sorted_durations)
        assert (
            sorted_durations[min_rank - 1]
            <= row["seconds"]
            <= sorted_durations[max_rank - 1]
        )


def assert_frequent_pages(result, visit_counts):
    total = sum(visit_counts.values())
    rows_by_page = {row["page"]: row for row in rows(result)}
    assert {
        page for page, count in visit_counts.items() if count >= 0.002 * total
    } <= rows_by_page.keys()
    for page, row in rows_by_page.items():
        assert row["total_visits"] == total
        assert visit_counts[page] >= 0.001 * total
        assert abs(row["visits_estimate"] - visit_counts[page]) <= 0.0005 * total


def test_approx_frequent_pages(result, data_dir):
    pages = [page for path in by_hand.paths(data_dir) for page in path]
    assert_frequent_pages(result, Counter(pages))


def test_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    page = (
        F.when(row_id % 500 == 0, "just in")
        .when(row_id % 1100 == 1, "just out")
        .otherwise(row_id.cast("string"))
    )
    sessions = spark.range(550_000, numPartitions=5).select(
        F.array(page).alias("pages_visited")
    )
    visit_counts = Counter(row["pages_visited"][0] for row in rows(sessions))
    assert_frequent_pages(estimates.estimate_frequent_pages(sessions), visit_counts)


def assert_overlap(result, users_by_table):
    result = rows(result)
    assert sorted((row["left_table"], row["right_table"]) for row in result) == list(
        combinations(sorted(users_by_table), 2)
    )
    for row in result:
        left = users_by_table[row["left_table"]]
        right = users_by_table[row["right_table"]]
        assert row["left_users"] == pytest.approx(len(left), rel=0.05, abs=2)
        assert row["right_users"] == pytest.approx(len(right), rel=0.05, abs=2)
        assert abs(row["shared_users"] - len(left & right)) <= max(
            2, 0.05 * len(left | right)
        )
        assert 0 <= row["shared_users"] <= min(row["left_users"], row["right_users"])


def test_approx_user_overlap(result, data_dir):
    table_names = ("session_docs", "ticket_docs", "recommendation_docs", "review_docs")
    users_by_table = {
        name: {row["user_id"] for row in dataset(data_dir, name)} - {None}
        for name in table_names
    }
    assert_overlap(result, users_by_table)


def test_user_overlap_when_sketches_are_in_estimation_mode(spark):
    id_ranges = {"a": range(200_000), "b": range(150_000, 400_000), "c": range(10)}
    tables = {
        name: spark.range(id_range.start, id_range.stop).toDF("user_id")
        for name, id_range in id_ranges.items()
    }
    assert_overlap(
        estimates.estimate_user_overlap(tables),
        {name: set(id_range) for name, id_range in id_ranges.items()},
    )
