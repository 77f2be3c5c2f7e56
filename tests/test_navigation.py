"""Test that page transitions are counted without per-session aggregation state."""

import re

from docmart.analytics import navigation
from docmart.session import checkpointed
from tests.helpers import assert_rows_equal, make_df, get_physical_plan

SCHEMA = "session_id string, pages_visited array<string>"


def test_counts_sessions_without_grouping_by_session_id(spark, monkeypatch):
    def spy_checkpointed(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    plans = []
    monkeypatch.setattr(navigation, "checkpointed", spy_checkpointed)
    paths = [["a", "b", None, "a", "b"], ["a", "b"], ["a", "a", "a"], [None], [], None]
    transitions_df = navigation.count_page_transitions(
        make_df(spark, SCHEMA, zip("123456", paths))
    )
    expected_from_a = [
        ("a", "b", 3, 2, 3 / 6),
        ("a", "a", 2, 1, 2 / 6),
        ("a", None, 1, 1, 1 / 6),
    ]
    assert_rows_equal(
        transitions_df,
        [*expected_from_a, ("b", "a", 1, 1, 1 / 3), ("b", None, 2, 2, 2 / 3)],
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", "".join(plans))
    assert grouping_keys and not any("session_id" in keys for keys in grouping_keys)


def test_long_session_is_counted_once_per_distinct_transition(spark):
    pages = [f"/products/{product_id}" for product_id in range(50_000)]
    transitions_df = navigation.count_page_transitions(
        make_df(spark, SCHEMA, [("crawler", pages * 2)])
    )
    assert_rows_equal(
        transitions_df.groupBy("moves", "sessions").count(), [(2, 1, 49_999), (1, 1, 2)]
    )
