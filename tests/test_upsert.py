from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmart.operators.upsert import (
    ARRIVAL_COUNT_COL,
    get_changed_rows,
    tracked_upsert,
    upsert,
)
from tests import by_hand
from tests.helpers import assert_rows_equal, make_df, get_physical_plan, rows

TABLE_SCHEMA = "id string, kept int, updated int"
BATCH_SCHEMA = TABLE_SCHEMA + ", seq bigint"

cell_strategy = st.none() | st.integers(0, 2)
tables = st.lists(
    st.tuples(st.sampled_from("abc"), cell_strategy, cell_strategy),
    unique_by=lambda row: row[0],
)
batch_strategy = st.lists(
    st.tuples(st.none() | st.sampled_from("abcde"), cell_strategy, cell_strategy),
    max_size=12,
)
hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def reference_upsert(target_rows, batch):
    return by_hand.upsert(
        [dict(zip(("id", "kept", "updated"), row)) for row in target_rows + batch],
        "id",
        ["updated"],
    )


def with_arrival_seq(batch):
    return [(*row, seq) for seq, row in enumerate(batch, start=-3)]


def test_upsert_respects_nulls_in_insert_only_and_updated_columns(spark):
    batch_df = make_df(
        spark,
        BATCH_SCHEMA,
        with_arrival_seq(
            [("old", 9, 2), ("new", None, 1), ("new", 5, None), (None, 1, 1)]
        ),
    )
    merged_df = upsert(
        make_df(spark, TABLE_SCHEMA, [("old", 1, 1), ("untouched", 0, 0)]),
        batch_df,
        "id",
        ["updated"],
    )
    assert_rows_equal(
        merged_df, [("old", 1, 2), ("new", None, None), ("untouched", 0, 0)]
    )


def test_upsert_uses_single_shuffle_after_partial_aggregate(spark):
    target_df = make_df(spark, TABLE_SCHEMA, [("a", 1, 1)])
    batch_df = make_df(spark, BATCH_SCHEMA, [("a", 1, 1, 1)])
    plan = get_physical_plan(upsert(target_df, batch_df, "id", ["updated"]))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_")


@hypothesis_settings
@given(tables, batch_strategy)
def test_upsert_matches_row_by_row_reference_with_duplicate_rows(
    spark, target_rows, batch
):
    batch_df = make_df(spark, BATCH_SCHEMA, with_arrival_seq(batch)[::-1] * 2)
    assert_rows_equal(
        upsert(make_df(spark, TABLE_SCHEMA, target_rows), batch_df, "id", ["updated"]),
        reference_upsert(target_rows, batch),
    )


@hypothesis_settings
@given(tables, batch_strategy, st.randoms())
def test_tracked_upsert_is_independent_of_batch_boundaries_and_order(
    spark, target_rows, batch, rng
):
    shuffled_rows = rng.sample(with_arrival_seq(batch), len(batch))
    target_df = make_df(spark, TABLE_SCHEMA, target_rows)
    for batch_index in range(3):
        merged_df = tracked_upsert(
            target_df,
            make_df(spark, BATCH_SCHEMA, shuffled_rows[batch_index::3]),
            "id",
            ["updated"],
            F.col("seq"),
        )
        target_df = make_df(spark, merged_df.schema, rows(merged_df))
    batch_keys = [row[0] for row in batch]
    expected = [
        row | {ARRIVAL_COUNT_COL: batch_keys.count(row["id"]) or None}
        for row in reference_upsert(target_rows, batch)
    ]
    assert_rows_equal(
        target_df.select("id", "kept", "updated", ARRIVAL_COUNT_COL), expected
    )


@hypothesis_settings
@given(tables, batch_strategy)
def test_get_changed_rows_returns_inserted_and_updated_rows(spark, target_rows, batch):
    changes_df = get_changed_rows(
        make_df(spark, TABLE_SCHEMA, target_rows),
        make_df(spark, BATCH_SCHEMA, with_arrival_seq(batch)),
        "id",
        ["updated"],
    )
    existing_keys = {row[0] for row in target_rows}
    expected = [
        row | {"changed_columns": ["updated"] if row["id"] in existing_keys else None}
        for row in reference_upsert(target_rows, batch)
        if tuple(row.values()) not in target_rows
    ]
    assert_rows_equal(rows(changes_df.drop("seq", "previous")), expected)
