import pytest

from docmart.entities import AUDIT_LOG_TABLE, RECOMMENDATIONS, SESSIONS
from docmart.operators.cleaning import keep_latest
from docmart.plans import cleaning
from docmart.sources.data_folder import DataFolder
from tests.helpers import (
    assert_rows_equal,
    dump_tables,
    documents,
    make_df,
    get_physical_plan,
    rows,
    utc,
)

AS_OF = utc("2024-01-10 01:00")


def fail(*_, **__):
    raise RuntimeError("stopped for the test")


def test_keep_latest_retains_ties_and_nulls(spark):
    expected = [("a", 2), ("a", 2), ("a", None), (None, 1), (None, 2), ("A", 1)]
    assert_rows_equal(
        keep_latest(
            make_df(spark, "id string, time int", [("a", 1), *expected]), "id", "time"
        ),
        expected,
    )


def test_keep_latest_does_not_shuffle_a_clean_table(spark, sample_dir):
    cleaned_df = keep_latest(
        DataFolder(spark, sample_dir).stored(SESSIONS), "session_id", "start_time"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(cleaned_df)


def test_cleaning_deduplicates_before_filling_nulls_and_logs_each_run(
    spark, warehouse, monkeypatch
):
    sessions = [
        {"session_id": "a", "start_time": utc("2024-01-01 07:00")},
        {"session_id": "a", "start_time": utc("2024-01-01 08:00"), "actions": [None]},
        {"session_id": "a", "end_time": utc("2024-01-01 10:00")},
        {"session_id": "b"},
    ]
    with warehouse.transaction() as transaction:
        transaction.replace(SESSIONS.table, make_df(spark, SESSIONS.columns, sessions))
    tables_before = dump_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(cleaning, "assign_ids", fail)
        cleaning.run_cleaning(warehouse, AS_OF)
    assert dump_tables(warehouse) == tables_before

    # An imputed start_time does not affect deduplication in the run that fills it, but does in the next run.
    first_run_rows = [
        (utc("2024-01-01 08:00"), [], [None]),
        (utc("2024-01-01 09:00"), [], []),
        (None, [], []),
    ]
    for expected in (first_run_rows, first_run_rows[1:]):
        cleaning.run_cleaning(warehouse, AS_OF)
        assert_rows_equal(
            warehouse.read(SESSIONS.table).select(
                "start_time", "pages_visited", "actions"
            ),
            expected,
        )
    row_counts = [
        (SESSIONS.table, 3),
        (RECOMMENDATIONS.table, 0),
        (SESSIONS.table, 2),
        (RECOMMENDATIONS.table, 0),
    ]
    assert_rows_equal(
        warehouse.read(AUDIT_LOG_TABLE),
        [
            (log_id, *entry, "CLEANED", AS_OF)
            for log_id, entry in enumerate(row_counts, 1)
        ],
    )
