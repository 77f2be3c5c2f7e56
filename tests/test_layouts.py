from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from docmart.entities import EVENTS, REVIEWS, SESSIONS, TICKETS
from docmart.plans import layouts
from docmart.plans.tables import build_table
from docmart.sources.data_folder import DataFolder
from docmart.sources.warehouse import Warehouse
from tests.helpers import assert_rows_equal, dataset, make_df, to_local_path, rows


def list_parquet_files(warehouse, entity):
    (table_dir,) = warehouse.tables().folders(entity.table)
    return sorted(to_local_path(table_dir).rglob("*.parquet"))


def read_column_values(file, column_name):
    return pq.ParquetFile(file).read([column_name])[column_name].to_pylist()


def corrupt_files(files):
    """Overwrite files with invalid Parquet bytes so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"not parquet" * 9)


def test_day_partitions_preserve_rows_and_are_sorted_and_prunable(
    spark, warehouse, odd_dir, as_if_large
):
    source = DataFolder(spark, odd_dir)
    sessions = dataset(odd_dir, "stored_sessions")
    events = build_table(EVENTS, source.documents(EVENTS))
    layouts.write_partitioned_by_day(warehouse, source.stored(SESSIONS), events)
    assert_rows_equal(warehouse.read(SESSIONS.table).drop("day"), sessions)
    assert_rows_equal(warehouse.read(EVENTS.table).drop("day"), rows(events))
    assert_rows_equal(
        layouts.read_day_partition(warehouse, SESSIONS, None),
        [row for row in sessions if not row["start_time"]],
    )
    for file in list_parquet_files(warehouse, SESSIONS):
        user_id_runs = [
            user_id for user_id, _ in groupby(read_column_values(file, "user_id"))
        ]
        assert len(user_id_runs) == len(set(user_id_runs))
    for file in list_parquet_files(warehouse, EVENTS):
        timestamps = [ts for ts in read_column_values(file, "timestamp") if ts]
        assert timestamps == sorted(timestamps)

    day = date(2024, 3, 10)
    corrupt_files(
        file
        for file in list_parquet_files(warehouse, SESSIONS)
        if file.parent.name != f"day={day}"
    )
    expected = [
        row for row in sessions if row["start_time"] and row["start_time"].date() == day
    ]
    assert_rows_equal(layouts.read_day_partition(warehouse, SESSIONS, day), expected)


def test_each_status_gets_its_own_partition(spark, warehouse):
    statuses = [
        None,
        "",
        " ",
        "none",
        "open",
        "Open",
        "open ",
        "a/b",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "ж" * 300,
    ]
    tickets = [
        {"ticket_id": str(index), "status": status}
        for index, status in enumerate(statuses)
    ]
    layouts.write_partitioned_by_status(
        warehouse,
        make_df(spark, TICKETS.columns, tickets),
        make_df(spark, REVIEWS.columns, []),
    )
    assert len(
        {file.parent.name.lower() for file in list_parquet_files(warehouse, TICKETS)}
    ) == len(statuses)
    for ticket in tickets:
        assert_rows_equal(
            layouts.read_status_partition(warehouse, TICKETS, ticket["status"]).select(
                "ticket_id", "status"
            ),
            [ticket],
        )

    corrupt_files(
        file
        for file in list_parquet_files(warehouse, TICKETS)
        if read_column_values(file, "status") != ["open"]
    )
    assert len(rows(layouts.read_status_partition(warehouse, TICKETS, "open"))) == 1


def test_overwrite_removes_stale_status_partitions(spark, warehouse):
    for status in ("open", "closed"):
        tickets = make_df(
            spark, TICKETS.columns, [{"ticket_id": "t", "status": status}]
        )
        layouts.write_partitioned_by_status(
            warehouse, tickets, make_df(spark, REVIEWS.columns, [])
        )
    assert layouts.read_status_partition(warehouse, TICKETS, "open").isEmpty()
    assert_rows_equal(
        layouts.summarize_status_partitions(warehouse),
        [(TICKETS.table, "closed", 1, None)],
    )


def test_rejects_destination_containing_the_input_path(spark, tmp_path):
    input_path = str(tmp_path / "shop data" / "tickets")
    make_df(spark, TICKETS.columns, [{"ticket_id": "t"}]).write.parquet(input_path)
    tickets = spark.read.parquet(input_path)
    reviews = make_df(spark, REVIEWS.columns, [])
    for destination in (input_path, str(tmp_path / "shop data"), f"file://{tmp_path}/"):
        with pytest.raises(ValueError, match="holds the input"):
            layouts.write_partitioned_by_status(
                Warehouse(spark, destination), tickets, reviews
            )
    layouts.write_partitioned_by_status(
        Warehouse(spark, str(tmp_path / "shop")), tickets, reviews
    )
