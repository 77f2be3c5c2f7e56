import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from docmart.entities import (
    ENTITIES,
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
)
from docmart.plans import replication, strict
from docmart.plans.quarantine import quarantine_table_name
from docmart.sources import live
from tests.helpers import (
    assert_rows_equal,
    column,
    dump_tables,
    dataset,
    documents,
    rows,
    utc,
)


def test_replication_is_idempotent(warehouse, odd_dir):
    replication.replicate(warehouse, odd_dir, staging_format="json")
    snapshot = dump_tables(warehouse)
    report = rows(replication.replicate(warehouse, odd_dir).report())
    assert dump_tables(warehouse) == snapshot
    assert all(
        row["inserted"] == 0 and row["matched"] == row["rows_after"] > 0
        for row in report
    )
    for entity in ENTITIES:
        assert warehouse.read(entity.table).schema == entity.columns
        null_key_seqs = {
            row["seq"]
            for row in dataset(odd_dir, entity.dataset)
            if row[entity.key] is None
        }
        assert sorted(
            column(warehouse.read(quarantine_table_name(entity.dataset)), "seq")
        ) == sorted(null_key_seqs)


def test_second_load_upserts_into_existing_tables(spark, warehouse):
    def load(event, review):
        batches = {
            EVENTS: documents(spark, EVENTS, {"event_id": "e"} | event),
            REVIEWS: documents(spark, REVIEWS, {"review_id": "r"} | review),
        }
        replication.load_documents(warehouse, batches)

    load(
        {"event_type": "click", "details": "/home"},
        {"rating": "4", "moderation_status": "pending"},
    )
    load(
        {"event_type": "view", "details": "[1]"},
        {"rating": "1", "moderation_status": "approved"},
    )
    assert_rows_equal(warehouse.read(EVENTS.table), [("e", None, "click", "[1]")])
    assert_rows_equal(
        warehouse.read(REVIEWS.table).select("rating", "moderation_status"),
        [(4, "approved")],
    )


def test_failure_in_one_collection_leaves_all_tables_unchanged(spark, warehouse):
    replication.load_documents(
        warehouse, {TICKETS: documents(spark, TICKETS, {"ticket_id": "t1"})}
    )
    snapshot = dump_tables(warehouse)
    invalid_df = documents(spark, EVENTS, {"event_id": "e"}).drop("seq")
    with pytest.raises(Exception, match="seq"):
        replication.load_documents(
            warehouse,
            {
                TICKETS: documents(spark, TICKETS, {"ticket_id": "t2"}),
                EVENTS: invalid_df,
            },
        )
    assert dump_tables(warehouse) == snapshot


def test_missing_source_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        replication.replicate(warehouse, str(tmp_path / "absent"))


def test_late_stale_recommendation_overwrites_only_when_loading_by_arrival_order(
    spark, warehouse
):
    latest, stale = (
        {"user_id": "u", "last_updated": utc(day)}
        for day in ("2024-01-05", "2024-01-02")
    )
    batch_df = documents(spark, RECOMMENDATIONS, latest, stale, {})
    replication.load_latest_recommendations(warehouse, batch_df)
    assert_rows_equal(
        warehouse.read(RECOMMENDATIONS.table), [("u", None, utc("2024-01-05"))]
    )
    assert column(
        warehouse.read(quarantine_table_name(RECOMMENDATIONS.dataset)), "seq"
    ) == [2]
    replication.load_documents(warehouse, {RECOMMENDATIONS: batch_df})
    assert_rows_equal(
        warehouse.read(RECOMMENDATIONS.table), [("u", None, utc("2024-01-02"))]
    )


def test_strict_load_reports_violated_constraint_and_preserves_created_at(
    spark, warehouse
):
    def make_session(session_id, **overrides):
        timestamps = {"start_time": utc("2024-01-01"), "end_time": utc("2024-01-02")}
        return {"session_id": session_id, "user_id": "u"} | timestamps | overrides

    invalid_sessions = [
        make_session(None),
        make_session("a", end_time=None),
        make_session("a", user_id="🎁" * 51),
    ]
    strict.load_strict(
        warehouse,
        SESSIONS,
        documents(spark, SESSIONS, make_session("a"), *invalid_sessions),
        utc("2024-02-01"),
    )
    second_batch_df = documents(
        spark, SESSIONS, make_session("a", user_id="🎁" * 50), make_session("b")
    )
    strict.load_strict(warehouse, SESSIONS, second_batch_df, utc("2024-02-02"))

    loaded_df = warehouse.read(SESSIONS.table).select(
        "session_id", "user_id", "created_at"
    )
    assert_rows_equal(
        loaded_df, [("a", "🎁" * 50, utc("2024-02-01")), ("b", "u", utc("2024-02-02"))]
    )
    reasons = column(
        warehouse.read(quarantine_table_name(SESSIONS.dataset)).orderBy("seq"), "reason"
    )
    assert reasons == ["null_key:session_id", "required:end_time", "too_long:user_id"]

    replication.load_documents(
        warehouse, {SESSIONS: documents(spark, SESSIONS, make_session("a"))}
    )
    assert sorted(column(warehouse.read(SESSIONS.table), "created_at")) == [
        utc("2024-02-01"),
        utc("2024-02-02"),
    ]


def to_staged_json(row):
    def drop_null_fields(value):
        if isinstance(value, dict):
            return {
                name: drop_null_fields(field_value)
                for name, field_value in value.items()
                if field_value is not None
            }
        return (
            [drop_null_fields(element) for element in value]
            if isinstance(value, list)
            else value
        )

    renamed = {
        "_id" if name == "object_id" else name: value for name, value in row.items()
    }
    return json.loads(
        json.dumps(
            drop_null_fields(renamed),
            default=lambda timestamp: str(timestamp.replace(tzinfo=None)),
        )
    )


def test_connector_scans_each_collection_and_orders_by_object_id(spark, warehouse):
    class TicketReader(DataSourceReader):
        def __init__(self, options):
            self.holds_tickets = (options["database"], options["collection"]) == (
                "shop",
                "SupportTickets",
            )

        def read(self, partition):
            for object_id, status in [
                ("0b", "closed"),
                ("0a", "open"),
            ] * self.holds_tickets:
                yield object_id, "t1", f"user of {status}", status, None, None, None, None

    class StandIn(DataSource):
        def reader(self, schema):
            return TicketReader(self.options)

    spark.dataSource.register(StandIn)
    extracted = live.extract_collections(
        spark, live.connector_scan(spark, {"database": "shop"}, "StandIn")
    )
    assert list(extracted) == [TICKETS]
    replication.stage_and_load(warehouse, extracted)
    assert_rows_equal(
        warehouse.read(TICKETS.table).select("user_id", "status"),
        [("user of open", "closed")],
    )
