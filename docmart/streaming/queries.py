"""Queries that backfill each streaming job from a data folder.

The input is split into several deliveries, and the job is stopped and restarted between them. Each
query returns the job's final output table.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import EVENTS, REVIEWS, SESSIONS, TICKETS, Entity
from docmart.plans.feed_loads import get_key_lineage
from docmart.sources.data_folder import REPORTING_TIME, DataFolder
from docmart.sources.warehouse import Warehouse
from docmart.streaming import event_counts, purchase_tickets, views
from docmart.streaming.replication import ViewUpdater, replicate_stream, route_export
from docmart.streaming.runner import backfill


def _run_stream_replication(
    data: DataFolder,
    entity: Entity,
    *view_updaters: ViewUpdater,
    from_stored: bool = False,
) -> Warehouse:
    warehouse = (
        data.new_warehouse(entity.table) if from_stored else data.new_warehouse()
    )
    backfill(
        [data.documents(entity)],
        partial(replicate_stream, warehouse, entity, views=view_updaters),
    )
    return warehouse


def stream_replicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of session documents into the existing session table and return the result."""
    warehouse = _run_stream_replication(
        DataFolder(spark, data_dir), SESSIONS, from_stored=True
    )
    return warehouse.read(SESSIONS.table).select(SESSIONS.columns.names)


def stream_route_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the mixed export to the five tables and return each key with its first and last line ID."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    backfill([data.export_lines()], partial(route_export, warehouse))
    line_id_cols = {
        "first_line_id": F.col("first.seq"),
        "last_line_id": F.col("last.seq"),
    }
    return (
        get_key_lineage(warehouse.tables())
        .withColumns(line_id_cols)
        .drop("first", "last")
    )


def stream_moderation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained count of reviews awaiting moderation for each product."""
    return _run_stream_replication(
        DataFolder(spark, data_dir), REVIEWS, views.moderation_backlog
    ).read(views.MODERATION_BACKLOG_TABLE)


def stream_overdue_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained list of open tickets with no update for more than 48 hours."""
    return _run_stream_replication(
        DataFolder(spark, data_dir), TICKETS, views.overdue_tickets
    ).read(views.OVERDUE_TICKETS_TABLE)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events by type in sliding one-hour windows."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    events = data.documents(EVENTS).select("seq", "event_id", "timestamp", "event_type")
    # The state is about as large as the input, so use the same partition count, with at least one per core.
    num_partitions = max(
        events.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    backfill(
        [events],
        partial(event_counts.count_events, warehouse, state_partitions=num_partitions),
    )
    return warehouse.read(event_counts.EVENT_COUNTS_TABLE)


def stream_tickets_after_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two streams to find tickets created within an hour after the start of a session with a purchase."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    tickets = data.documents(TICKETS).select(
        "seq", "ticket_id", "user_id", "created_at"
    )
    sessions = data.documents(SESSIONS).select(
        "seq", "session_id", "user_id", "start_time", "actions"
    )
    backfill([tickets, sessions], partial(purchase_tickets.match_streams, warehouse))
    return warehouse.read(purchase_tickets.TICKETS_AFTER_PURCHASE_TABLE)
