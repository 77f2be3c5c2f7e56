"""Entry points that run each batch job against a data directory.

The directory is read-only. Jobs that write use a new warehouse under ``spark.checkpoint.dir``,
initialized from the directory's stored tables, and read their results back from the written output.
"""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import (
    AUDIT_LOG_TABLE,
    ENTITIES,
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
    Entity,
)
from docmart.functions.json_values import json_type_of
from docmart.operators.combine import union_all
from docmart.operators.joins import null_safe_join
from docmart.operators.json_reading import with_json_summary
from docmart.operators.upsert import FIRST_ARRIVAL_COL, LAST_ARRIVAL_COL
from docmart.plans import (
    cleaning,
    exports,
    feed_loads,
    full_run,
    layouts,
    replication,
    seeding,
    strict,
)
from docmart.plans.tables import build_table
from docmart.session import checkpointed, new_work_dir, run_concurrently
from docmart.sources import live, snapshot
from docmart.sources.data_folder import REPORTING_TIME, DataFolder
from docmart.sources.warehouse import empty_dataframe

_STORED_TABLES = (SESSIONS.table, TICKETS.table, RECOMMENDATIONS.table)


def replicate_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly replication job. Returns read, rejected, inserted and matched counts for all five tables."""
    warehouse = DataFolder(spark, data_dir).new_warehouse(*_STORED_TABLES)
    return replication.replicate(warehouse, data_dir).report()


def _with_payload_type_and_page(events: DataFrame) -> DataFrame:
    payload_cols = {
        "details_kind": json_type_of(F.col("details")),
        "page": F.col("payload.page"),
    }
    return (
        with_json_summary(events, "payload", F.col("details"))
        .withColumns(payload_cols)
        .drop("payload")
    )


def _to_common_schema(entity: Entity, df: DataFrame) -> DataFrame:
    """Add ``table_name`` and alias the key as ``row_key`` so that all five tables can be unioned."""
    value_cols = [
        name for name in df.columns if name != entity.key or name == "user_id"
    ]
    return df.select(
        F.lit(entity.table).alias("table_name"),
        F.col(entity.key).alias("row_key"),
        *value_cols,
    )


def recommendations_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recommendations by event time, flagging users for whom arrival order would give a different result."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse(RECOMMENDATIONS.table)
    return replication.load_latest_recommendations(
        warehouse, data.documents(RECOMMENDATIONS)
    )


def strict_session_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = REPORTING_TIME
) -> DataFrame:
    """Load sessions with strict constraints. Returns the session table with each row's load time."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    strict.load_strict(warehouse, SESSIONS, data.documents(SESSIONS), loaded_at)
    return warehouse.read(SESSIONS.table)


def strict_collections_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = REPORTING_TIME
) -> DataFrame:
    """Load all five collections with strict constraints. Returns the rows loaded and the rejections per rule."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()

    def load_entity(entity: Entity) -> DataFrame:
        strict.load_strict(warehouse, entity, data.documents(entity), loaded_at)
        return strict.get_load_outcomes(warehouse, entity)

    return union_all(
        run_concurrently(spark, [partial(load_entity, entity) for entity in ENTITIES])
    )


def load_staged_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bundles into empty tables. Returns each key with the ids of its first and last document."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    feed_loads.load_bundles(warehouse, data.bundles())
    id_cols = {"first_id": F.col("first.object_id"), "last_id": F.col("last.object_id")}
    return (
        feed_loads.get_key_lineage(warehouse.tables())
        .withColumns(id_cols)
        .drop("first", "last")
    )


def resume_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bundles in two runs, stopping the first early and resuming in the second. Returns the bundle log."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    bundles = data.bundles()
    feed_loads.load_pending_bundles(warehouse, bundles, loads=2, stop_after=1)
    feed_loads.load_pending_bundles(warehouse, bundles)
    return warehouse.read(feed_loads.BUNDLE_LOG_TABLE)


def load_document_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export in object id order, keeping payloads of any JSON type. Returns the union of all five tables."""
    data = DataFolder(spark, data_dir)
    warehouse = data.new_warehouse()
    feed_loads.load_exports(warehouse, data.export_lines())

    def read_with_metadata(entity: Entity) -> DataFrame:
        df = warehouse.tables().read(entity.table)
        payload = F.lit(None).cast("string")
        size = F.lit(None).cast("int")
        if entity.payload:
            payload = F.col(entity.payload)
            size = F.col("outline.size")
            df = with_json_summary(df, "outline", payload)
        return df.select(
            F.col(FIRST_ARRIVAL_COL)["object_id"].alias("first_id"),
            F.col(LAST_ARRIVAL_COL)["object_id"].alias("last_id"),
            payload.alias("payload"),
            json_type_of(payload).alias("payload_kind"),
            size.alias("payload_size"),
            *[name for name in entity.columns.names if name != entity.payload],
        )

    return union_all(
        _to_common_schema(entity, read_with_metadata(entity))
        for entity in feed_loads.EXPORTED_ENTITIES
    )


def clean_warehouse(
    spark: SparkSession, data_dir: str, executed_at: datetime = REPORTING_TIME
) -> DataFrame:
    """Run the cleaning job. Returns the audit log, including the two rows added by this run."""
    warehouse = DataFolder(spark, data_dir).new_warehouse(
        SESSIONS.table, RECOMMENDATIONS.table, AUDIT_LOG_TABLE
    )
    cleaning.run_cleaning(warehouse, executed_at)
    return warehouse.read(AUDIT_LOG_TABLE)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned session table, with missing start times and null arrays filled."""
    with DataFolder(spark, data_dir).new_warehouse(
        SESSIONS.table
    ).transaction() as transaction:
        return cleaning.clean_table(transaction, SESSIONS)


def keep_latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session documents not superseded by a version of the same session with a later start time."""
    return cleaning.drop_superseded_rows(
        SESSIONS, DataFolder(spark, data_dir).documents(SESSIONS)
    )


def keep_latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation documents not superseded by a later one for the same user."""
    return cleaning.drop_superseded_rows(
        RECOMMENDATIONS, DataFolder(spark, data_dir).documents(RECOMMENDATIONS)
    )


def layout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessions and events partitioned by day. Returns a summary of each partition."""
    data = DataFolder(spark, data_dir)
    destination = data.new_warehouse()
    layouts.write_partitioned_by_day(
        destination, data.stored(SESSIONS), build_table(EVENTS, data.documents(EVENTS))
    )
    return layouts.summarize_day_partitions(destination)


def layout_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tickets and reviews partitioned by status. Returns a summary of each partition."""
    data = DataFolder(spark, data_dir)
    destination = data.new_warehouse()
    layouts.write_partitioned_by_status(
        destination, data.stored(TICKETS), build_table(REVIEWS, data.documents(REVIEWS))
    )
    return layouts.summarize_status_partitions(destination)


def seed_collections(
    spark: SparkSession, data_dir: str, random_seed: int = 0
) -> DataFrame:
    """Seed new collections at one scale unit per 1,000 input session documents. Returns a summary of each document."""
    scale_factor = math.ceil(
        DataFolder(spark, data_dir).documents(SESSIONS).count() / 1000
    )
    root = new_work_dir(spark)
    seeding.seed(spark, root, scale_factor, random_seed)
    return seeding.outline(spark, root)


def validate_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route export lines to their collections or to quarantine. Returns the rejected lines with their reasons."""
    data = DataFolder(spark, data_dir)
    return exports.route_lines(data.new_warehouse(), data.export_lines()).select(
        "line_id", "collection", "reason"
    )


def read_export_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported session documents conformed to the session table schema."""
    data = DataFolder(spark, data_dir)
    return exports.read_export(data.new_warehouse(), data.export_lines(), SESSIONS)


def coerce_mixed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce exported review ratings to integers and review text to strings, regardless of source JSON type."""
    reviews = exports.parse_export_rows(
        DataFolder(spark, data_dir).export_lines(), REVIEWS
    )
    return reviews.select("line_id", "review_id", "rating", "review_text")


def normalize_mixed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize exported event payloads into a single column of valid JSON."""
    return exports.extract_event_payloads(DataFolder(spark, data_dir).export_lines())


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leaf field of each exported document, with its dotted path."""
    return exports.flatten_document_fields(DataFolder(spark, data_dir).export_lines())


def flatten_session_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested app, screen and consent fields of exported sessions into typed columns."""
    return exports.extract_session_clients(DataFolder(spark, data_dir).export_lines())
