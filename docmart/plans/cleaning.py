"""On-demand cleaning job: drop superseded rows, fill missing values and write the audit log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from docmart.entities import (
    AUDIT_LOG_TABLE,
    AUDIT_LOG_SCHEMA,
    RECOMMENDATIONS,
    SESSIONS,
    Entity,
)
from docmart.functions.times import MICROS_PER_HOUR
from docmart.operators.audit import assign_ids, build_audit_counts
from docmart.operators.cleaning import backfill_time, fill_empty_arrays, keep_latest
from docmart.operators.normalize import add_timestamp
from docmart.operators.upsert import ARRIVAL_COUNT_COL
from docmart.session import run_concurrently
from docmart.sources.warehouse import Transaction, Warehouse

# Session duration to assume when only the end time is known.
ASSUMED_SESSION_LENGTH = MICROS_PER_HOUR
SESSION_ARRAY_COLUMNS = ("pages_visited", "actions")


def drop_superseded_rows(entity: Entity, df: DataFrame) -> DataFrame:
    return keep_latest(df, entity.key, entity.time_field)


def fill_missing_start_times(sessions: DataFrame) -> DataFrame:
    return backfill_time(sessions, "start_time", "end_time", -ASSUMED_SESSION_LENGTH)


def fill_missing_session_values(sessions: DataFrame) -> DataFrame:
    return fill_empty_arrays(fill_missing_start_times(sessions), SESSION_ARRAY_COLUMNS)


def clean_table(transaction: Transaction, entity: Entity) -> DataFrame:
    """Overwrite a table with its cleaned rows. Nulls are filled last so imputed times cannot affect deduplication."""
    transaction.create(entity.table, entity.columns)
    existing = transaction.read(entity.table)
    # A table with an arrival count was written by an upsert, so it already has one row per key.
    cleaned = (
        existing
        if ARRIVAL_COUNT_COL in existing.columns
        else drop_superseded_rows(entity, existing)
    )
    if entity is SESSIONS:
        cleaned = fill_missing_session_values(cleaned)
    return (
        existing if cleaned is existing else transaction.replace(entity.table, cleaned)
    )


def run_cleaning(warehouse: Warehouse, executed_at: datetime | None = None) -> None:
    """Clean sessions and recommendations, and record their resulting row counts in the audit log.

    Both tables and the log are committed atomically: a failed run leaves all three unchanged.
    """
    entities = (SESSIONS, RECOMMENDATIONS)
    with warehouse.transaction() as transaction:
        cleaned = run_concurrently(
            warehouse.spark,
            [partial(clean_table, transaction, entity) for entity in entities],
        )
        row_counts = build_audit_counts(
            {entity.table: df for entity, df in zip(entities, cleaned)}, "CLEANED"
        )
        transaction.create(AUDIT_LOG_TABLE, AUDIT_LOG_SCHEMA)
        entries = assign_ids(row_counts, transaction.read(AUDIT_LOG_TABLE))
        transaction.append(
            AUDIT_LOG_TABLE, add_timestamp(entries, "executed_at", executed_at)
        )
