"""Queries that run the data quality checks against a data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.entities import (
    ENTITIES,
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
    Entity,
)
from docmart.operators.combine import union_all
from docmart.operators.upsert import get_changed_rows
from docmart.plans.strict import build_strict_rules
from docmart.quality import checks
from docmart.session import run_concurrently
from docmart.sources.data_folder import DataFolder

# The last-modified timestamp column of each entity.
_CHANGE_TIME_COLUMNS = {
    SESSIONS: "end_time",
    EVENTS: "timestamp",
    TICKETS: "updated_at",
    RECOMMENDATIONS: "last_updated",
    REVIEWS: "submitted_at",
}


def _run_check_per_entity(
    data_folder: DataFolder,
    check: Callable[[Entity, DataFrame], DataFrame],
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    def run_check(entity: Entity) -> DataFrame:
        return check(entity, data_folder.documents(entity)).select(
            F.lit(entity.dataset).alias("source_table"), "*"
        )

    return union_all(
        run_concurrently(
            data_folder.spark, [partial(run_check, entity) for entity in entities]
        )
    )


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates that a load ignores because they change insert-only columns."""
    return _run_check_per_entity(
        DataFolder(spark, data_dir),
        checks.ignored_edits,
        (SESSIONS, EVENTS, TICKETS, REVIEWS),
    )


def session_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions the next load would insert or change, with the changed columns and old and new user ids."""
    data_folder = DataFolder(spark, data_dir)
    stored_df = data_folder.stored(SESSIONS).select(SESSIONS.key, *SESSIONS.updated)
    return get_changed_rows(
        stored_df, data_folder.documents(SESSIONS), SESSIONS.key, SESSIONS.updated
    ).select(
        "session_id",
        F.when(F.col("previous").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        F.array_join("changed_columns", ",").alias("changed_columns"),
        "seq",
        F.col("previous.user_id").alias("old_user_id"),
        F.col("user_id").alias("new_user_id"),
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, tickets and recommendations where late-arriving data overwrites a newer document or row."""
    data_folder = DataFolder(spark, data_dir)

    def check(entity: Entity, documents: DataFrame) -> DataFrame:
        return checks.find_stale_overwrites(
            data_folder.stored(entity),
            documents,
            entity.key,
            _CHANGE_TIME_COLUMNS[entity],
        )

    return _run_check_per_entity(
        data_folder, check, (SESSIONS, TICKETS, RECOMMENDATIONS)
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source arrival lag per collection and day, which shows how much late data loads and marts may miss."""
    lags_df = _run_check_per_entity(
        DataFolder(spark, data_dir),
        lambda entity, df: checks.compute_arrival_lags(
            df, _CHANGE_TIME_COLUMNS[entity]
        ),
    )
    return checks.summarize_lags(lags_df, ["source_table", "day"])


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that cleaning would fill in stored sessions per day. The audit log records only row counts."""
    return checks.count_missing_by_day(DataFolder(spark, data_dir).stored(SESSIONS))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in each exported collection and when they first appeared."""
    return checks.profile_fields(DataFolder(spark, data_dir).export_lines())
