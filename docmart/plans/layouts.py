"""Partitioned, sorted copies of tables that minimize the data scanned by lookups, in place of database indexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import EVENTS, REVIEWS, SESSIONS, TICKETS, Entity
from docmart.functions.times import utc_date
from docmart.operators.combine import union_all
from docmart.session import run_concurrently
from docmart.sources.warehouse import Warehouse

_STATUS_COLUMNS = {TICKETS: "status", REVIEWS: "moderation_status"}


@dataclass(frozen=True)
class PartitionLayout:
    """A table's rows, its partition column (``folder``) and the sort order within each partition."""

    table: str
    rows: DataFrame
    folder: str
    order: Sequence[str]


def write_clustered(destination: Warehouse, layouts: Sequence[PartitionLayout]) -> None:
    """Overwrite each table with sorted files, partitioned by its layout's partition column.

    Rows are range-partitioned by (folder, order), so a large partition is spread across tasks and a small
    one gets a single file. End the sort order with a unique column so that any range of rows can be split.
    """
    for layout in layouts:
        _check_input_outside_destination(layout.rows, destination.root)
    with destination.transaction() as transaction:

        def write_layout(layout: PartitionLayout) -> None:
            sort_cols = [layout.folder, *layout.order]
            clustered = layout.rows.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            transaction.replace(layout.table, clustered, [layout.folder])

        run_concurrently(
            destination.spark, [partial(write_layout, layout) for layout in layouts]
        )


def write_partitioned_by_day(
    destination: Warehouse, sessions: DataFrame, events: DataFrame
) -> None:
    """Write both tables partitioned by UTC date, with sessions clustered by user and events sorted by time."""

    def build_layout(
        entity: Entity, df: DataFrame, *leading_cols: str
    ) -> PartitionLayout:
        with_day = df.withColumn("day", utc_date(entity.time_field))
        return PartitionLayout(
            entity.table,
            with_day,
            "day",
            [*leading_cols, entity.time_field, entity.key],
        )

    write_clustered(
        destination,
        [build_layout(SESSIONS, sessions, "user_id"), build_layout(EVENTS, events)],
    )


def read_day_partition(
    destination: Warehouse, entity: Entity, day: date | None
) -> DataFrame:
    """Read one day's rows, scanning only that partition. Pass None for rows with a null timestamp."""
    return (
        destination.read(entity.table).filter(F.col("day").eqNullSafe(day)).drop("day")
    )


def summarize_day_partitions(destination: Warehouse) -> DataFrame:
    """Return the row count, time range and (for sessions) distinct user count of each day partition."""

    def summarize_table(entity: Entity, *extra_aggs: Column) -> DataFrame:
        by_day = destination.read(entity.table).groupBy(
            F.lit(entity.table).alias("table_name"), "day"
        )
        time_col = entity.time_field
        return by_day.agg(
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *extra_aggs,
        )

    return union_all(
        [
            summarize_table(SESSIONS, F.count_distinct("user_id").alias("users")),
            summarize_table(EVENTS),
        ]
    )


def write_partitioned_by_status(
    destination: Warehouse, tickets: DataFrame, reviews: DataFrame
) -> None:
    """Write both tables partitioned by status, oldest first, so that reading a work queue scans one partition."""

    def build_layout(entity: Entity, df: DataFrame) -> PartitionLayout:
        with_queue = df.withColumn(
            "queue", _status_partition_value(F.col(_STATUS_COLUMNS[entity]))
        )
        return PartitionLayout(
            entity.table, with_queue, "queue", [entity.time_field, entity.key]
        )

    write_clustered(
        destination, [build_layout(TICKETS, tickets), build_layout(REVIEWS, reviews)]
    )


def read_status_partition(
    destination: Warehouse, entity: Entity, status: str | None
) -> DataFrame:
    """Read the rows that match ``status`` exactly, scanning only that partition."""
    partition_value = _status_partition_value(F.lit(status).cast("string"))
    return (
        destination.read(entity.table)
        .filter(F.col("queue") == partition_value)
        .drop("queue")
    )


def summarize_status_partitions(destination: Warehouse) -> DataFrame:
    """Return the row count and earliest timestamp of each status partition."""
    return union_all(
        destination.read(entity.table)
        .groupBy(
            F.lit(entity.table).alias("table_name"), F.col(status_col).alias("status")
        )
        .agg(F.count("*").alias("row_count"), F.min(entity.time_field).alias("oldest"))
        for entity, status_col in _STATUS_COLUMNS.items()
    )


def _status_partition_value(status: Column) -> Column:
    """Build a partition value from a readable label and a hash of the status.

    The raw status is unsafe as a directory name: Spark writes empty strings to the null partition, some
    file systems are case-insensitive, and all limit name length.
    """
    label = F.regexp_extract(F.lower(status), "[a-z]{1,20}", 0)
    return F.coalesce(F.concat(label, F.lit("-"), F.sha2(status, 224)), F.lit("none"))


def _check_input_outside_destination(df: DataFrame, root: str) -> None:
    files = (unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles())
    if any(f"{file}/".startswith(f"{root}/") for file in files):
        raise ValueError(
            f"The destination {root} holds the input; a copy needs a folder of its own."
        )
