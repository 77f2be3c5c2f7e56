"""Staging area holding a snapshot of the collections that does not change while a load reads it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from docmart.entities import ENTITIES, TEXT, Entity, make_schema
from docmart.functions.times import format_time
from docmart.operators.combine import union_all
from docmart.operators.normalize import conform_to_schema
from docmart.session import run_concurrently
from docmart.sources.warehouse import Warehouse


def get_staging_area(warehouse: Warehouse) -> Warehouse:
    """Return the staging area that holds the snapshot for loads into ``warehouse``."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/_staging")


def write_snapshot(
    staging: Warehouse,
    collections: Mapping[Entity, DataFrame],
    file_format: str = "json",
) -> None:
    """Write the collections to the staging area, replacing the previous snapshot.

    JSON is written as JSON Lines so that it is splittable, with the id as ``_id`` and timestamps as UTC
    strings. Parquet preserves types and is much cheaper when only the load reads the snapshot.
    """
    with staging.transaction() as transaction:
        for entity in ENTITIES:
            transaction.drop(entity.collection)

        def stage_collection(entity: Entity, documents: DataFrame) -> None:
            staged_df = (
                to_json_documents(documents) if file_format == "json" else documents
            )
            transaction.replace(entity.collection, staged_df, file_format=file_format)

        run_concurrently(
            staging.spark,
            [partial(stage_collection, *item) for item in collections.items()],
        )


def to_json_documents(documents: DataFrame) -> DataFrame:
    """Format timestamps as strings and rename ``object_id`` to ``_id`` for JSON output."""
    formatted_timestamps = {
        field.name: format_time(field.name)
        for field in documents.schema
        if isinstance(field.dataType, TimestampType)
    }
    return documents.withColumns(formatted_timestamps).withColumnRenamed(
        "object_id", "_id"
    )


def read_snapshot(staging: Warehouse) -> dict[Entity, DataFrame]:
    """Read the staged collections, restoring their original column names and types."""
    tables = staging.tables()

    def read_collection(entity: Entity) -> DataFrame:
        staged_df = tables.read(entity.collection).withColumnRenamed("_id", "object_id")
        return conform_to_schema(
            staged_df,
            StructType([entity.document_schema[name] for name in staged_df.columns]),
        )

    return {
        entity: read_collection(entity)
        for entity in ENTITIES
        if entity.collection in tables.names
    }


def read_snapshot_lines(staging: Warehouse) -> DataFrame:
    """Read each raw line of a JSON snapshot as ``document``, with its collection, ids, key and timestamp string."""
    tables = staging.tables()

    def read_lines(entity: Entity) -> DataFrame:
        paths = (
            tables.folders(entity.collection)
            if entity.collection in tables.names
            else []
        )
        header_schema = make_schema(
            seq=LongType(),
            **dict.fromkeys(["_id", entity.key, entity.time_field], TEXT),
        )
        lines_df = staging.spark.read.text(paths).withColumn(
            "header", F.from_json("value", header_schema)
        )
        return lines_df.select(F.lit(entity.collection), "header.*", "value").toDF(
            "collection", "seq", "object_id", "doc_key", "time_text", "document"
        )

    return union_all(read_lines(entity) for entity in ENTITIES)
