"""Convert documents to table rows using each entity's normalisation and conflict resolution rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import DEVICES, REVIEWS, SESSIONS, TEXT, Entity
from docmart.operators.normalize import (
    conform_to_schema,
    empty_to_null,
    cast_int_or_default,
    normalize_json,
    one_hot_encode,
)
from docmart.operators.upsert import merge_versions, tracked_upsert
from docmart.sources.warehouse import Transaction

# Sort fields for documents that share a key, in order of precedence. Each source populates the fields it has.
_ARRIVAL_FIELD_TYPES = {
    "seq": "long",
    "position": "int",
    "object_id": "string",
    "line_id": "long",
}


def build_arrival_order(**sort_fields: Column) -> Column:
    return F.struct(
        *[
            sort_fields.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in _ARRIVAL_FIELD_TYPES.items()
        ]
    )


def document_arrival_order() -> Column:
    """Return the sort key for extracted documents: ``seq``, falling back to the object id.

    Object ids start with the insertion timestamp. A document with neither value cannot be ordered and fails the job.
    """
    object_id = F.coalesce(
        "object_id",
        F.raise_error("A document has neither seq nor _id, so its order is unknown."),
    )
    return build_arrival_order(
        seq=F.col("seq"),
        position=F.lit(0),
        object_id=F.when(F.col("seq").isNull(), object_id),
    )


def to_table_rows(
    entity: Entity, documents: DataFrame, keep: Sequence[Column | str] = ("seq",)
) -> DataFrame:
    """Normalise documents to the entity's table schema, with the ``keep`` columns first."""
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in entity.fields
        if field.name in entity.columns.names and field.name not in documents.columns
    }
    df = documents.withColumns(missing_cols) if missing_cols else documents
    if entity.table == SESSIONS.table:
        df = one_hot_encode(df, "device", DEVICES)
    elif entity.table == REVIEWS.table:
        df = empty_to_null(cast_int_or_default(df, "rating"), "review_text")
    if entity.payload and entity.columns[entity.payload].dataType == TEXT:
        df = normalize_json(df, entity.payload)
    return conform_to_schema(df, entity.columns, keep)


def get_current_values(
    entity: Entity, versions_df: DataFrame, *columns: str, order: str = "seq"
) -> DataFrame:
    """Return the key and ``columns`` as they would be after a load into an empty table, without normalisation."""
    insert_only_cols = [name for name in columns if name not in entity.updated]
    update_cols = [name for name in columns if name in entity.updated]
    return merge_versions(
        versions_df, entity.key, insert_only_cols, update_cols, order
    ).select(entity.key, *columns)


def build_table(entity: Entity, documents: DataFrame) -> DataFrame:
    """Return the result of loading the documents into an empty table."""
    value_cols = [name for name in entity.columns.names if name != entity.key]
    versions_df = to_table_rows(
        entity, documents, [document_arrival_order().alias("_arrival")]
    )
    return get_current_values(entity, versions_df, *value_cols, order="_arrival")


def merge(
    transaction: Transaction,
    entity: Entity,
    documents: DataFrame,
    arrival: Column | None = None,
    reload: bool = False,
    **stamps: Column,
) -> tuple[DataFrame, DataFrame]:
    """Upsert documents into the entity's table. Used by all batch and streaming loads.

    Reads and rewrites only the affected key ranges, and returns their rows before and after the upsert.
    ``arrival`` defaults to ``document_arrival_order()``, and ``stamps`` are extra columns set on insert.
    See ``tracked_upsert`` for ``reload``.
    """
    transaction.create(entity.table, entity.columns)
    keyed_df = documents.filter(F.col(entity.key).isNotNull())
    arrival_col = (document_arrival_order() if arrival is None else arrival).alias(
        "_arrival"
    )
    batch_df = to_table_rows(
        entity,
        keyed_df,
        [arrival_col, *[value.alias(name) for name, value in stamps.items()]],
    )

    def upsert_batch(stored_df: DataFrame, **sort_cols: Column) -> DataFrame:
        missing_cols = {
            name: F.lit(None).cast(batch_df.schema[name].dataType)
            for name in stamps
            if name not in stored_df.columns
        }
        target_df = stored_df.withColumns(missing_cols)
        return tracked_upsert(
            target_df,
            batch_df,
            entity.key,
            entity.updated,
            F.col("_arrival"),
            reload,
            **sort_cols,
        )

    return transaction.rewrite(
        entity.table, keyed_df.select(entity.key), upsert_batch, can_sort=True
    )
