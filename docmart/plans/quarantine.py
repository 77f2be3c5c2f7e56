"""Quarantine tables for records rejected during loads, with the rejection reason and the original text.

Each source has its own table so that jobs on different sources can run concurrently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from docmart.entities import TEXT, Entity, make_schema
from docmart.sources.snapshot import to_json_documents
from docmart.sources.warehouse import Transaction

QUARANTINE_SCHEMA = make_schema(
    collection=TEXT,
    seq=LongType(),
    position=IntegerType(),
    reason=TEXT,
    rejected_text=TEXT,
)


def quarantine_table_name(source: str) -> str:
    return f"{source}_quarantine"


def set_aside(transaction: Transaction, source: str, feed: DataFrame) -> None:
    """Quarantine the rows with a non-null ``reason``, deduplicating within and across loads."""
    table = quarantine_table_name(source)
    transaction.create(table, QUARANTINE_SCHEMA)
    rejected = feed.filter(F.col("reason").isNotNull()).select(QUARANTINE_SCHEMA.names)
    transaction.rewrite(
        table,
        rejected.select("seq"),
        lambda existing: existing.union(rejected).distinct(),
    )


def to_quarantine_records(
    entity: Entity, documents: DataFrame, reason: Column
) -> DataFrame:
    """Convert typed documents to the quarantine schema, serializing each one as JSON."""
    rejected = to_json_documents(documents.withColumn("_reason", reason))
    return rejected.select(
        F.lit(entity.collection).alias("collection"),
        "seq",
        F.lit(0).alias("position"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*rejected.drop("_reason").columns)).alias("rejected_text"),
    )


def quarantine_documents(
    transaction: Transaction, entity: Entity, documents: DataFrame, reason: Column
) -> None:
    """Quarantine the typed documents for which ``reason`` is not null."""
    set_aside(
        transaction, entity.dataset, to_quarantine_records(entity, documents, reason)
    )


def set_aside_keyless(
    transaction: Transaction, entity: Entity, documents: DataFrame
) -> None:
    quarantine_documents(
        transaction,
        entity,
        documents.filter(F.col(entity.key).isNull()),
        F.lit("missing_key"),
    )
