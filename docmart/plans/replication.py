"""Hourly replication job: upsert the document collections into their keyed tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.entities import ENTITIES, RECOMMENDATIONS, Entity
from docmart.operators.combine import union_all
from docmart.operators.normalize import conform_to_schema
from docmart.operators.upsert import TRACKING_COLUMNS, upsert_latest
from docmart.plans.quarantine import set_aside_keyless
from docmart.plans.tables import merge, to_table_rows
from docmart.session import checkpointed, run_concurrently
from docmart.sources.extracts import read_collections
from docmart.sources.snapshot import read_snapshot, get_staging_area, write_snapshot
from docmart.sources.warehouse import WarehouseSnapshot, Warehouse, empty_dataframe


@dataclass(frozen=True)
class LoadResult:
    """The source collections of a completed load and the warehouse snapshots before and after it."""

    collections: Mapping[Entity, DataFrame]
    before: WarehouseSnapshot
    after: WarehouseSnapshot

    def report(self) -> DataFrame:
        """Return load metrics for each of the five tables. Only the distinct document keys are shuffled."""
        return union_all(self._table_report(entity) for entity in ENTITIES)

    def _table_report(self, entity: Entity) -> DataFrame:
        documents = self.collections.get(entity) or empty_dataframe(
            self.after.spark, entity.fields
        )
        key_counts = documents.groupBy(F.col(entity.key).alias("key")).count()
        snapshots = {"before": self.before, "after": self.after}
        row_counts = [
            tables.read(entity.table).agg(F.count("*").alias(name))
            for name, tables in snapshots.items()
        ]
        before, after = F.sum("before"), F.sum("after")
        return union_all([key_counts, *row_counts]).select(
            F.lit(entity.table).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("source_rows"),
            F.zeroifnull(F.sum(F.when(F.col("key").isNull(), F.col("count")))).alias(
                "rejected"
            ),
            before.alias("rows_before"),
            (after - before).alias("inserted"),
            (F.count("key") - (after - before)).alias("matched"),
            after.alias("rows_after"),
        )


def replicate(
    warehouse: Warehouse,
    source: str,
    source_format: str = "parquet",
    staging_format: str = "parquet",
) -> LoadResult:
    """Stage the collections found under ``source`` and upsert the staged documents into the warehouse."""
    return stage_and_load(
        warehouse,
        read_collections(warehouse.spark, source, source_format),
        staging_format,
    )


def stage_and_load(
    warehouse: Warehouse,
    collections: Mapping[Entity, DataFrame],
    staging_format: str = "parquet",
) -> LoadResult:
    """Stage a snapshot and load from it, keeping tables, quarantine and report consistent if the source changes."""
    staging = get_staging_area(warehouse)
    write_snapshot(staging, collections, staging_format)
    return load_documents(warehouse, read_snapshot(staging))


def load_documents(
    warehouse: Warehouse, collections: Mapping[Entity, DataFrame]
) -> LoadResult:
    """Upsert full collections into their tables and quarantine documents with a null key.

    Missing tables are created and empty collections are skipped. The load is atomic across all tables
    and idempotent.
    """
    empty_flags = run_concurrently(
        warehouse.spark, [documents.isEmpty for documents in collections.values()]
    )
    collections = dict(
        item
        for item, is_empty in zip(collections.items(), empty_flags, strict=True)
        if not is_empty
    )
    with warehouse.transaction() as transaction:
        for entity in ENTITIES:
            transaction.create(entity.table, entity.columns)
        before = WarehouseSnapshot(warehouse.spark, transaction.pointer())
        load_jobs = [
            partial(merge, transaction, *item, reload=True)
            for item in collections.items()
        ]
        quarantine_jobs = [
            partial(set_aside_keyless, transaction, *item)
            for item in collections.items()
        ]
        run_concurrently(warehouse.spark, load_jobs + quarantine_jobs)
    return LoadResult(collections, before, transaction)


def load_latest_recommendations(
    warehouse: Warehouse, documents: DataFrame
) -> DataFrame:
    """Merge recommendations by ``last_updated`` so that late-arriving stale records do not overwrite newer ones.

    Returns the merged rows with ``winning_seq``, the selected version's ``seq``, and ``stale_last_arrival``,
    which is true when loading in arrival order would have selected a different version.
    """
    entity = RECOMMENDATIONS
    with warehouse.transaction() as transaction:
        transaction.create(entity.table, entity.columns)
        existing = transaction.read(entity.table)
        batch = conform_to_schema(
            to_table_rows(entity, documents), existing.schema, keep=["seq"]
        )
        merged = checkpointed(
            upsert_latest(existing, batch, entity.key, entity.time_field)
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: transaction.replace(
                    entity.table, merged.select(existing.columns)
                ),
                lambda: set_aside_keyless(transaction, entity, documents),
            ],
        )
    return merged.drop(*TRACKING_COLUMNS)
