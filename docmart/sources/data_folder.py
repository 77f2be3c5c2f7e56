"""Reader for a folder of Parquet datasets holding the shop's extracts, raw feeds and stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docmart.entities import (
    AUDIT_LOG_TABLE,
    AUDIT_LOG_SCHEMA,
    RECOMMENDATIONS,
    SESSIONS,
    TICKETS,
    Entity,
)
from docmart.session import new_work_dir
from docmart.sources.feeds import BUNDLE_SCHEMA, EXPORT_SCHEMA
from docmart.sources.warehouse import Warehouse

# Default as-of time for queries on a data folder: noon on the day after Q1 ends.
REPORTING_TIME = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)

# Dataset name and schema for each warehouse table that has a copy in the folder.
_STORED_DATASETS = {
    SESSIONS.table: ("stored_sessions", SESSIONS.columns),
    TICKETS.table: ("stored_tickets", TICKETS.columns),
    RECOMMENDATIONS.table: ("stored_recommendations", RECOMMENDATIONS.columns),
    AUDIT_LOG_TABLE: ("stored_log", AUDIT_LOG_SCHEMA),
}


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to ``<path>/<dataset>.parquet`` datasets with explicit schemas."""

    spark: SparkSession
    path: str

    def documents(self, entity: Entity) -> DataFrame:
        return self._read(entity.dataset, entity.document_schema)

    def stored(self, entity: Entity) -> DataFrame:
        return self._read(*_STORED_DATASETS[entity.table])

    def export_lines(self) -> DataFrame:
        return self._read("export_lines", EXPORT_SCHEMA)

    def bundles(self) -> DataFrame:
        return self._read("staged_bundles", BUNDLE_SCHEMA)

    def new_warehouse(self, *tables: str) -> Warehouse:
        """Create a warehouse in the shared directory, seeded with the given stored tables without copying data."""
        warehouse = Warehouse(self.spark, new_work_dir(self.spark))
        with warehouse.transaction() as transaction:
            for table in tables:
                dataset, schema = _STORED_DATASETS[table]
                transaction.create(table, schema, self._location(dataset))
        return warehouse

    def _location(self, dataset: str) -> str:
        return f"{self.path}/{dataset}.parquet"

    def _read(self, dataset: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(dataset))
