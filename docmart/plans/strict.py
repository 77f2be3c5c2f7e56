"""Strict load that enforces NOT NULL and maximum length constraints and records a load timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.entities import EVENTS, MAX_CODE_LENGTH, SESSIONS, TEXT, Entity
from docmart.functions.times import timestamp_or_now
from docmart.operators import constraints
from docmart.plans.quarantine import quarantine_table_name, quarantine_documents
from docmart.plans.tables import merge
from docmart.session import run_concurrently
from docmart.sources.warehouse import Warehouse

LOAD_TIME_COL = "created_at"

# Entities whose strict tables record when each row was first loaded.
_ENTITIES_WITH_LOAD_TIME = (SESSIONS, EVENTS)


def build_strict_rules(entity: Entity) -> list[constraints.Rule]:
    """Build presence rules for the key and required fields, plus length limits for those that are strings."""
    string_cols = [
        name
        for name in (entity.key, *entity.required)
        if entity.fields[name].dataType == TEXT
    ]
    return [
        constraints.has_key(entity.key),
        *[constraints.required(name) for name in entity.required],
        *[constraints.max_length(name, MAX_CODE_LENGTH) for name in string_cols],
    ]


def load_strict(
    warehouse: Warehouse,
    entity: Entity,
    documents: DataFrame,
    loaded_at: datetime | None = None,
) -> None:
    """Upsert valid documents and quarantine invalid ones with the first rule they violate.

    Rejected documents have no effect on the target table. Existing rows keep their original load timestamp.
    """
    first_violation = constraints.first_broken(build_strict_rules(entity))
    valid_df = documents.filter(first_violation.isNull())
    audit_cols = (
        {LOAD_TIME_COL: timestamp_or_now(loaded_at)}
        if entity in _ENTITIES_WITH_LOAD_TIME
        else {}
    )
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            [
                lambda: merge(transaction, entity, valid_df, reload=True, **audit_cols),
                lambda: quarantine_documents(
                    transaction, entity, documents, first_violation
                ),
            ],
        )


def get_load_outcomes(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Count the entity's rows by outcome: 'loaded', or the violated rule for quarantined documents."""
    loaded_df = warehouse.read(entity.table).select(F.lit("loaded").alias("outcome"))
    rejected_df = warehouse.read(quarantine_table_name(entity.dataset)).select("reason")
    grouped = loaded_df.union(rejected_df).groupBy(
        F.lit(entity.table).alias("table_name"), "outcome"
    )
    return grouped.agg(F.count("*").alias("row_count"))
