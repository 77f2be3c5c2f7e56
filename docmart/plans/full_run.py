"""End-to-end pipeline from source documents to marts."""

from __future__ import annotations

from datetime import datetime, timezone

from docmart.plans.cleaning import run_cleaning
from docmart.plans.marts import refresh_marts
from docmart.plans.replication import LoadResult, replicate
from docmart.sources.warehouse import Warehouse


def run_all(
    warehouse: Warehouse,
    source: str,
    as_of: datetime | None = None,
    source_format: str = "parquet",
) -> LoadResult:
    """Run replication and cleaning, then rebuild both marts.

    Each step commits independently and is safe to retry, so an interrupted run can be recovered by rerunning
    the whole pipeline. A rerun appends to the audit log and is otherwise idempotent.
    """
    as_of = as_of or datetime.now(timezone.utc)
    load_result = replicate(warehouse, source, source_format)
    run_cleaning(warehouse, as_of)
    refresh_marts(warehouse, as_of)
    return load_result
