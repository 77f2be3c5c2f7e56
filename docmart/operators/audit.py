"""Build entries for an append-only audit log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.operators.combine import union_all


def build_audit_counts(tables: Mapping[str, DataFrame], status: str) -> DataFrame:
    """Return one audit entry per table with its row count. ``log_id`` starts at 1 and follows the input order."""
    return union_all(
        df.agg(F.count("*").alias("rows_processed")).select(
            F.lit(log_id).cast("bigint").alias("log_id"),
            F.lit(table_name).alias("table_name"),
            "rows_processed",
            F.lit(status).alias("transformation_status"),
        )
        for log_id, (table_name, df) in enumerate(tables.items(), start=1)
    )


def assign_ids(entries_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Offset each entry's 1-based ``log_id`` by the maximum ``log_id`` in ``log_df``."""
    max_log_id = log_df.agg(F.max("log_id")).scalar()
    return entries_df.withColumn(
        "log_id", F.col("log_id") + F.coalesce(max_log_id, F.lit(0))
    )
