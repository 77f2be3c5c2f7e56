"""Deduplicate records and fill missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.predicates import all_not_null
from docmart.functions.times import add_micros
from docmart.operators.joins import skew_safe_join


def keep_latest(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keep the latest rows for each key, ordered by ``time_col``.

    Rows tied for the latest timestamp are all kept, as are rows with a null key or timestamp. Only keys
    with superseded rows enter the lookup table, so a table with few duplicates is not shuffled.
    """
    time_ranges_df = (
        df.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.min(time_col).alias("_earliest"), F.max(time_col).alias("_latest"))
    )
    duplicate_keys_df = time_ranges_df.filter(
        F.col("_earliest") < F.col("_latest")
    ).select(key, "_latest")
    is_superseded = (F.col(time_col) < F.col("_latest")).eqNullSafe(True)
    return (
        skew_safe_join(df, duplicate_keys_df, [key])
        .filter(~is_superseded)
        .drop("_latest")
    )


def backfill_time(
    df: DataFrame, column: str, reference_col: str, offset_micros: int
) -> DataFrame:
    """Fill null timestamps with ``reference_col`` plus an offset. They stay null if the reference is also null."""
    return df.withColumn(
        column, F.coalesce(column, add_micros(reference_col, offset_micros))
    )


def fill_empty_arrays(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null arrays with empty arrays."""
    return df.withColumns({name: F.coalesce(name, F.array()) for name in columns})
