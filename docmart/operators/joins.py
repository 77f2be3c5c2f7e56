"""Joins that handle data skew, where a few keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.session import checkpointed, written

# A key is hot if it has at least HOT_KEY_ROWS rows and is among the HOT_KEYS most frequent. This keeps the hot
# keys small enough to broadcast, and no other key accounts for more than 1 / HOT_KEYS of a large table.
HOT_KEYS = 10_000
HOT_KEY_ROWS = 1_000

# Disable compression and dictionary encoding so that file size approximates in-memory size.
_PLAIN_PARQUET = {"compression": "none", "parquet.enable.dictionary": "false"}


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def skew_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has a bounded number of rows per key.

    The join is null-safe. ``how`` must be 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    return LookupTable(table, keys, df).join(df, how)


class LookupTable:
    """A materialized lookup table for joining to DataFrames with the same key distribution as ``df``.

    The table is broadcast if its Parquet files fit within the session's broadcast threshold. Otherwise only the
    entries for hot keys are broadcast, so hot-key rows are never shuffled, and the rest use a regular join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], df: DataFrame):
        self.table = written(table, **_PLAIN_PARQUET)
        self._keys = keys
        self._hot = (
            None
            if _fits_broadcast(self.table)
            else checkpointed(find_hot_keys(df, keys))
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        keys = self._keys
        if self._hot is None:
            return null_safe_join(df, F.broadcast(self.table), keys, how)
        hot_keys_df = F.broadcast(self._hot)
        hot_lookup_df = F.broadcast(
            null_safe_join(self.table, hot_keys_df, keys, "left_semi")
        )
        hot_joined_df = null_safe_join(
            null_safe_join(df, hot_keys_df, keys, "left_semi"), hot_lookup_df, keys, how
        )
        cold_joined_df = null_safe_join(
            null_safe_join(df, hot_keys_df, keys, "left_anti"), self.table, keys, how
        )
        return hot_joined_df.unionByName(cold_joined_df)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for a single task, with their row counts in ``key_rows``."""
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    return (
        key_counts_df.filter(F.col("key_rows") >= HOT_KEY_ROWS)
        .orderBy(F.desc("key_rows"), *keys)
        .limit(HOT_KEYS)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a plain scan, and typically an overestimate for a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    threshold = (
        materialized_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(materialized_df) <= threshold
