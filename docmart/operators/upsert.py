"""Keyed merges in which insert-only columns keep their first value and updated columns take their last.

Applying documents one at a time is equivalent to taking each key's first and last version. Expressing this
as an aggregate allows partial aggregation before the shuffle, which limits skew from hot keys. Nulls are
treated as ordinary values: a first null is kept and a last null overwrites. Rows with a null key are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.combine import union_all

# Per-key metadata stored in a tracked table: first arrival, last arrival and arrival count.
FIRST_ARRIVAL_COL = "_first_arrival"
LAST_ARRIVAL_COL = "_last_arrival"
ARRIVAL_COUNT_COL = "_arrivals"
TRACKING_COLUMNS = (FIRST_ARRIVAL_COL, LAST_ARRIVAL_COL, ARRIVAL_COUNT_COL)


def merge_versions(
    versions: DataFrame,
    key: str,
    kept: Sequence[str],
    updated: Sequence[str],
    order: Column | str = "seq",
) -> DataFrame:
    """Return one row per key, with ``kept`` from its first version by ``order`` and ``updated`` from its last."""
    return _aggregate_by_key(
        versions, key, [(F.min_by, kept, order), (F.max_by, updated, order)]
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    updated: Sequence[str],
    order: str = "seq",
) -> DataFrame:
    """Return ``target`` with the batch's new keys inserted and ``updated`` overwritten for existing keys.

    The batch's ``order`` column gives its arrival order. Target columns missing from the batch are treated
    as null. Existing rows are ordered before all batch rows.
    """
    kept = [name for name in target.columns if name != key and name not in updated]
    versions = union_all([target, batch])
    # Existing rows have a null order, which sorts first inside a struct.
    return merge_versions(versions, key, kept, updated, F.struct(order)).select(
        target.columns
    )


def tracked_upsert(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    updated: Sequence[str],
    arrival: Column,
    reload: bool = False,
    **sort_cols: Column,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` so that the result does not depend on the order in which batches are applied.

    Rows carry ``TRACKING_COLUMNS`` so that out-of-order versions are merged correctly. Untracked rows are
    ordered before all arrivals. Columns missing from the batch keep their existing values.

    A ``reload`` is a full extract, which repeats earlier documents and may renumber them. Its versions are not
    counted and are ordered after the existing row, unless incremental batches have already advanced that row further.

    ``sort_cols`` are additional columns, derived from the key, that order the result. The shuffle that groups
    a key's versions also produces this order, so existing rows are still shuffled only once.
    """
    columns = [name for name in target.columns if name not in TRACKING_COLUMNS]
    missing_cols = [name for name in columns if name not in batch.columns]
    kept = [name for name in columns if name not in (key, *updated, *missing_cols)]
    count = F.lit(None if reload else 1).cast("long")
    tracking = {
        FIRST_ARRIVAL_COL: arrival,
        LAST_ARRIVAL_COL: arrival,
        ARRIVAL_COUNT_COL: count,
        "_is_new": F.lit(True),
    }
    first = F.col(FIRST_ARRIVAL_COL)
    last = F.col(LAST_ARRIVAL_COL)
    is_new = F.col("_is_new")
    if reload:
        first = F.when(is_new, first)
        last = F.when(is_new | F.col(ARRIVAL_COUNT_COL).isNotNull(), last)
    # Null sorts first inside a struct, so the existing row is ordered first when arrivals tie.
    agg_specs = [
        (F.min_by, [*kept, FIRST_ARRIVAL_COL], F.struct(first, is_new)),
        (F.max_by, [*updated, LAST_ARRIVAL_COL], F.struct(last, is_new)),
        (F.min_by, missing_cols, F.struct(is_new)),
    ]
    incoming = batch.withColumns(tracking)
    count_agg = {ARRIVAL_COUNT_COL: F.sum(ARRIVAL_COUNT_COL)}
    if sort_cols:
        # Range repartitioning does no partial aggregation, so pre-aggregate the batch to one row per key.
        incoming = _aggregate_by_key(
            incoming, key, agg_specs[:2], **count_agg
        ).withColumn("_is_new", F.lit(True))
        versions = (
            union_all([target, incoming])
            .withColumns(sort_cols)
            .repartitionByRange(*sort_cols, key)
        )
    else:
        versions = union_all([target, incoming])
    return _aggregate_by_key(
        versions, key, agg_specs, list(sort_cols), **count_agg
    ).select(*columns, *TRACKING_COLUMNS, *sort_cols)


def upsert_latest(
    target: DataFrame, batch: DataFrame, key: str, time_col: str, order: str = "seq"
) -> DataFrame:
    """Upsert whole rows, keeping the latest by ``time_col`` and breaking ties by arrival order.

    Adds ``winning_seq``, the selected row's ``order`` (null for an existing row), and ``stale_last_arrival``,
    which is true when a plain upsert would have selected a different version.
    """
    value_cols = [name for name in target.columns if name != key]
    versions = union_all([target, batch.select(*target.columns, order)]).filter(
        F.col(key).isNotNull()
    )
    latest_per_key = versions.groupBy(key).agg(
        F.max_by(F.struct(*value_cols, order), F.struct(time_col, order)).alias(
            "winner"
        ),
        F.max(order).alias("last_arrival"),
    )
    latest = F.col("winner")
    return latest_per_key.select(
        key,
        *[latest[name].alias(name) for name in value_cols],
        latest[order].alias("winning_seq"),
        (~latest[order].eqNullSafe(F.col("last_arrival"))).alias("stale_last_arrival"),
    )


def get_changed_rows(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    updated: Sequence[str],
    order: str = "seq",
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert or modify, with their post-upsert values.

    Adds the ``order`` of the key's last version, ``previous`` (the existing row as a struct) and
    ``changed_columns`` (an array of column names). The last two are null for inserts.
    """
    kept = [name for name in target.columns if name != key and name not in updated]
    incoming = merge_versions(batch, key, kept, [*updated, order], order)
    joined = incoming.join(
        target.select(key, F.struct(*kept, *updated).alias("previous")), key, "left"
    )
    previous = F.col("previous")
    is_new = previous.isNull()
    differences = [
        F.when(~previous[name].eqNullSafe(F.col(name)), name) for name in updated
    ]
    merged = joined.withColumns(
        {name: F.when(is_new, F.col(name)).otherwise(previous[name]) for name in kept}
    )
    return merged.filter(is_new | F.coalesce(*differences).isNotNull()).select(
        *target.columns,
        order,
        previous,
        F.when(~is_new, F.array_compact(F.array(*differences))).alias(
            "changed_columns"
        ),
    )


def _aggregate_by_key(
    versions: DataFrame,
    key: str,
    agg_specs: Sequence[tuple],
    group_cols: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate to one row per key. Each spec is a tuple of (``min_by`` or ``max_by``, column names, ordering)."""
    struct_aggs = {
        f"_end_{n}": fn(F.struct(*names), order)
        for n, (fn, names, order) in enumerate(agg_specs)
        if names
    }
    aggregates = [
        aggregate.alias(name) for name, aggregate in (struct_aggs | extra_aggs).items()
    ]
    aggregated = (
        versions.filter(F.col(key).isNotNull())
        .groupBy(*group_cols, key)
        .agg(*aggregates)
    )
    return aggregated.select(
        *group_cols,
        key,
        *[f"{struct_col}.*" for struct_col in struct_aggs],
        *extra_aggs,
    )
