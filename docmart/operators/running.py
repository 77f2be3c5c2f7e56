"""Running aggregates over groups of any size.

A plain window sends an entire group to one task. Here the rows are range-partitioned into roughly equal parts,
windows run within each partition, and only the totals of groups at partition boundaries are carried forward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.operators.joins import null_safe_join
from docmart.session import checkpointed

_RANGE_ID_COL = "_range"
_GLOBAL_KEY_COL = "_everything"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate function, its input column, and a function that merges partial results from adjacent ranges."""

    function: Callable[[Column | str], Column]
    values: Column
    combine: Callable[[Column, Column], Column]

    @property
    def aggregate(self) -> Column:
        return self.function(self.values)


def total(values: Column) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(
        F.sum,
        values,
        lambda offset, local_sum: F.zeroifnull(offset) + F.zeroifnull(local_sum),
    )


def running_max(values: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(F.max, values, F.greatest)


def lowest(values: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(F.min, values, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    include_current: bool = True,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate column for each measure, partitioned by ``keys`` and sorted by ``order``.

    With no keys, all rows form one group. Rows that tie on ``order`` stay in the same range but are ordered
    arbitrarily, so end ``order`` with a unique tiebreaker column or aggregate ties beforehand.
    """
    if not keys:
        single_group_df = df.withColumn(_GLOBAL_KEY_COL, F.lit(True))
        return with_running_aggregates(
            single_group_df,
            [_GLOBAL_KEY_COL],
            order,
            include_current=include_current,
            **measures,
        ).drop(_GLOBAL_KEY_COL)
    # Range boundaries are sampled. Checkpoint to keep them stable across both consumers below and across retries.
    ranged_df = checkpointed(
        df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_ID_COL, F.spark_partition_id()
        )
    )
    partition_cols = [_RANGE_ID_COL, *keys]
    frame_end = Window.currentRow if include_current else -1
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    # Spark cannot infer that each range already has its own partition, so repartition by ID to preserve that.
    partitioned_df = ranged_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _RANGE_ID_COL
    )
    partial_df = partitioned_df.withColumns(
        {
            name: measure.aggregate.over(running_window)
            for name, measure in measures.items()
        }
    )

    # Safe to broadcast: there are at most two rows per range.
    offsets_df = F.broadcast(_compute_range_offsets(ranged_df, keys, measures))
    combined_cols = {
        name: measure.combine(F.col("_carried")[name], F.col(name))
        for name, measure in measures.items()
    }
    return (
        null_safe_join(partial_df, offsets_df, partition_cols, "left")
        .withColumns(combined_cols)
        .drop(_RANGE_ID_COL, "_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` with the 1-based row number within each group."""
    return with_running_aggregates(df, keys, order, **{name: total(F.lit(1))})


def _compute_range_offsets(
    ranged_df: DataFrame, keys: Sequence[str], measures: dict[str, RunningAggregate]
) -> DataFrame:
    """For the first and last group of each range, aggregate the measures over that group's preceding ranges."""
    partition_cols = [_RANGE_ID_COL, *keys]
    if _GLOBAL_KEY_COL not in keys:
        group_key = F.struct(*keys)
        boundaries_df = ranged_df.groupBy(_RANGE_ID_COL).agg(
            F.array(F.min(group_key), F.max(group_key)).alias("edges")
        )
        ranged_df = null_safe_join(
            ranged_df,
            F.broadcast(boundaries_df.select(_RANGE_ID_COL, F.inline("edges"))),
            partition_cols,
            "left_semi",
        )
    totals_df = ranged_df.groupBy(*partition_cols).agg(
        *[measure.aggregate.alias(name) for name, measure in measures.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        measure.function(name).over(preceding_window).alias(name)
        for name, measure in measures.items()
    ]
    return totals_df.select(*partition_cols, F.struct(*offset_cols).alias("_carried"))
