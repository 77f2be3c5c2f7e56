"""Union DataFrames and add columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating an expensive expression.

    Spark inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
