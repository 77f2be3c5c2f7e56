"""Helpers for running vectorised functions on executors over size-limited Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docmart.session import ship_package

# Approximate input size limit per function call. A single value over the limit gets its own slice.
MAX_SLICE_BYTES = 3 << 20

Columns = Mapping[str, "pa.Array | np.ndarray | list"]


def slice_by_size(sizes: np.ndarray, limit: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def map_rows(func: Callable[..., Columns], schema: str, *inputs: Column) -> Column:
    """Build a struct column with ``func``, which takes a slice of each input and returns the same number of rows."""
    ship_package(SparkSession.active())
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*[array[row_slice] for array in arrays])
            for row_slice in slice_by_size(sum(map(_estimate_byte_sizes, arrays)))
        ]
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic, or Spark would run it once for a filter on its result and again for the other fields.
    return F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()(*inputs)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-limited slice of ``df`` and return the resulting rows."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                sum(map(_estimate_byte_sizes, batch.columns))
            ):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. The caller must limit the size of the groups."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def make_list_array(
    bounds: np.ndarray,
    values: pa.Array | np.ndarray | None = None,
    **fields: pa.Array | np.ndarray,
) -> pa.Array:
    """Build a list array of ``values``, or of structs of ``fields``. List i spans ``bounds[i]`` to ``bounds[i + 1]``."""
    elements = pa.record_batch(fields).to_struct_array() if fields else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), elements)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in fields],
        schema=fields,
    )


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_list(values.type):
        element_bytes = max(8, values.values.nbytes // max(len(values.values), 1))
        return element_bytes * pc.list_value_length(values).fill_null(
            0
        ).to_numpy().astype(np.int64)
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(values), 8)
