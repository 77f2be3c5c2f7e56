"""Compact binary encoding for shuffling one small record per word of a corpus.

The overhead of a Spark row is several times the dozen bytes in such a record. Each task therefore packs all
its records for a bucket into one row, encoding each field as an integer array of minimal byte width. Spark
then shuffles and groups these rows by ``bucket``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docmart.llm.support.batches import Columns
from docmart.llm.support.words import flatten_bytes, from_bytes

# Target number of records per bucket. The bucket count scales with the input size.
BUCKET_RECORDS = 600_000

Records = dict[str, np.ndarray]

_HEADER_FIELDS = ("bucket long", "size long", "widths binary")


def required_bucket_count(num_records: int) -> int:
    return max(1, math.ceil(num_records / BUCKET_RECORDS))


def packed_schema(fields: Iterable[str]) -> str:
    return ", ".join([*_HEADER_FIELDS, *[f"{field} binary" for field in fields]])


def pack(records: Records, buckets: np.ndarray) -> Columns:
    """Pack records into one row per bucket, clustering them by their first field for better compression."""
    first_field = next(iter(records.values()))
    order = np.lexsort(
        (
            first_field.astype(np.uint16),
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))),
        )
    )
    buckets = buckets[order]
    bounds = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
    columns = {"bucket": buckets[bounds[:-1]], "size": np.diff(bounds)}
    widths = bytearray()
    for field, values in records.items():
        values = values[order].astype("<u8", copy=False)
        widths.append(width := (int(values.max(initial=0)).bit_length() + 7) // 8)
        low_bytes = np.ndarray(len(values), f"V{width}", values, strides=8).tobytes()
        columns[field] = from_bytes(
            np.frombuffer(low_bytes, np.uint8), bounds * width, pa.large_binary()
        )
    return columns | {"widths": pa.repeat(bytes(widths), len(bounds) - 1)}


def unpack(packed_rows: pa.Table | pa.RecordBatch) -> Records:
    """Decode packed rows into records with int64 fields. Record order is not guaranteed."""
    packed_rows = pa.table(packed_rows)
    chunks = {field: [] for field in packed_rows.column_names[len(_HEADER_FIELDS) :]}
    for widths in pc.unique(packed_rows["widths"]):
        same_width_rows = packed_rows.filter(pc.equal(packed_rows["widths"], widths))
        num_records = pc.sum(same_width_rows["size"]).as_py()
        for field, width in zip(chunks, widths.as_py(), strict=True):
            data = np.append(
                flatten_bytes(same_width_rows[field].combine_chunks())[0],
                np.zeros(8, np.uint8),
            )
            chunks[field].append(
                np.ndarray(num_records, "<u8", data, strides=width)
                & np.uint64(256**width - 1)
            )
    return {
        field: np.concatenate(values).view(np.int64) for field, values in chunks.items()
    }
