"""Named tables stored in plain directories, with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting a directory loses its rows if the write fails. So every write
is an ordinary Spark write to a new directory, and a small manifest file then lists the directories of all tables.
Until that manifest exists, readers see the previous snapshot. A table is always just the rows in its directories.

Incrementally updated tables are partitioned by key range, and a job reads and rewrites only the affected
partitions. IDs are issued sequentially, so recent ones fall into few partitions.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from docmart.operators.combine import union_all
from docmart.operators.joins import estimate_size_bytes, null_safe_join, skew_safe_join
from docmart.operators.normalize import conform_to_schema
from docmart.operators.upsert import TRACKING_COLUMNS
from docmart.session import session_settings
from docmart.sources.files import HadoopFileSystems

# Consecutive key values per range. Range IDs wrap around at RANGES, which bounds a table's partition count.
KEYS_PER_RANGE = 1_000_000
RANGES = 10_000

_KEY_RANGE_COL = "key_range"
# Larger writes are shuffled by key range first; otherwise every task would write a small file to every partition.
_FEW_TASKS_BYTES = 256 << 20
# Spark's default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_COMMIT_LOCK = threading.Lock()


class ConflictError(RuntimeError):
    """Another job modified the same table concurrently. Nothing was committed, so the job can be retried."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return conform_to_schema(spark.range(1).filter(F.lit(False)).drop("id"), schema)


class WarehouseSnapshot:
    """A point-in-time view of the tables, isolated from later commits."""

    def __init__(self, spark: SparkSession, pointer: dict):
        self.spark = spark
        self._tables = dict(pointer["tables"])
        self.progress = dict(pointer["progress"])

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def pointer(self) -> dict:
        return {"tables": self._tables, "progress": self.progress}

    def folders(self, name: str) -> list[str]:
        if name not in self._tables:
            raise LookupError(f"There is no table {name!r}, only {self.names}.")
        return self._tables[name]["folders"]

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self.folders(name))

    def matching(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on all its columns, pruning partitions if they include the key."""
        return skew_safe_join(
            self._scan(name, self._touched(name, lookup_df)),
            lookup_df.distinct(),
            lookup_df.columns,
            "left_semi",
        )

    def _touched(self, name: str, keys: DataFrame) -> list[str]:
        folders = self.folders(name)
        range_spec = self._tables[name]["ranges"]
        if not folders or not range_spec or range_spec["key"] not in keys.columns:
            return folders
        partitions = {
            f"{_KEY_RANGE_COL}={range_id}"
            for (range_id,) in keys.select(_key_range(keys, **range_spec))
            .distinct()
            .collect()
        }
        return [folder for folder in folders if folder.rpartition("/")[2] in partitions]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .format(self._tables[name]["format"])
            .load(folders)
        )


class Transaction(WarehouseSnapshot):
    """A set of changes that are written eagerly but become visible atomically. It reads its own writes.

    ``progress`` holds small values, such as a stream's last batch ID, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, pointer: dict, root: str):
        super().__init__(spark, pointer)
        self._root = root

    def create(self, name: str, schema: StructType, folder: str | None = None) -> None:
        """Create a table if it does not exist, either empty or from the Parquet files in ``folder`` without copying."""
        self._tables.setdefault(
            name, _build_manifest_entry(schema, [folder] if folder else [])
        )

    def drop(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self._tables.pop(name, None)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. Key-range partitioning is preserved by default."""
        range_spec = self._tables.get(name, {}).get("ranges")
        if range_spec and not partition_by and file_format == "parquet":
            self._tables[name] = _build_manifest_entry(
                df.schema, self._write_ranges(name, df, range_spec), range_spec
            )
        else:
            folder = self._write(name, df, partition_by, file_format)
            self._tables[name] = _build_manifest_entry(
                df.schema, [folder], None, file_format
            )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table in a new directory, creating the table if it does not exist."""
        self.create(name, df.schema)
        range_spec = self._tables[name]["ranges"]
        new_folders = (
            self._write_ranges(name, df, range_spec)
            if range_spec
            else [self._write(name, df)]
        )
        self._tables[name] = self._tables[name] | {
            "folders": self.folders(name) + new_folders
        }

    def rewrite(
        self,
        name: str,
        keys: DataFrame,
        transform: Callable[..., DataFrame],
        width: int | None = None,
        can_sort: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Rewrite the partitions covering the first column of ``keys`` by applying ``transform`` to their rows.

        Returns those partitions' rows before and after. A table not yet partitioned this way is fully rewritten
        once. ``transform`` may add columns but must not drop any. ``width`` overrides ``KEYS_PER_RANGE``.

        If ``can_sort`` is set, ``transform`` must also accept a column as a keyword argument, add it under that
        name and return the rows sorted by it. This avoids an extra shuffle on large writes.
        """
        range_spec = {"key": keys.columns[0], "width": width or KEYS_PER_RANGE}
        folders = self.folders(name)
        affected_folders = (
            self._touched(name, keys)
            if self._tables[name]["ranges"] == range_spec
            else folders
        )
        before_df = self._scan(name, affected_folders)
        after_df = transform(before_df)
        if missing_columns := set(before_df.columns).difference(after_df.columns):
            raise ValueError(
                f"The table {name} would lose its columns {sorted(missing_columns)}."
            )
        if can_sort and estimate_size_bytes(after_df) > _FEW_TASKS_BYTES:
            new_folders = self._write_grouped(
                name,
                transform(
                    before_df, **{_KEY_RANGE_COL: _key_range(after_df, **range_spec)}
                ),
            )
        else:
            new_folders = self._write_ranges(name, after_df, range_spec)
        self._tables[name] = _build_manifest_entry(
            after_df.schema,
            sorted(set(folders).difference(affected_folders)) + new_folders,
            range_spec,
        )
        return before_df, self._scan(name, new_folders)

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys`` (null-safe) and insert ``df``, whose keys must all be in ``keys``."""
        self.create(name, df.schema)
        self.rewrite(
            name,
            keys,
            lambda existing_df: union_all(
                [null_safe_join(existing_df, keys, keys.columns, "left_anti"), df]
            ),
        )

    def _write_ranges(self, name: str, df: DataFrame, range_spec: dict) -> list[str]:
        with_range_df = df.withColumn(_KEY_RANGE_COL, _key_range(df, **range_spec))
        output_df = (
            with_range_df
            if estimate_size_bytes(df) <= _FEW_TASKS_BYTES
            else with_range_df.hint("rebalance", _KEY_RANGE_COL)
        )
        return self._write_grouped(name, output_df)

    def _write_grouped(self, name: str, df: DataFrame) -> list[str]:
        return HadoopFileSystems(self.spark).matches(
            f"{self._write(name, df, [_KEY_RANGE_COL])}/{_KEY_RANGE_COL}=*"
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> str:
        folder = f"{self._root}/{name}/{uuid.uuid4().hex}"
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            df.write.format(file_format).partitionBy(*partition_by).save(folder)
        return folder


class Warehouse:
    """The tables under one root directory. Files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystems(spark)
        self.root = self._files.absolute(root)

    def tables(self) -> WarehouseSnapshot:
        return WarehouseSnapshot(self.spark, self._latest())

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table, without the arrival-tracking columns added by loads."""
        return self.tables().read(name).drop(*TRACKING_COLUMNS)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on exit, unless it raises. Jobs on other tables may run concurrently."""
        base = self._latest()
        transaction = Transaction(self.spark, base, self.root)
        yield transaction
        with _COMMIT_LOCK:
            latest = self._latest()
            merged = {
                section: _merge_manifest_changes(base[section], staged, latest[section])
                for section, staged in transaction.pointer().items()
            }
            if latest | merged != latest:
                manifest_json = json.dumps(
                    merged | {"version": latest["version"] + 1}, indent=1
                )
                self._files.create(
                    self._pointer_path(latest["version"] + 1), manifest_json.encode()
                )

    def _latest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = 0, 1
        while self._files.exists(self._pointer_path(step)):
            version, step = step, 2 * step
        step = version
        while step := step // 2:
            version += step * self._files.exists(self._pointer_path(version + step))
        if not version:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(self._files.read_text(self._pointer_path(version)))

    def _pointer_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"


def _key_range(df: DataFrame, key: str, width: int) -> Column:
    """Compute the range ID from a number, epoch second, epoch day or a string's last number; -1 if there is none."""
    match df.schema[key].dataType:
        case StringType():
            numeric_key = F.regexp_substr(key, F.lit(r"\d{1,18}+(?=\D*+\z)"))
        case DateType():
            numeric_key = F.unix_date(key)
        case _:
            numeric_key = F.col(key)
    return F.coalesce(
        F.pmod(
            F.call_function("div", numeric_key.cast("long"), F.lit(width)),
            F.lit(RANGES),
        ),
        F.lit(-1),
    )


def _build_manifest_entry(
    schema: StructType,
    folders: list[str],
    ranges: dict | None = None,
    file_format: str = "parquet",
) -> dict:
    return {
        "format": file_format,
        "folders": folders,
        "ranges": ranges,
        "schema": schema.jsonValue(),
    }


def _merge_manifest_changes(base: dict, staged: dict, latest: dict) -> dict:
    """Apply the changes between ``base`` and ``staged`` to ``latest``, raising ``ConflictError`` on a write conflict."""
    changed = {name for name in base | staged if base.get(name) != staged.get(name)}
    if conflicts := sorted(
        name for name in changed if base.get(name) != latest.get(name)
    ):
        raise ConflictError(
            f"Changed by another job in the meantime: {', '.join(conflicts)}"
        )
    other_entries = {
        name: entry for name, entry in latest.items() if name not in changed
    }
    return other_entries | {
        name: entry for name, entry in staged.items() if name in changed
    }
