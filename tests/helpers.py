"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docmart.entities import (
    AUDIT_LOG_SCHEMA,
    ENTITIES,
    RECOMMENDATIONS,
    SESSIONS,
    TICKETS,
    Entity,
)
from docmart.sources.feeds import BUNDLE_SCHEMA, EXPORT_SCHEMA
from docmart.sources.warehouse import Warehouse

DATASETS = {entity.dataset: entity.document_schema for entity in ENTITIES} | {
    "export_lines": EXPORT_SCHEMA,
    "staged_bundles": BUNDLE_SCHEMA,
    "stored_sessions": SESSIONS.columns,
    "stored_tickets": TICKETS.columns,
    "stored_recommendations": RECOMMENDATIONS.columns,
    "stored_log": AUDIT_LOG_SCHEMA,
}


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: StructType, data: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, data: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def documents(spark: SparkSession, entity: Entity, *records: dict) -> DataFrame:
    """Build a DataFrame of entity documents. ``seq`` follows the argument order unless a record sets it."""
    numbered = [
        {"seq": index, "object_id": f"{index:024x}"} | fields
        for index, fields in enumerate(records)
    ]
    return make_df(spark, entity.document_schema, numbered)


def write_data_folder(directory: Path, **datasets: list[dict]) -> str:
    """Write every dataset as Parquet and return the directory path. Omitted datasets are written empty."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(schema, datasets.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def dataset(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()


def dump_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Return each table's rows as sorted strings for comparison."""
    tables = warehouse.tables()
    return {name: sorted(map(repr, rows(tables.read(name)))) for name in tables.names}


def assert_rows_equal(result: DataFrame | list[dict], expected: Iterable) -> None:
    """Assert equal rows, ignoring row order and small float errors. Expected rows are tuples or dicts in column order."""

    def normalize(records: Iterable) -> list[tuple]:
        values = [
            tuple(row.values()) if isinstance(row, dict) else tuple(row)
            for row in records
        ]
        values = [
            tuple(
                v.astimezone(timezone.utc) if isinstance(v, datetime) else v
                for v in row
            )
            for row in values
        ]
        return sorted(
            values,
            key=lambda row: (
                repr([v for v in row if not isinstance(v, float)]),
                repr(row),
            ),
        )

    actual = normalize(result if isinstance(result, list) else rows(result))
    expected = normalize(expected)
    for got, want in zip(actual, expected):
        assert all(
            _values_equal(*pair) for pair in zip(got, want, strict=True)
        ), f"{got} instead of {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))
