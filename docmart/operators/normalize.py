"""Projections that normalize loosely typed documents to a table schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from docmart.functions import exact_json
from docmart.functions.json_values import variant_to_value, value_to_int
from docmart.functions.numbers import parse_int
from docmart.functions.times import timestamp_or_now, parse_time
from docmart.operators.json_reading import CONTAINER, with_parsed_json


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns, casting existing ones and adding missing ones as null.

    Timestamps given as strings or without a time zone are interpreted as UTC.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            return F.lit(None).cast(target_type)
        if isinstance(target_type, TimestampType) and isinstance(
            source_types[name], (StringType, TimestampNTZType)
        ):
            return parse_time(F.col(name).cast("string"))
        return F.col(name).cast(target_type)

    columns = [
        (
            field.name
            if source_types.get(field.name) == field.dataType
            else cast_column(field.name, field.dataType).alias(field.name)
        )
        for field in schema
    ]
    return df.select(*keep, *columns)


def one_hot_encode(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Replace ``column`` with one boolean flag ``<column>_<value>`` per value.

    Null or unlisted values set all flags to false. If the column is missing, all flags are null.
    """
    has_column = column in df.columns
    flags = {
        f"{column}_{value}": (
            F.col(column).eqNullSafe(value)
            if has_column
            else F.lit(None).cast("boolean")
        )
        for value in values
    }
    return df.withColumns(flags).drop(column)


def normalize_json(df: DataFrame, column: str) -> DataFrame:
    """Serialize a column of any type to valid JSON, preserving nulls.

    A string containing exactly one JSON object or array is parsed as that value. Any other string, even
    ``42`` or ``true``, is encoded as a JSON string. Numbers in JSON text keep their original formatting.
    """
    value, data_type = _get_column_and_type(df, column)
    if data_type == exact_json.VALUE_SCHEMA:
        string_value = value["string"]
        json_value = value["json"]
    elif isinstance(data_type, StringType):
        string_value = value
        json_value = F.to_json(value.cast("variant"))
    else:
        is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
        json_value = F.to_json(
            value if is_nested else value.cast("variant"), {"ignoreNullFields": "false"}
        )
        return df.withColumn(column, json_value)
    df = with_parsed_json(
        df,
        "_spelt_out",
        string_value,
        CONTAINER,
        StringType(),
        F.to_json,
        exact_json.dumps,
    )
    return df.withColumn(column, F.coalesce("_spelt_out", json_value)).drop(
        "_spelt_out"
    )


def cast_int_or_default(df: DataFrame, column: str, default: int = 0) -> DataFrame:
    """Cast a column to 32-bit integers.

    Numbers are truncated toward zero, booleans become 1 or 0, and strings must represent an integer. All
    other values, including null, become ``default``.
    """
    value, data_type = _get_column_and_type(df, column)
    if data_type == exact_json.VALUE_SCHEMA:
        int_value = value_to_int(value)
    else:
        int_value = (
            parse_int(value)
            if isinstance(data_type, StringType)
            else value.try_cast("int")
        )
    return df.withColumn(column, F.coalesce(int_value, F.lit(default)))


def empty_to_null(df: DataFrame, column: str) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return df.withColumn(column, F.nullif(F.col(column).cast("string"), F.lit("")))


def add_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a column set to ``timestamp``, which defaults to the current time."""
    return df.withColumn(column, timestamp_or_now(timestamp))


def _get_column_and_type(df: DataFrame, column: str) -> tuple[Column, DataType]:
    """Return a column and its data type, converting variants to ``exact_json.VALUE_SCHEMA``."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VariantType):
        return variant_to_value(F.col(column)), exact_json.VALUE_SCHEMA
    return F.col(column), (
        data_type.toNullable() if isinstance(data_type, StructType) else data_type
    )
