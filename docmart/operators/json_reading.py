"""Strict, lossless parsing of JSON string columns, regardless of document size.

Spark's native parser handles most input, but it rejects some valid documents (very large, deeply nested or with
duplicate keys) and alters others (1e400, 5.0, lone surrogates). Only those documents, and invalid ones, fall
back to ``exact_json`` in an Arrow UDF, so parser limits never drop a document or change a value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_type

from docmart.functions import exact_json
from docmart.functions.exact_json import VALUE_SCHEMA
from docmart.functions.json_values import variant_to_value, bind_once, parse_variant
from docmart.functions.times import parse_time
from docmart.operators.combine import evaluate_once
from docmart.session import ship_package

OBJECT = r"^\s*+\{"
CONTAINER = r"^\s*+[\[{]"
ANY_VALUE = "^"

_JSON_SUMMARY_SCHEMA = (
    StructType()
    .add("json", StringType())
    .add("page", StringType())
    .add("size", IntegerType())
)

# Larger documents skip Spark's parser, which might fail only after filling its buffer.
_LARGE_BYTES = 16 << 20

# Values that Spark would not round-trip; a false positive inside a string only costs time. Affected numbers have
# an exponent, very many digits, or a fraction with a trailing zero or six leading zeros, or are negative zero.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?=[-\d][-+.\deE]*+\s*+[,\]}])(?:-?[\d.]++[eE]|-?[\d.]{30}|-?\d++\.(?:0{6}|\d++(?<=0))|-0(?!\.))"
_LONE_SURROGATE_PATTERN = (
    r"\\u[dD](?:[89abAB]..(?!\\u[dD][c-fC-F])|[c-fC-F](?<![^\\]\\u[dD][89abAB]..\\u..))"
)


def with_parsed_json(
    df: DataFrame,
    name: str,
    text: Column,
    prefix_pattern: str,
    return_type: DataType,
    from_variant: Callable[[Column], Column],
    from_python: Callable[[object], object],
) -> DataFrame:
    """Parse ``text`` into the column ``name``; null unless it is exactly one JSON value matching ``prefix_pattern``.

    ``from_variant`` converts Spark's parsed variant, and ``from_python`` builds the same result in the Python fallback.
    """
    ship_package(df.sparkSession)
    is_lossy = text.rlike(_LOSSY_NUMBER_PATTERN) | (
        text.contains("\\u") & text.rlike(_LONE_SURROGATE_PATTERN)
    )
    use_native_parser = (
        text.rlike(prefix_pattern) & (F.octet_length(text) <= _LARGE_BYTES) & ~is_lossy
    )
    df = evaluate_once(
        df,
        "_parsed",
        F.when(use_native_parser, bind_once(parse_variant(text), from_variant)),
    )
    arrow_type = to_arrow_type(return_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        return _parse_json_lossless(texts, from_python, arrow_type)

    fallback_text = F.when(
        F.col("_parsed").isNull() & text.rlike(prefix_pattern), F.make_valid_utf8(text)
    )
    return evaluate_once(
        df,
        name,
        F.coalesce("_parsed", F.arrow_udf(parse_batch, return_type)(fallback_text)),
    ).drop("_parsed")


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct column ``name`` using ``schema``; null unless it is exactly one JSON object.

    For duplicate keys, the last value is used. Fields that are missing, null or do not match the schema are null.
    Any value can be read as a string (non-strings yield their JSON text) or as ``exact_json.VALUE_SCHEMA``.
    """
    raw_schema = _replace_leaf_types(schema, VALUE_SCHEMA)

    def from_variant(document: Column) -> Column:
        raw_struct = document.try_cast(_replace_leaf_types(schema, VariantType()))
        return bind_once(
            raw_struct,
            lambda fields: _transform_leaves(
                fields,
                schema,
                lambda leaf_type: leaf_type == VALUE_SCHEMA,
                lambda v, _: variant_to_value(v),
            ),
        )

    def cast_leaf(value: Column, target_type: DataType) -> Column:
        return (
            parse_time(value)
            if isinstance(target_type, TimestampType)
            else value.try_cast(target_type)
        )

    df = with_parsed_json(
        df,
        name,
        text,
        OBJECT,
        raw_schema,
        from_variant,
        partial(exact_json.read_as, shape=raw_schema),
    )
    if schema == raw_schema:
        return df
    return evaluate_once(
        df,
        name,
        _transform_leaves(
            F.col(name),
            schema,
            lambda t: t not in (VALUE_SCHEMA, StringType()),
            cast_leaf,
        ),
    )


def with_json_summary(
    df: DataFrame, name: str, text: Column, prefix_pattern: str = ANY_VALUE
) -> DataFrame:
    """Add the summary struct ``name``; null unless ``text`` is exactly one JSON value matching ``prefix_pattern``.

    ``json`` is the value as compact JSON, ``size`` is its length if it is an array, and ``page`` is the value
    itself or its "page" field, if that is a string.
    """

    def from_variant(value: Column) -> Column:
        page = variant_to_value(
            F.coalesce(F.try_variant_get(value, "$.page", "variant"), value)
        )["string"]
        size = F.array_size(value.try_cast("array<variant>"))
        return F.struct(
            F.to_json(value).alias("json"), page.alias("page"), size.alias("size")
        )

    return with_parsed_json(
        df,
        name,
        text,
        prefix_pattern,
        _JSON_SUMMARY_SCHEMA,
        from_variant,
        exact_json.outline,
    )


def _parse_json_lossless(
    texts: pa.Array, from_python: Callable[[object], object], return_type: pa.DataType
) -> pa.Array:
    def parse_or_none(text: str) -> object:
        try:
            value = exact_json.loads(text)
        except ValueError:
            return None
        return from_python(value)

    is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    indices = pa.array(is_not_null.cumsum() - 1, mask=~is_not_null)
    return pa.array(
        [parse_or_none(text) for text in texts.drop_null().to_pylist()], return_type
    ).take(indices)


def _replace_leaf_types(shape: DataType, value_type: DataType) -> DataType:
    """Replace each ``VALUE_SCHEMA`` in ``shape`` with ``value_type``, and every other leaf type with string."""
    if isinstance(shape, ArrayType):
        return ArrayType(_replace_leaf_types(shape.elementType, value_type))
    if isinstance(shape, StructType) and shape != VALUE_SCHEMA:
        return StructType(
            [
                StructField(field.name, _replace_leaf_types(field.dataType, value_type))
                for field in shape
            ]
        )
    return value_type if shape == VALUE_SCHEMA else StringType()


def _transform_leaves(
    value: Column,
    shape: DataType,
    predicate: Callable[[DataType], bool],
    transform: Callable[..., Column],
) -> Column:
    """Apply ``transform(leaf, leaf_type)`` where the type matches ``predicate``; return ``value`` itself if none do."""
    if isinstance(shape, ArrayType):
        if _transform_leaves(value, shape.elementType, predicate, transform) is value:
            return value
        return F.transform(
            value,
            lambda item: _transform_leaves(
                item, shape.elementType, predicate, transform
            ),
        )
    if isinstance(shape, StructType) and shape != VALUE_SCHEMA:
        original = {name: value[name] for name in shape.names}
        transformed = {
            name: _transform_leaves(field, shape[name].dataType, predicate, transform)
            for name, field in original.items()
        }
        if all(transformed[name] is original[name] for name in original):
            return value
        return F.when(
            value.isNotNull(),
            F.struct(*[field.alias(name) for name, field in transformed.items()]),
        )
    return transform(value, shape) if predicate(shape) else value
