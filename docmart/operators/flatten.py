"""Flatten nested objects into dot-separated paths. Arrays are left intact."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from docmart.entities import TEXT, make_schema
from docmart.functions import exact_json
from docmart.functions.json_values import variant_json_type
from docmart.operators.json_reading import OBJECT, with_parsed_json

_MEMBERS_SCHEMA = ArrayType(
    make_schema(path=TEXT, kind=TEXT, text=TEXT, size=IntegerType())
)


def flatten(df: DataFrame, separator: str = ".", keep: Sequence[str] = ()) -> DataFrame:
    """Flatten structs into one column per leaf field, named by its path. Paths in ``keep`` stay nested."""

    def iter_leaves(path: str, value: Column, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType) and path not in keep:
            for child in data_type:
                yield from iter_leaves(
                    path + separator + child.name,
                    value.getField(child.name),
                    child.dataType,
                )
        else:
            yield value.alias(path)

    return df.select(
        [
            leaf
            for index, field in enumerate(df.schema)
            for leaf in iter_leaves(field.name, df[index], field.dataType)
        ]
    )


def explode_json_leaves(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON string column into one row per non-object member, at any depth.

    Each row has ``path``, ``kind``, ``text`` (the content of a string, otherwise JSON) and, for arrays, ``size``.
    Input that is not exactly one JSON object produces no rows.
    """
    return _explode_members(df, column, lambda members: members).filter(
        F.col("kind") != "object"
    )


def explode_json_shapes(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON string column into one row per distinct member ``path`` and ``kind``, including objects.

    The root object has a null path. Input that is not exactly one JSON object produces no rows.
    """

    def get_distinct_shapes(members: Column) -> Column:
        root = F.struct(
            F.lit(None).cast("string").alias("path"), F.lit("object").alias("kind")
        )
        return F.array_append(
            F.array_distinct(
                F.transform(members, lambda m: m.dropFields("text", "size"))
            ),
            root,
        )

    return _explode_members(df, column, get_distinct_shapes)


def _explode_members(
    df: DataFrame, column: str, select_members: Callable[[Column], Column]
) -> DataFrame:
    text = F.col(column)
    parsed_df = with_parsed_json(
        df,
        "_members",
        text,
        OBJECT,
        _MEMBERS_SCHEMA,
        partial(_fields, text),
        exact_json.members,
    )
    return parsed_df.select(
        *df.drop(column).columns, F.inline(select_members(F.col("_members")))
    )


def _fields(text: Column, document: Column) -> Column:
    """Return an array of all nested members, traversed breadth-first within the row so depth adds no extra pass."""

    def get_members(prefix: Column, parent: Column) -> Column:
        return F.transform(
            F.map_entries(parent.cast("map<string,variant>")),
            lambda entry: F.struct(
                F.concat(prefix, entry["key"]).alias("path"),
                variant_json_type(entry["value"]).alias("kind"),
                entry["value"].alias("value"),
            ),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        objects = F.filter(last_level, lambda field: field["kind"] == "object")
        children = F.transform(
            objects,
            lambda field: get_members(
                F.concat(field["path"], F.lit(".")), field["value"]
            ),
        )
        return F.when(
            F.array_size(last_level) > 0, F.concat(levels, F.array(F.flatten(children)))
        ).otherwise(levels)

    def to_member_struct(field: Column) -> Column:
        kind, value = field["kind"], field["value"]
        return F.struct(
            field["path"].alias("path"),
            kind.alias("kind"),
            F.when(kind != "object", value.try_cast("string")).alias("text"),
            F.when(
                kind == "array", F.array_size(value.try_cast("array<variant>"))
            ).alias("size"),
        )

    # The number of opening braces bounds the nesting depth, and extra iterations are no-ops.
    iterations = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"\{")) - 1)
    return F.transform(
        F.aggregate(
            iterations,
            F.array(get_members(F.lit(""), document)),
            append_next_level,
            F.flatten,
        ),
        to_member_struct,
    )
