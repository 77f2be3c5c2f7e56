"""Column expressions for JSON values, represented as Spark variants during parsing and as text afterwards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.functions.numbers import parse_int

# JSON type names keyed by Spark variant type and by first character. Anything not listed is a number.
_JSON_TYPE_BY_VARIANT_TYPE = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced. Null input gives null."""
    return F.transform(
        F.array(value), lambda bound: F.when(bound.isNotNull(), func(bound))
    )[0]


def parse_variant(text: Column) -> Column:
    """Parse all of ``text`` as a single JSON value. Return null if it is invalid or Spark's parser rejects it.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel second element, which any trailing content shifts or hides.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.variant_get(pair, "$[0]", "variant"),
        )

    return bind_once(wrapped, unwrap)


def variant_json_type(variant: Column) -> Column:
    return _lookup_json_type(
        _JSON_TYPE_BY_VARIANT_TYPE,
        F.substring_index(F.schema_of_variant(variant), "<", 1),
    )


def variant_to_value(variant: Column) -> Column:
    """Convert a variant to an ``exact_json.VALUE_SCHEMA`` struct: its ``json`` text and any ``string`` content."""

    def to_struct(json_text: Column) -> Column:
        string_value = F.when(json_text.startswith('"'), variant.try_cast("string"))
        return F.when(
            json_text != "null",
            F.struct(json_text.alias("json"), string_value.alias("string")),
        )

    return bind_once(F.to_json(variant), to_struct)


def json_type_of(json_text: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null' for compact JSON. Null input gives null."""
    return _lookup_json_type(_JSON_TYPE_BY_FIRST_CHAR, F.left(json_text, F.lit(1)))


def value_to_int(value: Column) -> Column:
    """Cast a ``VALUE_SCHEMA`` struct to int.

    Numbers are truncated toward zero, booleans become 1 or 0, and digit strings are parsed. Anything else is null.
    """
    numeric_value = F.coalesce(
        value["json"].try_cast("double"),
        value["json"].try_cast("boolean").cast("double"),
    )
    return F.coalesce(parse_int(value["string"]), numeric_value.try_cast("int"))


def _lookup_json_type(type_names: dict[str, str], key: Column) -> Column:
    type_map = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    return bind_once(
        key,
        lambda bound_key: F.coalesce(
            F.try_element_at(type_map, bound_key), F.lit("number")
        ),
    )
