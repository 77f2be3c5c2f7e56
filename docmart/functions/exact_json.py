"""Fallback Python JSON parser for the rare inputs that Spark would reject or alter. It has no size or depth limit.

Serialization matches Spark's (compact, with sorted keys), except that numbers keep their source text.
"""

from __future__ import annotations

import json
import json.scanner
import re
import sys

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Any non-null JSON value: its JSON text, plus the decoded content if it is a string.
VALUE_SCHEMA = StructType().add("json", StringType()).add("string", StringType())


class RawNumber(str):
    """A JSON number stored as its source text."""


_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}
_ESCAPE_PATTERN = re.compile(r"\\\\|\\u00..|[\ud800-\udfff]")


def loads(text: str) -> object:
    """Parse all of ``text`` as a single JSON value. Raise ValueError unless it is strictly valid."""
    decoder = json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
    )
    sys.setrecursionlimit(
        max(sys.getrecursionlimit(), 1000 + 2 * (text.count("{") + text.count("[")))
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # The C scanner is limited by the C stack, so fall back to the slower pure-Python scanner.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        return decoder.decode(text)


def dumps(value: object) -> str:
    match value:
        case RawNumber():
            return str(value)
        case str():
            return _ESCAPE_PATTERN.sub(
                _normalize_escape, json.encoder.encode_basestring(value)
            )
        case list():
            return f"[{','.join([dumps(item) for item in value])}]"
        case dict():
            keys = sorted(
                value, key=lambda key: key.encode("utf-16-be", "surrogatepass")
            )
            return (
                "{"
                + ",".join([f"{dumps(key)}:{dumps(value[key])}" for key in keys])
                + "}"
            )
        case _:
            return json.dumps(value)


def read_as(value: object, shape: DataType) -> object:
    """Coerce a value to a type built from strings, ``VALUE_SCHEMA``, arrays and structs. Mismatches become None."""
    if value is None:
        return None
    if shape == VALUE_SCHEMA:
        return {"json": dumps(value), "string": _to_utf8_safe_string(value)}
    if isinstance(shape, ArrayType):
        return (
            [read_as(item, shape.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(shape, StructType):
        return (
            {f.name: read_as(value.get(f.name), f.dataType) for f in shape}
            if isinstance(value, dict)
            else None
        )
    return _to_utf8_safe_string(value) if type(value) is str else dumps(value)


def outline(value: object) -> dict:
    """Return a value's JSON text, its page (the string itself or an object's ``page`` field) and its array size."""
    page = value.get("page") if isinstance(value, dict) else value
    return {
        "json": dumps(value),
        "page": _to_utf8_safe_string(page),
        "size": _array_size(value),
    }


def members(document: dict) -> list[dict]:
    """Flatten nested objects into the path, JSON type, text and array size of every field."""
    fields, stack = [], [("", document)]
    while stack:
        prefix, parent = stack.pop()
        for key, value in parent.items():
            path = prefix + _to_utf8_safe_string(key)
            is_object = isinstance(value, dict)
            text = None if is_object else read_as(value, StringType())
            fields.append(
                {
                    "path": path,
                    "kind": _JSON_TYPE_NAMES[type(value)],
                    "text": text,
                    "size": _array_size(value),
                }
            )
            if is_object:
                stack.append((f"{path}.", value))
    return fields


def _normalize_escape(match: re.Match) -> str:
    return (
        f"\\u{ord(match[0]):04x}"
        if len(match[0]) == 1
        else match[0][:2] + match[0][2:].upper()
    )


def _to_utf8_safe_string(value: object) -> str | None:
    """Replace unpaired surrogates, which UTF-8 cannot encode, with question marks. Return None for non-strings."""
    return value.encode(errors="replace").decode() if type(value) is str else None


def _array_size(value: object) -> int | None:
    return len(value) if isinstance(value, list) else None
