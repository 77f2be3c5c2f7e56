"""Plain-Python reference implementation of the loads, processing one document at a time."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from docmart.entities import DEVICES, ENTITIES, SESSIONS, Entity
from docmart.sources.warehouse import Warehouse
from tests.helpers import assert_rows_equal, dataset, rows

ENTITY_BY_COLLECTION = {entity.collection: entity for entity in ENTITIES}
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
JSON_TYPE_NAMES |= {int: "number", float: "number"}
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?([+-]\d\d:\d\d)?"


def parse_json(text: str | None, expected_type: type | tuple[type, ...] = dict):
    """Parse ``text`` as strict JSON, returning None if it is invalid or not of ``expected_type``."""
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def to_canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def with_canonical_json(records: list[dict], column: str) -> list[dict]:
    return [
        row | {column: row[column] and to_canonical_json(json.loads(row[column]))}
        for row in records
    ]


def text(value: object) -> str | None:
    return (
        value if value is None or isinstance(value, str) else to_canonical_json(value)
    )


def time(value: object) -> datetime | None:
    if not isinstance(value, str) or not re.fullmatch(TIMESTAMP_PATTERN, value):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def payload(value: object) -> object:
    decoded = parse_json(value, (dict, list)) if isinstance(value, str) else None
    return value if decoded is None else decoded


def page(value: object) -> str | None:
    page_value = value.get("page") if isinstance(value, dict) else value
    return page_value if isinstance(page_value, str) else None


def rating(value: object) -> int:
    is_integer_string = isinstance(value, str) and re.fullmatch(
        r"\s*[+-]?\d+\s*", value, re.ASCII
    )
    number = int(value) if is_integer_string or isinstance(value, (int, float)) else 0
    return number if -(2**31) <= number < 2**31 else 0


def _cast_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, ArrayType):
        return (
            [_cast_value(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(data_type, StructType):
        return (
            {name: text(value.get(name)) for name in data_type.names}
            if isinstance(value, dict)
            else None
        )
    return time(value) if isinstance(data_type, TimestampType) else text(value)


def to_table_row(entity: Entity, document: dict) -> dict:
    """Convert a schemaless document to a row matching the entity's table schema."""
    details = document.get("details")
    overrides = {
        f"device_{device}": document.get("device") == device for device in DEVICES
    } | {
        "details": None if details is None else to_canonical_json(payload(details)),
        "rating": rating(document.get("rating")),
        "review_text": text(document.get("review_text")) or None,
    }
    return {
        column.name: overrides.get(
            column.name, _cast_value(document.get(column.name), column.dataType)
        )
        for column in entity.columns
    }


def upsert(
    records: Iterable[dict], key: str, update_columns: Iterable[str]
) -> list[dict]:
    rows_by_key = {}
    for row in records:
        if row[key] is not None:
            rows_by_key.setdefault(row[key], dict(row)).update(
                {name: row[name] for name in update_columns}
            )
    return list(rows_by_key.values())


def get_current_documents(data_dir: str, entity: Entity) -> list[dict]:
    """Return each key's raw document fields after upserting all its versions in arrival order."""
    return upsert(
        sorted(dataset(data_dir, entity.dataset), key=lambda row: row["seq"]),
        entity.key,
        entity.updated,
    )


def paths(data_dir: str) -> list[list[str]]:
    """Return the non-null pages visited in the latest version of each session."""
    return [
        [page for page in row["pages_visited"] or [] if page is not None]
        for row in get_current_documents(data_dir, SESSIONS)
    ]


def iter_valid_lines(data_dir: str) -> Iterator[tuple[int, str, dict]]:
    """Yield (line ID, collection, document) for each export line that is a single JSON object, in arrival order."""
    for line in sorted(
        dataset(data_dir, "export_lines"), key=lambda row: row["line_id"]
    ):
        if (document := parse_json(line["body"])) is not None:
            yield line["line_id"], line["collection"], document


def iter_bundle_documents(data_dir: str) -> Iterator[tuple[int, str, dict]]:
    """Yield (bundle ID, collection, document) for each object in a valid bundle's arrays, in arrival order."""
    for bundle in sorted(
        dataset(data_dir, "staged_bundles"), key=lambda row: row["bundle_id"]
    ):
        for collection, documents in (parse_json(bundle["body"]) or {}).items():
            for document in documents if isinstance(documents, list) else []:
                if isinstance(document, dict):
                    yield bundle["bundle_id"], collection, document


def group_by_key(
    records: Iterable[tuple[int, str, dict]],
) -> dict[tuple[str, str], list[tuple[int, dict]]]:
    """Group records by (collection, key), skipping unknown collections and null keys."""
    grouped = {}
    for seq, collection, document in records:
        if (
            collection in ENTITY_BY_COLLECTION
            and (key := text(document.get(ENTITY_BY_COLLECTION[collection].key)))
            is not None
        ):
            grouped.setdefault((collection, key), []).append((seq, document))
    return grouped


def assert_tables_match(
    warehouse: Warehouse, records: Iterable[tuple[int, str, dict]]
) -> None:
    """Assert that the five tables match the result of upserting ``records`` one by one into empty tables."""
    records = list(records)
    for entity in ENTITIES:
        actual = rows(warehouse.read(entity.table).select(entity.columns.names))
        if "details" in entity.columns.names:
            actual = with_canonical_json(actual, "details")
        entity_rows = [
            to_table_row(entity, document)
            for _, collection, document in records
            if collection == entity.collection
        ]
        assert_rows_equal(actual, upsert(entity_rows, entity.key, entity.updated))
