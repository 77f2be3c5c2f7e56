"""Jobs that validate, parse and flatten the documents in schemaless JSON Lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from docmart.entities import (
    ENTITIES,
    EVENTS,
    MAX_CODE_LENGTH,
    SESSIONS,
    TEXT,
    TEXT_LIST,
    Entity,
    make_schema,
)
from docmart.functions.exact_json import VALUE_SCHEMA
from docmart.functions.json_values import json_type_of
from docmart.functions.predicates import all_not_null
from docmart.functions.times import parse_time
from docmart.operators.combine import evaluate_once
from docmart.operators.flatten import flatten, explode_json_leaves
from docmart.operators.json_reading import (
    CONTAINER,
    with_json_object,
    with_json_summary,
)
from docmart.plans.quarantine import set_aside
from docmart.plans.tables import to_table_rows
from docmart.sources.feeds import (
    build_export_feed,
    document_key,
    line_rejection_reason,
    parse_bodies,
    to_typed_documents,
)
from docmart.sources.warehouse import Warehouse

ROUTED_LINES_TABLE = "sorted_export_lines"

# Client metadata reported by the shop's apps for a session. Builds are numbers in some versions and strings in others.
CLIENT_SCHEMA = make_schema(
    app=make_schema(name=TEXT, build=TEXT),
    screen=make_schema(width=IntegerType()),
    consent=make_schema(ads=BooleanType(), topics=TEXT_LIST),
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each line fails, or null if the line is valid.

    In addition to the load checks (unknown collection, body that is not a single JSON object, missing key),
    this flags keys over the length limit and non-null time fields that are not valid timestamps.
    """
    time_fields = {name: TEXT for entity in ENTITIES for name in entity.time_fields}
    raw_times = [F.col("document")[name] for name in time_fields]
    time_error = F.coalesce(
        *[
            F.when(raw.isNotNull() & parse_time(raw).isNull(), "bad_time")
            for raw in raw_times
        ]
    )
    key_error = F.when(
        F.char_length(document_key()["string"]) > MAX_CODE_LENGTH, "long_key"
    )
    schema = make_schema(
        **{entity.key: VALUE_SCHEMA for entity in ENTITIES}, **time_fields
    )
    # Evaluate in two steps: a single expression would generate a method too large for the JVM to compile.
    validated = evaluate_once(
        with_json_object(lines, "document", F.col("body"), schema), "reason", time_error
    )
    return evaluate_once(
        validated, "reason", F.coalesce(line_rejection_reason(), key_error, "reason")
    ).drop("document")


def route_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write each line, unchanged, to its collection's partition or to the 'quarantine' partition.

    A single write handles both, so every line lands in exactly one partition. Returns the quarantined lines.
    """
    partition = F.when(F.col("reason").isNull(), F.col("collection")).otherwise(
        "quarantine"
    )
    with warehouse.transaction() as transaction:
        written = transaction.replace(
            ROUTED_LINES_TABLE,
            validate_lines(lines).withColumn("folder", partition),
            ["folder"],
        )
    return written.filter(F.col("folder") == "quarantine").drop("folder")


def parse_export_rows(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse a collection's well-formed lines into its table schema plus ``line_id``, without merging by key."""
    return to_table_rows(entity, _parse_documents(lines, entity), keep=["line_id"])


def read_export(warehouse: Warehouse, lines: DataFrame, entity: Entity) -> DataFrame:
    """Quarantine the collection's malformed lines and return the result of ``parse_export_rows``."""
    feed = build_export_feed(lines.filter(F.col("collection") == entity.collection))
    with warehouse.transaction() as transaction:
        set_aside(
            transaction, "export_lines", feed.filter(F.col("reason") == "malformed")
        )
    return parse_export_rows(lines, entity)


def extract_event_payloads(lines: DataFrame) -> DataFrame:
    """Return each exported event's payload as valid JSON, with its original and normalized JSON types and its page."""
    raw_json = F.col("details.json")
    string_value = F.col("details.string")
    events = with_json_summary(
        _parse_documents(lines, EVENTS),
        "container",
        F.coalesce(string_value, raw_json),
        CONTAINER,
    )
    payload = F.coalesce("container.json", raw_json)
    is_container = F.col("container").isNotNull()
    return events.select(
        "line_id",
        json_type_of(raw_json).alias("source_kind"),
        payload.alias("details"),
        json_type_of(payload).alias("details_kind"),
        F.when(is_container, F.col("container.page"))
        .otherwise(string_value)
        .alias("page"),
    )


def extract_session_clients(lines: DataFrame) -> DataFrame:
    """Flatten the nested ``client`` object of each exported session that has one. Table loads drop this field."""
    sessions = lines.filter(F.col("collection") == SESSIONS.collection)
    parsed = with_json_object(
        sessions,
        "document",
        F.col("body"),
        make_schema(session_id=TEXT, client=CLIENT_SCHEMA),
    )
    return flatten(
        parsed.select("line_id", "document.*").filter(all_not_null("client")),
        separator="_",
    )


def flatten_document_fields(lines: DataFrame) -> DataFrame:
    """Return one row per non-object field at any nesting depth, with its value in a typed column."""
    json_type, text = F.col("kind"), F.col("text")
    return explode_json_leaves(lines, "body").select(
        "line_id",
        "path",
        "kind",
        F.when(json_type.isin("string", "boolean"), text).alias("text_value"),
        F.when(json_type == "number", text.cast("double")).alias("number_value"),
        F.col("size").alias("list_size"),
        F.when(json_type == "array", text).alias("list_json"),
    )


def _parse_documents(lines: DataFrame, entity: Entity) -> DataFrame:
    return to_typed_documents(parse_bodies(lines, [entity]), entity)
