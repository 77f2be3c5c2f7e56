"""Read and parse raw JSON feeds: single-document export lines and multi-document bundles.

Both are parsed into a common feed schema with one row per document:

- ``seq`` and ``position``: the line or bundle id and the index in the bundle's array, which give arrival order;
- ``collection`` and ``document``, a struct of ``_id`` and the fields of all collections;
- ``reason``: the rejection reason, or null for valid rows;
- ``rejected_text``: the raw text to quarantine, set only for rejected rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from docmart.entities import ENTITIES, TEXT, TIME, Entity, make_schema
from docmart.functions.exact_json import VALUE_SCHEMA
from docmart.operators.combine import union_all
from docmart.operators.json_reading import with_json_object
from docmart.sources.files import HadoopFileSystems

EXPORT_SCHEMA = make_schema(line_id=LongType(), collection=TEXT, body=TEXT)
BUNDLE_SCHEMA = make_schema(bundle_id=LongType(), staged_at=TIME, body=TEXT)

# Fields whose normalisation depends on their JSON type.
_MIXED_TYPE_FIELDS = {"details": VALUE_SCHEMA, "rating": VALUE_SCHEMA}


def list_bundle_files(spark: SparkSession, path: str) -> list[str]:
    """List the files under ``path`` in natural sort order. Raises if the path does not exist."""

    def natural_sort_key(file_path: str) -> tuple[list, str]:
        return [
            int(part) if index % 2 else part
            for index, part in enumerate(re.split(r"(\d+)", file_path))
        ], file_path

    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return sorted(
        (file_path for (file_path,) in paths_df.collect()), key=natural_sort_key
    )


def read_bundle_files(
    spark: SparkSession, path: str, bundle_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Read files of the form ``{collection: [documents]}`` as bundles. Each file is parsed by a single task.

    ``bundle_ids`` maps each file to read to its ``bundle_id``. By default, all files are numbered in natural
    sort order.
    """
    if bundle_ids is None:
        bundle_ids = {
            file_path: bundle_id
            for bundle_id, file_path in enumerate(list_bundle_files(spark, path))
        }
    files_df = spark.read.text(path, wholetext=True).filter(
        F.col("_metadata.file_path").isin(list(bundle_ids))
    )
    bundles_df = files_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    id_lookup_df = F.broadcast(
        spark.createDataFrame(list(bundle_ids.items()), "path string, bundle_id long")
    )
    return (
        bundles_df.toDF("path", "staged_at", "body")
        .join(id_lookup_df, "path")
        .select(BUNDLE_SCHEMA.names)
    )


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Read JSON Lines files or directories matching ``<root>/<collection>.json*`` as export lines.

    Skips blank lines and missing collections, and raises if ``root`` does not exist. The files carry no line
    numbers, so ``line_id`` is a short hash of the line, which is stable regardless of input splits.
    """
    fs = HadoopFileSystems(spark)
    if not fs.exists(root):
        raise FileNotFoundError(root)

    def read_lines(collection: str) -> DataFrame:
        lines_df = spark.read.text(fs.matches(f"{root}/{collection}.json*")).filter(
            F.col("value") != ""
        )
        return lines_df.select(
            F.pmod(F.xxhash64("value"), F.lit(10**6)), F.lit(collection), "value"
        )

    return union_all(
        read_lines(entity.collection).toDF(*EXPORT_SCHEMA.names) for entity in ENTITIES
    )


def parse_bodies(df: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless ``body`` is exactly one JSON object."""
    field_types = {
        field.name: _MIXED_TYPE_FIELDS.get(field.name, field.dataType)
        for entity in entities
        for field in entity.fields
    }
    return with_json_object(
        df, "document", F.col("body"), make_schema(_id=VALUE_SCHEMA, **field_types)
    )


def document_key() -> Column:
    """Return the key field of ``document`` for the row's ``collection``."""
    document = F.col("document")
    collection = F.col("collection")
    return F.coalesce(
        *[
            F.when(collection == entity.collection, document[entity.key])
            for entity in ENTITIES
        ]
    )


def line_rejection_reason() -> Column:
    """Return the rejection reason for a parsed export line, or null if it is valid."""
    is_known_collection = F.col("collection").isin(
        [entity.collection for entity in ENTITIES]
    )
    return (
        F.when(~is_known_collection.eqNullSafe(True), "unknown_collection")
        .when(F.col("document").isNull(), "malformed")
        .when(document_key().isNull(), "missing_key")
    )


def build_export_feed(
    lines_df: DataFrame, entities: Sequence[Entity] = ENTITIES, needs_id: bool = False
) -> DataFrame:
    """Parse export lines into a feed. With ``needs_id``, also reject documents without a string ``_id``."""
    reason = line_rejection_reason().when(
        F.lit(needs_id) & F.col("document._id.string").isNull(), "missing_id"
    )
    validated_df = parse_bodies(lines_df, entities).withColumn("reason", reason)
    return _select_feed_columns(
        validated_df.withColumns({"seq": F.col("line_id"), "position": F.lit(0)})
    )


def build_bundle_feed(bundles_df: DataFrame) -> DataFrame:
    """Explode bundles of any size into a feed.

    A malformed bundle yields one rejected row. Unknown collections are ignored.
    """
    bundle = F.col("bundle")

    def build_collection_struct(collection: str | None, bodies: Column) -> Column:
        return F.struct(
            F.lit(collection).cast("string").alias("collection"), bodies.alias("bodies")
        )

    schema = make_schema(
        **{entity.collection: ArrayType(VALUE_SCHEMA) for entity in ENTITIES}
    )
    collection_structs = F.array(
        *[
            build_collection_struct(collection, bundle[collection]["json"])
            for collection in schema.names
        ]
    )
    contents = F.when(
        bundle.isNull(), F.array(build_collection_struct(None, F.array("body")))
    ).otherwise(collection_structs)
    bodies_df = (
        with_json_object(bundles_df, "bundle", F.col("body"), schema)
        .select(F.col("bundle_id").alias("seq"), F.inline(contents))
        .select("seq", "collection", F.posexplode("bodies").alias("position", "body"))
        .fillna({"body": "null"})
    )
    reason = F.when(F.col("collection").isNull(), "malformed").when(
        document_key().isNull(), "missing_key"
    )
    return _select_feed_columns(parse_bodies(bodies_df).withColumn("reason", reason))


def to_typed_documents(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Select one collection's parsed documents and flatten ``document`` into ``object_id`` and the entity's fields."""
    document = F.col("document")
    fields = {name: document[name] for name in entity.fields.names}
    object_id = F.coalesce(document["_id"]["string"], document["_id"]["json"])
    collection_df = parsed_df.filter(
        (F.col("collection") == entity.collection) & document.isNotNull()
    )
    return collection_df.withColumns({"object_id": object_id, **fields}).drop(
        "document"
    )


def _select_feed_columns(validated_df: DataFrame) -> DataFrame:
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("body")).alias(
        "rejected_text"
    )
    return validated_df.select(
        "seq", "position", "collection", "document", "reason", rejected_text
    )
