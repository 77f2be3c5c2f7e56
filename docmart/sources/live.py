"""Extract collections directly from a document database."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docmart.entities import ENTITIES, TEXT, Entity, make_schema
from docmart.operators.running import with_row_number
from docmart.session import run_concurrently

Scan = Callable[[Entity], DataFrame | None]


def connector_scan(
    spark: SparkSession, options: Mapping[str, str], connector: str = "mongodb"
) -> Scan:
    """Return a scan function backed by a Spark connector that accepts a ``collection`` option.

    The connector must be on the classpath. ``options`` supplies the connection URI, database and credentials.
    """

    def scan(entity: Entity) -> DataFrame:
        schema = StructType(make_schema(_id=TEXT).fields + entity.fields.fields)
        reader = (
            spark.read.format(connector)
            .schema(schema)
            .options(**options, collection=entity.collection)
        )
        return reader.load().withColumnRenamed("_id", "object_id")

    return scan


def extract_collections(spark: SparkSession, scan: Scan) -> dict[Entity, DataFrame]:
    """Extract each non-empty collection, assigning a 1-based ``seq`` in arrival order.

    Documents are ordered by the source's own ``seq`` if it has one, otherwise by object id, which starts
    with the insertion timestamp. Documents that a scan returns more than once are deduplicated.
    """

    def extract(entity: Entity) -> DataFrame | None:
        documents = scan(entity)
        if documents is None or documents.isEmpty():
            return None
        order_cols = [
            name for name in ("seq", "object_id") if name in documents.columns
        ]
        numbered_df = with_row_number(
            documents.dropDuplicates(order_cols), [], order_cols, "_number"
        )
        return numbered_df.drop("seq").withColumnRenamed("_number", "seq")

    extracted_dfs = run_concurrently(
        spark, [partial(extract, entity) for entity in ENTITIES]
    )
    return {
        entity: documents
        for entity, documents in zip(ENTITIES, extracted_dfs)
        if documents is not None
    }
