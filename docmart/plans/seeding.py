"""Seed the source collections with synthetic documents for load testing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from docmart.entities import ENTITIES, Entity
from docmart.operators.combine import union_all
from docmart.session import run_concurrently
from docmart.sources.extracts import collection_path, read_collection, read_collections
from docmart.sources.synthetic import (
    DOCUMENTS_PER_UNIT,
    USERS_PER_UNIT,
    generate_documents,
)


def seed(
    spark: SparkSession, root: str, scale_factor: int, random_seed: int = 0
) -> None:
    """Append ``scale_factor`` units of synthetic documents to each of the five collections under ``root``.

    Keys restart at 0 on every call while ``seq`` keeps increasing, so reseeding adds new versions of existing keys.
    """

    def seed_collection(entity: Entity) -> None:
        existing = read_collection(spark, root, entity)
        first_seq = (
            0
            if existing is None
            else existing.agg(F.zeroifnull(F.max("seq") + 1)).first()[0]
        )
        count = DOCUMENTS_PER_UNIT[entity] * scale_factor
        documents = generate_documents(
            spark, entity, count, random_seed, USERS_PER_UNIT * scale_factor, first_seq
        )
        documents.write.mode("append").parquet(collection_path(root, entity))

    run_concurrently(spark, [partial(seed_collection, entity) for entity in ENTITIES])


def outline(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each document under ``root``: sequence number, key, user, timestamp and size of its first array."""

    def summarize_documents(entity: Entity, documents: DataFrame) -> DataFrame:
        array_cols = [
            column.name
            for column in entity.fields
            if isinstance(column.dataType, ArrayType)
        ]
        null_col = F.lit(None)
        return documents.select(
            F.lit(entity.collection).alias("collection"),
            F.col("seq").alias("doc_no"),
            (null_col if entity.key == "user_id" else F.col(entity.key))
            .cast("string")
            .alias("doc_key"),
            (F.col("user_id") if "user_id" in entity.fields.names else null_col)
            .cast("string")
            .alias("user_id"),
            F.col(entity.time_field).alias("doc_time"),
            (F.array_size(array_cols[0]) if array_cols else null_col)
            .cast("int")
            .alias("list_size"),
        )

    return union_all(
        summarize_documents(*item) for item in read_collections(spark, root).items()
    )
