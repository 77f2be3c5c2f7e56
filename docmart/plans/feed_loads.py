"""Load raw JSON feeds into the five tables and incrementally process the backlog of staged bundles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docmart.entities import ENTITIES, TEXT, Entity, make_schema
from docmart.operators.combine import union_all
from docmart.operators.running import with_running_aggregates, total
from docmart.operators.upsert import (
    ARRIVAL_COUNT_COL,
    FIRST_ARRIVAL_COL,
    LAST_ARRIVAL_COL,
)
from docmart.plans.quarantine import set_aside
from docmart.plans.tables import build_arrival_order, merge
from docmart.session import cached, run_concurrently
from docmart.sources.feeds import (
    build_bundle_feed,
    build_export_feed,
    list_bundle_files,
    read_bundle_files,
    to_typed_documents,
)
from docmart.sources.warehouse import WarehouseSnapshot, Transaction, Warehouse

BUNDLE_LOG_TABLE = "bundle_log"
BUNDLE_LOG_SCHEMA = make_schema(
    bundle_id=LongType(),
    status=TEXT,
    documents=LongType(),
    inserted=LongType(),
    rows_after=LongType(),
)
BUNDLE_FILES_TABLE = "bundle_files"
BUNDLE_FILES_SCHEMA = make_schema(path=TEXT, bundle_id=LongType())

EXPORTED_ENTITIES = tuple(entity.with_any_payload() for entity in ENTITIES)


def load_feed(
    transaction: Transaction,
    source: str,
    feed: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    arrival: Column | None = None,
) -> DataFrame:
    """Route a cached feed to the five tables and the quarantine, in feed order by default.

    Returns the ``seq`` of the first arrival of each newly inserted key.
    """
    if arrival is None:
        arrival = build_arrival_order(
            seq=F.col("seq"), position=F.col("position"), object_id=F.col("object_id")
        )

    def load_entity(entity: Entity) -> DataFrame:
        documents = to_typed_documents(feed.filter(F.col("reason").isNull()), entity)
        before, after = merge(transaction, entity, documents, arrival)
        return after.join(before, entity.key, "left_anti").select(
            f"{FIRST_ARRIVAL_COL}.seq"
        )

    # Materialize the cache first, or the concurrent jobs could each parse the same partition on different executors.
    feed.count()
    load_jobs = [partial(load_entity, entity) for entity in entities]
    *inserted, _ = run_concurrently(
        transaction.spark, [*load_jobs, partial(set_aside, transaction, source, feed)]
    )
    return union_all(inserted)


def load_exports(warehouse: Warehouse, lines: DataFrame) -> None:
    """Atomically upsert a document store's native exports into all five tables, in ``_id`` order.

    Payloads, threads, product lists and flags may be of any JSON type and are stored as JSON strings, so use a
    warehouse that no other load writes to. Lines that cannot be loaded or have no ``_id`` are quarantined.
    """
    arrival = build_arrival_order(object_id=F.col("object_id"), line_id=F.col("seq"))
    with cached(
        build_export_feed(lines, EXPORTED_ENTITIES, needs_id=True)
    ) as feed, warehouse.transaction() as transaction:
        load_feed(transaction, "document_exports", feed, EXPORTED_ENTITIES, arrival)


def load_bundles(warehouse: Warehouse, bundles: DataFrame) -> None:
    """Upsert the documents of all bundles, ordered by ``bundle_id`` and then by array position."""
    with cached(
        build_bundle_feed(bundles)
    ) as feed, warehouse.transaction() as transaction:
        load_feed(transaction, "staged_bundles", feed)


def load_pending_bundles(
    warehouse: Warehouse,
    bundles: DataFrame,
    loads: int = 1,
    stop_after: int | None = None,
) -> None:
    """Load the bundles not yet in ``bundle_log``, oldest first, and record them in the log.

    The backlog is split into ``loads`` batches of roughly equal size. Each batch commits its tables and log
    entries atomically, so a bundle is applied exactly once even if a run is interrupted. ``stop_after`` ends
    the run after that many batches; the next run resumes from there.
    """
    with warehouse.transaction() as transaction:
        transaction.create(BUNDLE_LOG_TABLE, BUNDLE_LOG_SCHEMA)
    quantiles = [i / loads for i in range(1, loads + 1)]
    boundaries_agg = F.percentile_approx("bundle_id", quantiles, accuracy=100 * loads)
    boundaries, max_id = (
        _get_pending_bundles(bundles, transaction)
        .agg(boundaries_agg, F.max("bundle_id"))
        .first()
    )
    if max_id is None:
        return
    for last_id in sorted({*boundaries[:-1], max_id})[:stop_after]:
        with warehouse.transaction() as transaction:
            batch = _get_pending_bundles(bundles, transaction).filter(
                F.col("bundle_id") <= last_id
            )
            with cached(build_bundle_feed(batch)) as feed:
                inserted = load_feed(transaction, "staged_bundles", feed)
                entries = _log_rows(
                    batch, feed, inserted, transaction.read(BUNDLE_LOG_TABLE)
                )
                transaction.rewrite(
                    BUNDLE_LOG_TABLE, batch.select("bundle_id"), entries.unionByName
                )


def load_bundle_files(warehouse: Warehouse, path: str, loads: int = 1) -> None:
    """Load each file under ``path`` exactly once, regardless of its name. Processed files are not read again.

    Each new path is registered in ``bundle_files`` with the next ``bundle_id``, in file name order.
    """
    spark = warehouse.spark
    file_paths = list_bundle_files(spark, path)
    with warehouse.transaction() as transaction:
        transaction.create(BUNDLE_LOG_TABLE, BUNDLE_LOG_SCHEMA)
        transaction.create(BUNDLE_FILES_TABLE, BUNDLE_FILES_SCHEMA)
        listed = spark.createDataFrame(
            [(file_path, i) for i, file_path in enumerate(file_paths)],
            BUNDLE_FILES_SCHEMA,
        )
        registered = transaction.read(BUNDLE_FILES_TABLE)
        if (
            new_files := listed.join(registered, "path", "left_anti")
            .orderBy("bundle_id")
            .collect()
        ):
            new_rows = [
                (row["path"], bundle_id)
                for bundle_id, row in enumerate(new_files, registered.count())
            ]
            entries = spark.createDataFrame(new_rows, BUNDLE_FILES_SCHEMA)
            transaction.rewrite(
                BUNDLE_FILES_TABLE, entries.select("bundle_id"), entries.unionByName
            )
    pending = _get_pending_bundles(
        transaction.read(BUNDLE_FILES_TABLE), transaction
    ).select("path", "bundle_id")
    load_pending_bundles(
        warehouse, read_bundle_files(spark, path, dict(pending.collect())), loads
    )


def get_key_lineage(tables: WarehouseSnapshot) -> DataFrame:
    """Return the document count and the first and last arrival of each key loaded from a feed."""
    return union_all(
        tables.read(entity.table).select(
            F.lit(entity.collection).alias("collection"),
            F.col(entity.key).alias("doc_key"),
            F.col(ARRIVAL_COUNT_COL).alias("documents"),
            F.col(FIRST_ARRIVAL_COL).alias("first"),
            F.col(LAST_ARRIVAL_COL).alias("last"),
        )
        for entity in ENTITIES
    ).filter(F.col("documents").isNotNull())


def _get_pending_bundles(bundles: DataFrame, tables: WarehouseSnapshot) -> DataFrame:
    return bundles.join(tables.read(BUNDLE_LOG_TABLE), "bundle_id", "left_anti")


def _log_rows(
    bundles: DataFrame, feed: DataFrame, inserted: DataFrame, bundle_log: DataFrame
) -> DataFrame:
    combined = union_all(
        [
            bundles.select(F.col("bundle_id").alias("seq")),
            feed.select("seq", "reason", F.col("reason").isNull().alias("is_document")),
            inserted.withColumn("is_insert", F.lit(True)),
        ]
    )
    per_bundle = combined.groupBy(F.col("seq").alias("bundle_id")).agg(
        F.when(F.bool_or(F.col("reason") == "malformed"), "FAILED")
        .otherwise("LOADED")
        .alias("status"),
        F.count_if("is_document").alias("documents"),
        F.count_if("is_insert").alias("inserted"),
    )
    rows_before = bundle_log.agg(F.zeroifnull(F.sum("inserted"))).scalar()
    running_totals = with_running_aggregates(
        per_bundle, [], ["bundle_id"], rows_after=total(F.col("inserted"))
    )
    return running_totals.withColumn("rows_after", F.col("rows_after") + rows_before)
