"""Incremental replication of keyed tables by upserting newly arrived documents.

Tables track each key's first and last arrival, so late data is never dropped and the result does not
depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docmart.entities import Entity
from docmart.plans.feed_loads import load_feed
from docmart.plans.quarantine import set_aside_keyless
from docmart.plans.tables import merge
from docmart.session import cached, run_concurrently
from docmart.sources.feeds import build_export_feed
from docmart.sources.warehouse import Transaction, Warehouse
from docmart.streaming import runner


@dataclass(frozen=True)
class ChangeSet:
    """A batch's documents, their distinct keys, and the rows for those keys before and after the upsert."""

    documents: DataFrame
    keys: DataFrame
    before: DataFrame
    after: DataFrame

    def distinct(self, column: str) -> DataFrame:
        """Return the distinct values of ``column`` in the affected rows, both before and after the upsert."""
        return self.before.select(column).union(self.after.select(column)).distinct()


ViewUpdater = Callable[[Transaction, ChangeSet], None]


def replicate_stream(
    warehouse: Warehouse,
    entity: Entity,
    documents: DataFrame,
    views: Sequence[ViewUpdater] = (),
    trigger: Mapping = runner.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert a stream of one collection's documents, and update ``views`` of its table in the same commit."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        def upsert_and_update_views() -> None:
            keys = batch.select(entity.key).dropna().distinct()
            before_and_after = [
                df.join(keys, entity.key, "left_semi")
                for df in merge(transaction, entity, batch)
            ]
            for update_view in views:
                update_view(transaction, ChangeSet(batch, keys, *before_and_after))

        run_concurrently(
            warehouse.spark,
            [
                upsert_and_update_views,
                lambda: set_aside_keyless(transaction, entity, batch),
            ],
        )

    return runner.start(warehouse, entity.dataset, documents, process_batch, trigger)


def route_export(
    warehouse: Warehouse,
    lines: DataFrame,
    trigger: Mapping = runner.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Route a stream of export lines to the five tables and the quarantine. Each line is parsed once."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(batch) as feed:
            load_feed(transaction, "export_lines", feed)

    return runner.start(
        warehouse, "export_lines", build_export_feed(lines), process_batch, trigger
    )
