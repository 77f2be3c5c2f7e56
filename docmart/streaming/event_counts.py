"""Streaming event counts over sliding event-time windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.functions.predicates import all_not_null
from docmart.session import checkpointed, session_settings
from docmart.sources.warehouse import Transaction, Warehouse
from docmart.streaming import runner

EVENT_COUNTS_TABLE = "event_counts"

_WINDOW_KEYS = ["window_start", "window_end", "event_type"]
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Remove duplicate events caused by retries from a stream.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a retry storm does
    not skew a single task. An event is new if all its occurrences have the same batch timestamp.
    """
    dedup_keys = ("event_id", "timestamp", "event_type")
    return (
        events.filter(all_not_null("event_id", "timestamp"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*dedup_keys)
    )


def count_events_by_window(events: DataFrame) -> DataFrame:
    """Count events by type in one-hour windows that slide every 15 minutes."""
    return (
        events.groupBy(F.window("timestamp", "1 hour", "15 minutes"), "event_type")
        .count()
        .select("window.start", "window.end", "event_type", "count")
        .toDF(*_WINDOW_KEYS, "events")
    )


def count_events(
    warehouse: Warehouse,
    events: DataFrame,
    max_lateness: str | None = None,
    state_partitions: int | None = None,
    trigger: Mapping = runner.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains ``event_counts``, updating only the windows affected by each batch.

    By default there is no watermark, so every event stays in state, which uses RocksDB unless the session
    configures a state store. A ``max_lateness`` such as '30 days' bounds the state and drops older events.
    ``state_partitions`` is fixed permanently on the first run and defaults to the session's shuffle partitions.
    """
    settings = {
        _STATE_STORE_CONF_KEY: events.sparkSession.conf.get(
            _STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER
        )
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if max_lateness:
        events = events.withWatermark("timestamp", max_lateness)
    with session_settings(events.sparkSession, settings):
        return runner.start(
            warehouse,
            EVENT_COUNTS_TABLE,
            deduplicate_events(events),
            _increment_counts,
            trigger,
        )


def _increment_counts(transaction: Transaction, new_events: DataFrame) -> None:
    batch_counts = checkpointed(count_events_by_window(new_events))
    transaction.create(EVENT_COUNTS_TABLE, batch_counts.schema)

    def merge_counts(existing_counts: DataFrame) -> DataFrame:
        return (
            existing_counts.union(batch_counts)
            .groupBy(_WINDOW_KEYS)
            .agg(F.sum("events").alias("events"))
        )

    transaction.rewrite(
        EVENT_COUNTS_TABLE, batch_counts.select("window_start"), merge_counts
    )
