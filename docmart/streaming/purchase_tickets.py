"""Match the ticket and session streams to flag tickets created soon after the start of a session with a purchase.

A stream-stream join would emit every pair, and a shared account can have a very large number of tickets and
sessions in the same hour. Instead, both streams are stored as narrow tables of event times, and each batch
recomputes the affected tickets with running aggregates over each user's timeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docmart.functions.predicates import all_not_null
from docmart.functions.shop import has_purchase
from docmart.functions.times import MICROS_PER_HOUR, epoch_hour, add_micros
from docmart.operators.combine import union_all
from docmart.operators.joins import LookupTable, skew_safe_join
from docmart.operators.running import running_max, with_running_aggregates, total
from docmart.session import checkpointed, run_concurrently
from docmart.sources.warehouse import Transaction, Warehouse
from docmart.streaming import runner

TICKETS_AFTER_PURCHASE_TABLE = "tickets_after_purchase"
TICKET_TIMES_TABLE = "ticket_moments"
PURCHASE_TIMES_TABLE = "purchase_moments"
# The same rows as TICKET_TIMES_TABLE, range-partitioned by ticket ID instead of hour.
TICKET_VERSIONS_TABLE = "ticket_versions"

HOURS_PER_RANGE = 7 * 24
# Target number of tickets per shard when joining a (user, hour) bucket to its moved sessions.
TICKETS_PER_SHARD = 100

_BUCKET_KEYS = ["user_id", "hour"]


def match_streams(
    warehouse: Warehouse,
    tickets: DataFrame,
    sessions: DataFrame,
    trigger: Mapping = runner.AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``tickets_after_purchase``. All record versions are matched, and either side may arrive first."""
    ticket_times = _extract_event_times(tickets, "ticket_id", "created_at")
    purchase_times = _extract_event_times(
        sessions.filter(has_purchase()), "session_id", "start_time"
    )
    return runner.start(
        warehouse,
        TICKETS_AFTER_PURCHASE_TABLE,
        union_all([ticket_times, purchase_times]),
        _process_batch,
        trigger,
    )


def matches(tickets: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the user's ``sessions`` that started up to an hour before each ticket, and find their ``latest_start``.

    Both inputs hold distinct rows of an ID, ``user_id``, ``time`` and ``hour``. Nearly every ticket has one
    row, and its count is the number of session intervals open at that time. A session can match twice only
    if the ticket's versions differ in user or time, so those tickets are recounted with deduplication.
    """
    moved_sessions = (
        purchases.groupBy("session_id")
        .agg((F.count("*") > 1).alias("moved"))
        .filter("moved")
    )
    purchases = skew_safe_join(purchases, moved_sessions, ["session_id"]).fillna(
        {"moved": False}
    )
    session_starts = purchases.select(
        "user_id", "time", "session_id", F.col("time").alias("start")
    )
    delta = F.col("change")
    is_steady = ~F.col("moved")
    timeline = with_running_aggregates(
        union_all([_build_interval_deltas(purchases), session_starts, tickets]),
        ["user_id"],
        # On timestamp ties, sessions sort first because their ticket_id is null.
        ["time", "ticket_id", "session_id"],
        sessions=total(delta),
        latest_start=running_max(F.col("start")),
        steady_opened=total((is_steady & (delta > 0)).cast("int")),
        steady_closed=total((is_steady & (delta < 0)).cast("int")),
    )
    hits = checkpointed(
        timeline.filter(all_not_null("ticket_id") & (F.col("sessions") > 0))
    )
    ticket_stats = hits.groupBy("ticket_id").agg(
        F.count("*").alias("hits"),
        F.max("sessions").alias("sessions"),
        F.max("latest_start").alias("latest_start"),
    )
    multi_hit_ids = ticket_stats.filter(F.col("hits") > 1).select("ticket_id")
    hits_to_recount = skew_safe_join(hits, multi_hit_ids, ["ticket_id"], "left_semi")
    return ticket_stats.join(
        _count_distinct_sessions(hits_to_recount, purchases.filter("moved")),
        "ticket_id",
        "left",
    ).select(
        "ticket_id",
        F.coalesce("distinct_sessions", "sessions").alias("sessions"),
        "latest_start",
    )


def _extract_event_times(documents: DataFrame, key: str, time_col: str) -> DataFrame:
    valid_df = documents.filter(all_not_null(key, "user_id", time_col))
    return valid_df.select(
        key,
        "user_id",
        F.col(time_col).alias("time"),
        epoch_hour(time_col).alias("hour"),
    )


def _explode_adjacent_hour(df: DataFrame, hour_offset: int) -> DataFrame:
    """Emit each row twice: in its own hour bucket and in the next (+1) or previous (-1) one."""
    return df.withColumn(
        "hour", F.explode(F.array("hour", F.col("hour") + hour_offset))
    )


def _process_batch(transaction: Transaction, batch: DataFrame) -> None:
    batch = checkpointed(batch.distinct())
    new_tickets = batch.drop("session_id").dropna()
    new_purchases = batch.drop("ticket_id").dropna()

    def insert_distinct(
        table: str, df: DataFrame, key: str, width: int | None = None
    ) -> None:
        transaction.create(table, df.schema)
        transaction.rewrite(
            table,
            df.select(key),
            lambda existing_df: existing_df.union(df).distinct(),
            width,
        )

    def read_candidate_buckets(
        table: str, df: DataFrame, hour_offset: int
    ) -> DataFrame:
        return transaction.matching(
            table, _explode_adjacent_hour(df.select(_BUCKET_KEYS), hour_offset)
        )

    write_tasks = [
        partial(
            insert_distinct, TICKET_TIMES_TABLE, new_tickets, "hour", HOURS_PER_RANGE
        ),
        partial(
            insert_distinct,
            PURCHASE_TIMES_TABLE,
            new_purchases,
            "hour",
            HOURS_PER_RANGE,
        ),
        partial(insert_distinct, TICKET_VERSIONS_TABLE, new_tickets, "ticket_id"),
    ]
    run_concurrently(transaction.spark, write_tasks)
    affected_tickets = read_candidate_buckets(
        TICKET_TIMES_TABLE, new_purchases, +1
    ).unionByName(new_tickets)
    tickets = checkpointed(
        transaction.matching(
            TICKET_VERSIONS_TABLE, affected_tickets.select("ticket_id")
        )
    )
    purchases = checkpointed(read_candidate_buckets(PURCHASE_TIMES_TABLE, tickets, -1))
    affected_ids = tickets.select("ticket_id").distinct()
    transaction.replace_keys(
        TICKETS_AFTER_PURCHASE_TABLE, affected_ids, matches(tickets, purchases)
    )


def _build_interval_deltas(purchases: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 where a session's match interval opens and -1 where it closes.

    A session's start times within one clock hour are merged into one interval. Each interval is clipped to
    start no earlier than the end of the session's previous one, so a session is never counted twice.
    """
    intervals = purchases.groupBy("session_id", "moved", *_BUCKET_KEYS).agg(
        F.min("time").alias("opens"),
        add_micros(F.max("time"), MICROS_PER_HOUR + 1).alias("closes"),
    )
    previous_close = F.lag("closes").over(
        Window.partitionBy("session_id", "user_id").orderBy("hour")
    )

    def build_boundary(time_col: str, delta: int) -> Column:
        return F.struct(F.col(time_col).alias("time"), F.lit(delta).alias("change"))

    return intervals.withColumn("opens", F.greatest("opens", previous_close)).select(
        "user_id",
        "session_id",
        "moved",
        F.inline(F.array(build_boundary("opens", 1), build_boundary("closes", -1))),
    )


def _count_distinct_sessions(hits: DataFrame, moved_purchases: DataFrame) -> DataFrame:
    """Count the distinct sessions matched by any of a ticket's hits.

    Steady sessions (same user and start time in all versions) close in the order they open. So each hit
    matches a contiguous range of its user's steady sessions, and a ticket matches the union of those ranges.
    Only moved sessions (user or start time differs between versions) need a join.
    """
    hit_ranges = hits.groupBy("ticket_id", *_BUCKET_KEYS).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.min("steady_closed").alias("closed"),
        F.max("steady_opened").alias("opened"),
    )
    previous_opened = F.lag("opened").over(
        Window.partitionBy("ticket_id", "user_id").orderBy("hour")
    )
    steady_counts = hit_ranges.select(
        "ticket_id",
        (F.col("opened") - F.greatest("closed", previous_opened)).alias("met"),
    )

    in_match_window = F.col("time").between(
        add_micros("first", -MICROS_PER_HOUR), F.col("last")
    )
    matched_pairs = _salted_bucket_join(
        _explode_adjacent_hour(hit_ranges, -1), moved_purchases
    ).filter(in_match_window)
    moved_counts = matched_pairs.groupBy("ticket_id").agg(
        F.count_distinct("session_id").alias("met")
    )
    return (
        steady_counts.union(moved_counts)
        .groupBy("ticket_id")
        .agg(F.sum("met").alias("distinct_sessions"))
    )


def _salted_bucket_join(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join on user and hour, salting a skewed bucket's tickets into shards and replicating its sessions to each."""
    num_shards = F.col("shards")
    join_keys = [*_BUCKET_KEYS, "shard"]
    shard_counts = tickets.groupBy(_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / TICKETS_PER_SHARD).alias("shards")
    )
    shard_lookup = LookupTable(
        shard_counts,
        _BUCKET_KEYS,
        tickets.select(_BUCKET_KEYS).union(sessions.select(_BUCKET_KEYS)),
    )
    salted_tickets = shard_lookup.join(tickets).withColumn(
        "shard", F.pmod(F.xxhash64("ticket_id"), num_shards)
    )
    replicated_sessions = shard_lookup.join(sessions, "inner").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    # Shards are tiny relative to the join output, so AQE would otherwise coalesce them into too few tasks.
    repartitioned_tickets = salted_tickets.repartition(
        int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )
    return repartitioned_tickets.join(
        replicated_sessions.drop("shards").hint("merge"), join_keys
    )
