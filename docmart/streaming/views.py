"""Materialized views (marts and work queues) maintained incrementally from a replicated table.

If a view does not exist yet, the first batch builds it in full. Later batches recompute only the rows
they may have affected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import REVIEWS, TICKETS, WAITING_STATUSES
from docmart.functions.predicates import all_not_null
from docmart.functions.shop import is_open
from docmart.functions.times import MICROS_PER_HOUR, add_micros
from docmart.plans.marts import (
    SUPPORT_MART,
    refresh_groups,
    refresh_users,
    support_efficiency,
)
from docmart.session import checkpointed
from docmart.sources.warehouse import Transaction
from docmart.streaming.replication import ChangeSet

MODERATION_BACKLOG_TABLE = "moderation_backlog"
OVERDUE_TICKETS_TABLE = "overdue_tickets"

# How long an open ticket may go without an update, in microseconds.
TICKET_OVERDUE_THRESHOLD = 48 * MICROS_PER_HOUR

_OVERDUE_WATERMARK_KEY = "overdue_tickets_clock"


def update_activity_mart(transaction: Transaction, change: ChangeSet) -> None:
    """Apply session changes. If a session's owner changes, both the old and new users' rows are refreshed."""
    refresh_users(transaction, change.distinct("user_id"))


def update_support_mart(
    transaction: Transaction, change: ChangeSet, as_of: datetime | None = None
) -> None:
    """Apply ticket changes. Without a fixed ``as_of``, a ticket's age is as of its last change or the last rebuild."""
    if SUPPORT_MART in transaction.names:
        transaction.replace_keys(
            SUPPORT_MART, change.keys, support_efficiency(change.after, as_of)
        )
    else:
        transaction.replace(
            SUPPORT_MART, support_efficiency(transaction.read(TICKETS.table), as_of)
        )


def moderation_backlog(transaction: Transaction, change: ChangeSet) -> None:
    """Update each affected product's counts of reviews awaiting moderation and their earliest submission time."""
    status = F.col("moderation_status")

    def aggregate_backlog(reviews: DataFrame) -> DataFrame:
        status_counts = [
            F.count_if(status == waiting_status).alias(waiting_status)
            for waiting_status in WAITING_STATUSES
        ]
        waiting_reviews = reviews.filter(status.isin(*WAITING_STATUSES))
        return waiting_reviews.groupBy("product_id").agg(
            *status_counts, F.min("submitted_at").alias("oldest_waiting")
        )

    refresh_groups(
        transaction,
        MODERATION_BACKLOG_TABLE,
        REVIEWS.table,
        aggregate_backlog,
        change.distinct("product_id"),
    )


def overdue_tickets(transaction: Transaction, change: ChangeSet) -> None:
    """Maintain the list of open tickets last updated more than ``TICKET_OVERDUE_THRESHOLD`` before the watermark.

    The watermark is the latest ``updated_at`` seen so far. As it advances, tickets can become overdue without
    a new document. A filter on ``updated_at`` finds them and can be pushed down to the scan to skip files.
    """
    batch_max_micros = (
        change.documents.filter(all_not_null(TICKETS.key))
        .agg(F.unix_micros(F.max("updated_at")))
        .first()[0]
    )
    previous_watermark = transaction.progress.get(_OVERDUE_WATERMARK_KEY)
    watermark = max(
        (
            micros
            for micros in (previous_watermark, batch_max_micros)
            if micros is not None
        ),
        default=None,
    )
    transaction.progress[_OVERDUE_WATERMARK_KEY] = watermark

    def is_due_before(micros: int | None) -> Column:
        return F.col("updated_at") < F.timestamp_micros(
            F.lit(micros).cast("bigint") - TICKET_OVERDUE_THRESHOLD
        )

    def select_overdue(tickets: DataFrame) -> DataFrame:
        due_at = add_micros("updated_at", TICKET_OVERDUE_THRESHOLD).alias("due_at")
        return tickets.filter(is_open() & is_due_before(watermark)).select(
            "ticket_id", "issue_type", "status", due_at
        )

    tickets = transaction.read(TICKETS.table)
    if previous_watermark is None:
        transaction.replace(OVERDUE_TICKETS_TABLE, select_overdue(tickets))
    else:
        was_already_due = is_due_before(previous_watermark)
        overdue_df = checkpointed(
            select_overdue(tickets.filter(~was_already_due)).union(
                select_overdue(change.after.filter(was_already_due))
            )
        )
        transaction.replace_keys(
            OVERDUE_TICKETS_TABLE,
            change.keys.union(overdue_df.select(TICKETS.key)),
            overdue_df,
        )
