"""Reports on support tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.entities import FINISHED_STATUSES
from docmart.functions.lists import length_or_zero
from docmart.functions.numbers import (
    hundredths_to_decimal,
    divide_and_round,
    decimal_sum,
)
from docmart.functions.predicates import all_not_null
from docmart.functions.shop import is_open
from docmart.functions.times import parse_utc_time, seconds_between, utc_date
from docmart.operators.combine import union_all
from docmart.operators.running import (
    running_max,
    lowest,
    with_running_aggregates,
    total,
)
from docmart.plans.marts import handling_hundredths


def summary(tickets: DataFrame) -> DataFrame:
    """Summarize ticket volume and handling hours by issue type and status, by issue type, and overall.

    The median and p90 are exact. They are computed from a histogram with 0.01-hour buckets, whose
    size depends on the range of handling times rather than the number of tickets.
    """
    group_cols = ["level", "issue_type", "status"]
    hundredths = F.col("hundredths")
    ticket_count = F.col("tickets")
    base_counts = tickets.groupBy(
        "issue_type", "status", handling_hundredths().alias("hundredths")
    ).agg(F.count("*").alias("tickets"), F.count_if(is_open()).alias("open_tickets"))
    level = F.get(
        F.lit(["status", "issue", "all"]),
        F.grouping("status") + F.grouping("issue_type"),
    )
    grouping_sets = [
        ["hundredths", "issue_type", "status"],
        ["hundredths", "issue_type"],
        ["hundredths"],
    ]
    histogram = base_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        F.sum(ticket_count).alias("tickets"),
        F.sum("open_tickets").alias("open_tickets"),
    )
    non_null_count = F.sum(F.when(hundredths.isNotNull(), ticket_count))
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(hundredths)
    cumulative = histogram.withColumns(
        {
            "up_to": non_null_count.over(running_window),
            "out_of": non_null_count.over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return hundredths_to_decimal(
            F.min(F.when(F.col("up_to") * 100 >= F.col("out_of") * percent, hundredths))
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum(ticket_count).alias("tickets"),
        F.sum("open_tickets").alias("open_tickets"),
        hundredths_to_decimal(
            divide_and_round(decimal_sum(hundredths * ticket_count), non_null_count)
        ).alias("avg_hours"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
    )


def compute_response_times(tickets: DataFrame) -> DataFrame:
    """Compute each ticket's first response time and whether the user is awaiting a reply.

    Messages are ordered by position in the thread because their timestamps can be missing or wrong.
    """
    senders = F.col("messages.sender")
    question_pos = F.col("question")

    def find_position(sender: str, sender_array: Column) -> Column:
        return F.nullif(F.array_position(sender_array, sender), F.lit(0)).cast("int")

    def get_timestamp(position: Column) -> Column:
        return parse_utc_time(F.try_element_at("messages.timestamp", position))

    answer_pos = question_pos + find_position(
        "support", F.slice(senders, question_pos + 1, F.array_size(senders))
    )
    last_sender = F.try_element_at(
        F.filter(senders, lambda sender: sender.isin("user", "support")), F.lit(-1)
    )
    with_timestamps = tickets.withColumn(
        "question", find_position("user", senders)
    ).withColumns(
        {
            "asked_at": get_timestamp(question_pos),
            "answered_at": get_timestamp(answer_pos),
        }
    )
    return with_timestamps.select(
        "ticket_id",
        length_or_zero(senders).alias("message_count"),
        length_or_zero(F.filter(senders, lambda sender: sender == "support")).alias(
            "support_messages"
        ),
        "asked_at",
        "answered_at",
        seconds_between("asked_at", "answered_at").alias("first_response_seconds"),
        last_sender.eqNullSafe("user").alias("awaiting_reply"),
    )


def compute_daily_backlog(tickets: DataFrame) -> DataFrame:
    """Count opened, finished and backlog tickets per issue type, for each day on which one was opened or finished."""
    finished_at = F.when(
        F.col("status").isin(*FINISHED_STATUSES), F.greatest("created_at", "updated_at")
    )
    ticket_events = tickets.filter(all_not_null("created_at")).select(
        "issue_type",
        F.posexplode(F.array("created_at", finished_at)).alias("stage", "time"),
    )
    daily_counts = (
        ticket_events.filter(all_not_null("time"))
        .groupBy("issue_type", utc_date("time").alias("day"))
        .agg(
            F.count_if(F.col("stage") == 0).alias("opened"),
            F.count_if(F.col("stage") == 1).alias("finished"),
        )
    )
    running_window = Window.partitionBy("issue_type").orderBy("day")
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("finished")).over(running_window)
    )


def join_preceding_sessions(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """As-of join each ticket to its user's most recently started session, breaking ties by smallest session id.

    Uses a union and a running aggregate instead of a range join to avoid row explosion for highly active users.
    """
    last_page = F.try_element_at("pages_visited", F.lit(-1)).alias("last_page")
    start_desc_key = (-F.unix_micros("start_time")).alias("age")
    session_starts = sessions.filter(all_not_null("user_id", "start_time")).select(
        "user_id",
        F.col("start_time").alias("time"),
        F.struct(start_desc_key, "session_id", "end_time", last_page).alias("session"),
    )
    timeline = union_all(
        [
            session_starts,
            tickets.select("user_id", F.col("created_at").alias("time"), "ticket_id"),
        ]
    )
    # On equal timestamps, sessions sort before tickets because their ticket_id is null.
    matched = with_running_aggregates(
        timeline,
        ["user_id"],
        ["time", "ticket_id", "session"],
        latest=lowest(F.col("session")),
    )
    return matched.filter(F.col("session").isNull()).select(
        "ticket_id",
        "user_id",
        "latest.session_id",
        seconds_between(F.timestamp_micros(-F.col("latest.age")), "time").alias(
            "seconds_since_start"
        ),
        (F.col("time") <= F.col("latest.end_time")).alias("during_session"),
        "latest.last_page",
    )


def build_status_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive ticket versions with the same status."""
    versions = (
        documents.filter(all_not_null("ticket_id"))
        .select("ticket_id", "seq", "status", "updated_at")
        .distinct()
    )
    previous = F.col("previous")
    is_run_start = F.col("opens")
    run_number = F.col("number")
    latest = running_max(F.struct("seq", "status"))
    lagged = with_running_aggregates(
        versions, ["ticket_id"], ["seq"], include_current=False, previous=latest
    )
    flagged = lagged.withColumn(
        "opens", previous.isNull() | ~previous["status"].eqNullSafe(F.col("status"))
    )
    numbered = with_running_aggregates(
        flagged.drop("previous"),
        ["ticket_id"],
        ["seq"],
        number=total(is_run_start.cast("int")),
    )

    # The version that starts a run also supplies the previous run's valid_to, so assign it to both groups.
    assigned_runs = F.when(
        is_run_start & (run_number > 1), F.array(run_number, run_number - 1)
    ).otherwise(F.array(run_number))
    is_in_run = run_number == F.col("stretch_no")
    first_version = F.min(F.struct("seq", "status", "updated_at"))
    return (
        numbered.withColumn("stretch_no", F.explode(assigned_runs.cast("array<int>")))
        .groupBy("ticket_id", "stretch_no")
        .agg(
            first_version["status"].alias("status"),
            F.count_if(is_in_run).alias("documents"),
            first_version["seq"].alias("from_seq"),
            first_version["updated_at"].alias("valid_from"),
            F.max(F.when(~is_in_run, F.col("updated_at"))).alias("valid_to"),
            F.bool_and(is_in_run).alias("is_current"),
        )
    )
