"""Reports on session concurrency and event volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.entities import EVENTS, make_schema
from docmart.functions.exact_json import VALUE_SCHEMA
from docmart.functions.predicates import all_not_null
from docmart.functions.times import epoch_hour, hour_start, utc_date
from docmart.operators.json_reading import with_json_object
from docmart.operators.running import with_running_aggregates, total
from docmart.operators.upsert import merge_versions

BASELINE_HOURS = 7 * 24


def compute_hourly_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions and when the peak was first reached, for each hour in which a session starts."""
    start = F.col("start_time")
    end = F.col("end_time")
    # Add a zero delta at the start of the hour, since that is the earliest time the hour's peak can occur.
    deltas = ((start, 1), (end, -1), (hour_start(epoch_hour(start)), 0))
    delta_events = F.array(
        *[
            F.struct(time.alias("time"), F.lit(delta).alias("change"))
            for time, delta in deltas
        ]
    )
    net_changes = (
        sessions.filter(end > start)
        .select(F.inline(delta_events))
        .groupBy("time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    concurrency = with_running_aggregates(
        net_changes, [], ["time"], open_sessions=total(F.col("change"))
    )
    hourly_peaks = concurrency.groupBy(
        hour_start(epoch_hour("time")).alias("hour_start")
    ).agg(
        F.sum("started").alias("started"),
        F.max("open_sessions").alias("peak_open"),
        F.min_by("time", F.struct(-F.col("open_sessions"), "time")).alias("peak_at"),
    )
    return hourly_peaks.filter(F.col("started") > 0)


def aggregate_page_traffic(event_documents: DataFrame) -> DataFrame:
    """Count events by day, type and page. The page is ``details`` if that is a path, else its JSON "page" field."""
    details = F.col("details")
    # Extract the page before merging versions to avoid shuffling large payloads.
    parsed = with_json_object(
        event_documents, "payload", details, make_schema(page=VALUE_SCHEMA)
    )
    with_page = parsed.withColumn(
        "page",
        F.when(details.startswith("/"), details).otherwise(
            F.col("payload.page.string")
        ),
    )
    events = merge_versions(
        with_page, EVENTS.key, kept=["event_type"], updated=["timestamp", "page"]
    )
    return events.groupBy(utc_date("timestamp").alias("day"), "event_type", "page").agg(
        F.count("*").alias("events")
    )


def score_volume_spikes(events: DataFrame) -> DataFrame:
    """Compute the z-score of each event type's hourly count against its trailing 7-day baseline.

    Hours with no events count as 0 in the baseline but are omitted from the output. Variance uses exact decimal
    arithmetic, so a constant baseline gives a null score rather than a huge one caused by rounding error.
    """
    hourly_counts = (
        events.filter(all_not_null("timestamp"))
        .groupBy("event_type", epoch_hour("timestamp").alias("hour"))
        .agg(F.count("*").alias("events"))
    )
    baseline_window = (
        Window.partitionBy("event_type")
        .orderBy("hour")
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    count = F.col("events").cast("decimal(15,0)")
    week_sum, week_sum_sq = (
        F.zeroifnull(F.sum(value).over(baseline_window))
        for value in (count, count * count)
    )
    mean = week_sum.cast("double") / BASELINE_HOURS
    stddev = F.sqrt(week_sum_sq * BASELINE_HOURS - week_sum * week_sum) / BASELINE_HOURS
    return hourly_counts.select(
        "event_type",
        hour_start(F.col("hour")).alias("hour_start"),
        "events",
        mean.alias("baseline_mean"),
        F.try_divide(F.col("events") - mean, stddev).alias("z_score"),
    )
