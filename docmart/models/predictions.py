"""Predictions for sessions, reviews and tickets.

Each model trains on the rows before ``train_before`` and predicts for all rows, so later rows serve as a
holdout set. ``in_training`` marks the training rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import FINISHED_STATUSES, ISSUE_TYPES
from docmart.functions.numbers import parse_int
from docmart.functions.predicates import all_not_null
from docmart.functions.shop import device_label, has_purchase
from docmart.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour,
    timestamp_or_now,
    micros_between,
)
from docmart.models.learning import (
    term,
    with_predicted_class,
    with_predicted_probability,
    words,
)
from docmart.operators.combine import union_all
from docmart.operators.joins import skew_safe_join
from docmart.operators.running import with_running_aggregates, total

# Smoothing pseudo-count: with this many examples, a group's own statistic has the same weight as the prior.
PRIOR_EXAMPLES = 5
# Number of initial page views per session used to predict a purchase.
NUM_OPENING_PAGES = 3
# Number of bins for thermometer-encoding a ratio, which emits one term per bin reached.
NUM_RATIO_BINS = 20


def predict_purchase_probability(
    sessions: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict each session's purchase probability from its first pages, device, hour and user history."""
    purchased = F.when(F.col("actions").isNotNull(), has_purchase())
    opening_pages = [
        F.regexp_replace(F.get("pages_visited", index), r"\d+", "#")
        for index in range(NUM_OPENING_PAGES)
    ]
    terms = F.array(
        *[term(f"page {index}", page) for index, page in enumerate(opening_pages)],
        term("opening", *opening_pages),
        term("device", device_label()),
        term("hour", F.pmod(epoch_hour("start_time"), F.lit(24))),
    )
    examples = sessions.filter(all_not_null("start_time")).select(
        "session_id",
        "user_id",
        "start_time",
        purchased.alias("purchased"),
        _is_training_example(purchased, "start_time", train_before),
        terms.alias("terms"),
    )
    earlier_sessions = F.col("earlier_sessions")
    earlier_purchases = F.col("earlier_purchases")
    history_terms = F.concat(
        _encode_smoothed_ratio("bought", earlier_purchases, earlier_sessions),
        _encode_smoothed_ratio(
            "left", earlier_sessions - earlier_purchases, earlier_sessions
        ),
    )
    examples = _with_user_history(examples).withColumn(
        "terms", F.concat("terms", history_terms)
    )
    scored_df = with_predicted_probability(examples, "purchased", "probability")
    return scored_df.select("session_id", "purchased", "in_training", "probability")


def predict_rejection_risk(reviews: DataFrame, train_before: datetime) -> DataFrame:
    """Predict each review's probability of moderator rejection from its text, rating and author's other reviews."""
    status = F.col("moderation_status")
    rejected = F.col("rejected")
    in_training = F.col("in_training")
    labelled_df = reviews.withColumn(
        "rejected", F.when(status.isin("approved", "rejected"), status == "rejected")
    )
    terms = F.array_append(
        words("review_text"), term("rating", parse_int(F.col("rating").cast("string")))
    )
    examples = labelled_df.select(
        "review_id",
        "user_id",
        "rejected",
        _is_training_example(rejected, "submitted_at", train_before),
        terms.alias("terms"),
    )
    author_stats_df = (
        examples.filter(in_training & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("decisions"), F.count_if(rejected).alias("rejections"))
    )
    # Leave each training review out of its author's statistics to avoid target leakage.
    rejections = F.zeroifnull("rejections") - (in_training & rejected).cast("int")
    decisions = F.zeroifnull("decisions") - in_training.cast("int")
    history_terms = _encode_smoothed_ratio("rejected before", rejections, decisions)
    examples = skew_safe_join(examples, author_stats_df, ["user_id"]).withColumn(
        "terms", F.concat("terms", history_terms)
    )
    scored_df = with_predicted_probability(examples, "rejected", "risk")
    return scored_df.select("review_id", "rejected", "in_training", "risk")


def predict_issue_types(tickets: DataFrame, train_before: datetime) -> DataFrame:
    """Predict each ticket's issue type using only the user's first message."""
    first_user_message = F.get(
        F.filter("messages", lambda message: message["sender"] == "user"), 0
    )["message"]
    examples = tickets.select(
        "ticket_id",
        _valid_issue_type().alias("known_issue"),
        _is_training_example(_valid_issue_type(), "created_at", train_before),
        words(first_user_message).alias("terms"),
    )
    return with_predicted_class(
        examples, "known_issue", "predicted_issue", ISSUE_TYPES[0]
    ).drop("terms")


def estimate_resolution_hours(tickets: DataFrame, train_before: datetime) -> DataFrame:
    """Estimate each ticket's resolution time in hours from finished tickets of the same issue type.

    Resolution times span orders of magnitude, so the estimate uses the median on a log scale, shrunk toward the
    overall median for types with few tickets. A missing or unknown type is imputed from the first message.
    """
    elapsed_hours = micros_between("created_at", "updated_at") / MICROS_PER_HOUR
    actual_hours = F.when(
        F.col("status").isin(*FINISHED_STATUSES) & (elapsed_hours >= 0), elapsed_hours
    )
    examples = tickets.select(
        "ticket_id",
        actual_hours.alias("actual_hours"),
        _is_training_example(actual_hours, "updated_at", train_before),
        _valid_issue_type().alias("known_issue"),
        words(F.get("messages", 0)["message"]).alias("terms"),
    )
    classified_df = with_predicted_class(
        examples, "known_issue", "guess", ISSUE_TYPES[0]
    )
    imputed_df = classified_df.withColumn("issue", F.coalesce("known_issue", "guess"))

    # The rollup yields one row for each of the five issue types, plus an overall row with a null type.
    log_median = F.percentile_approx(F.log1p("actual_hours"), 0.5)
    medians = (
        imputed_df.filter("in_training")
        .rollup("issue")
        .agg(log_median, F.count("*"))
        .collect()
    )
    overall_median = next(
        (median for issue, median, _ in medians if issue is None), 0.0
    )
    smoothed_medians = [
        F.when(
            F.col("issue") == issue,
            (median * count + overall_median * PRIOR_EXAMPLES)
            / (count + PRIOR_EXAMPLES),
        )
        for issue, median, count in medians
        if issue is not None
    ]
    predicted_hours = F.expm1(F.coalesce(*smoothed_medians, F.lit(overall_median)))
    return imputed_df.select(
        "ticket_id",
        "actual_hours",
        "in_training",
        predicted_hours.alias("predicted_hours"),
    )


def _encode_smoothed_ratio(name: str, numerator: Column, denominator: Column) -> Column:
    """Thermometer-encode a ratio as terms, shrinking it toward 0 when the denominator is small."""
    max_bin = F.floor(NUM_RATIO_BINS * numerator / (denominator + PRIOR_EXAMPLES))
    return F.transform(
        F.sequence(F.lit(0), max_bin), lambda bin_index: term(name, bin_index)
    )


def _is_training_example(
    label: Column, time_col: str, train_before: datetime
) -> Column:
    return (
        (label.isNotNull() & (F.col(time_col) < timestamp_or_now(train_before)))
        .eqNullSafe(True)
        .alias("in_training")
    )


def _valid_issue_type() -> Column:
    return F.when(F.col("issue_type").isin(*ISSUE_TYPES), F.col("issue_type"))


def _with_user_history(sessions: DataFrame) -> DataFrame:
    """Add the number of the user's training sessions that started strictly earlier, and how many had a purchase."""
    outcome = F.col("outcome")
    outcomes_df = sessions.filter(
        F.col("in_training") & F.col("user_id").isNotNull()
    ).select(
        "session_id",
        "user_id",
        "start_time",
        F.col("purchased").cast("int").alias("outcome"),
    )
    # On timestamp ties, session rows sort before all outcome rows, so a session's own label cannot leak.
    timeline_df = with_running_aggregates(
        union_all([sessions, outcomes_df]),
        ["user_id"],
        ["start_time", "outcome", "session_id"],
        earlier_sessions=total(outcome.isNotNull().cast("int")),
        earlier_purchases=total(outcome),
    )
    return timeline_df.filter(outcome.isNull())
