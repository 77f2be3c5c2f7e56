"""Data quality checks that profile source documents and preview the effects of a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.entities import Entity
from docmart.functions.predicates import all_not_null
from docmart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    utc_date,
)
from docmart.operators.combine import union_all
from docmart.operators.flatten import explode_json_shapes
from docmart.operators.joins import skew_safe_join
from docmart.operators.running import with_running_aggregates, total
from docmart.plans.cleaning import SESSION_ARRAY_COLUMNS, fill_missing_session_values
from docmart.session import checkpointed


def ignored_edits(entity: Entity, documents: DataFrame) -> DataFrame:
    """Count, per key and insert-only field, the later documents whose changed value the load ignores.

    ``still_differs`` is true if the key's latest document is one of them. Values are compared before normalisation.
    """
    key = entity.key
    insert_only_cols = [
        name
        for name in entity.fields.names
        if name != key and name not in entity.updated
    ]
    versions_df = documents.filter(all_not_null(key)).select(
        key, "seq", F.struct(*insert_only_cols).alias("kept")
    )
    key_stats_df = versions_df.groupBy(key).agg(
        F.min_by("kept", "seq").alias("first"),
        F.max("seq").alias("last_seq"),
        (F.min("kept") != F.max("kept")).alias("edited"),
    )
    edited_keys_df = key_stats_df.filter("edited").drop("edited")
    changed_col_names = [
        F.when(~F.col("kept")[name].eqNullSafe(F.col("first")[name]), name)
        for name in insert_only_cols
    ]
    return (
        skew_safe_join(versions_df, edited_keys_df, [key], "inner")
        .withColumn("column_name", F.explode(F.array(*changed_col_names)))
        .filter(all_not_null("column_name"))
        .groupBy(F.col(key).alias("doc_key"), "column_name")
        .agg(
            F.count_distinct("seq").alias("ignored_documents"),
            F.max("seq").alias("last_ignored_seq"),
            F.bool_or(F.col("seq") == F.col("last_seq")).alias("still_differs"),
        )
    )


def find_stale_overwrites(
    stored_df: DataFrame, documents: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the keys that a load would overwrite with stale data.

    A key qualifies if another version has a ``time_col`` value and the last document's is null or older.
    """
    versions_df = union_all(
        [stored_df.select(key, time_col), documents.select(key, time_col, "seq")]
    ).filter(all_not_null(key))
    key_stats_df = versions_df.groupBy(F.col(key).alias("doc_key")).agg(
        F.max("seq").alias("last_seq"),
        F.max_by(time_col, "seq").alias("loaded_time"),
        F.max(time_col).alias("newest_time"),
    )
    return key_stats_df.filter(
        all_not_null("last_seq")
        & ~F.col("loaded_time").eqNullSafe(F.col("newest_time"))
    )


def compute_arrival_lags(documents: DataFrame, time_col: str) -> DataFrame:
    """Return each distinct document's arrival ``day`` and its ``lag`` in seconds from ``time_col`` to arrival.

    A 24-digit hexadecimal object id starts with the arrival time in epoch seconds. Any other id yields nulls.
    """
    object_id = F.col("object_id")
    arrival_seconds = F.when(
        object_id.rlike(r"^\p{XDigit}{24}\z"),
        F.conv(F.left(object_id, F.lit(8)), 16, 10).cast("long"),
    )
    day = utc_date(F.timestamp_seconds(arrival_seconds))
    lag = arrival_seconds - F.unix_seconds(time_col)
    return (
        documents.select("seq", day.alias("day"), lag.alias("lag"))
        .distinct()
        .drop("seq")
    )


def summarize_lags(lags_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the lags over an hour and over a day per group, and compute the exact median, p99 and maximum.

    Percentiles use cumulative counts over a histogram of lags, so no group has to fit in a single task.
    """
    lag, count = F.col("lag"), F.col("count")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, count)))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("group_timed"), lag)
        )

    histogram_df = checkpointed(lags_df.groupBy(*group_cols, lag).count())
    cumulative_df = with_running_aggregates(
        histogram_df, group_cols, ["lag"], so_far=total(F.when(lag.isNotNull(), count))
    )
    with_totals_df = skew_safe_join(
        cumulative_df,
        histogram_df.groupBy(group_cols).agg(
            count_where(lag.isNotNull()).alias("group_timed")
        ),
        group_cols,
    )
    return with_totals_df.groupBy(group_cols).agg(
        F.sum(count).alias("documents"),
        count_where(lag.isNotNull()).alias("timed"),
        count_where(lag > MICROS_PER_HOUR // MICROS_PER_SECOND).alias("over_hour"),
        count_where(lag > MICROS_PER_DAY // MICROS_PER_SECOND).alias("over_day"),
        percentile(50).alias("median_seconds"),
        percentile(99).alias("p99_seconds"),
        F.max(lag).alias("max_seconds"),
    )


def count_missing_by_day(sessions_df: DataFrame) -> DataFrame:
    """Count the nulls that cleaning would fill, per day and column. Sessions with no timestamps get a null day."""
    columns = ("start_time", *SESSION_ARRAY_COLUMNS)
    cleaned_df = fill_missing_session_values(
        sessions_df.withColumn("raw", F.struct(*columns))
    )
    fill_counts = [
        (F.count(name) - F.count(f"raw.{name}")).alias(f"{name}_filled")
        for name in columns
    ]
    return cleaned_df.groupBy(utc_date("start_time").alias("day")).agg(
        F.count("*").alias("sessions"), *fill_counts
    )


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Return the count, share and first and last line id per collection, path and JSON type, over parseable lines."""
    fields_df = explode_json_shapes(lines_df, "body")
    counts_df = checkpointed(
        fields_df.groupBy("collection", "path", "kind").agg(
            F.count("*").alias("documents"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    is_root = F.col("path").isNull()
    totals_df = counts_df.filter(is_root).select(
        "collection", F.col("documents").alias("readable")
    )
    share = (F.col("documents") / F.col("readable")).alias("share")
    return skew_safe_join(counts_df.filter(~is_root), totals_df, ["collection"]).select(
        "collection",
        "path",
        "kind",
        "documents",
        share,
        "first_line_id",
        "last_line_id",
    )
