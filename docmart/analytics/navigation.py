"""Clickstream reports: funnels, page transitions, PageRank and checkout reachability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.predicates import all_not_null
from docmart.functions.shop import CHECKOUT_PAGE, device_label, is_product_page
from docmart.operators.graph import page_rank, compute_reachability
from docmart.operators.joins import LookupTable
from docmart.session import checkpointed

# The purchase funnel, with one page predicate per step.
FUNNEL_STEPS = (
    lambda page: page == "/home",
    lambda page: page == "/products",
    is_product_page,
    lambda page: page == "/cart",
    lambda page: page == CHECKOUT_PAGE,
)


def compute_funnel(sessions: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel step, per device. Steps must occur in order but need not be consecutive."""

    def advance_funnel(acc: Column, page: Column) -> Column:
        cases = [
            F.when((acc == i) & predicate(page), i + 1)
            for i, predicate in enumerate(FUNNEL_STEPS)
        ]
        return F.coalesce(*cases, acc)

    depth = F.zeroifnull(F.aggregate("pages_visited", F.lit(0), advance_funnel))
    depth_counts = sessions.groupBy(
        device_label().alias("device"), depth.alias("depth")
    ).count()
    reached = [
        F.sum(F.when(F.col("depth") >= step, F.col("count")).otherwise(0))
        for step in range(len(FUNNEL_STEPS) + 1)
    ]
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            reached[step].alias("sessions"),
            F.try_divide(reached[step], reached[step - 1]).alias("conversion"),
        )
        for step in range(1, len(reached))
    ]
    return (
        depth_counts.groupBy("device")
        .agg(F.array(*steps).alias("steps"))
        .select("device", F.inline("steps"))
    )


def count_page_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions for each page pair. A null ``to_page`` marks an exit.

    Expects one row per session, as in the session table. Sorting each row's transitions makes duplicates
    adjacent, so they can be detected within the row and no task needs to hold distinct-count state.
    """

    def flag_first_occurrence(step: Column, index: Column) -> Column:
        return step.withField("is_first", ~step.eqNullSafe(F.get("steps", index - 1)))

    sorted_steps = _extract_session_paths(sessions).select(
        F.sort_array("steps").alias("steps")
    )
    paths = sorted_steps.select(
        F.transform("steps", flag_first_occurrence).alias("steps")
    )
    edges, _ = _build_transition_graph(paths, F.count_if("is_first").alias("sessions"))
    return edges.select(
        "from_page",
        "to_page",
        "moves",
        "sessions",
        (F.col("moves") / F.col("visits")).alias("share"),
    )


def importance(sessions: DataFrame) -> DataFrame:
    """Compute each page's PageRank and inbound transition count, weighting edges by transition frequency."""
    edges, pages = _build_transition_graph(_extract_session_paths(sessions))
    non_exit = edges.filter(all_not_null("to_page"))
    links = non_exit.select(
        "from_page", "to_page", F.col("moves") / F.col("onward")
    ).toDF("sender", "receiver", "weight")
    ranks = page_rank(pages.select(F.col("from_page").alias("node")), links).toDF(
        "page", "importance"
    )
    inbound_counts = non_exit.groupBy(F.col("to_page").alias("page")).agg(
        F.sum("moves").alias("moves_in")
    )
    return ranks.join(inbound_counts, "page", "left").fillna({"moves_in": 0})


def compute_checkout_reachability(
    sessions: DataFrame, max_clicks: int = 10
) -> DataFrame:
    """Compute each page's probability of reaching checkout within ``max_clicks``, and its shortest path length."""
    edges, pages = _build_transition_graph(_extract_session_paths(sessions))
    probs = edges.filter(all_not_null("to_page")).select(
        "from_page", "to_page", F.col("moves") / F.col("visits")
    )
    nodes = pages.select(F.col("from_page").alias("node"), "visits")
    reachability = compute_reachability(
        nodes,
        probs.toDF("origin", "destination", "probability"),
        CHECKOUT_PAGE,
        max_clicks,
    )
    return nodes.join(reachability, "node").toDF(
        "page", "visits", "reach_probability", "fewest_clicks"
    )


def _extract_session_paths(sessions: DataFrame) -> DataFrame:
    """Return each session's consecutive page pairs as a ``steps`` array, skipping null pages."""
    pages = F.col("pages")
    steps = F.arrays_zip(
        pages.alias("from_page"),
        F.slice(pages, 2, F.array_size(pages)).alias("to_page"),
    )
    return sessions.withColumn("pages", F.array_compact("pages_visited")).select(
        steps.alias("steps")
    )


def _build_transition_graph(
    paths: DataFrame, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the edges with their transition counts (``moves``), and the per-page totals.

    The totals are ``visits`` and ``onward`` (non-exit transitions). Each edge also includes its source page's totals.
    """
    # Use inline_outer: with inline, Spark would evaluate every path a second time just to check if it is empty.
    steps = paths.select(F.inline_outer("steps")).filter(F.col("from_page").isNotNull())
    edges = checkpointed(
        steps.groupBy("from_page", "to_page").agg(
            F.count("*").alias("moves"), *extra_aggs
        )
    )
    non_exit_count = F.when(F.col("to_page").isNotNull(), F.col("moves"))
    page_totals = edges.groupBy("from_page").agg(
        F.sum("moves").alias("visits"), F.sum(non_exit_count).alias("onward")
    )
    totals_lookup = LookupTable(page_totals, ["from_page"], edges)
    return totals_lookup.join(edges), totals_lookup.table
