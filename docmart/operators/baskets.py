"""Exact top-k item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.combine import union_all
from docmart.operators.joins import skew_safe_join
from docmart.operators.ranking import top_rows
from docmart.session import checkpointed

# Baskets up to this size are exploded directly into item pairs, so the row fan-out stays below this factor.
MAX_SMALL_BASKET_SIZE = 128


def get_top_co_occurrences(
    baskets_df: DataFrame, k: int, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the top ``k`` partners per ``item``, with ``partner``, co-occurrence count ``together`` and ``rank``.

    ``baskets_df`` has one row per ``basket`` with its distinct ``items``. Ties go to the smallest partner.

    Large baskets are not exploded into item pairs. Items that appear in exactly the same large baskets form
    an equivalence class, so co-occurrences in large baskets are counted per class pair. A partner can then
    reach the top k only if it also shares a small basket with the item or is among the smallest in its class.
    A partner is pruned if its basket count is below the item's k-th highest known co-occurrence count.
    """
    basket_size = F.array_size("items")
    baskets_df = checkpointed(baskets_df.filter(basket_size > 1))
    large_baskets_df = baskets_df.filter(basket_size > max_small_basket_size)
    small_items_df = baskets_df.filter(basket_size <= max_small_basket_size).select(
        F.explode("items").alias("item"), "items"
    )
    counts_df = _count_pairs(small_items_df, F.col("items")).filter(
        F.col("item") != F.col("partner")
    )
    if not large_baskets_df.isEmpty():
        counts_df = checkpointed(counts_df)
        counts_df = _add_large_basket_counts(
            counts_df,
            large_baskets_df,
            _compute_count_bounds(baskets_df, counts_df, k),
            k,
            max_small_basket_size,
        )
    return _top_by_co_occurrence(
        counts_df.filter(F.col("item") != F.col("partner")), "item", k
    )


def _top_by_co_occurrence(counts_df: DataFrame, key: str, k: int) -> DataFrame:
    return top_rows(counts_df, [key], [F.desc("together"), "partner"], k)


def _count_pairs(items_df: DataFrame, partners: Column) -> DataFrame:
    """Explode ``partners`` and count the rows for each (item, partner) pair."""
    pairs_df = items_df.select("item", F.explode(partners).alias("partner"))
    return pairs_df.groupBy("item", "partner").agg(F.count("*").alias("together"))


def _compute_count_bounds(
    baskets_df: DataFrame, small_counts_df: DataFrame, k: int
) -> DataFrame:
    """Return each item's upper bound on any pair count (``most``) and lower bound on its top-k counts (``least``)."""
    upper_bounds_df = (
        baskets_df.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("most"))
    )
    kth_partner_df = _top_by_co_occurrence(small_counts_df, "item", k).filter(
        F.col("rank") == k
    )
    return upper_bounds_df.join(
        kth_partner_df.select("item", F.col("together").alias("least")), "item", "left"
    ).fillna({"least": 1})


def _add_large_basket_counts(
    small_counts_df: DataFrame,
    large_baskets_df: DataFrame,
    bounds_df: DataFrame,
    k: int,
    tile_size: int,
) -> DataFrame:
    """Return total co-occurrence counts for every pair that could be in an item's top k."""
    basket_items_df = checkpointed(
        large_baskets_df.select("basket", F.explode("items").alias("item")).repartition(
            "basket", "item"
        )
    )
    classes_df = checkpointed(_assign_equivalence_classes(basket_items_df))
    partner_classes_df = classes_df.toDF("partner", "partner_class")
    bound_aggs = [F.max("most").alias("most"), F.min("least").alias("least")]
    class_bounds_df = (
        classes_df.join(bounds_df, "item").groupBy("item_class").agg(*bound_aggs)
    )
    basket_classes_df = (
        skew_safe_join(basket_items_df, classes_df, ["item"])
        .select("basket", "item_class")
        .distinct()
    )
    class_counts_df = checkpointed(
        _count_class_pairs(
            checkpointed(
                skew_safe_join(basket_classes_df, class_bounds_df, ["item_class"])
            ),
            tile_size,
        )
    )
    class_keys = ["item_class", "partner_class"]

    # Take one extra candidate, because an item can appear among its own class's partners.
    num_candidates = k + 1
    top_classes_df = (
        _top_by_co_occurrence(class_counts_df, "item", num_candidates)
        .drop("rank")
        .toDF(*class_keys, "together")
    )
    smallest_members_df = top_rows(
        partner_classes_df, ["partner_class"], ["partner"], num_candidates
    ).drop("rank")
    class_candidates_df = _top_by_co_occurrence(
        skew_safe_join(
            checkpointed(top_classes_df), smallest_members_df, ["partner_class"]
        ),
        "item_class",
        num_candidates,
    )
    large_counts_df = skew_safe_join(classes_df, class_candidates_df, ["item_class"])

    with_item_class_df = skew_safe_join(small_counts_df, classes_df, ["item"], "inner")
    with_classes_df = checkpointed(
        skew_safe_join(with_item_class_df, partner_classes_df, ["partner"], "inner")
    )
    required_pairs_df = with_classes_df.select(class_keys).distinct()
    shared_counts_df = skew_safe_join(
        class_counts_df.toDF(*class_keys, "shared"),
        required_pairs_df,
        class_keys,
        "left_semi",
    )
    total_count = F.col("together") + F.col("shared")
    combined_counts_df = skew_safe_join(
        with_classes_df, shared_counts_df, class_keys, "inner"
    ).withColumn("together", total_count)

    candidates_df = union_all([small_counts_df, large_counts_df, combined_counts_df])
    return candidates_df.groupBy("item", "partner").agg(
        F.max("together").alias("together")
    )


def _assign_equivalence_classes(basket_items_df: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``item_class``: the smallest item that appears in exactly the same baskets."""
    # Use a 128-bit hash of the basket set, since the set itself may be too large to collect.
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (0, 1)]
    )
    fingerprints_df = checkpointed(
        basket_items_df.groupBy("item").agg(fingerprint.alias("baskets"))
    )
    representatives_df = fingerprints_df.groupBy("baskets").agg(
        F.min("item").alias("item_class")
    )
    return skew_safe_join(fingerprints_df, representatives_df, ["baskets"]).drop(
        "baskets"
    )


def _count_class_pairs(basket_classes_df: DataFrame, tile_size: int) -> DataFrame:
    """Count shared baskets per class pair, splitting each basket into blocks to spread the work across tasks."""
    block_counts_df = basket_classes_df.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("blocks")
    )
    blocks_df = (
        skew_safe_join(basket_classes_df, block_counts_df, ["basket"])
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item_class"), "blocks").alias("row")
        )
        .agg(
            F.collect_list(
                F.struct(F.col("item_class").alias("item"), "most", "least")
            ).alias("items")
        )
        .select(
            "basket",
            "row",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column"),
            "items",
        )
    )
    tile_keys = ["basket", "row", "column"]
    tiles_df = blocks_df.join(
        blocks_df.toDF("basket", "column", "row", "partners"), tile_keys
    )
    # Tiles are small but expensive to process, so set the partition count to stop Spark coalescing them.
    repartitioned_df = tiles_df.repartition(
        int(tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *tile_keys
    )
    eligible_partners = F.filter(
        "partners", lambda partner: partner["most"] >= F.col("least")
    )["item"]
    return _count_pairs(
        repartitioned_df.select(F.inline("items"), "partners"), eligible_partners
    )
