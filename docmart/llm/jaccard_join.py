"""Similarity self-join of documents on the Jaccard similarity of their word shingle sets."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.chosen_path import (
    SKETCH_SCHEMA,
    ChosenPathSearch,
    merge_components,
    compute_sketches,
)
from docmart.llm.support.arrays import (
    sizes_to_bounds,
    combine,
    factorize,
    bounds_to_row_indices,
    pad_rows,
    ranges,
    sliding_window_columns,
)
from docmart.llm.support.batches import Columns, map_groups, map_rows
from docmart.llm.support.frames import Corpus, with_struct_fields
from docmart.llm.support.packed import required_bucket_count
from docmart.llm.support.scratch import ScratchStorage
from docmart.llm.support.words import TokenizedBatch, flatten_bytes
from docmart.operators.combine import union_all
from docmart.operators.graph import label_components
from docmart.operators.joins import LookupTable, skew_safe_join

# Target bytes of text and approximate maximum number of texts per block. Each task compares two blocks of a cluster.
BLOCK_BYTES, BLOCK_TEXTS = 2 << 20, 512

# Number of shingles (columns) per incidence matrix multiplication.
_CHUNK_SIZE = 4096


def join_similar(
    documents: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents with similarity of at least ``search.threshold`` and group them into connected components.

    Adds ``n_links``, the number of other documents a document is linked to; ``class_id``, the lowest id in its
    component; and ``is_first``, true for the document with that id. If the ids are not unique integers, the
    class id is an arbitrary number instead.

    Texts are split on ASCII whitespace and A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, so all texts without words, including nulls, are duplicates of each other.

    Exact duplicates are processed once. The search groups candidates into clusters, and every link is then
    verified on the full shingle sets, so there are no false positives. Pairs are counted within tasks and never
    materialized as rows.
    """
    corpus = Corpus(documents, doc_id, text)
    scratch = ScratchStorage(documents.sparkSession)
    hashed = corpus.texts.withColumn("digest", F.unhex(F.md5("text")))
    sketch = map_rows(
        lambda texts: compute_sketches(*_hash_shingles(texts, shingle_words)),
        SKETCH_SCHEMA,
        F.col("text"),
    )
    sketches = scratch.write(with_struct_fields(hashed, sketch).drop("text"))
    sketch_aggs = [F.any_value(name).alias(name) for name in ("tokens", "sketch")]
    deduped = sketches.groupBy("digest").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), *sketch_aggs
    )
    deduped = scratch.write(deduped)

    clusters = _find_connected_components(search.candidate_links(deduped)).toDF(
        "row", "cluster"
    )
    members = scratch.write(
        corpus.texts.join(clusters.join(deduped.select("row", "copies"), "row"), "row")
    )
    verified = scratch.write(
        _verify_clusters(members, search.threshold, shingle_words, scratch)
    )
    scratch.release(members)

    components = _find_connected_components(verified.select("row", "linked_to")).toDF(
        "row", "lowest"
    )
    link_counts = verified.groupBy("row").agg(F.sum("links").alias("links"))
    digest_results = (
        deduped.join(link_counts, "row", "left")
        .join(components, "row", "left")
        .select(
            "digest",
            F.coalesce("lowest", "row").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
    row_results = skew_safe_join(
        sketches.select("row", "digest"), digest_results, ["digest"]
    ).drop("digest")
    row_results = row_results.withColumn("is_first", F.col("row") == F.col("class_id"))
    return corpus.with_results(row_results, lambda _, result: result)


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked row with the lowest row id in its connected component.

    Search runs produce largely redundant edges, so each bucket of edges is first reduced to a spanning forest
    (Lattanzi et al., 2011). This preserves connectivity with about one edge per row.
    """
    links = links.toDF("node", "neighbour")
    bucketed = links.withColumn(
        "bucket",
        F.pmod(F.xxhash64("node"), F.lit(required_bucket_count(links.count()))),
    )
    return label_components(
        map_groups(
            bucketed, ["bucket"], _build_spanning_forest, "node long, neighbour long"
        )
    )


def _build_spanning_forest(links: pa.Table) -> Columns:
    nodes, endpoints = np.unique(
        np.append(links["node"].to_numpy(), links["neighbour"].to_numpy()),
        return_inverse=True,
    )
    return {
        "node": nodes,
        "neighbour": nodes[
            merge_components(np.arange(len(nodes)), *np.split(endpoints, 2))
        ],
    }


def _verify_clusters(
    members: DataFrame, threshold: float, shingle_words: int, scratch: ScratchStorage
) -> DataFrame:
    """Verify candidate clusters with exact Jaccard similarity and return (row, links, linked_to) rows.

    Summing ``links`` by row gives each text's link count. The (row, linked_to) edges have the same connected
    components as the full set of verified links.

    Most clusters fit in one block, which is compared with itself. In larger clusters, core texts are linked to
    each other without comparison, and all remaining pairs are compared block by block.
    """
    row = F.col("row")
    in_core = F.col("in_core")
    block = F.col("block")

    def count_blocks(condition: Column) -> Column:
        effective_bytes = F.greatest(
            F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_TEXTS)
        )
        return F.ceil(
            F.sum(F.when(condition, effective_bytes).otherwise(0)) / BLOCK_BYTES
        )

    def compare_block_pairs(texts: DataFrame) -> DataFrame:
        tile_keys = {
            "left": F.least(block, "other"),
            "right": F.greatest(block, "other"),
        }
        tiles = texts.withColumns(tile_keys).select(
            "cluster", *tile_keys, "block", "row", "copies", "text"
        )
        compare = partial(_compare_blocks, threshold, shingle_words)
        return map_groups(
            tiles,
            ["cluster", *tile_keys],
            compare,
            "row long, links long, linked_to long",
        )

    large_clusters = (
        members.groupBy("cluster")
        .agg(count_blocks(F.lit(True)).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    large_clusters = LookupTable(large_clusters, ["cluster"], members)
    single_block_members = large_clusters.join(members, "left_anti").withColumns(
        dict.fromkeys(("block", "other"), F.lit(0))
    )
    if large_clusters.table.isEmpty():
        return compare_block_pairs(single_block_members)
    members = scratch.write(
        _flag_core_members(
            large_clusters.join(members, "inner"), threshold, shingle_words
        )
    )

    non_core_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    cluster_stats = members.groupBy("cluster").agg(
        count_blocks(~in_core).alias("rim_blocks"),
        count_blocks(in_core).alias("core_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, row)).alias("core_first"),
    )
    members = skew_safe_join(members, cluster_stats, ["cluster"])
    core_links = members.filter(in_core).select(
        row, F.col("core_copies") - F.col("copies"), "core_first"
    )

    row_hash = F.xxhash64(row)
    block_id = F.when(
        in_core, non_core_blocks + F.pmod(row_hash, core_blocks)
    ).otherwise(F.pmod(row_hash, non_core_blocks))
    other_block_ids = F.sequence(
        F.lit(0).cast("long"),
        non_core_blocks + F.when(in_core, 0).otherwise(core_blocks) - 1,
    )
    replicated_members = (
        members.filter(non_core_blocks > 0)
        .withColumn("block", block_id)
        .withColumn("other", F.explode(other_block_ids))
    )
    return compare_block_pairs(
        union_all([single_block_members, replicated_members])
    ).union(core_links)


def _flag_core_members(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Add ``in_core``, true for texts close enough to the cluster centroid that any two of them must be linked.

    The centroid is the set of shingles found in a majority of the texts in one sampled block. For edited copies,
    this recovers the original even if it is not in the corpus. The choice of centroid does not affect the links;
    a good one only reduces the number of pairs to compare.
    """
    block_id, sampled_block_id = (
        F.pmod(F.xxhash64(name), "blocks") for name in ("row", "cluster")
    )
    sample = members.filter(block_id == sampled_block_id).select("cluster", "text")
    centroids = map_groups(
        sample,
        ["cluster"],
        partial(_compute_centroid, shingle_words),
        "cluster long, centre binary",
    )
    core_flag = map_rows(
        partial(_is_near_centroid, threshold, shingle_words),
        "in_core boolean",
        F.col("centre"),
        F.col("text"),
    )
    return with_struct_fields(
        skew_safe_join(members, centroids, ["cluster"]), core_flag
    ).drop("centre", "blocks")


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, including duplicates, and per-text bounds. Every text has at least one shingle."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    hashes, bounds = pad_rows(words.hashes, words.bounds, 0, length)
    shingle_counts = np.maximum(words.counts - length + 1, 1)
    return combine(*sliding_window_columns(hashes, length))[
        ranges(bounds[:-1], shingle_counts)
    ], sizes_to_bounds(shingle_counts)


def _distinct_shingle_text_pairs(
    hashes: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (shingle id, text index) pairs. Shingle ids follow order of first appearance."""
    pairs = np.sort((factorize(hashes)[1] << 32) + texts)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_centroid(length: int, block: pa.Table) -> Columns:
    hashes, bounds = _hash_shingles(block["text"].combine_chunks(), length)
    doc_freqs = np.bincount(
        _distinct_shingle_text_pairs(hashes, bounds_to_row_indices(bounds))[0]
    )
    majority_shingles = np.sort(factorize(hashes)[0][2 * doc_freqs > len(block)])
    return {
        "cluster": [block["cluster"][0].as_py()],
        "centre": [majority_shingles.tobytes()],
    }


def _is_near_centroid(
    threshold: float, length: int, centres: pa.Array, texts: pa.Array
) -> Columns:
    """Check whether each text would link to one that differs equally from the centroid, but in other shingles.

    The intersection of two texts is at least the centroid minus the shingles either is missing, and their union
    is at most the centroid plus the extra shingles of both. Any two texts that pass therefore meet the threshold.
    """
    (hashes, bounds), (centroid_bytes, byte_bounds) = _hash_shingles(
        texts, length
    ), flatten_bytes(centres)
    text_indices = bounds_to_row_indices(bounds)
    centroid_bounds = byte_bounds // hashes.itemsize
    union_pairs = _distinct_shingle_text_pairs(
        np.append(hashes, centroid_bytes.view(hashes.dtype)),
        np.append(text_indices, bounds_to_row_indices(centroid_bounds)),
    )
    text_sizes = np.bincount(_distinct_shingle_text_pairs(hashes, text_indices)[1])
    union_sizes = np.bincount(union_pairs[1])
    centroid_sizes = np.diff(centroid_bounds)
    num_missing = union_sizes - text_sizes
    num_extra = union_sizes - centroid_sizes
    return {
        "in_core": (centroid_sizes - 2 * num_missing) / (centroid_sizes + 2 * num_extra)
        >= threshold
    }


def _compare_blocks(threshold: float, length: int, tile: pa.Table) -> Columns:
    tile = tile.sort_by("row")
    row_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("row", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    hashes, bounds = _hash_shingles(tile["text"].combine_chunks(), length)
    shingle_ids, text_indices = _distinct_shingle_text_pairs(
        hashes, bounds_to_row_indices(bounds)
    )
    set_sizes = np.bincount(text_indices)

    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_indices = text_indices[is_shared[shingle_ids]]
    intersection_sizes = np.zeros((len(left), len(right)))
    num_shared = int(is_shared.sum())
    for offset in range(0, num_shared, _CHUNK_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _CHUNK_SIZE])
        incidence = np.zeros(
            (len(row_ids), min(_CHUNK_SIZE, num_shared - offset)), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] - offset] = 1
        intersection_sizes += incidence[left] @ incidence[right].T

    is_linked = (
        intersection_sizes
        / (set_sizes[left, None] + set_sizes[right] - intersection_sizes)
        >= threshold
    ) & (left[:, None] != right)
    link_counts = np.zeros(len(row_ids), np.int64)
    # When a block is compared with itself, both assignments write the same counts.
    link_counts[left], link_counts[right] = (
        is_linked @ copies[right],
        copies[left] @ is_linked,
    )
    left_matches, right_matches = np.nonzero(is_linked)
    labels = merge_components(
        np.arange(len(row_ids)), left[left_matches], right[right_matches]
    )
    return {
        "row": row_ids[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "linked_to": row_ids[labels[link_counts > 0]],
    }
