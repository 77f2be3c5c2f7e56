"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash sketch of ``SKETCH_SIZE`` tokens, so two sets match at a given position
with probability equal to their Jaccard similarity. A run starts with all sets in one bucket. Each bucket samples
one or two positions and recursively partitions its sets by the token at each, until it is small enough for an
all-pairs sketch comparison. Runs are repeated until a pair at the threshold is found with the target recall.

The number of similar pairs can be quadratic, so the output has only enough edges to form the same connected
components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.support.arrays import combine, bounds_to_row_indices, ranges
from docmart.llm.support.batches import (
    Columns,
    make_list_array,
    map_rows,
    map_slices,
    slice_by_size,
)
from docmart.llm.support.scratch import ScratchStorage
from docmart.llm.support.words import flatten_bytes, from_bytes
from docmart.operators.combine import union_all
from docmart.operators.joins import LookupTable, skew_safe_join

SKETCH_SIZE = 128
SKETCH_SCHEMA = "tokens binary, sketch binary"

# Recursion depth assumed when planning the initial runs. More runs are added if buckets go deeper.
PLANNED_DEPTH = 6
# Spark splits a bucket until it has at most this many sets (under 3 MB of sketches). A single task then finishes it.
TASK_SETS = 20_000

_PATHS_SCHEMA = "paths array<long>"
_STEP_SCHEMA = f"near boolean, {_PATHS_SCHEMA}"
_TOKEN_BYTES = 4
_HASH_MULTIPLIERS = combine(np.arange(1, SKETCH_SIZE + 1)) | np.uint64(1)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> Columns:
    """Compute the MinHash ``tokens`` (4 bytes per position) and ``sketch`` (1 byte per position) of non-empty hash sets."""
    tokens = np.empty((len(offsets) - 1, SKETCH_SIZE), np.uint32)
    # Use small chunks so the data stays in the CPU cache across all hash functions.
    for chunk in slice_by_size(np.diff(offsets), 32_768):
        chunk_hashes = hashes[offsets[chunk.start] : offsets[chunk.stop]]
        starts = offsets[chunk] - offsets[chunk.start]
        for position, multiplier in enumerate(_HASH_MULTIPLIERS):
            tokens[chunk, position] = np.minimum.reduceat(
                chunk_hashes * multiplier, starts
            )
    sketch_offsets = np.arange(len(tokens) + 1) * SKETCH_SIZE
    return {
        "tokens": from_bytes(
            tokens.view(np.uint8).ravel(),
            sketch_offsets * _TOKEN_BYTES,
            pa.large_binary(),
        ),
        "sketch": from_bytes(
            tokens.astype(np.uint8).ravel(), sketch_offsets, pa.large_binary()
        ),
    }


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return ``labels`` after adding edges from ``left`` to ``right``. A label is the lowest index in its component."""
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


@dataclass(frozen=True)
class ChosenPathSearch:
    """Connects pairs at ``threshold`` similarity with probability ``recall``, and more similar pairs more reliably."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 512

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size >= 2
        ):
            raise ValueError(
                "The threshold and recall must lie between 0 and 1, and a bucket hold at least two sets."
            )

    def candidate_links(self, sets: DataFrame) -> DataFrame:
        """Return candidate edges (node, neighbour) connecting the ``sets`` (row, tokens, sketch) likely to be similar."""
        edge_dfs = []
        depths = []
        max_depth = PLANNED_DEPTH
        while self.reached_recall(depths) < self.recall:
            num_runs = 1
            while self.reached_recall(depths + [max_depth] * num_runs) < self.recall:
                num_runs += 1
            edges, max_depth = self._search(
                sets, range(len(depths), len(depths) + num_runs)
            )
            edge_dfs.append(edges)
            depths += [max_depth] * num_runs
        return union_all(edge_dfs)

    def reached_recall(self, depths: list[int]) -> float:
        """Return the recall at the threshold for runs of these depths, assuming a pair falls in the deepest buckets."""
        match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        min_splits, extra_split_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.ones_like(match_rate)
        collision_prob = np.ones_like(match_rate)
        for depth in range(1, max(depths, default=0) + 1):
            collision_prob = 1 - (1 - match_rate * collision_prob) ** min_splits * (
                1 - extra_split_prob * match_rate * collision_prob
            )
            miss_prob *= (1 - collision_prob) ** depths.count(depth)
        return float(
            (self._agreement_chances * (1 - miss_prob))[
                SKETCH_SIZE - self._radius :
            ].sum()
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching sketch positions for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    @cached_property
    def _radius(self) -> int:
        """Maximum Hamming distance between candidate sketches. This cutoff uses 1% of the allowed recall loss."""
        return SKETCH_SIZE - int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 100)
        )

    def _search(self, sets: DataFrame, runs: range) -> tuple[DataFrame, int]:
        """Execute ``runs`` together, level by level, and return their edges and maximum bucket depth."""
        scratch = ScratchStorage(sets.sparkSession)
        size = F.col("size")
        roots = sets.select(
            "row",
            map_rows(
                partial(self._first_paths, runs), _PATHS_SCHEMA, F.col("tokens")
            ).alias("step"),
        )
        # Most sets land in singleton buckets after the first split, so sketches are only joined in afterwards.
        branches = scratch.write(roots).select(
            "row", F.explode("step.paths").alias("path")
        )
        level_dfs, edge_dfs = [], []
        while True:
            pivot = F.min_by("row", F.xxhash64("path", "row")).alias("pivot")
            large_buckets = (
                branches.groupBy("path")
                .agg(F.count("*").alias("size"), pivot)
                .filter(size > TASK_SETS)
            )
            large_buckets = LookupTable(large_buckets, ["path"], branches)
            depth = F.lit(len(level_dfs) + 1).alias("depth")
            small_members = large_buckets.join(branches, "left_anti").withColumn(
                "size", F.count("*").over(Window.partitionBy("path"))
            )
            small_members, large_members = small_members.filter(
                size > 1
            ), large_buckets.join(branches, "inner")
            if not level_dfs:
                small_members, large_members = (
                    df.join(sets.select("row", "sketch"), "row")
                    for df in (small_members, large_members)
                )
            level_dfs.append(small_members.select("path", depth, "row", "sketch"))
            if large_buckets.table.isEmpty():
                break
            large_members = scratch.write(large_members)
            pivots = large_members.filter(F.col("row") == F.col("pivot")).select(
                "path", F.col("sketch").alias("other")
            )
            step = map_rows(
                self._step_rows,
                _STEP_SCHEMA,
                depth,
                F.col("path"),
                F.col("sketch"),
                F.col("other"),
            ).alias("step")
            step_results = scratch.write(
                skew_safe_join(large_members, pivots, ["path"]).select(
                    "row", "pivot", "sketch", step
                )
            )
            edge_dfs.append(
                step_results.filter("step.near")
                .select("row", "pivot")
                .toDF("node", "neighbour")
            )
            branches = step_results.select(
                "row", "sketch", F.explode("step.paths").alias("path")
            )

        sorted_members = F.sort_array(F.collect_list(F.struct("row", "sketch"))).alias(
            "members"
        )
        buckets = (
            union_all(level_dfs)
            .repartition("path")
            .groupBy("path", "depth")
            .agg(sorted_members)
        )
        local_edges = scratch.write(
            map_slices(buckets, self._finish, "node long, neighbour long, depth long")
        )
        return union_all([*edge_dfs, local_edges.drop("depth")]), max(
            local_edges.agg(F.max("depth")).first()[0] or 0, len(level_dfs)
        )

    def _split(
        self, paths: np.ndarray, tokens: np.ndarray, set_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child paths of ``set_ids`` (row indices into ``tokens``) and the set id of each path.

        Each set gets 1 / threshold paths on average, so a similar pair is expected to share one.
        """
        counts = (1 / self.threshold + combine(paths) % 1024 / 1024).astype(np.int64)
        branch_hashes = combine(
            np.repeat(paths, counts), ranges(np.ones_like(counts), counts)
        )
        set_ids = np.repeat(set_ids, counts)
        return (
            combine(branch_hashes, tokens[set_ids, branch_hashes % SKETCH_SIZE]).view(
                np.int64
            ),
            set_ids,
        )

    def _step(
        self,
        depths: np.ndarray,
        paths: np.ndarray,
        sketches: np.ndarray,
        pivots: np.ndarray,
    ) -> tuple:
        """Split oversized buckets by one level. Return a linked-to-pivot mask, the child paths and their set indices.

        Splitting would not separate sets close to the pivot (a random bucket member), so they are pruned here. By the
        triangle inequality, all their candidates are within one extra radius of the pivot. The cutoff grows with depth.
        """
        distances = np.count_nonzero(sketches != pivots, axis=1)
        cutoff = np.minimum(depths, 3) * self._radius // 3
        remaining = np.flatnonzero(distances > cutoff)
        return distances <= cutoff + self._radius, *self._split(
            paths[remaining], sketches, remaining
        )

    def _first_paths(self, runs: range, token_column: pa.Array) -> Columns:
        tokens = flatten_bytes(token_column)[0].view(np.uint32).reshape(-1, SKETCH_SIZE)
        paths, set_ids = self._split(
            np.tile(runs, len(tokens)), tokens, np.arange(len(tokens)).repeat(len(runs))
        )
        return {
            "paths": make_list_array(
                np.searchsorted(set_ids, np.arange(len(tokens) + 1)), paths
            )
        }

    def _step_rows(
        self, depths: pa.Array, paths: pa.Array, sketches: pa.Array, pivots: pa.Array
    ) -> Columns:
        is_near, paths, set_ids = self._step(
            depths.to_numpy(),
            paths.to_numpy(),
            _to_sketch_matrix(sketches),
            _to_sketch_matrix(pivots),
        )
        return {
            "near": is_near,
            "paths": make_list_array(
                np.searchsorted(set_ids, np.arange(len(is_near) + 1)), paths
            ),
        }

    def _finish(self, buckets: pa.RecordBatch) -> Columns:
        """Split buckets in memory until they are small, and link each set to the first set in its connected component."""
        members = buckets["members"].flatten()
        offsets = buckets["members"].offsets.to_numpy()
        row_ids = members.field("row").to_numpy()
        sketches = _to_sketch_matrix(members.field("sketch"))
        paths, depths = (
            buckets[name].to_numpy()[bounds_to_row_indices(offsets)]
            for name in ("path", "depth")
        )
        set_ids = np.arange(len(row_ids))
        labels = np.arange(len(row_ids))
        max_depth = 0
        while len(set_ids):
            order = np.lexsort((combine(paths, row_ids[set_ids]), paths))
            set_ids, paths, depths, max_depth = (
                set_ids[order],
                paths[order],
                depths[order],
                max(max_depth, depths.max()),
            )
            starts, ends = (
                np.searchsorted(paths, paths, side) for side in ("left", "right")
            )
            is_oversized = ends - starts > self.bucket_size
            labels = self._compared(
                labels, sketches, set_ids, np.where(is_oversized, 0, ends)
            )
            set_ids, pivots, depths = (
                set_ids[is_oversized],
                set_ids[starts[is_oversized]],
                depths[is_oversized],
            )
            is_near, paths, remaining = self._step(
                depths, paths[is_oversized], sketches[set_ids], sketches[pivots]
            )
            labels = merge_components(labels, set_ids[is_near], pivots[is_near])
            set_ids = set_ids[remaining]
            depths = depths[remaining] + 1
        # Emit a self-loop for the first set so the depth is reported even when there are no edges.
        linked = np.append(0, np.flatnonzero(labels != np.arange(len(row_ids))))
        return {
            "node": row_ids[linked],
            "neighbour": row_ids[labels[linked]],
            "depth": np.full(len(linked), max_depth),
        }

    def _compared(
        self,
        labels: np.ndarray,
        sketches: np.ndarray,
        set_ids: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Compare each set with the following sets up to its bucket end in ``ends``, and return the merged ``labels``."""
        indices, offset = np.arange(len(set_ids)), 1
        while len(indices := indices[indices + offset < ends[indices]]):
            unmerged = indices[
                labels[set_ids[indices]] != labels[set_ids[indices + offset]]
            ]
            left = set_ids[unmerged]
            right = set_ids[unmerged + offset]
            is_near = (sketches[left] != sketches[right]).sum(
                axis=1, dtype=np.uint8
            ) <= self._radius
            labels = merge_components(labels, left[is_near], right[is_near])
            offset = offset + 1
        return labels


def _to_sketch_matrix(sketch_column: pa.Array) -> np.ndarray:
    return flatten_bytes(sketch_column)[0].reshape(-1, SKETCH_SIZE)
