"""Iterative graph algorithms on edge tables. State is checkpointed every few iterations."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.combine import union_all
from docmart.operators.joins import (
    HOT_KEY_ROWS,
    LookupTable,
    find_hot_keys,
    skew_safe_join,
)
from docmart.session import cached, checkpointed, written

STEPS_PER_CHECKPOINT = 5


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (node, neighbour) with its component's ``smallest`` node.

    Uses connect, shortcut and alter (Liu and Tarjan, 2019): each node takes its smallest neighbour as parent
    and shortcuts to its grandparent, while all other edges move to the parents of their endpoints. Path lengths
    halve in each iteration until every component is a star. Nodes with only a self-loop are omitted.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    parent = F.col("parent")
    while True:
        oriented_df = edges.select(
            F.greatest(node, neighbour), F.least(node, neighbour)
        ).toDF("node", "neighbour")
        edges = written(oriented_df.filter(node != neighbour).distinct())
        symmetric_df = edges.union(edges.select(neighbour, node))
        parent_agg = F.min(F.least(node, neighbour)).alias("parent")
        parent_lookup = LookupTable(
            symmetric_df.groupBy(node).agg(parent_agg, F.count("*").alias("degree")),
            ["node"],
            symmetric_df,
        )
        if parent_lookup.table.filter(
            (parent < node) & (F.col("degree") > 1)
        ).isEmpty():
            return parent_lookup.table.select(node, parent.alias("smallest"))
        new_endpoint = F.when(parent == neighbour, node).otherwise(parent)
        reversed_df = parent_lookup.join(edges).select(
            neighbour.alias("node"), new_endpoint.alias("neighbour")
        )
        edges = parent_lookup.join(reversed_df).select(parent.alias("node"), neighbour)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the result of ``label_components`` with the ``size`` of each node's component."""
    labels_df = label_components(edges)
    return skew_safe_join(
        labels_df,
        labels_df.groupBy("smallest").agg(F.count("*").alias("size")),
        ["smallest"],
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance`` of the exact value.

    ``edges`` has columns (sender, receiver, weight), and each sender's weights sum to 1. A dangling node
    (one with no outgoing edges) distributes its score uniformly across all nodes.
    """
    node_count = nodes.count()
    scores_df = nodes.select("node", F.lit(1 / max(node_count, 1)).alias("score"))
    if not node_count:
        return scores_df
    # If an iteration's maximum relative change is d, every score is within d * error_factor of its limit.
    error_factor = math.log(node_count / (1 - damping), 1 / damping) + 2 / (1 - damping)
    score = F.col("score")
    previous = F.col("previous")
    received = F.col("received")
    convergence_aggs = [
        F.max(F.abs(score / previous - 1)),
        F.sum(score),
        F.sum(previous - received),
    ]
    teleport_score = (1 - damping) / node_count
    with _cached_graph(nodes, edges) as graph:
        scores_df = graph.attach(scores_df)
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                scores_df = graph.step(
                    scores_df,
                    received=damping * F.sum(F.col("weight") * score),
                    previous=_receiver_value(score),
                )
                scores_df = scores_df.withColumn("score", received + teleport_score)
            scores_df = checkpointed(scores_df)
            max_change, total_mass, lost_mass = scores_df.agg(*convergence_aggs).first()
            if max_change * error_factor <= tolerance:
                return scores_df.select("node", (score / total_mass).alias("score"))
            # Redistribute the mass lost to damping and dangling nodes uniformly in the next iterations.
            teleport_score = lost_mass / node_count


def compute_reachability(
    nodes: DataFrame, transitions: DataFrame, target: str, max_steps: int
) -> DataFrame:
    """Compute the hitting probability and shortest distance to ``target`` for each ``node`` of a Markov chain.

    ``transitions`` has columns (origin, destination, probability). In the result, ``probability`` is the chance of
    visiting the target within ``max_steps``, and ``distance`` is the minimum number of steps, or null if unreachable.
    """
    is_target = F.col("node") == target
    probability = F.col("probability")
    distance = F.col("distance")
    reversed_df = transitions.select("destination", "origin", "probability").toDF(
        "sender", "receiver", "weight"
    )
    next_probability = F.when(is_target, 1.0).otherwise(
        F.sum(F.col("weight") * probability)
    )
    min_distance = F.min(F.when(F.col("is_own"), distance).otherwise(distance + 1))
    with _cached_graph(nodes, reversed_df) as graph:
        initial_df = nodes.select(
            "node", is_target.cast("double"), F.when(is_target, 0)
        )
        state_df = graph.attach(initial_df.toDF("node", "probability", "distance"))
        for completed_steps in range(0, max_steps, STEPS_PER_CHECKPOINT):
            for _ in range(min(STEPS_PER_CHECKPOINT, max_steps - completed_steps)):
                state_df = graph.step(
                    state_df, probability=next_probability, distance=min_distance
                )
            state_df = checkpointed(state_df)
    # If the last step reached no new node, all reachable nodes have been found.
    if state_df.filter(distance == max_steps).isEmpty():
        return state_df.select("node", "probability", "distance")
    extended_df = extend_shortest_distances(
        written(state_df.select("node", "distance").dropna()), transitions
    ).toDF("node", "further")
    joined_df = state_df.join(extended_df, "node", "left")
    return joined_df.select(
        "node", "probability", F.coalesce(distance, "further").alias("distance")
    )


def extend_shortest_distances(known: DataFrame, transitions: DataFrame) -> DataFrame:
    """Extend the ``known`` (node, distance) pairs along ``transitions``, returning only the newly reached nodes.

    Pointer jumping first skips nodes with a single outgoing edge, doubling edge lengths in each iteration, so a chain
    of n nodes takes about log2(n) iterations. Edges are then relaxed only from nodes whose distance just improved.
    """
    node = F.col("node")
    length = F.col("length")
    distance = F.col("distance")
    edges = (
        transitions.select("origin", "destination", F.lit(1))
        .toDF("node", "next", "length")
        .filter(node != F.col("next"))
    )
    edges = written(skew_safe_join(edges, known, ["node"], "left_anti"))
    for _ in range(edges.count().bit_length()):
        out_degrees_df = (
            edges.groupBy(node)
            .agg(F.count("*"), F.min("next"), F.min(length))
            .toDF("next", "ways", "exit", "more")
        )
        shortcuts_df = written(
            skew_safe_join(
                edges,
                out_degrees_df.filter(
                    (F.col("ways") == 1) & (F.col("exit") != F.col("next"))
                ),
                ["next"],
            )
        )
        if shortcuts_df.filter(F.col("exit").isNotNull()).isEmpty():
            break
        edges = shortcuts_df.select(
            node, F.coalesce("exit", "next"), length + F.zeroifnull("more")
        ).toDF(*edges.columns)

    distances_df, frontier_df = known.limit(0), known
    while True:
        reached_df = skew_safe_join(
            edges, frontier_df.toDF("next", "distance"), ["next"], "inner"
        )
        candidates_df = (
            reached_df.groupBy(node)
            .agg(F.min(distance + length).alias("offer"))
            .join(distances_df, "node", "left")
        )
        improved_df = candidates_df.filter(
            distance.isNull() | (F.col("offer") < distance)
        )
        frontier_df = written(
            improved_df.select(node, F.col("offer").alias("distance"))
        )
        if frontier_df.isEmpty():
            return distances_df
        distances_df = written(
            distances_df.join(frontier_df, "node", "left_anti").union(frontier_df)
        )


class _PartitionedGraph:
    """A graph whose edges stay partitioned by sender, so a step shuffles only node state and partial aggregates.

    The edges of a high-degree sender are split into shards, and its state is replicated to each shard.
    Every node has a zero-weight self-loop, which keeps it in the output of each step.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        num_shards = F.ceil(F.col("key_rows") / HOT_KEY_ROWS).cast("int")
        self._hubs = checkpointed(
            find_hot_keys(edges, ["sender"])
            .select("sender", num_shards)
            .toDF("node", "shards")
        )
        self_loops_df = nodes.select("node", "node", F.lit(0.0), F.lit(True)).toDF(
            "sender", "receiver", "weight", "is_own"
        )
        all_edges_df = union_all(
            [
                self_loops_df,
                edges.select(
                    "sender", "receiver", "weight", F.lit(False).alias("is_own")
                ),
            ]
        )
        by_sender_df = self.attach(all_edges_df.withColumnRenamed("sender", "node"))
        sharded_df = by_sender_df.withColumn(
            "shard", F.pmod(F.hash("receiver"), "shards")
        ).drop("shards")
        by_receiver_df = sharded_df.withColumnRenamed(
            "node", "sender"
        ).withColumnRenamed("receiver", "node")
        self.links = self.attach(by_receiver_df).repartition("sender", "shard")

    def attach(self, state_df: DataFrame) -> DataFrame:
        """Add a ``shards`` column with each node's shard count."""
        return state_df.join(F.broadcast(self._hubs), "node", "left").fillna(
            {"shards": 1}
        )

    def step(self, state_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Send each node's state along its outgoing edges and aggregate the messages by receiver."""
        replicated_df = state_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        messages_df = self.links.join(
            replicated_df.drop("shards").withColumnRenamed("node", "sender"),
            ["sender", "shard"],
        )
        return messages_df.groupBy("node", "shards").agg(
            *[value.alias(name) for name, value in aggregates.items()]
        )


@contextmanager
def _cached_graph(nodes: DataFrame, edges: DataFrame) -> Iterator[_PartitionedGraph]:
    graph = _PartitionedGraph(nodes, edges)
    with cached(graph.links):
        # Materialize the cache now so the planner has accurate size statistics from the first step.
        graph.links.count()
        yield graph


def _receiver_value(value: Column) -> Column:
    """Return an aggregate for ``step`` that reads the receiver's own value from its self-loop."""
    return F.max(F.when(F.col("is_own"), value))
