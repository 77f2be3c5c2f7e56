import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from docmart.analytics import navigation
from docmart.operators import graph
from docmart.operators.graph import connected_components
from tests import by_hand
from tests.helpers import assert_rows_equal, make_df, rows


def make_sessions_df(spark, paths):
    return make_df(
        spark, "session_id bigint, pages_visited array<string>", enumerate(paths)
    )


def assert_exact_page_rank(result, paths):
    pages = sorted({page for path in paths for page in path})
    result = sorted(rows(result), key=lambda row: row["page"])
    assert [row["page"] for row in result] == pages
    if pages:
        page_index = {page: index for index, page in enumerate(pages)}
        num_pages = len(pages)
        transition_counts = np.zeros((num_pages, num_pages))
        for src, dst in (edge for path in paths for edge in pairwise(path)):
            transition_counts[page_index[src], page_index[dst]] += 1
        weights = np.where(
            transition_counts.any(axis=1, keepdims=True), transition_counts, 1
        )
        transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
        expected_ranks = np.linalg.solve(
            np.eye(num_pages) - 0.85 * transition_matrix,
            np.full(num_pages, 0.15 / num_pages),
        )
        assert [row["importance"] for row in result] == pytest.approx(
            expected_ranks, rel=1e-3
        )
        assert sum(row["importance"] for row in result) == pytest.approx(1, abs=1e-9)
        assert [row["moves_in"] for row in result] == list(
            transition_counts.sum(axis=0)
        )


def expected_reach(paths):
    visit_counts = Counter(page for path in paths for page in path)
    transition_counts = Counter(edge for path in paths for edge in pairwise(path))
    probabilities = {page: float(page == "/checkout") for page in visit_counts}
    for _ in range(10):
        next_probabilities = dict.fromkeys(visit_counts, 0.0)
        for (src, dst), count in transition_counts.items():
            next_probabilities[src] += count / visit_counts[src] * probabilities[dst]
        probabilities = next_probabilities | {"/checkout": 1.0}
    distances = {"/checkout": 0}
    while frontier := {
        src: distances[dst] + 1
        for src, dst in transition_counts
        if dst in distances and src not in distances
    }:
        distances |= frontier
    return [
        (page, count, probabilities[page], distances.get(page))
        for page, count in visit_counts.items()
    ]


def test_page_importance(result, data_dir):
    assert_exact_page_rank(result, by_hand.paths(data_dir))


def test_page_importance_with_rank_sinks_chains_and_dangling_nodes(spark):
    paths = [
        ["a", "b", "a"],
        [*map(str, range(12)), "a"],
        ["alone"],
        ["3", "end"],
        ["loop", "loop"],
    ]
    assert_exact_page_rank(navigation.importance(make_sessions_df(spark, paths)), paths)


def test_checkout_reach_probability(result, data_dir):
    assert_rows_equal(result, expected_reach(by_hand.paths(data_dir)))


def test_shortest_path_is_not_limited_to_ten_steps(spark):
    paths = [
        [*map(str, range(23)), "/checkout", "/thanks"],
        ["2", "4", "4"],
        ["a", "b", "c", "a"],
        ["5", "3", "a"],
    ]
    assert_rows_equal(
        navigation.compute_checkout_reachability(make_sessions_df(spark, paths)),
        expected_reach(paths),
    )


def test_1500_page_path_needs_fewer_than_30_materializations(spark, monkeypatch):
    paths = [[*map(str, range(1499)), "/checkout"], ["700", "900"]]
    materialized_dfs = []
    original_written = graph.written
    monkeypatch.setattr(
        graph, "written", lambda df: materialized_dfs.append(df) or original_written(df)
    )
    assert_rows_equal(
        navigation.compute_checkout_reachability(make_sessions_df(spark, paths)),
        expected_reach(paths),
    )
    assert 0 < len(materialized_dfs) < 30


def test_connected_components_of_chain_star_and_pairs(spark):
    node_ids = random.Random(3).sample(range(1000), 260)
    chain = node_ids[:150]
    star = node_ids[150:250]
    pairs = [node_ids[index : index + 2] for index in range(250, 260, 2)]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        (2000, 2000),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "node int, neighbour int", edges)), expected
    )
