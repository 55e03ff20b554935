from collections import defaultdict

import numpy as np
import pytest

from tablegap.jobs import edge_tables, streams
from tests import brute_force
from tests.brute_force import best_gain
from tests.helpers import normalize_rows
from tests.jobs.tables import parametrize_jobs, select_columns


@pytest.fixture(scope="module")
def costs(tables):
    return brute_force.build_cost_matrix(
        select_columns(tables["candidate_edges"], "id_a", "id_b", "distance")
    )


def count_larger_side(costs):
    return int(max((costs < 1).any(axis=axis).sum() for axis in (0, 1)))


def best_score(costs, size):
    return 1 - best_gain(1 - costs) / max(size, 1)


def matched(result, costs):
    """Assert that the result has one row per `id_a` with an edge, and return the matched pairs."""
    assert (
        sorted(row.id_a for row in result)
        == np.flatnonzero((costs < 1).any(axis=1)).tolist()
    )
    assert all((row.id_b is None) == (row.distance is None) for row in result)
    return [row[:3] for row in result if row.id_b is not None]


@parametrize_jobs(edge_tables.greedy_matching, streams.stream_greedy_matching)
def test_greedy_matching(result, costs):
    brute_force.check_greedy(matched(result, costs), costs)


@parametrize_jobs(edge_tables.optimal_matching)
def test_optimal_matching(result, costs):
    pairs = matched(result, costs)
    brute_force.check_optimal(pairs, costs)
    gain = sum(1 - pair[2] for pair in pairs)
    assert all(row.total_gain == pytest.approx(gain) for row in result)


@parametrize_jobs(edge_tables.auction_matching)
def test_auction_matching(result, costs):
    brute_force.check_auction(result, costs, 1 / (count_larger_side(costs) + 1))


@parametrize_jobs(edge_tables.approx_edge_matching)
def test_approximate_matching(result, costs):
    pairs = matched(result, costs)
    optimal_score = best_score(costs, count_larger_side(costs))
    brute_force.check_matching(pairs, costs)
    for score, lower_bound in set(
        select_columns(result, "dataset_distance", "lower_bound")
    ):
        assert score == pytest.approx(
            1 - sum(1 - pair[2] for pair in pairs) / count_larger_side(costs)
        )
        assert score - 0.01 <= lower_bound <= optimal_score + 1e-9


@parametrize_jobs(edge_tables.maximum_matching)
def test_maximum_matching(result, costs):
    thresholded_costs = np.where(costs < 0.5, costs, 1)
    pairs = matched(result, thresholded_costs)
    brute_force.check_matching(pairs, thresholded_costs)
    assert len(pairs) == best_gain(thresholded_costs < 1) and all(
        row.matched_pairs == len(pairs) for row in result
    )


@parametrize_jobs(edge_tables.certain_matches)
def test_certain_matches(result, costs):
    brute_force.check_matching(result, costs)
    assert {row[:2] for row in result} == brute_force.find_essential_edges(costs)


@parametrize_jobs(edge_tables.component_scores)
def test_component_scores(result, costs):
    components = defaultdict(lambda: {"a": [], "b": []})
    expected = []
    for (side, row_id), component_id in brute_force.find_connected_components(
        np.argwhere(costs < 1).tolist()
    ).items():
        components[component_id][side].append(row_id)
    for component_id, ids in components.items():
        block = costs[np.ix_(ids["a"], ids["b"])]
        expected.append(
            (
                component_id,
                *block.shape,
                int((block < 1).sum()),
                max(block.shape) - best_gain(1 - block),
            )
        )
    assert normalize_rows(result) == normalize_rows(expected)


@parametrize_jobs(edge_tables.threshold_sweep)
def test_threshold_sweep(result, costs):
    size = count_larger_side(costs)
    costs_by_threshold = {
        p: np.where(costs < p / 100, costs, 1) for p in (10, 25, 50, 75, 100)
    }
    assert normalize_rows(result) == normalize_rows(
        (p, size, int((c < 1).sum()), best_score(c, size))
        for p, c in costs_by_threshold.items()
    )


@parametrize_jobs(edge_tables.matcher_comparison)
def test_matcher_comparison(result, costs):
    size = count_larger_side(costs)
    optimal_score = best_score(costs, size)
    scores = dict(select_columns(result, "matcher", "distance"))
    assert scores["hungarian"] == pytest.approx(optimal_score)
    assert optimal_score - 1e-9 <= scores["auction"] <= optimal_score + 1 / (size + 1)
    assert optimal_score - 1e-9 <= scores["greedy"] <= (1 + optimal_score) / 2
    for row in result:
        assert (row.size, row.best_distance) == (size, pytest.approx(optimal_score))
        assert (1 - row.distance) * size == pytest.approx(
            (1 - row.matched_distance) * row.matched_pairs
        )
