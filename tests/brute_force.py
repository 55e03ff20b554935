"""Brute-force reference implementations over dense cost matrices, sharing no code with the library."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pytest


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def differing(a: Sequence[Sequence], b: Sequence[Sequence]) -> np.ndarray:
    """Return the pairwise Hamming distances between rows. Null equals null, and NaN equals NaN."""
    distances = np.zeros((len(a), len(b)), int)
    for column in zip(*a, *b):
        codes = {}
        value_reprs = (
            repr(value + 0.0 if isinstance(value, float) else value) for value in column
        )
        encoded = np.array(
            [codes.setdefault(value, len(codes)) for value in value_reprs]
        )
        distances += encoded[: len(a), None] != encoded[None, len(a) :]
    return distances


def value_costs(a: Sequence[Sequence], b: Sequence[Sequence]) -> np.ndarray:
    return differing(a, b) / 2


def scaled_differences(
    a: Sequence[float | None], b: Sequence[float | None]
) -> np.ndarray:
    """Return pairwise absolute differences divided by their maximum; NaN where either value is null or non-finite."""
    left, right = (
        np.array([value if is_finite(value) else np.nan for value in side], float)
        for side in (a, b)
    )
    diffs = np.abs(left[:, None] - right[None, :])
    return diffs / (np.nanmax(diffs, initial=0) or 1)


def same_key(a: Sequence[Sequence], b: Sequence[Sequence]) -> np.ndarray:
    has_key = np.array([row[0] is not None for row in a], bool)
    return (differing([row[:1] for row in a], [row[:1] for row in b]) == 0) & has_key[
        :, None
    ]


def numeric_costs(a: Sequence[Sequence], b: Sequence[Sequence]) -> np.ndarray:
    diffs = scaled_differences([row[1] for row in a], [row[1] for row in b])
    return np.nan_to_num(np.where(same_key(a, b), diffs, (1 + diffs) / 2), nan=1.0)


def solve_assignment(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a maximum-weight assignment, using the Hungarian algorithm."""
    if gains.shape[0] > gains.shape[1]:
        return solve_assignment(gains.T)[::-1]
    costs = -gains.astype(float)
    num_rows, num_cols = costs.shape
    owner = np.full(num_cols, -1)
    price = np.zeros(num_cols)
    for row in range(num_rows):
        dist = costs[row] - price
        predecessor = np.full(num_cols, -1)
        unvisited = np.ones(num_cols, bool)
        while True:
            unvisited_dist = np.where(unvisited, dist, np.inf)
            nearest = np.flatnonzero(unvisited_dist == unvisited_dist.min())
            column = nearest[owner[nearest].argmin()]
            if owner[column] < 0:
                break
            unvisited[column] = False
            new_dist = costs[owner[column]] - price
            new_dist += dist[column] - new_dist[column]
            is_shorter = unvisited & (new_dist < dist)
            dist[is_shorter], predecessor[is_shorter] = new_dist[is_shorter], column
        price[~unvisited] += dist[~unvisited] - dist[column]
        while column >= 0:
            owner[column] = (
                owner[predecessor[column]] if predecessor[column] >= 0 else row
            )
            column = predecessor[column]
    assigned_cols = np.flatnonzero(owner >= 0)
    return owner[assigned_cols], assigned_cols


def best_gain(gains: np.ndarray) -> float:
    return float(gains[solve_assignment(gains)].sum())


def best_score(costs: np.ndarray) -> float:
    return 1 - best_gain(1 - costs) / max(*costs.shape, 1)


def null_last(label) -> tuple:
    return (label is None, label)


def best_label_mapping(
    a: Sequence[Sequence], b: Sequence[Sequence]
) -> tuple[str, dict]:
    """Return the side to relabel and its optimal `{label: (label_to, paired, overlap)}`, by exhaustive search."""
    side, source, target = ("a", a, b) if len(a) >= len(b) else ("b", b, a)
    sources, targets, overlap = build_contingency_table(source, target)

    @cache
    def search(index: int, used: frozenset) -> tuple:
        if index == len(sources):
            return 0, ()
        options = [choice for choice in range(len(targets)) if choice not in used]
        if len(sources) - index > len(options):
            options.append(len(targets))
        solutions = []
        for choice in options:
            is_paired = choice < len(targets)
            loss, remaining_choices = search(
                index + 1, used | {choice} if is_paired else used
            )
            solutions.append(
                (
                    loss - (overlap[index, choice] if is_paired else 0),
                    (choice, *remaining_choices),
                )
            )
        return min(solutions)

    return side, {
        label: (
            (targets[choice], True, int(overlap[index, choice]))
            if choice < len(targets)
            else (None, False, 0)
        )
        for index, (label, choice) in enumerate(zip(sources, search(0, frozenset())[1]))
    }


def build_contingency_table(
    source: Sequence[Sequence], target: Sequence[Sequence]
) -> tuple[list, list, np.ndarray]:
    members = [defaultdict(set), defaultdict(set)]
    for members_by_label, rows in zip(members, (source, target)):
        for value, label in rows:
            members_by_label[label] |= {value} - {None}
    sources, targets = (
        sorted(members_by_label, key=null_last) for members_by_label in members
    )
    table = [
        [len(members[0][left] & members[1][right]) for right in targets]
        for left in sources
    ]
    return sources, targets, np.array(table, int).reshape(len(sources), len(targets))


def align_labels(
    a: Sequence[Sequence], b: Sequence[Sequence]
) -> tuple[Sequence, Sequence]:
    side, mapping = best_label_mapping(a, b)
    relabeled = [
        (value, mapping[label][0]) for value, label in (a if side == "a" else b)
    ]
    return (relabeled, b) if side == "a" else (a, relabeled)


def check_matching(pairs: Iterable[Sequence], costs: np.ndarray) -> float:
    """Assert that `(row, column, distance)` pairs are one-to-one and agree with `costs`, and return their score."""
    pairs = list(pairs)
    assert (
        len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
        == len(pairs)
    )
    for row, column, distance in pairs:
        assert distance == pytest.approx(costs[row, column], abs=1e-12) and distance < 1
    return 1 - sum(1 - pair[2] for pair in pairs) / max(*costs.shape, 1)


def check_optimal(pairs: Iterable[Sequence], costs: np.ndarray) -> float:
    score = check_matching(pairs, costs)
    assert score == pytest.approx(best_score(costs), abs=1e-11)
    return score


def check_greedy(pairs: Iterable[Sequence], costs: np.ndarray) -> float:
    """Like `check_matching`, but also assert that no edge is cheaper than the matches of both its endpoints."""
    pairs = list(pairs)
    match_dist_a = np.ones(costs.shape[0])
    match_dist_b = np.ones(costs.shape[1])
    for row, column, distance in pairs:
        match_dist_a[row] = match_dist_b[column] = distance
    assert not (
        costs < np.minimum(match_dist_a[:, None], match_dist_b[None, :]) - 1e-12
    ).any()
    return check_matching(pairs, costs)


def find_connected_components(edges: Iterable[Sequence]) -> dict[tuple[str, int], int]:
    """Map each `(side, id)` node to the smallest `id_a` in its connected component."""
    adjacency = defaultdict(list)
    for id_a, id_b, *_ in edges:
        adjacency["a", id_a].append(("b", id_b))
        adjacency["b", id_b].append(("a", id_a))
    component_ids = {}
    for start in sorted(adjacency):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start[1]
                frontier += adjacency[node]
    return component_ids


def build_cost_matrix(edges: Iterable[Sequence]) -> np.ndarray:
    """Build a cost matrix from a raw edge list. IDs must be small non-negative integers."""
    valid_edges = [edge for edge in edges if edge[2] is not None and 0 <= edge[2] < 1]
    costs = np.ones(
        [max((edge[side] for edge in valid_edges), default=-1) + 1 for side in (0, 1)]
    )
    for id_a, id_b, distance in valid_edges:
        costs[id_a, id_b] = min(costs[id_a, id_b], distance)
    return costs


def find_essential_edges(costs: np.ndarray) -> set[tuple[int, int]]:
    """Return the edges whose removal lowers the optimal total gain, with gains rounded to millionths."""
    gains = np.rint(1e6 * (1 - costs))
    essential_edges = set()
    components = defaultdict(lambda: {"a": [], "b": []})
    for (side, index), component_id in find_connected_components(
        np.argwhere(gains > 0).tolist()
    ).items():
        components[component_id][side].append(index)
    for component in components.values():
        component_gains = gains[np.ix_(component["a"], component["b"])]
        optimal_gain = best_gain(component_gains)
        for row, column in zip(*solve_assignment(component_gains)):
            gains_without_edge = component_gains.copy()
            gains_without_edge[row, column] = 0
            if best_gain(gains_without_edge) < optimal_gain:
                essential_edges.add((component["a"][row], component["b"][column]))
    return essential_edges


def check_auction(items: Sequence, costs: np.ndarray, epsilon: float) -> None:
    """Assert epsilon-complementary slackness: no bidder can gain more than `epsilon` by switching items."""
    assert (
        sorted(item.id_b for item in items)
        == np.flatnonzero((costs < 1).any(axis=0)).tolist()
    )
    check_matching(
        [
            (item.id_a, item.id_b, item.distance)
            for item in items
            if item.id_a is not None
        ],
        costs,
    )
    profit = np.zeros(costs.shape[0])
    price = np.zeros(costs.shape[1])
    for item in items:
        price[item.id_b] = item.price
        if item.id_a is None:
            assert item.price == 0 and item.distance is None
        else:
            profit[item.id_a] = 1 - item.distance - item.price
    assert (price >= 0).all() and (profit >= -1e-9).all()
    assert (1 - costs - price[None, :] <= profit[:, None] + epsilon + 1e-9).all()


def check_row_prices(
    items: Iterable[Sequence], costs: np.ndarray, epsilon: float
) -> float:
    """Assert epsilon-complementary slackness and return the matching's score.

    `items` holds one `(id_b, id_a, distance, price)` per column of `costs`.
    """
    items = sorted(items, key=lambda item: item[0])
    assert [item[0] for item in items] == list(range(costs.shape[1]))
    assert all(
        (distance, price) == (1, 0)
        for _, owner, distance, price in items
        if owner is None
    )
    pairs = [
        (owner, column, distance)
        for column, owner, distance, _ in items
        if owner is not None
    ]
    profit = np.zeros(costs.shape[0])
    price = np.array([item[3] for item in items])
    for owner, column, distance in pairs:
        profit[owner] = 1 - distance - price[column]
    assert (price >= 0).all() and (profit >= -epsilon - 1e-9).all()
    assert (1 - costs - price[None, :] <= profit[:, None] + epsilon + 1e-9).all()
    return check_matching(pairs, costs)
