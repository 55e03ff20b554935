"""Tests that row auctions between two tables produce prices that certify the matching, for every metric."""

import random

import numpy as np
import pytest

from tablegap import Roles, auction_rows, dataset_distance, match_rows
from tablegap.graph import two_level_flow
from tests import brute_force
from tests.helpers import (
    create_case_tables,
    random_category,
    collect_by_key,
    logged,
    measure,
    parametrize_plans,
    random_cases,
    settings,
)

VALUE = Roles(["v", "w"])
LABEL = Roles(["v"], matches=["w"])
NUMERIC = Roles(["v"], differences=["w"])
CATEGORICAL_CASES = random_cases(
    lambda rng, cardinality: (
        random_category(rng, cardinality),
        random_category(rng, min(cardinality, 5)),
    )
)
NUMERIC_CASES = random_cases(
    lambda rng, cardinality: (
        random_category(rng, cardinality),
        measure(rng, cardinality),
    ),
    80,
    120,
)


def check_auction_results(spark, cases, roles, cost_fn, epsilon=None, promised=None):
    tables = create_case_tables(
        spark, cases, "v int, w double" if roles is NUMERIC else "v int, w int"
    )
    results = collect_by_key(
        auction_rows(*tables, roles, epsilon=epsilon, id_col="id", by=["trial"])
    )
    for trial, case in enumerate(cases):
        costs = cost_fn(*case)
        tolerance = (
            promised if promised is not None else epsilon or 1 / (max(costs.shape) + 1)
        )
        score = brute_force.check_row_prices(
            [row[1:] for row in results[trial]], costs, tolerance
        )
        assert -1e-9 <= score - brute_force.best_score(costs) <= tolerance + 1e-9


@parametrize_plans("usual", "split")
def test_value_metric_prices_are_optimal(spark):
    check_auction_results(
        spark, CATEGORICAL_CASES, VALUE, brute_force.value_costs, promised=0
    )


@pytest.mark.parametrize("piece_rows", [20, 50_000])
@parametrize_plans("usual")
def test_handles_reassignment_chains_and_skewed_values(spark, piece_rows):
    rng = random.Random(1)
    sparse = tuple(
        [(rng.randrange(60), rng.randrange(60)) for _ in range(size)]
        for size in (110, 100)
    )
    chain = [(step, step) for step in range(1, 7)], [
        (step, step + 1) for step in range(6)
    ]
    skewed = [(0, value) for value in range(301)], [
        (0, -value) for value in range(1, 301)
    ]
    with settings(spark, {"spark.tablegap.pieceRows": piece_rows}):
        check_auction_results(
            spark, [sparse, chain, skewed], VALUE, brute_force.value_costs, promised=0
        )


@parametrize_plans("usual")
def test_labels_are_aligned_before_auction(spark):
    check_auction_results(
        spark,
        CATEGORICAL_CASES,
        LABEL,
        lambda a, b: brute_force.value_costs(*brute_force.align_labels(a, b)),
        promised=0,
    )


@pytest.mark.parametrize("epsilon", [None, 0.3, 1e-9])
@parametrize_plans("usual")
def test_numeric_metric_prices_are_epsilon_optimal(spark, epsilon):
    check_auction_results(
        spark, NUMERIC_CASES, NUMERIC, brute_force.numeric_costs, epsilon
    )


@parametrize_plans("usual")
def test_range_partitioned_numeric_auction_is_epsilon_optimal(spark):
    rng = random.Random(2)
    sizes = [
        (num_keys, row_counts)
        for num_keys in (2, 60)
        for row_counts in ((350, 300), (300, 350), (500, 40))
    ]
    cases = [
        [
            [(random_category(rng, num_keys), measure(rng, 9)) for _ in range(size)]
            for size in row_counts
        ]
        for num_keys, row_counts in sizes
    ]
    with settings(spark, {"spark.tablegap.pieceRows": 240}):
        check_auction_results(spark, cases, NUMERIC, brute_force.numeric_costs)


@parametrize_plans("usual")
def test_unambiguous_pairs_skip_two_level_flow_when_prices_are_not_needed(spark):
    rng = random.Random(3)
    a = [(key, rng.uniform(0, 100)) for key in range(300)]
    b = [
        (rng.choice([key] * 5 + [None]), value + rng.uniform(-1, 1))
        for key, value in a[:280]
    ]
    tables = create_case_tables(spark, [(a, b)], "v int, w double")
    costs = brute_force.numeric_costs(a, b)
    with settings(spark, {"spark.tablegap.pieceRows": 240}), logged(
        two_level_flow
    ) as iterations:
        pairs = match_rows(*tables, NUMERIC, algorithm="auction", id_col="id").collect()
    assert not iterations
    assert (
        -1e-9
        <= brute_force.check_matching(pairs, costs) - brute_force.best_score(costs)
        <= 1 / 301
    )


@parametrize_plans("usual")
def test_auction_algorithm_returns_approximate_distance(spark):
    tables = create_case_tables(spark, NUMERIC_CASES, "v int, w double")
    scores = collect_by_key(
        dataset_distance(*tables, NUMERIC, algorithm="Auction", by=["trial"])
    )
    optimal_scores = [
        brute_force.best_score(brute_force.numeric_costs(*case))
        for case in NUMERIC_CASES
    ]
    optimality_gaps = (
        np.array([scores[trial][0].distance for trial in range(len(NUMERIC_CASES))])
        - optimal_scores
    )
    assert optimality_gaps.min() > -1e-9 and 1e-9 < optimality_gaps.max() <= 1 / 121


def test_rejects_invalid_arguments(spark):
    a, b = create_case_tables(spark, CATEGORICAL_CASES[:1], "v int, w int")
    for arguments in (
        (a, None, VALUE),
        (a, b.drop("id"), VALUE),
        (a, b, VALUE, None, 0),
    ):
        with pytest.raises(ValueError):
            auction_rows(*arguments)
