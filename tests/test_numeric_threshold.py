"""Tests for numeric matching with a threshold, which avoids materializing pairwise edges."""

import random

import numpy as np
import pytest

from tablegap import Roles, match_rows
from tablegap.operators.numeric_matching import POSITIONS
from tablegap.operators.numeric_threshold import (
    max_matching_measure,
    build_threshold_network,
)
from tablegap.plans.staging import stage
from tests import brute_force
from tests.helpers import (
    create_case_tables,
    random_category,
    collect_by_key,
    measure,
    parametrize_plans,
    random_cases,
)

ROLES = Roles(values=["v"], differences=["w"])


def tenths(seed):
    """Generate a case on a 0.1-step grid, where many distances are within rounding error of the threshold."""
    rng = random.Random(seed)
    endpoints = [(0, -0.3), (0, 0.7)]
    return tuple(
        [(rng.randrange(3), rng.randrange(11) * 0.1 - 0.3) for _ in range(5)]
        + [endpoint]
        for endpoint in endpoints
    )


# In the last case, pairing the two identical rows would leave the outer rows too far apart to match.
CASES = [
    *random_cases(
        lambda rng, variety: (random_category(rng, variety), measure(rng, variety)),
        50,
        60,
    ),
    *map(tenths, range(40)),
    ([(1, 0.0), (1, 1.0), (2, 9.0)], [(1, 1.0), (1, 2.0), (2, 0.0)]),
]


@pytest.mark.parametrize("algorithm", ["hungarian", "auction"])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.55, 0.9])
@parametrize_plans("usual")
def test_finds_best_matching_below_threshold(spark, threshold, algorithm):
    tables = create_case_tables(spark, CASES, "v int, w double")
    matches = collect_by_key(
        match_rows(
            *tables,
            ROLES,
            algorithm=algorithm,
            threshold=threshold,
            id_col="id",
            by=["trial"],
        )
    )
    for trial, case in enumerate(CASES):
        costs = brute_force.numeric_costs(*case)
        costs = np.where(costs < threshold, costs, 1)
        optimality_gap = brute_force.check_matching(
            [row[1:] for row in matches[trial]], costs
        ) - brute_force.best_score(costs)
        assert (
            -1e-11
            <= optimality_gap
            <= (1e-11 if algorithm == "hungarian" else 1 / (max(costs.shape) + 1))
        )


@pytest.mark.parametrize("same_key", [True, False])
def test_max_matching_measure_is_largest_double_within_threshold(same_key):
    measures = np.array([-1e300, -3.3, -0.7, -0.0, 0.0, 5e-324, 0.1, 1e17])
    scale = 7.0
    upper_bounds = max_matching_measure(measures, scale, same_key, 0.55)
    for candidates, should_match in (
        (upper_bounds, True),
        (np.nextafter(upper_bounds, np.inf), False),
    ):
        gap = (candidates - measures) / scale
        assert (((gap if same_key else (1 + gap) / 2) < 0.55) == should_match).all()
    assert (max_matching_measure(measures, scale, False, 0.5) < measures).all()


@pytest.mark.parametrize("threshold", [0.5, 0.9])
@parametrize_plans("usual")
def test_network_size_is_linear_in_row_count(spark, threshold):
    def count_arcs(num_rows):
        groups = spark.range(num_rows).selectExpr(
            *(
                "true AS scope",
                "id % 3 AS x",
                "id % 2 = 0 AS is_a",
                "if(is_a, 1L, -1L) AS surplus",
                "1D AS scale",
            ),
            f"id / {num_rows} AS measure",
            f"bigint(measure * {POSITIONS}) AS y",
        )
        return build_threshold_network(stage(groups), threshold).count()

    small_count = count_arcs(600)
    large_count = count_arcs(6000)
    assert (
        large_count == pytest.approx(10 * small_count, rel=0.03)
        and large_count < 14 * 6000
    )
