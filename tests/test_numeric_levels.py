"""Tests that presolving pairs within each key preserves the optimum."""

import random

import numpy as np
import pytest

from tablegap import Roles, match_rows
from tablegap.graph.lines_in_task import CROSSING_COST
from tablegap.operators.numeric_levels import presolve_within_keys
from tablegap.plans.staging import stage
from tests import brute_force
from tests.helpers import (
    create_case_tables,
    random_category,
    create_df,
    collect_by_key,
    parametrize_plans,
    settings,
)


def spread_case(rng):
    num_keys = rng.choice([1, 3, 12])
    max_value = rng.choice([5, 30, 60, 100])
    a, b = (
        [
            (random_category(rng, num_keys), float(rng.randint(0, max_value)))
            for _ in range(rng.randint(5, 60))
        ]
        for _ in "ab"
    )
    return [*a, (None, 0.0)], [*b, (None, 100.0)]


@parametrize_plans("usual")
def test_matches_stay_optimal_after_presolve(spark):
    rng = random.Random(31)
    cases = [spread_case(rng) for _ in range(150)]
    tables = create_case_tables(spark, cases, "v int, w double")
    roles = Roles(values=["v"], differences=["w"])
    with settings(spark, {"spark.tablegap.pieceRows": 300}):
        matches = collect_by_key(match_rows(*tables, roles, id_col="id", by=["trial"]))
    for trial, case in enumerate(cases):
        brute_force.check_optimal(
            [row[1:] for row in matches[trial]], brute_force.numeric_costs(*case)
        )


@parametrize_plans("usual")
def test_presolve_fully_matches_balanced_key_with_narrow_range(spark):
    rng = random.Random(32)
    surplus = [1, -1] * 200 + [5000, -5000]
    positions = rng.sample(range(CROSSING_COST // 3), 402)
    cells = create_df(
        spark,
        [(0, 7, *cell) for cell in zip(positions, surplus)],
        "scope int, x int, y long, surplus long",
    )
    presolved = presolve_within_keys(stage(cells)).collect()
    a, b = (
        np.sort(np.repeat(positions, (sign * np.array(surplus)).clip(0)))
        for sign in (1, -1)
    )
    assert all(cell.paired == cell.surplus for cell in presolved)
    assert sum(cell.gaps for cell in presolved) == pytest.approx(
        abs(a - b).sum(), rel=1e-12
    )
