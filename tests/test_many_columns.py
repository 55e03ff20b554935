import random
from collections import Counter

import numpy as np
import pytest

from tablegap import Roles, mixed_distance, wide_edges
from tablegap.functions.keys import node_key
from tablegap.graph.market import UNIT
from tablegap.operators.pools import ColumnLayout
from tablegap.operators.sure_pairs import extract_forced_pairs
from tests import brute_force
from tests.helpers import (
    NAN,
    normalize_rows,
    create_case_tables,
    random_category,
    create_df,
    collect_by_key,
    measure,
    parametrize_plans,
)

COLUMNS = ["p", "q", "r", "s", "t"]


def wide_case():
    """Generate two sides with random rows, duplicates of one row, and rows that differ in at most two columns."""
    rng = random.Random(9)

    def generate_rows(size):
        rows = [
            (
                *(random_category(rng, 3) for _ in range(4)),
                rng.choice([None, NAN, 0.0, -0.0, 1.5]),
            )
            for _ in range(size)
        ]
        similar_rows = [
            (rng.randrange(20), rng.randrange(20), 7, 7, 7.0) for _ in range(size)
        ]
        return rows + similar_rows + [(0, 0, 0, 0, 0.0)] * (size // 6)

    return generate_rows(70), generate_rows(55)


@parametrize_plans("usual", "split")
def test_wide_edges_are_complete_and_unique(spark):
    case = wide_case()
    diff_counts = brute_force.differing(*case)
    edges = wide_edges(
        *create_case_tables(spark, [case], "p int, q int, r int, s int, t double"),
        COLUMNS,
        "id",
        2,
    )
    assert normalize_rows(edges) == normalize_rows(
        (i, j, float(diff_counts[i, j] / 5))
        for i, j in np.argwhere(diff_counts <= 2).tolist()
    )


@pytest.mark.parametrize("max_differing", [0, 2, None])
@parametrize_plans("usual")
def test_wide_score_equals_brute_force(spark, max_differing):
    case = wide_case()
    diff_counts = brute_force.differing(*case)
    costs = (
        diff_counts / 5
        if max_differing is None
        else np.where(diff_counts <= max_differing, diff_counts / 5, 1)
    )
    a, b = create_case_tables(spark, [case], "p int, q int, r int, s int, t double")
    score = mixed_distance(a, b, Roles(values=COLUMNS), max_differing).first()
    assert (
        score.lower_bound
        == score.distance
        == score.upper_bound
        == pytest.approx(brute_force.best_score(costs))
    )


@parametrize_plans("usual")
def test_twelve_column_score_is_exact_without_threshold(spark):
    rng = random.Random(10)
    columns = [f"v{i}" for i in range(12)]
    case = [
        [tuple(random_category(rng, 1 + i % 4) for i in range(12)) for _ in range(size)]
        for size in (30, 24)
    ]
    a, b = create_case_tables(
        spark, [case], ", ".join(f"{name} int" for name in columns)
    )
    expected = brute_force.best_score(brute_force.differing(*case) / 12)
    assert mixed_distance(
        a, b, Roles(values=columns)
    ).first().distance == pytest.approx(expected)


@parametrize_plans("usual")
def test_zero_tolerance_is_exact_up_to_rounding(spark):
    rng = random.Random(14)
    case = [
        [(random_category(rng, 3), measure(rng, 5)) for _ in range(size)]
        for size in (30, 24)
    ]
    gaps = np.nan_to_num(
        brute_force.scaled_differences(*([row[1] for row in side] for side in case)),
        nan=1,
    )
    expected = brute_force.best_score(
        (brute_force.differing(*([row[:1] for row in side] for side in case)) + gaps)
        / 2
    )
    score = mixed_distance(
        *create_case_tables(spark, [case], "p int, s double"),
        Roles(["p"], [], ["s"]),
        tolerance=0,
    ).first()
    assert score[3:] == pytest.approx([expected] * 3, abs=1e-11)


@parametrize_plans("usual")
def test_pairing_identical_rows_is_not_always_optimal(spark):
    a, b = create_case_tables(
        spark, [([(0, 0, 0), (1, 0, 0)], [(0, 0, 0), (0, 2, 0)])], "p int, q int, r int"
    )
    assert mixed_distance(
        a, b, {"values": [0, 1, 2]}, max_differing=1
    ).first().distance == pytest.approx(1 / 3)


@pytest.mark.parametrize("tolerance", [0.001, 0.05])
@parametrize_plans("usual")
def test_mixed_role_bounds_contain_optimum(spark, tolerance):
    rng = random.Random(13)
    a, b = (
        [
            (
                random_category(rng, 15),
                random_category(rng, 2),
                random_category(rng, 4),
                measure(rng, 5),
                measure(rng, 2),
            )
            for _ in range(size)
        ]
        for size in (50, 40)
    )
    b += a[:15]
    aligned = brute_force.align_labels(
        *([(row[0], row[2]) for row in side] for side in (a, b))
    )
    total_costs = brute_force.differing(*aligned) + brute_force.differing(
        *([row[1:2] for row in side] for side in (a, b))
    )
    for column in (3, 4):
        total_costs = total_costs + np.nan_to_num(
            brute_force.scaled_differences(
                *([row[column] for row in side] for side in (a, b))
            ),
            nan=1,
        )
    roles = Roles(values=["p", "q"], matches=["r"], differences=["s", "t"])
    tables = create_case_tables(
        spark, [(a, b)], "p int, q int, r int, s double, t double"
    )
    score = mixed_distance(*tables, roles, tolerance=tolerance).first()
    assert (
        score.distance - tolerance
        <= score.lower_bound
        <= brute_force.best_score(total_costs / 5)
    )
    assert (
        score.distance + tolerance
        >= score.upper_bound
        >= brute_force.best_score(total_costs / 5)
    )


def make_corrupted_case(rng, steps):
    """Generate random rows and a noisy copy with about a third of its fields resampled.

    Each row has two high-cardinality values, one low-cardinality value and a grid point.
    """

    def random_row():
        return (
            random_category(rng, 30),
            random_category(rng, 8),
            random_category(rng, 2),
            random_category(rng, steps + 1),
        )

    a = [random_row() for _ in range(rng.randint(1, 8))]
    b = [
        tuple(rng.choice([old, old, new]) for old, new in zip(row, random_row()))
        for row in a
        if rng.random() < 0.9
    ]
    return a + a[: rng.randrange(3)], b + b[: rng.randrange(3)]


def best_grid_gain(a, b, steps):
    def pair_gain(row_a, row_b):
        similarity = (
            0 if None in (row_a[3], row_b[3]) else 1 - abs(row_a[3] - row_b[3]) / steps
        )
        return (sum(x == y for x, y in zip(row_a[:3], row_b)) + similarity) / 4

    return (
        brute_force.best_gain(
            np.array([[pair_gain(row_a, row_b) for row_b in b] for row_a in a])
        )
        if a and b
        else 0
    )


@parametrize_plans("usual")
def test_forced_pairs_preserve_optimum_and_reduce_problem_size(spark):
    rng = random.Random(3)
    layout = ColumnLayout(["p", "q", "r"], ["s"], 10)
    cases = [make_corrupted_case(rng, layout.steps) for _ in range(400)]
    rows = [
        (scope, *row, sign > 0, sign * copies)
        for scope, case in enumerate(cases)
        for sign, side in zip((1, -1), case)
        for row, copies in Counter(side).items()
    ]
    groups = create_df(
        spark, rows, "scope int, p int, q int, r int, s long, is_a boolean, supply long"
    )
    groups = groups.withColumn("node", node_key("is_a", *layout.columns))
    forced_pairs, remaining = extract_forced_pairs(groups, layout)
    forced_pairs, remaining = [
        pair for df in forced_pairs for pair in df.collect()
    ], collect_by_key(remaining, "scope").values()

    def expand_side(scope_rows, is_a):
        return [
            (row.p, row.q, row.r, row.s)
            for row in scope_rows
            if row.is_a == is_a
            for _ in range(abs(row.supply))
        ]

    total_gain = sum(pair.pairs * (1 - pair.cost / UNIT) for pair in forced_pairs)
    total_gain += sum(
        best_grid_gain(
            expand_side(scope_rows, True), expand_side(scope_rows, False), layout.steps
        )
        for scope_rows in remaining
    )
    assert total_gain == pytest.approx(
        sum(best_grid_gain(*case, layout.steps) for case in cases), abs=1e-9
    )
    assert sum(pair.pairs for pair in forced_pairs) > sum(len(b) for _, b in cases) / 3
