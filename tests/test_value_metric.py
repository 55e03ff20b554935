import random

import numpy as np
import pytest

from tablegap import Roles, dataset_distance, distance_edges, match_rows
from tablegap.operators.sides import union_sides
from tablegap.operators.value_pairs import ClosestRows, pair_histogram, partner_counts
from tests import brute_force
from tests.helpers import (
    NAN,
    normalize_rows,
    create_case_tables,
    random_category,
    create_df,
    collect_by_key,
    parametrize_plans,
    random_cases,
)

ROLES = Roles(values=["v", "w"])
PER_TRIAL_OPTIONS = {"id_col": "id", "by": ["trial"]}
CASES = random_cases(
    lambda rng, cardinality: (
        random_category(rng, cardinality),
        random_category(rng, cardinality),
    )
)


def extract_pairs(rows):
    return [(row.id_a, row.id_b, row.distance) for row in rows]


def equivalent_id_cases(swap_columns: bool) -> list:
    """Generate cases with many repeated ids and few classes, so most ids share their class counts with another id."""
    rng = random.Random(7)

    def generate_rows():
        rows = [
            (record_id, rng.randrange(3))
            for record_id in range(60)
            for _ in range(rng.choice([0, 1, 1, 2, 3]))
        ]
        return [row[::-1] for row in rows] if swap_columns else rows

    return [(generate_rows(), generate_rows()) for _ in range(8)]


@pytest.mark.parametrize(
    "cases",
    [CASES + equivalent_id_cases(False), equivalent_id_cases(True)],
    ids=["mixed", "many_second_values"],
)
@parametrize_plans("usual", "split")
def test_optimal_pairs_and_score_equal_brute_force(spark, cases):
    a, b = create_case_tables(spark, cases, "v int, w int")
    matches = collect_by_key(match_rows(a, b, ROLES, **PER_TRIAL_OPTIONS))
    scores = collect_by_key(dataset_distance(a, b, ROLES, by=["trial"]))
    for trial, case in enumerate(cases):
        optimal_score = brute_force.check_optimal(
            extract_pairs(matches[trial]), brute_force.value_costs(*case)
        )
        [score] = scores[trial]
        assert (score.rows_a, score.rows_b, score.matched) == (
            *map(len, case),
            len(matches[trial]),
        )
        assert score.distance == pytest.approx(optimal_score)


@parametrize_plans("usual", "split")
def test_greedy_matching_has_no_blocking_pairs(spark):
    a, b = create_case_tables(spark, CASES, "v int, w int")
    matches = collect_by_key(
        match_rows(a, b, ROLES, algorithm="GREEDY", **PER_TRIAL_OPTIONS)
    )
    scores = collect_by_key(
        dataset_distance(a, b, ROLES, algorithm="greedy", by=["trial"])
    )
    for trial, case in enumerate(CASES):
        score = brute_force.check_greedy(
            extract_pairs(matches[trial]), brute_force.value_costs(*case)
        )
        assert scores[trial][0].distance == pytest.approx(score)


@parametrize_plans("distributed")
def test_oversized_component_is_matched_optimally(spark):
    rng = random.Random(3)
    case = tuple(
        [(rng.randrange(30), rng.randrange(30)) for _ in range(170)] for _ in "ab"
    )
    matches = match_rows(
        *create_case_tables(spark, [case], "v int, w int"), ROLES, id_col="id"
    )
    brute_force.check_optimal(matches.collect(), brute_force.value_costs(*case))


@pytest.mark.parametrize("threshold", [0.5, 1.0])
@parametrize_plans("usual", "split")
def test_distance_edges_returns_pairs_below_threshold(spark, threshold):
    edges = distance_edges(
        *create_case_tables(spark, CASES, "v int, w int"),
        ROLES,
        threshold=threshold,
        **PER_TRIAL_OPTIONS
    )
    costs = [brute_force.value_costs(*case) for case in CASES]
    assert normalize_rows(edges) == normalize_rows(
        (trial, row, column, float(cost[row, column]))
        for trial, cost in enumerate(costs)
        for row, column in np.argwhere(cost < threshold).tolist()
    )


@parametrize_plans("usual")
def test_threshold_of_one_half_keeps_only_exact_matches(spark):
    a, b = create_case_tables(
        spark, [([(1, 1), (1, 1), (2, 2)], [(1, 1), (2, 3)])], "v int, w int"
    )
    score = dataset_distance(a, b, ROLES, threshold=0.5).first()
    assert (score.matched, score.distance, score.matched_distance) == (
        1,
        pytest.approx(2 / 3),
        0,
    )


@parametrize_plans("usual")
def test_pair_counts_and_closest_rows_equal_brute_force(spark):
    case = max(
        CASES,
        key=lambda case: len(set(case[0]))
        * len(set(case[1]))
        * len(set(case[0]) & set(case[1])),
    )
    costs = brute_force.value_costs(*case)
    a, b = create_case_tables(spark, [case], "v int, w int")
    rows = union_sides(a, b, x="v", y="w", id="id")
    assert normalize_rows(pair_histogram(rows)) == [
        (n, n / 2, (costs == n / 2).sum()) for n in range(3)
    ]
    assert normalize_rows(partner_counts(rows).drop("scope")) == normalize_rows(
        (position, int((row == 0).sum()), int((row == 0.5).sum()))
        for position, row in enumerate(costs)
    )
    for result in ClosestRows.of(a, "v", "w", "id").look_up(b).collect():
        closest_ids = np.flatnonzero(
            (costs[:, result.id] == result.distance) & (result.distance < 1)
        ).tolist()
        assert result.distance == costs[:, result.id].min()
        assert (result.candidates, result.id_a) == (
            len(closest_ids),
            min(closest_ids, default=None),
        )


@parametrize_plans("usual", "split")
def test_nested_values_distinguish_nulls_by_position(spark):
    lists = [None, [], [None], ["x", None], [None, "x"], ["x"], ["null"]]
    structs = [
        None,
        {"p": None, "q": None},
        {"p": 1.0, "q": None},
        {"p": None, "q": 1.0},
        {"p": NAN, "q": 0.0},
    ]
    cases = random_cases(
        lambda rng, _: (rng.choice(lists), rng.choice(structs)), count=30, most=8
    )
    a, b = create_case_tables(
        spark, cases, "v array<string>, w struct<p: double, q: double>"
    )
    scores = collect_by_key(dataset_distance(a, b, ROLES, by=["trial"]))
    for trial, case in enumerate(cases):
        assert scores[trial][0].distance == pytest.approx(
            brute_force.best_score(brute_force.value_costs(*case))
        )


@parametrize_plans("usual")
def test_handles_duplicates_nulls_and_unequal_sizes(spark):
    a = create_df(
        spark,
        [("a", "x"), ("a", "x"), ("b", None), ("c", "y"), ("d", "z")],
        "v string, w string",
    )
    b = create_df(
        spark,
        [("a", "x"), ("b", None), ("c", "w"), ("e", "q")],
        "`first.name` string, `w w` string",
    )
    roles = {"values": [0, 1]}
    assert normalize_rows(distance_edges(a, b, roles)) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 0),
        (3, 2, 0.5),
    ]
    assert normalize_rows(dataset_distance(a, b, roles, cols=[1, 0])) == normalize_rows(
        [(5, 4, 5, 3, 2, 0.5, 1 / 6)]
    )
