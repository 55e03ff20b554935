import random

import numpy as np
import pytest

from tablegap import (
    Roles,
    dataset_distance,
    difference_scale,
    distance_edges,
    match_rows,
    find_nearest_rows,
    numeric_distance,
    numeric_score,
    row_pairs,
)
from tablegap.operators.numeric_pairs import (
    numeric_partner_counts,
    pair_distance_quantiles,
)
from tests import brute_force
from tests.helpers import (
    INF,
    NAN,
    normalize_rows,
    create_case_tables,
    random_category,
    collect_by_key,
    measure,
    parametrize_plans,
    random_cases,
    settings,
)

ROLES = Roles(values=["v"], differences=["w"])
SCHEMA = "v int, w double"
PER_TRIAL_OPTIONS = {"id_col": "id", "by": ["trial"]}


def make_row(rng, variety):
    return random_category(rng, variety), measure(rng, variety)


def sized_cases(*sizes, variety=3):
    rng = random.Random(sum(map(sum, sizes)))
    return [
        tuple([make_row(rng, variety) for _ in range(size)] for size in pair)
        for pair in sizes
    ]


CASES = [
    *random_cases(make_row),
    *sized_cases((150, 130), (6, 120), (140, 8), (4, 90), (100, 5)),
    *sized_cases((60, 60), (50, 70), (30, 25), variety=50),
]
COSTS = [brute_force.numeric_costs(*case) for case in CASES]


def extract_pairs(rows):
    return [(row.id_a, row.id_b, row.distance) for row in rows]


@parametrize_plans("usual", "split")
def test_optimal_pairs_and_score_equal_brute_force(spark):
    a, b = create_case_tables(spark, CASES, SCHEMA)
    matches = collect_by_key(match_rows(a, b, ROLES, **PER_TRIAL_OPTIONS))
    scores = collect_by_key(dataset_distance(a, b, ROLES, by=["trial"]))
    for trial, costs in enumerate(COSTS):
        expected = brute_force.check_optimal(extract_pairs(matches[trial]), costs)
        assert (scores[trial][0].distance, scores[trial][0].matched) == (
            pytest.approx(expected),
            len(matches[trial]),
        )


@parametrize_plans("usual")
def test_matching_is_exact_when_problem_exceeds_task_limit(spark):
    cases = sized_cases((45, 38), (3, 4))
    with settings(spark, {"spark.tablegap.taskRows": 300}):
        matches = collect_by_key(
            match_rows(
                *create_case_tables(spark, cases, SCHEMA), ROLES, **PER_TRIAL_OPTIONS
            )
        )
    for trial, case in enumerate(cases):
        brute_force.check_optimal(
            extract_pairs(matches[trial]), brute_force.numeric_costs(*case)
        )


@pytest.mark.parametrize("tolerance", [0.0, 0.01, 0.3])
@parametrize_plans("usual")
def test_bounds_contain_optimum(spark, tolerance):
    scores = collect_by_key(
        numeric_score(
            *create_case_tables(spark, CASES, SCHEMA), "v", "w", tolerance, by=["trial"]
        )
    )
    for trial, costs in enumerate(COSTS):
        [score] = scores[trial]
        assert (
            0
            <= score.lower_bound
            <= score.distance
            <= score.upper_bound
            <= min(score.lower_bound + tolerance, 1)
        )
        assert (
            score.lower_bound - 1e-11
            <= brute_force.best_score(costs)
            <= score.upper_bound + 1e-11
        )
        if not tolerance:
            assert score.match_cost == pytest.approx(
                min(costs.shape) - brute_force.best_gain(1 - costs)
            )


@parametrize_plans("usual")
def test_replica_bounds_hold_for_keys_with_distinct_measures(spark):
    rng = random.Random(6)
    case = [(key, rng.uniform(0, 6)) for key in range(700)], [
        (key, rng.uniform(0, 9)) for key in [*range(400)] * 2
    ]
    tables = create_case_tables(spark, [case], SCHEMA)
    with settings(spark, {"spark.tablegap.pieceRows": 1000}):
        replica_score, range_score = (
            numeric_score(*tables, "v", "w", 0.1, replicas=use_replicas).first()
            for use_replicas in (True, False)
        )
    grid_score = numeric_score(*tables, "v", "w", tolerance=0.1).first()
    assert tuple(range_score) == pytest.approx(tuple(grid_score))
    assert (
        replica_score.lower_bound
        < grid_score.lower_bound
        <= brute_force.best_score(brute_force.numeric_costs(*case))
    )
    assert (
        grid_score.upper_bound
        < replica_score.upper_bound
        <= replica_score.lower_bound + 0.1
    )


@parametrize_plans("usual", "split")
def test_greedy_has_no_blocking_pairs(spark):
    matches = collect_by_key(
        match_rows(
            *create_case_tables(spark, CASES, SCHEMA),
            ROLES,
            algorithm="greedy",
            **PER_TRIAL_OPTIONS
        )
    )
    for trial, costs in enumerate(COSTS):
        brute_force.check_greedy(extract_pairs(matches[trial]), costs)


@parametrize_plans("distributed")
def test_greedy_matches_disjoint_ranges_in_task_sized_batches(spark):
    rng = random.Random(5)
    case = tuple(
        [(rng.randrange(60), rng.uniform(low, low + 20)) for _ in range(150)]
        for low in (0, 80)
    )
    matches = match_rows(
        *create_case_tables(spark, [case], SCHEMA),
        ROLES,
        algorithm="greedy",
        id_col="id"
    )
    brute_force.check_greedy(matches.collect(), brute_force.numeric_costs(*case))


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.625, 1.0])
@parametrize_plans("usual")
def test_distance_edges_returns_pairs_below_threshold(spark, threshold):
    edges = distance_edges(
        *create_case_tables(spark, CASES, SCHEMA),
        ROLES,
        threshold=threshold,
        **PER_TRIAL_OPTIONS
    )
    assert normalize_rows(edges) == normalize_rows(
        (trial, row, column, float(costs[row, column]))
        for trial, costs in enumerate(COSTS)
        for row, column in np.argwhere(costs < threshold).tolist()
    )


@parametrize_plans("usual")
def test_pairs_at_or_above_threshold_cost_one(spark):
    scores = collect_by_key(
        dataset_distance(
            *create_case_tables(spark, CASES, SCHEMA),
            ROLES,
            threshold=0.3,
            by=["trial"]
        )
    )
    for trial, costs in enumerate(COSTS):
        assert scores[trial][0].distance == pytest.approx(
            brute_force.best_score(np.where(costs < 0.3, costs, 1))
        )


@parametrize_plans("usual", "split")
def test_nearest_rows_break_ties_by_id_including_rounding_ties(spark):
    outlier_case = (
        [(1, float(40 - n)) for n in range(40)] + [(1, 1e300)],
        [(2, 3.0), (1, 17.5), (None, 0.0)],
    )
    shuffled = [(1, float(n * 37 % 200)) for n in range(200)]
    cases = [
        *CASES,
        outlier_case,
        ([*shuffled, (1, 2e17)], [(2, float(n)) for n in range(0, 200, 7)]),
    ]
    expected = [
        (trial, id_b, rank, id_a, distance)
        for trial, case in enumerate(cases)
        for id_b, column in enumerate(brute_force.numeric_costs(*case).T.tolist())
        for rank, (distance, id_a) in enumerate(
            sorted(zip(column, range(len(column))))[:3], 1
        )
        if distance < 1
    ]
    assert normalize_rows(
        find_nearest_rows(
            *create_case_tables(spark, cases, SCHEMA), "v", "w", "id", 3, ["trial"]
        )
    ) == normalize_rows(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.55])
@parametrize_plans("usual", "split")
def test_partner_counts_compare_distances_as_doubles(spark, threshold):
    """Check counts on a 0.1-step grid, where many distances are within rounding error of the threshold."""
    grid = [
        (key, step * 0.1 - 3.3) for step in range(101) for key in (step % 2, None)
    ] + [(1, NAN), (0, None)]
    costs = brute_force.numeric_costs(grid, grid)
    same_key = brute_force.same_key(grid, grid)
    counts = numeric_partner_counts(
        *create_case_tables(spark, [(grid, grid)], SCHEMA), "v", "w", "id", threshold
    )
    actual = np.array(sorted(counts.collect()))
    assert (actual[:, 1] == ((costs < threshold) & same_key).sum(axis=0)).all()
    assert (actual[:, 2] == ((costs < threshold) & ~same_key).sum(axis=0)).all()
    assert actual[:, 3] == pytest.approx(costs.mean(axis=0))


@parametrize_plans("usual")
def test_quantile_rank_error_is_within_half_a_percent(spark):
    [case] = sized_cases((150, 130))
    costs = brute_force.numeric_costs(*case)
    a, b = create_case_tables(spark, [case], SCHEMA)
    for percentile, distance in pair_distance_quantiles(
        a, b, "v", "w", [1, 25, 50, 90]
    ).collect():
        assert (
            100 * (costs < distance).mean() <= percentile + 0.5
            and 100 * (costs <= distance).mean() >= percentile - 0.5
        )
    assert normalize_rows(pair_distance_quantiles(a, b.limit(0), "v", "w", [50])) == [
        (50, None)
    ]


@parametrize_plans("usual", "split")
def test_numeric_distance_of_all_row_pairs_equals_brute_force(spark):
    [case] = sized_cases((20, 15))
    a, b = create_case_tables(spark, [case], SCHEMA)
    pairs = numeric_distance(
        row_pairs(a, b), "v", "w", difference_scale(a, b, "w").first().scale
    )
    expected = [
        (*index, float(cost))
        for index, cost in np.ndenumerate(brute_force.numeric_costs(*case))
    ]
    assert normalize_rows(pairs.select("id_n1", "id_n2", "distance")) == normalize_rows(
        expected
    )


@parametrize_plans("usual")
def test_scale_and_score_equal_hand_computed_values(spark):
    cases = {
        "null keys differ": (
            [(1, 0.0), (2, 4.0), (None, 8.0)],
            [(1, 2.0), (None, 8.0)],
            8,
            7 / 12,
        ),
        "the best partner has another key": (
            [(1, 0.0), (2, 8.0)],
            [(1, 8.0), (2, 0.0)],
            8,
            0.5,
        ),
        "no range": ([(1, 5.0)], [(2, 5.0)], 1, 0.5),
        "not the pooled range": ([(1, 0.0), (1, 10.0)], [(1, 4.0)], 6, 5 / 6),
        "nothing finite": ([(1, NAN), (1, INF)], [(1, 4.0)], None, 1),
    }
    a, b = create_case_tables(spark, list(cases.values()), SCHEMA)
    scales = collect_by_key(difference_scale(a, b, "w", ["trial"]))
    scores = collect_by_key(dataset_distance(a, b, ROLES, by=["trial"]))
    for trial, (name, (_, _, scale, distance)) in enumerate(cases.items()):
        assert (scales[trial][0].scale, scores[trial][0].distance) == (
            scale,
            pytest.approx(distance),
        ), name
