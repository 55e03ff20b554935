import random
from collections import Counter

import pytest

from tablegap import (
    approximate_matching,
    auction_prices,
    certain_matches,
    edge_components,
    greedy_matching,
    match_edges,
    matching_score,
    maximum_matching,
    optimal_matching,
    residual_edges,
)
from tablegap.matchers import auction_halls
from tablegap.matchers.auction import filter_contested_edges
from tablegap.matchers.edge_table import scoped_edges
from tablegap.matchers.optimal import with_gain
from tests import brute_force
from tests.helpers import (
    NAN,
    normalize_rows,
    create_df,
    collect_by_key,
    logged,
    parametrize_plans,
    settings,
)

SCHEMA = "id_a long, id_b long, distance double"
BY = ["trial"]


def random_graph(rng, num_ids, num_edges):
    levels = rng.choice([[0.5], [0, 0.25, 0.5, 0.75], [n / 100 for n in range(100)]])
    distances = levels * (60 // len(levels) + 1) + [
        None,
        NAN,
        -0.1,
        1.0,
        1.5,
        0.9999999,
    ]
    return [
        (rng.randrange(num_ids), rng.randrange(num_ids), rng.choice(distances))
        for _ in range(num_edges)
    ]


def path(length, distance_fn):
    return [((step + 1) // 2, step // 2, distance_fn(step)) for step in range(length)]


def small_graphs():
    rng = random.Random(1)
    graphs = [
        random_graph(rng, rng.randint(1, 12), rng.randint(1, 30)) for _ in range(60)
    ]
    return [
        *graphs,
        path(41, lambda step: step / 100),
        path(40, lambda _: 0.5),
        [(n, 0, 0.5) for n in range(30)],
    ]


def adversarial_graphs():
    """Build graphs whose ties and long paths resist local pruning, including a component of over 120 edges."""
    rng = random.Random(2)
    core_edges = [
        (rng.randrange(30), rng.randrange(28), rng.choice([0.5, 0.5, 0.5, 0.51]))
        for _ in range(170)
    ]
    tail_edges = [(30 + n, 28 + n, 0.5) for n in range(4)] + [
        (30 + n, n, 0.5) for n in range(4)
    ]
    return [core_edges + tail_edges, path(5, lambda _: 0.2)]


GRAPHS = {"small": small_graphs(), "stubborn": adversarial_graphs()}


def build_graph_inputs(spark, plan):
    """Return the edge lists as one DataFrame keyed by `trial` (null for the first), plus their cost matrices."""
    edge_lists = GRAPHS["stubborn" if plan == "distributed" else "small"]
    rows = [
        (*edge, trial or None)
        for trial, edges in enumerate(edge_lists)
        for edge in edges
    ]
    return create_df(spark, rows, f"{SCHEMA}, trial int"), [
        brute_force.build_cost_matrix(edges) for edges in edge_lists
    ]


def run_matcher_per_trial(matcher, spark, plan):
    edges_df, cost_matrices = build_graph_inputs(spark, plan)
    matches = collect_by_key(matcher(edges_df, by=BY))
    return [
        ([(r.id_a, r.id_b, r.distance) for r in matches[n or None]], costs)
        for n, costs in enumerate(cost_matrices)
    ]


@parametrize_plans("usual", "split", "distributed")
def test_optimal_matching_equals_brute_force(spark, plan):
    for pairs, costs in run_matcher_per_trial(optimal_matching, spark, plan):
        brute_force.check_optimal(pairs, costs)


@parametrize_plans("usual", "split", "distributed")
def test_greedy_matching_has_no_blocking_pairs(spark, plan):
    for pairs, costs in run_matcher_per_trial(greedy_matching, spark, plan):
        brute_force.check_greedy(pairs, costs)


@parametrize_plans("usual", "split", "distributed")
def test_maximum_matching_has_maximum_cardinality(spark, plan):
    for pairs, costs in run_matcher_per_trial(maximum_matching, spark, plan):
        brute_force.check_matching(pairs, costs)
        assert len(pairs) == brute_force.best_gain(costs < 1)


@parametrize_plans("usual", "split", "distributed")
def test_certain_matches_equal_essential_edges(spark, plan):
    for pairs, costs in run_matcher_per_trial(certain_matches, spark, plan):
        brute_force.check_matching(pairs, costs)
        assert {pair[:2] for pair in pairs} == brute_force.find_essential_edges(costs)


@parametrize_plans("usual", "split", "distributed")
def test_auction_prices_are_envy_free_within_epsilon(spark, plan):
    edges_df, cost_matrices = build_graph_inputs(spark, plan)
    prices = collect_by_key(auction_prices(edges_df, 0.001, BY))
    for trial, costs in enumerate(cost_matrices):
        brute_force.check_auction(prices[trial or None], costs, 0.001)


@parametrize_plans("split")
def test_reserve_prices_split_giant_component(spark):
    rng = random.Random(5)
    edges = [(n, n, rng.randrange(30) / 100) for n in range(300) if n % 10]
    edges += [
        (n % 300, rng.randrange(300), rng.randrange(20, 100) / 100) for n in range(750)
    ]
    edges_df = create_df(spark, edges, SCHEMA)

    def max_component_size(edge_list):
        return max(
            Counter(brute_force.find_connected_components(edge_list).values()).values()
        )

    contested_edges = (
        filter_contested_edges(with_gain(scoped_edges(edges_df)))
        .select("id_a", "id_b")
        .collect()
    )
    assert max_component_size(edges) > 550 and max_component_size(contested_edges) < 100
    brute_force.check_auction(
        auction_prices(edges_df).collect(),
        brute_force.build_cost_matrix(edges),
        1 / 301,
    )


@pytest.mark.parametrize("lots", [20, 80])
@parametrize_plans("usual")
def test_auction_pass_count_is_bounded_regardless_of_bid_count(spark, lots):
    # With one more bidder than lots, every lot's owner is outbid repeatedly before a bidder drops out.
    edges = [(a, b, 0.5) for a in range(lots + 1) for b in range(lots)]
    limits = {
        f"spark.tablegap.{name}": len(edges) // 2 for name in ("taskRows", "pieceRows")
    }
    with settings(spark, limits), logged(auction_halls) as passes:
        prices = auction_prices(create_df(spark, edges, SCHEMA)).collect()
    brute_force.check_auction(
        prices, brute_force.build_cost_matrix(edges), 1 / (lots + 2)
    )
    assert 0 < len(passes) <= 12


@parametrize_plans("distributed")
def test_auction_handles_lot_with_more_bidders_than_task_limit(spark):
    edges = [(a, 0, 0.1) for a in range(300)] + [(0, 1, 0.9)]
    prices = auction_prices(create_df(spark, edges, SCHEMA), 0.01).collect()
    brute_force.check_auction(prices, brute_force.build_cost_matrix(edges), 0.01)


@parametrize_plans("distributed")
def test_greedy_matching_is_independent_of_row_order_and_plan(spark):
    edges = GRAPHS["stubborn"][0] + [
        (a + 100, b + 100, d) for a, b, d in path(300, lambda step: step / 1000)
    ]
    expected_df = greedy_matching(create_df(spark.newSession(), edges, SCHEMA))
    assert normalize_rows(
        greedy_matching(create_df(spark, edges[::-1], SCHEMA).repartition(3))
    ) == normalize_rows(expected_df)


@pytest.mark.parametrize("tolerance", [0.01, 0.1])
@parametrize_plans("usual")
def test_approximate_matching_lower_bound_is_within_tolerance(spark, tolerance):
    rng = random.Random(4)
    edges = [
        (n % 150, rng.randrange(140), rng.randrange(100) / 100) for n in range(500)
    ]
    costs = brute_force.build_cost_matrix(edges)
    result = approximate_matching(create_df(spark, edges, SCHEMA), tolerance)
    assert brute_force.check_matching(result.matches.collect(), costs) == pytest.approx(
        result.distance
    )
    assert (
        result.distance - tolerance
        <= result.lower_bound
        <= brute_force.best_score(costs) + 1e-9
    )


@parametrize_plans("usual", "split")
def test_connected_components_handle_long_paths(spark):
    edges = path(90, lambda _: 0.1) + [
        (-(2**63), 2**63 - 1, 0.0),
        (500, 0, 1.0),
        (600, 700, 0.2),
        (700, 600, 0.2),
    ]
    expected = brute_force.find_connected_components(
        edge for edge in edges if edge[2] < 1
    )
    assert normalize_rows(
        edge_components(create_df(spark, edges, SCHEMA))
    ) == normalize_rows((*node, component) for node, component in expected.items())


@pytest.mark.parametrize(
    ("edges", "greedy", "optimal"),
    [
        ([(0, 0, 0.1), (0, 1, 0.2), (1, 0, 0.2), (1, 1, 0.9)], 0.5, 0.2),
        ([(0, 0, 0.0), (0, 1, 0.1), (1, 0, 0.1)], 0.5, 0.1),
        ([], 1.0, 1.0),
    ],
    ids=["closest_first_loses", "a_perfect_edge_is_not_always_best", "no_edges"],
)
@parametrize_plans("usual")
def test_match_edges_selects_matcher_by_name(spark, edges, greedy, optimal):
    edges_df = create_df(spark, edges, SCHEMA)
    scores = {
        name: matching_score(match_edges(edges_df, name), 2).first().distance
        for name in ("Greedy", "HUNGARIAN", "auction")
    }
    assert (scores["Greedy"], scores["HUNGARIAN"]) == pytest.approx((greedy, optimal))
    assert optimal - 1e-9 <= scores["auction"] <= optimal + 1 / 3


@parametrize_plans("usual")
def test_residual_edges_use_separate_id_space_per_side(spark):
    edges_df = create_df(
        spark, [(1, 2, 0.0), (1, 3, 0.1), (4, 2, 0.2), (2, 1, 0.3)], SCHEMA
    )
    assert normalize_rows(
        residual_edges(edges_df, edges_df.filter("distance = 0"))
    ) == [(2, 1, 0.3)]
