"""Test that sparse networks too large for one task are solved exactly in a near-constant number of iterations."""

import numpy as np
import pytest

from tablegap import optimal_matching
from tablegap.graph import islands
from tablegap.graph.flow import min_cost_flow
from tablegap.graph.market import UNIT, Arcs, trading_nodes
from tablegap.graph.price_phases import clear_market
from tests import brute_force
from tests.helpers import create_df, logged, parametrize_plans, settings

ARCS_SCHEMA = "scope int, src binary, dst binary, cost long, capacity long, src_supply long, dst_supply long"


def random_network(seed, node_count, arc_count):
    """Generate a network of sources, sinks and junctions with cycles, parallel arcs, ties and tight capacities."""
    rng = np.random.default_rng(seed)
    endpoints = rng.integers(node_count, size=(2, arc_count))
    cost = rng.integers(12, size=arc_count) * (UNIT // 20)
    capacity = rng.integers(1, 4, size=arc_count)
    return Arcs(
        *endpoints, cost, capacity, np.zeros(arc_count, np.int64)
    ), rng.integers(-2, 3, size=node_count)


def create_arc_table(spark, arcs, supply):
    rows = zip(
        *(column.tolist() for column in (*arcs[:4], supply[arcs.src], supply[arcs.dst]))
    )
    return create_df(
        spark,
        [(0, b"%d" % src, b"%d" % dst, *rest) for src, dst, *rest in rows],
        ARCS_SCHEMA,
    )


def satisfies_optimality_conditions(arcs, supply, price):
    """Return whether the flow is feasible and satisfies complementary slackness at the given node prices."""
    nodes = trading_nodes(supply)
    margin = price[arcs.dst] - price[arcs.src] - arcs.cost
    outflow = np.bincount(arcs.src, arcs.flow, len(supply)) - np.bincount(
        arcs.dst, arcs.flow, len(supply)
    )
    return (
        np.all(arcs.flow >= np.where(margin > 0, arcs.capacity, 0))
        and np.all(arcs.flow <= np.where(margin < 0, 0, arcs.capacity))
        and np.all(outflow >= np.where(price > nodes.limit, nodes.high, nodes.low))
        and np.all(outflow <= np.where(price < nodes.limit, nodes.low, nodes.high))
    )


def check_solved(rows, arcs, supply):
    node_prices = {
        (int(row[endpoint]), row[f"{endpoint}_price"])
        for row in rows
        for endpoint in ("src", "dst")
    }
    price = trading_nodes(supply).limit
    price[list(dict(node_prices))] = list(dict(node_prices).values())
    solved_arcs = Arcs(
        *np.array(
            [
                (int(row.src), int(row.dst), row.cost, row.capacity, row.flow)
                for row in rows
            ]
        ).T
    )
    assert sorted(zip(*solved_arcs[:4])) == sorted(zip(*arcs[:4])) and len(
        node_prices
    ) == len(dict(node_prices))
    assert satisfies_optimality_conditions(solved_arcs, supply, price)


def test_lowest_prices_certify_optimality_and_depend_only_on_active_arcs():
    for seed in range(150):
        arcs, supply = random_network(seed, 12, 25)
        flow, price = clear_market(arcs, trading_nodes(supply))
        arcs, nodes = arcs._replace(flow=flow), trading_nodes(supply, price)
        min_prices, is_binding = islands.lowest_prices(arcs, nodes)
        assert min_prices.min() >= 0 and satisfies_optimality_conditions(
            arcs, supply, min_prices
        )
        assert not any(
            satisfies_optimality_conditions(arcs, supply, min_prices - step)
            for step in np.eye(12, dtype=int)[min_prices > 0]
        )
        active_arcs = Arcs(*(column[is_binding | (flow > 0)] for column in arcs))
        assert np.array_equal(islands.lowest_prices(active_arcs, nodes)[0], min_prices)


@pytest.mark.parametrize("ids", [150, 2400])
@parametrize_plans("usual")
def test_sparse_matching_converges_in_few_iterations_at_any_size(spark, ids):
    rng = np.random.default_rng(ids)
    arc_count = 3 * ids
    src, dst = rng.integers(ids, size=(2, arc_count))
    arcs = Arcs(
        src,
        ids + dst,
        rng.integers(100, size=arc_count) * (UNIT // 100),
        np.full(arc_count, 2),
        np.zeros(arc_count, int),
    )
    supply = np.repeat([1, -1], ids)
    with settings(spark, {"spark.tablegap.taskRows": arc_count // 4}), logged(
        islands
    ) as iterations:
        check_solved(
            islands.flow_by_islands(create_arc_table(spark, arcs, supply)).collect(),
            arcs,
            supply,
        )
    assert 0 < len(iterations) <= 12 and all(
        iteration["largest"] <= arc_count // 4 for iteration in iterations
    )


@parametrize_plans("usual")
def test_solves_capacitated_network_with_junctions_within_task_row_limit(spark):
    arcs, supply = random_network(118, 40, 100)
    with settings(spark, {"spark.tablegap.taskRows": 14}), logged(
        islands
    ) as iterations:
        check_solved(
            islands.flow_by_islands(create_arc_table(spark, arcs, supply)).collect(),
            arcs,
            supply,
        )
    assert iterations[0]["entering"] > 1 and all(
        iteration["largest"] <= 14 for iteration in iterations
    )


@parametrize_plans("usual")
def test_finds_augmenting_path_longer_than_any_island(spark):
    arcs = Arcs(
        np.arange(4),
        np.arange(1, 5),
        np.full(4, UNIT // 10),
        np.full(4, 2),
        np.zeros(4, int),
    )
    supply = np.array([1, 0, 0, 0, -1])
    with settings(spark, {"spark.tablegap.taskRows": 2, "spark.tablegap.pieceRows": 3}):
        rows = min_cost_flow(create_arc_table(spark, arcs, supply)).collect()
    check_solved(rows, arcs, supply)
    assert [row.flow for row in rows] == [1] * 4


@parametrize_plans("usual")
def test_oversized_sparse_component_uses_island_solver(spark):
    # The edges of this ring have nearly equal distances, so none can be resolved from its neighbourhood alone.
    edges = [
        (a, (a + step) % 60, 0.5 + (step + a % 2) % 3 / 1000)
        for a in range(60)
        for step in range(3)
    ]
    with settings(
        spark, {"spark.tablegap.taskRows": 100, "spark.tablegap.pieceRows": 100}
    ), logged(islands) as iterations:
        matches = optimal_matching(
            create_df(spark, edges, "id_a long, id_b long, distance double")
        ).collect()
    brute_force.check_optimal(matches, brute_force.build_cost_matrix(edges))
    assert iterations
