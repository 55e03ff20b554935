from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegap.graph import price_search
from tablegap.graph.market import UNBOUNDED, UNIT, Residual, trading_nodes
from tablegap.graph.price_phases import clear_market
from tablegap.graph.price_search import Arcs, rebalance


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    size=st.integers(2, 60),
    density=st.sampled_from([0.05, 0.2, 0.7]),
    cost_grades=st.sampled_from([1, 3, 1000]),
    frozen_share=st.sampled_from([0, 0, 0.2]),
)
def test_flows_and_prices_satisfy_optimality_conditions(
    seed, size, density, cost_grades, frozen_share
):
    rng = np.random.default_rng(seed)
    src, dst = np.nonzero(
        (rng.random((size, size)) < density) & ~np.eye(size, dtype=bool)
    )
    cost = rng.integers(cost_grades, size=len(src)) * (UNIT // 2 // cost_grades)
    capacity = rng.choice([1, 2, 7, UNBOUNDED], len(src))
    nodes = trading_nodes(rng.choice([-9, -1, -1, 0, 1, 1, 8], size))._replace(
        frozen=rng.random(size) < frozen_share
    )

    solve = clear_market if seed % 2 and not frozen_share else rebalance
    flow, price = solve(Arcs(src, dst, cost, capacity, 0 * src), nodes)

    reduced_cost = cost + price[src] - price[dst]
    assert ((0 <= flow) & (flow <= capacity)).all()
    assert (flow[reduced_cost > 0] == 0).all() and (flow == capacity)[
        reduced_cost < 0
    ].all()
    assert (price[nodes.frozen] == 0).all()
    if not nodes.frozen.any():
        outflow = np.bincount(src, flow, size) - np.bincount(dst, flow, size)
        assert (outflow >= np.where(price > nodes.limit, nodes.high, nodes.low)).all()
        assert (outflow <= np.where(price < nodes.limit, nodes.low, nodes.high)).all()


def test_long_path_falls_back_from_phases_to_search():
    src = np.arange(3000)
    supply = np.r_[5, np.zeros(2999, int), -3]
    flow, _ = clear_market(
        Arcs(src, src + 1, 0 * src + 1, 0 * src + UNBOUNDED, 0 * src),
        trading_nodes(supply),
    )
    assert (flow == 3).all()


def test_large_deficit_is_cleared_without_per_unit_searches():
    node_ids = np.arange(600)
    supply_costs = np.random.default_rng(1).permutation(600) * 1000
    src = np.r_[node_ids[1:], node_ids + 600]
    dst = np.r_[node_ids[:-1], node_ids]
    cost = np.r_[0 * node_ids[1:] + 1, supply_costs]
    network = Residual.of(Arcs(src, dst, cost, 0 * src + UNBOUNDED, 0 * src), 1200)
    repair = price_search._ImbalanceRepair(
        network, trading_nodes(np.r_[-400, 0 * node_ids[1:], 0 * node_ids + 1])
    )
    with patch.object(repair, "_search", wraps=repair._search) as search_spy:
        repair.clear_imbalances()
    assert (
        np.array(repair.room)[network.backward] @ cost
        == np.sort(supply_costs + node_ids)[:400].sum()
    )
    assert search_spy.call_count < 20


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    size=st.integers(2, 40),
    budget=st.sampled_from([30, 10**6]),
)
def test_multi_source_search_preserves_complementary_slackness_in_both_directions(
    seed, size, budget
):
    rng = np.random.default_rng(seed)
    src, dst = np.nonzero((rng.random((size, size)) < 0.2) & ~np.eye(size, dtype=bool))
    cost = rng.integers(9, size=len(src)) * (UNIT // 20)
    capacity = rng.choice([1, 2, 7, UNBOUNDED], len(src))
    network = Residual.of(Arcs(src, dst, cost, capacity, 0 * src), size)
    nodes = trading_nodes(
        rng.choice([-19, -3, -1, 0, 1, 2, 18], size), np.full(size, UNIT // 2)
    )
    repair = price_search._ImbalanceRepair(network, nodes)
    for root in range(size):
        sign = 1 if repair.spare(root, 1) < 0 else -1
        balanced_nodes = [
            node
            for node in range(size)
            if min(repair.spare(node, 1), repair.spare(node, -1)) >= 0
        ]
        if budget > 30 and repair.spare(root, sign) < -1:
            balanced_nodes.append(root)
        price_search._MultiSourceSearch(repair, root, sign).run(budget)
        assert all(
            min(repair.spare(node, 1), repair.spare(node, -1)) >= 0
            for node in balanced_nodes
        )
    flow = np.array(repair.room, np.int64)[network.backward]
    price = np.array(repair.price)
    reduced_cost = cost + price[src] - price[dst]
    assert ((0 <= flow) & (flow <= capacity)).all()
    assert (flow[reduced_cost > 0] == 0).all() and (flow == capacity)[
        reduced_cost < 0
    ].all()
    assert (
        np.bincount(src, flow, size) - np.bincount(dst, flow, size) == repair.outflow
    ).all()
