"""Min-cost flow inside a task, for networks with short augmenting paths.

Each phase processes all deficit nodes at once using vectorized operations. If the hop or phase
limit is reached, the remaining work falls back to the sequential searches in `price_search`.
"""

import numpy as np

from tablegap.graph.market import UNBOUNDED, Arcs, Nodes, Residual
from tablegap.graph.price_search import rebalance

_MAX_PHASES = 100
_MAX_HOPS = 400
_WAVES_PER_PHASE = 3


def clear_market(arcs: Arcs, nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Compute optimal flows and prices, starting from zero flow."""
    network = Residual.of(arcs, len(nodes.price))
    price = nodes.price.copy()
    excess = _spare(network, nodes, nodes.price)
    for _ in range(_MAX_PHASES):
        if excess.min() >= 0:
            return network.flow(), price
        gap_to_limit = np.where(
            (price < nodes.limit) & (nodes.low < nodes.high),
            nodes.limit - price,
            UNBOUNDED,
        )
        distance = _shortest_paths(
            network, price, np.where(excess > 0, 0, gap_to_limit)
        )
        if distance is None:
            break
        price += np.minimum(distance, distance[excess < 0].max())
        is_admissible = network.cost + price[network.tail] == price[network.head]
        excess = _spare(network, nodes, price)
        for _ in range(_WAVES_PER_PHASE):
            if not _propagate_shortages(network, is_admissible, excess):
                break
    return rebalance(arcs._replace(flow=network.flow()), nodes._replace(price=price))


def _spare(network: Residual, nodes: Nodes, price: np.ndarray) -> np.ndarray:
    return np.where(price >= nodes.limit, nodes.high, nodes.low) - network.outflow()


def _distinct_nodes(nodes: np.ndarray, node_count: int) -> np.ndarray:
    """Deduplicate nodes without the cost of sorting."""
    last_index = np.empty(node_count, np.int64)
    indices = np.arange(len(nodes))
    last_index[nodes] = indices
    return nodes[last_index[nodes] == indices]


def _shortest_paths(
    network: Residual, price: np.ndarray, distance: np.ndarray
) -> np.ndarray | None:
    frontier = np.flatnonzero(distance < UNBOUNDED)
    for _ in range(_MAX_HOPS):
        out_arcs = network.open_arcs_of(frontier)
        tail = network.tail[out_arcs]
        head = network.head[out_arcs]
        candidate_distance = (
            distance[tail] + network.cost[out_arcs] + price[tail] - price[head]
        )
        frontier = _distinct_nodes(
            head[candidate_distance < distance[head]], len(distance)
        )
        if not len(frontier):
            return distance
        np.minimum.at(distance, head, candidate_distance)
    return None


def _propagate_shortages(
    network: Residual, is_admissible: np.ndarray, excess: np.ndarray
) -> bool:
    """Push deficits towards the nearest excess nodes, one BFS layer at a time. Return whether any deficit was reachable."""
    deficit_nodes = np.flatnonzero(excess < 0)
    visited = excess > 0
    frontier = np.flatnonzero(excess > 0)
    layers = []
    while len(frontier) and not visited[deficit_nodes].all():
        out_arcs = network.open_arcs_of(frontier)
        layers.append(
            out_arcs[is_admissible[out_arcs] & ~visited[network.head[out_arcs]]]
        )
        frontier = _distinct_nodes(network.head[layers[-1]], len(excess))
        visited[frontier] = True
    permute = np.random.default_rng(0).permutation
    for layer in reversed(layers):
        layer = permute(layer[excess[network.head[layer]] < 0])
        layer = layer[np.argsort(network.head[layer], kind="stable")]
        tail = network.tail[layer]
        head = network.head[layer]
        max_push = np.minimum(
            network.room[layer], np.where(excess[tail] > 0, excess[tail], -excess[head])
        )
        prefix_sum = np.cumsum(max_push) - max_push
        flow_delta = np.clip(
            -excess[head] - (prefix_sum - prefix_sum[np.searchsorted(head, head)]),
            0,
            max_push,
        )
        network.room[layer] -= flow_delta
        network.room[network.twin[layer]] += flow_delta
        np.subtract.at(excess, tail, flow_delta)
        np.add.at(excess, head, flow_delta)
    return visited[deficit_nodes].any()
