"""The coarsening and refinement steps of `lines`, for scopes whose cells fit in a single task."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from tablegap.graph.market import UNBOUNDED, UNIT, Arcs, Nodes, trading_nodes
from tablegap.graph.price_search import centred_prices, rebalance
from tablegap.plans.tasks import GroupBatch

CROSSING_COST = UNIT // 2

# Each coarsening level retains at most this fraction of the previous level's cells.
COARSENING_RATIO = 2 / 3

SOLUTION_COLUMN_TYPES = {
    "traded": "long",
    "crossed": "long",
    "cost": "double",
    "price": "long",
    "common_price": "long",
}


def _unpack_cells(pack: GroupBatch) -> pd.DataFrame:
    cells = pd.DataFrame({name: pack[name] for name in ("keyed", "y", "surplus")})
    cells["problem"], cells["line"] = pack.codes("problem")[0], pack.codes("line")[0]
    return cells.assign(spot=cells.groupby(["problem", "y"]).ngroup())


def _build_fixed_price_network(pack: GroupBatch) -> tuple["_Network", Nodes]:
    """Build a network in which the common line has unlimited supply and demand at `common_price`."""
    network = _Network.of(_unpack_cells(pack))
    common_nodes = slice(len(pack), None)
    price = pack["common_price"][network.cell_of_node]
    nodes = trading_nodes(pack["surplus"][network.cell_of_node], price)
    nodes.low[common_nodes], nodes.high[common_nodes], nodes.limit[common_nodes] = (
        -UNBOUNDED,
        UNBOUNDED,
        price[common_nodes],
    )
    return network, nodes


def gains_at_prices(pack: GroupBatch) -> tuple[np.ndarray]:
    """Return each cell's gain at fixed common-line prices."""
    (network, nodes), surplus = _build_fixed_price_network(pack), pack["surplus"]
    price = rebalance(network.arcs, nodes)[1][: len(pack)] / UNIT
    return (np.maximum(surplus * np.where(surplus > 0, price, price - 1), 0),)


def respond_to_prices(pack: GroupBatch) -> tuple[np.ndarray, ...]:
    """Recompute `kept` and `price` at fixed common-line prices, preserving each line segment's boundary flows.

    `kept` is the flow a cell adds to its own line, and `own_flow` is the flow to the next cell on that line.
    """
    (network, nodes), num_cells = _build_fixed_price_network(pack), len(pack)
    is_own_line = network.left < num_cells
    left_cells = network.left[is_own_line]
    own_flow = pack["own_flow"].copy()

    def compute_net_outflow() -> np.ndarray:
        return np.diff(
            np.bincount(left_cells, own_flow[left_cells], num_cells), prepend=0
        ).astype(np.int64)

    boundary_flow = pack["kept"] - compute_net_outflow()
    line_flow = np.pad(own_flow[left_cells], (0, (~is_own_line).sum()))
    nodes.low[:num_cells] -= boundary_flow
    nodes.high[:num_cells] -= boundary_flow
    nodes.price[:num_cells] = pack["price"]
    # An auction can leave flow on arcs with a small nonzero reduced cost. Drop that flow so it is rerouted.
    is_admissible = (
        nodes.price[network.arcs.src] + network.arcs.cost
        == nodes.price[network.arcs.dst]
    )
    initial_flow = (
        np.r_[pack["crossed"], -pack["crossed"], line_flow, -line_flow].clip(0)
        * is_admissible
    )
    flow, price = rebalance(network.arcs._replace(flow=initial_flow), nodes)
    own_flow[left_cells] = np.subtract(*np.split(flow[2 * num_cells :], 2))[is_own_line]
    centred = centred_prices(
        network.arcs._replace(flow=flow), nodes._replace(price=price)
    )
    return compute_net_outflow() + boundary_flow, centred[:num_cells]


def solve_lines(pack: GroupBatch) -> list[np.ndarray]:
    """Compute the columns in `SOLUTION_COLUMN_TYPES` for cells sorted by `problem`, `line` and `y`."""
    cells = _unpack_cells(pack)
    first_spot = cells.groupby("problem")["spot"].transform("min")
    rank = cells["spot"] - first_spot
    levels = [cells]
    for shift in range(int(rank.max()).bit_length() - 1):
        coarse_cells = _coarsen_cells(levels[-1], first_spot + rank // 2**shift)
        if len(coarse_cells) <= COARSENING_RATIO * len(levels[-1]):
            levels.append(coarse_cells)
    solved = None
    for level in reversed(levels):
        solved = _refine_solution(level, solved)
    return [solved[name].to_numpy() for name in SOLUTION_COLUMN_TYPES]


def _coarsen_cells(cells: pd.DataFrame, bucket: pd.Series) -> pd.DataFrame:
    """Merge cells that share a line, bucket and side into the most central one, then merge lines covering the same buckets."""
    group_keys = ["line", "keyed", "bucket"]
    bucketed = cells.assign(
        cell=cells.index,
        bucket=2 * bucket[cells.index] + (cells["surplus"] > 0),
        moment=cells["surplus"] * cells["y"].astype(float),
    )
    sums = bucketed.groupby(group_keys)[["moment", "surplus"]].transform("sum")
    by_centroid_distance = bucketed.assign(
        off=abs(bucketed["y"] - sums["moment"] / sums["surplus"])
    ).sort_values("off")
    by_line = by_centroid_distance.groupby(group_keys, as_index=False).agg(
        {"cell": "first", "surplus": "sum"}
    )
    bucket_hashes = pd.util.hash_pandas_object(
        by_line[["keyed", "bucket"]], index=False
    )
    line_signature = bucket_hashes.groupby(by_line["line"]).transform("sum")
    merged = by_line.groupby([line_signature, "bucket"]).agg(
        {"cell": "min", "surplus": "sum"}
    )
    return (
        cells.loc[merged["cell"]]
        .assign(surplus=merged["surplus"].to_numpy())
        .sort_index()
    )


class _Network(NamedTuple):
    """Flow network whose nodes are the cells, followed by the common-line positions (spots).

    Arc order: cell to spot, spot to cell, each `left` node to the next node on its line, and the reverse.
    """

    arcs: Arcs
    spot_of_cell: np.ndarray
    cell_of_node: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, cells: pd.DataFrame) -> "_Network":
        line, keyed, y, problem = (
            cells[name].to_numpy() for name in ("line", "keyed", "y", "problem")
        )
        _, cell_of_spot, spot = np.unique(
            cells["spot"], return_index=True, return_inverse=True
        )
        cell = np.arange(len(cells))
        spot = len(cells) + spot
        cell_of_node = np.r_[cell, cell_of_spot]
        on_own_line = np.flatnonzero((np.diff(line) == 0) & keyed[1:])
        on_common_line = len(cells) + np.flatnonzero(
            np.diff(problem[cell_of_spot]) == 0
        )
        left = np.r_[on_own_line, on_common_line]
        segment_cost = np.diff(y[cell_of_node])[left] * np.where(
            left < len(cells), 2, 1
        )
        src = np.r_[cell, spot, left, left + 1]
        dst = np.r_[spot, cell, left + 1, left]
        cost = np.r_[
            np.repeat([0, CROSSING_COST], len(cells)), segment_cost, segment_cost
        ]
        return cls(
            Arcs(src, dst, cost, np.full_like(src, UNBOUNDED), np.zeros_like(src)),
            spot,
            cell_of_node,
            left,
        )


def _refine_solution(cells: pd.DataFrame, coarse: pd.DataFrame | None) -> pd.DataFrame:
    network = _Network.of(cells)
    num_cells = len(cells)
    arcs, price = network.arcs, None
    if coarse is not None:
        arcs = arcs._replace(flow=_coarse_flow(network, cells, coarse))
        price = _coarse_prices(network, cells, coarse)
    supply = np.pad(cells["surplus"], (0, len(network.cell_of_node) - num_cells))
    flow, price = rebalance(arcs, trading_nodes(supply, price))
    return cells.assign(
        traded=(np.bincount(arcs.src, flow) - np.bincount(arcs.dst, flow))[
            :num_cells
        ].astype(np.int64),
        crossed=flow[:num_cells] - flow[num_cells : 2 * num_cells],
        cost=np.bincount(network.cell_of_node[arcs.src], flow * (arcs.cost / UNIT)),
        price=price[:num_cells],
        common_price=price[network.spot_of_cell],
    )


def _coarse_flow(
    network: _Network, cells: pd.DataFrame, coarse: pd.DataFrame
) -> np.ndarray:
    """Derive arc flows from the coarse solution. The flow along a line is the cumulative sum of its net inflow."""
    traded, crossed = (
        coarse[["traded", "crossed"]].reindex(cells.index, fill_value=0).to_numpy().T
    )
    inflow = np.bincount(network.spot_of_cell, crossed).astype(np.int64)
    inflow[: len(cells)] = traded - crossed
    line_flow = np.cumsum(inflow)[network.left]
    return np.r_[crossed, -crossed, line_flow, -line_flow].clip(0)


def _coarse_prices(
    network: _Network, cells: pd.DataFrame, coarse: pd.DataFrame
) -> np.ndarray:
    """Extend the coarse prices to new nodes, using the lowest feasible price, or the highest if demand exceeds supply."""
    src, dst, cost, *_ = network.arcs
    has_deficit = (cells.groupby("problem")["surplus"].transform("sum") < 0).to_numpy()[
        network.cell_of_node
    ]
    price = np.where(has_deficit, UNBOUNDED, -UNBOUNDED)
    coarse_indices = cells.index.get_indexer(coarse.index)
    price[coarse_indices], price[network.spot_of_cell[coarse_indices]] = (
        coarse["price"],
        coarse["common_price"],
    )
    while (is_violated := price[src] + cost < price[dst]).any():
        raise_src = is_violated & ~has_deficit[src]
        lower_dst = is_violated & has_deficit[src]
        np.maximum.at(price, src[raise_src], price[dst[raise_src]] - cost[raise_src])
        np.minimum.at(price, dst[lower_dst], price[src[lower_dst]] + cost[lower_dst])
    return price
