"""The two steps of `two_level_flow` that run inside tasks: revising a block and solving an outline (contracted network).

A *link* is a bidirectional arc. Its `flow` lies between `-back_capacity` and `capacity`, with a unit cost of `cost`
forwards and `back_cost` backwards. A self-loop represents a link to an external node whose price is 0.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablegap.graph.links import ENDPOINT_COLUMNS, node_values
from tablegap.graph.market import Arcs, Nodes
from tablegap.graph.price_search import rebalance
from tablegap.plans.tasks import GroupBatch

LINK_ATTRIBUTES = ("cost", "capacity", "back_cost", "back_capacity")

# A block may propose changing a port's flow by up to this many units plus this fraction of the current flow.
_LEEWAY_UNITS, _LEEWAY_SHARE = 6, 1 / 8

# A link with at least this much flow fixes the price difference between its endpoints, so the outline includes it up front.
_RIGID_FLOW = 3


class _Network(NamedTuple):
    """Links between integer-indexed nodes. Each external link ends at a dedicated node, indexed from `inside` upwards."""

    src: np.ndarray
    dst: np.ndarray
    cost: np.ndarray
    capacity: np.ndarray
    back_cost: np.ndarray
    back_capacity: np.ndarray
    inside: int

    @classmethod
    def with_prices(cls, links: GroupBatch) -> tuple["_Network", np.ndarray]:
        """Build the network and its node prices. If links disagree on a node's price, an outgoing link takes precedence."""
        src, dst = endpoint_codes = links.codes(*ENDPOINT_COLUMNS)
        price = node_values(links, endpoint_codes, "price")
        is_external = src == dst
        price[src] = links["src_price"]
        dst = np.where(is_external, len(price) + np.cumsum(is_external) - 1, dst)
        return cls(
            src, dst, *(links[name] for name in LINK_ATTRIBUTES), len(price)
        ), np.pad(price, (0, is_external.sum()))

    def outflow(self, flow: np.ndarray) -> np.ndarray:
        net_outflow = np.zeros(max(self.inside, self.dst.max() + 1), np.int64)
        np.add.at(net_outflow, np.r_[self.src, self.dst], np.r_[flow, -flow])
        return net_outflow

    def fitted(self, flow: np.ndarray, price: np.ndarray) -> np.ndarray:
        """Clip each link's flow to the range that satisfies complementary slackness at the given prices."""
        price_diff = price[self.dst] - price[self.src]
        min_flow = np.select(
            [price_diff > self.cost, price_diff > -self.back_cost],
            [self.capacity, 0],
            -self.back_capacity,
        )
        max_flow = np.select(
            [price_diff < -self.back_cost, price_diff < self.cost],
            [-self.back_capacity, 0],
            self.capacity,
        )
        return flow.clip(min_flow, max_flow)

    def total_cost(self, flow: np.ndarray) -> int:
        return np.where(flow > 0, self.cost, -self.back_cost).astype(
            object
        ) @ flow.astype(object)

    def improved(
        self,
        flow: np.ndarray,
        price: np.ndarray,
        slack: np.ndarray | int = 0,
        slack_price: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal flow and prices when each node's net outflow may change by up to `slack` units at `slack_price`.

        The input flow is returned unchanged if it is already optimal.
        """
        initial_flow = self.fitted(flow, price)
        net_outflow = self.outflow(flow)
        is_external = self.dst >= self.inside
        low = net_outflow - slack
        high = net_outflow + slack
        limit = np.zeros_like(price) + slack_price
        low[self.inside :], high[self.inside :] = (
            -self.capacity[is_external],
            self.back_capacity[is_external],
        )
        forward = (self.src, self.dst, self.cost, self.capacity, initial_flow.clip(0))
        backward = (
            self.dst,
            self.src,
            self.back_cost,
            self.back_capacity,
            (-initial_flow).clip(0),
        )
        nodes = Nodes(low, high, limit, price, np.zeros(len(price), bool))
        arc_flow, price = rebalance(Arcs(*np.hstack([forward, backward])), nodes)
        optimal_flow, price[self.inside :] = np.subtract(*np.split(arc_flow, 2)), 0
        slack_cost = limit.astype(object) @ (
            self.outflow(optimal_flow) - net_outflow
        ).astype(object)
        return (
            optimal_flow
            if self.total_cost(optimal_flow) + slack_cost < self.total_cost(flow)
            else flow
        ), price

    def margins(self, flow: np.ndarray) -> np.ndarray:
        """Return the residual `LINK_ATTRIBUTES`: each direction's marginal cost and the capacity available at that cost."""
        increase = np.where(
            flow < 0, [-self.back_cost, -flow], [self.cost, self.capacity - flow]
        )
        decrease = np.where(
            flow > 0, [-self.cost, flow], [self.back_cost, self.back_capacity + flow]
        )
        return np.vstack([increase, decrease])


def solve_outline(links: GroupBatch) -> tuple[np.ndarray, ...]:
    """Return the min-cost circulation and the prices that certify it, changing prices as little as the search allows."""
    network, price = _Network.with_prices(links)
    flow, price = network.improved(np.zeros(len(links), np.int64), price)
    return flow, *price[links.codes(*ENDPOINT_COLUMNS)]


def _iter_chains(
    network: _Network, link_mask: np.ndarray, ports: set[int]
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Split the selected links into chains at ports and branch nodes. Yield each chain's endpoints and (link, sign) pairs.

    Dead ends and loops are skipped, since they cannot improve a block that is already locally optimal.
    """
    adjacency = defaultdict(dict)
    for link, src, dst in np.c_[np.arange(len(link_mask)), network.src, network.dst][
        link_mask
    ].tolist():
        adjacency[src][link], adjacency[dst][link] = (dst, 1), (src, -1)

    def is_interior_with_degree(node: int, links: int) -> bool:
        return (
            node < network.inside
            and node not in ports
            and len(adjacency[node]) == links
        )

    for node in list(adjacency):
        while is_interior_with_degree(node, 1):
            link, (node, _) = adjacency[node].popitem()
            del adjacency[node][link]
    passthrough_nodes = {node for node in adjacency if is_interior_with_degree(node, 2)}
    for chain_src in [
        node
        for node in adjacency
        if node < network.inside and node not in passthrough_nodes
    ]:
        while adjacency[chain_src]:
            node, path = chain_src, []
            while not path or node in passthrough_nodes:
                link, (node, sign) = adjacency[node].popitem()
                del adjacency[node][link]
                path.append((link, sign))
            if node != chain_src:
                yield chain_src, node if node < network.inside else chain_src, path


def _build_outline(
    network: _Network, flow: np.ndarray, movable: np.ndarray, ports: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each link's chain ID (1-based, negated for reversed links), then the chains' endpoints and `LINK_ATTRIBUTES`."""
    chain_ids = np.zeros_like(flow)
    residuals = network.margins(flow)
    outline = []
    is_rigid = (abs(flow) >= _RIGID_FLOW) & (network.dst < network.inside)
    for chain_src, chain_dst, path in _iter_chains(
        network, movable | is_rigid, set(ports.tolist())
    ):
        links, signs = np.transpose(path)
        path_residuals = residuals[:, links]
        cost, capacity, back_cost, back_capacity = np.where(
            signs > 0, path_residuals, np.roll(path_residuals, 2, axis=0)
        )
        outline.append(
            (
                chain_src,
                chain_dst,
                cost.sum(),
                capacity.min(),
                back_cost.sum(),
                back_capacity.min(),
            )
        )
        chain_ids[links] = signs * len(outline)
    return (
        chain_ids,
        *np.array(outline, np.int64).reshape(-1, 2 + len(LINK_ATTRIBUTES)).T,
    )


def _to_struct_list_array(
    offsets: np.ndarray | pa.Array, **fields: np.ndarray | pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def revise_block(bundles: pa.Table, news: pa.Table) -> pa.Table:
    """Apply the flow `change` per `chain` and the `price` per port `node` from `news`, and rebuild the block's outline.

    The block is first optimized with its port flows fixed, then again with those flows allowed to vary at the port prices.
    If the results differ, the block has not converged (`content` is false) and the changed links are marked `movable`.
    They remain movable, and part of the outline, for as long as their chain appears in `news`.
    """
    link_lists = bundles["links"].combine_chunks()
    link_records = pa.RecordBatch.from_struct_array(link_lists.flatten())
    links = GroupBatch(pa.table(link_records))
    network, price = _Network.with_prices(links)
    node_keys = pa.concat_arrays(
        [link_records[endpoint] for endpoint in ENDPOINT_COLUMNS]
    ).unique()
    port_prices, chain_updates = (
        news.select(columns).drop_null()
        for columns in (["node", "price"], ["chain", "change"])
    )

    flow_delta = np.zeros(abs(links["chain"]).max() + 1, np.int64)
    flow_delta[chain_updates["chain"].to_numpy()] = chain_updates["change"]
    flow, price = network.improved(
        links["flow"] + np.sign(links["chain"]) * flow_delta[abs(links["chain"])], price
    )

    ports, (slack, slack_price) = pc.index_in(
        port_prices["node"], node_keys
    ).to_numpy(), np.zeros((2, len(price)), np.int64)
    slack[ports], slack_price[ports] = (
        _LEEWAY_UNITS + _LEEWAY_SHARE * abs(network.outflow(flow)[ports]),
        port_prices["price"],
    )
    proposed_flow, price = network.improved(flow, price, slack, slack_price)
    keep_movable = np.isin(abs(links["chain"]), np.append(chain_updates["chain"], 0))
    movable = links["movable"] & keep_movable | (proposed_flow != flow)

    chain_ids, chain_src, chain_dst, *chain_attributes = _build_outline(
        network, flow, movable, ports
    )
    src_price, dst_price = price[links.codes(*ENDPOINT_COLUMNS)]
    updated_fields = {
        "flow": flow,
        "src_price": src_price,
        "dst_price": dst_price,
        "movable": movable,
        "chain": chain_ids,
    }
    price[ports] = slack_price[ports]
    outline = {
        "src": node_keys.take(chain_src),
        "dst": node_keys.take(chain_dst),
        **dict(zip(LINK_ATTRIBUTES, chain_attributes)),
    }
    outline |= {
        "src_price": price[chain_src],
        "dst_price": price[chain_dst],
        "chain": 1 + np.arange(len(chain_src)),
    }
    # Store the block-level lists in the first row and leave them empty in the other rows.
    first_row_offsets = np.minimum(np.arange(len(bundles) + 1, dtype=np.int32), 1)
    output_columns = {
        "links": _to_struct_list_array(
            link_lists.offsets,
            **dict(zip(link_records.column_names, link_records.columns))
            | updated_fields,
        ),
        "outline": _to_struct_list_array(first_row_offsets * len(chain_src), **outline),
        "ports": _to_struct_list_array(
            first_row_offsets * len(ports),
            node=node_keys.take(ports),
            price=price[ports],
        ),
        "content": np.full(len(bundles), np.array_equal(proposed_flow, flow)),
    }
    return pa.table(dict(zip(bundles.column_names, bundles.columns)) | output_columns)
