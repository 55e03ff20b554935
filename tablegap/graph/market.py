"""The supply and price model of a flow network, and its array representation inside a task.

A node with positive `supply` represents that many rows of one table, which can stay unmatched at
no cost. A node with negative `supply` represents rows of the other table, each of which costs `UNIT`
if it stays unmatched. Costs are integers, so ties and sums are exact.

Every node has a price (potential), and flow uses only arcs with zero reduced cost. A node's net
outflow must be `low` when its price is below its `limit`, `high` when it is above, and may lie
between the two at the limit. A flow that meets these complementary slackness conditions is optimal.
"""

from typing import NamedTuple

import numpy as np

UNIT = 10**15
UNBOUNDED = 2**60

# SQL for an arc's capacity in networks where all intermediate nodes have zero supply. It does not change
# the optimum, but prevents a junction from pushing its entire deficit to a single member.
MEMBER_CAPACITY = f"least(nullif(src_supply, 0), -nullif(dst_supply, 0), {UNBOUNDED})"


class Arcs(NamedTuple):
    src: np.ndarray
    dst: np.ndarray
    cost: np.ndarray
    capacity: np.ndarray
    flow: np.ndarray


class Nodes(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    limit: np.ndarray
    price: np.ndarray
    frozen: np.ndarray


def trading_nodes(supply: np.ndarray, price: np.ndarray | None = None) -> Nodes:
    return Nodes(
        low=np.minimum(supply, 0),
        high=np.maximum(supply, 0),
        limit=np.where(supply < 0, UNIT, 0),
        price=np.zeros_like(supply) if price is None else price,
        frozen=np.zeros(len(supply), bool),
    )


class Residual(NamedTuple):
    """Residual graph holding both directions of every arc with their residual capacity (`room`), sorted by tail node."""

    first: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    cost: np.ndarray
    room: np.ndarray
    twin: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(cls, arcs: Arcs, node_count: int) -> "Residual":
        tails = np.r_[arcs.src, arcs.dst]
        order = np.argsort(tails, kind="stable")
        inverse_order = np.argsort(order)
        return cls(
            first=np.searchsorted(tails[order], np.arange(node_count + 1)),
            tail=tails[order],
            head=np.r_[arcs.dst, arcs.src][order],
            cost=np.r_[arcs.cost, -arcs.cost][order],
            room=np.r_[arcs.capacity - arcs.flow, arcs.flow][order],
            twin=np.roll(inverse_order, len(arcs.src))[order],
            backward=inverse_order[len(arcs.src) :],
        )

    def flow(self) -> np.ndarray:
        return self.room[self.backward]

    def outflow(self) -> np.ndarray:
        net_outflow = np.zeros(len(self.first) - 1, np.int64)
        np.add.at(net_outflow, self.head[self.backward], self.flow())
        np.subtract.at(net_outflow, self.tail[self.backward], self.flow())
        return net_outflow

    def open_arcs_of(self, nodes: np.ndarray) -> np.ndarray:
        out_degrees = self.first[nodes + 1] - self.first[nodes]
        arcs = np.repeat(
            self.first[nodes + 1] - np.cumsum(out_degrees), out_degrees
        ) + np.arange(out_degrees.sum())
        return arcs[self.room[arcs] > 0]
