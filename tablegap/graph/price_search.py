"""Flow repair within a single task, on one size-checked subgraph or block.

Each node that violates its supply constraints (see `market`) searches for surplus flow and updates
node prices along the way (successive shortest paths). Search cost depends only on the explored
subgraph, so this suits a nearly optimal flow regardless of path length.
"""

from collections import deque
from dataclasses import dataclass, field
from enum import Enum, auto
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np

from tablegap.graph.market import UNIT, Arcs, Nodes, Residual

_INITIAL_SEARCH_BUDGET = 128

# If a search sees this many nodes without covering the deficit, run a `_MultiSourceSearch` instead of repeating it.
_WIDE_SEARCH_THRESHOLD = 200


class _StopReason(Enum):
    """The reason a search stopped expanding."""

    FOUND = auto()  # Reached a node with surplus, whose price must not be raised.
    BLOCKED = auto()  # Reached a node whose price is frozen.
    TIRED = auto()  # Exhausted the arc budget.


def rebalance(arcs: Arcs, nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Return updated flows and prices that resolve all imbalances except those forced by `frozen` prices."""
    network = Residual.of(arcs, len(nodes.price))
    repair = _ImbalanceRepair(network, nodes)
    repair.clear_imbalances()
    return np.array(repair.room, np.int64)[network.backward], np.array(repair.price)


def centred_prices(arcs: Arcs, nodes: Nodes) -> np.ndarray:
    """Return the midpoint of the lowest and highest prices that certify an optimal flow.

    A search leaves many prices on the boundary of their feasible range, where any small nearby change invalidates them.
    """
    network = Residual.of(arcs, len(nodes.price))
    outflow = network.outflow()
    offsets = network.first.tolist()
    head = network.head.tolist()
    slack = np.where(
        network.room > 0,
        network.cost + nodes.price[network.tail] - nodes.price[network.head],
        UNIT,
    )

    def compute_max_shift(is_bounded: np.ndarray, lengths: list[int]) -> np.ndarray:
        max_shift = (
            np.where(is_bounded, abs(nodes.limit - nodes.price), UNIT)
            .clip(max=UNIT)
            .tolist()
        )
        queue = sorted(zip(max_shift, range(len(max_shift))))
        while queue:
            distance, node = heappop(queue)
            for arc in (
                range(offsets[node], offsets[node + 1])
                if distance == max_shift[node]
                else ()
            ):
                if distance + lengths[arc] < max_shift[head[arc]]:
                    max_shift[head[arc]] = distance + lengths[arc]
                    heappush(queue, (max_shift[head[arc]], head[arc]))
        return np.array(max_shift)

    max_increase = compute_max_shift(outflow < nodes.high, slack.tolist())
    max_decrease = compute_max_shift(outflow > nodes.low, slack[network.twin].tolist())
    return nodes.price + (max_increase - max_decrease) // 2


class _ImbalanceRepair:
    """Resolves node imbalances in a residual network.

    `sign` is 1 when a node needs more inflow, which raises prices, and -1 for the reverse.
    """

    def __init__(self, network: Residual, nodes: Nodes):
        self.first, _, self.head, self.cost, self.room, self.twin, _ = (
            array.tolist() for array in network
        )
        self.low, self.high, self.limit, self.price, self.frozen = (
            array.tolist() for array in nodes
        )
        self.outflow = network.outflow().tolist()
        self.degree = np.diff(network.first).tolist()
        self.seniority = (
            self.degree + np.random.default_rng(0).random(len(self.degree))
        ).tolist()

    def spare(self, node: int, sign: int) -> int:
        """Return the node's surplus at its current price. A negative value is a deficit."""
        if sign > 0:
            bound = self.high if self.price[node] >= self.limit[node] else self.low
        else:
            bound = self.low if self.price[node] <= self.limit[node] else self.high
        return sign * (bound[node] - self.outflow[node])

    def clear_imbalances(self) -> None:
        """Search from every imbalanced node, smallest budget first.

        A search that exhausts its budget moves its deficit to the highest-degree node it visited.
        Deficits accumulate at these hubs, so the few long searches each move a large amount of flow.
        """
        pending = {
            n
            for n in range(len(self.low))
            if self.spare(n, 1) < 0 or self.spare(n, -1) < 0
        }
        queue = [(_INITIAL_SEARCH_BUDGET + self.degree[node], node) for node in pending]
        heapify(queue)
        while queue:
            budget, root = heappop(queue)
            pending.discard(root)
            sign = 1 if self.spare(root, 1) < 0 else -1
            if self.spare(root, sign) >= 0:
                continue
            visited, predecessors, stop_reason = self._search(root, sign, budget)
            hub = root
            if stop_reason is _StopReason.TIRED:
                hub = max(visited, key=self.seniority.__getitem__)
                budget = 4 * budget
            if stop_reason is not _StopReason.BLOCKED:
                pending.add(root)
                heappush(queue, (budget + 1, root))
            for node in self._route(
                visited, predecessors, sign, {hub: -self.spare(root, sign)}
            ):
                if node not in pending and self.spare(node, sign) < 0:
                    pending.add(node)
                    heappush(queue, (_INITIAL_SEARCH_BUDGET + self.degree[node], node))
            if (
                stop_reason is _StopReason.FOUND
                and len(visited) + self.degree[root] >= _WIDE_SEARCH_THRESHOLD
            ):
                _MultiSourceSearch(self, root, sign).run(4 * budget)

    def _search(
        self, root: int, sign: int, budget: int
    ) -> tuple[dict, dict, _StopReason]:
        """Run Dijkstra's algorithm, then update prices so that the shortest paths have zero reduced cost.

        Returns the visited nodes in distance order, their shortest-path predecessors, and the stop reason.
        Nodes at the current radius are queued in `frontier`, so ties are visited in order of hop count.
        """
        price = self.price
        head = self.head
        capacity = self.room
        reverse_arc = self.twin
        cost = self.cost
        deficit = -self.spare(root, sign)
        radius = 0
        stop_reason = None
        visited = {}
        distances = {root: 0}
        predecessors = {root: []}
        frontier, heap = deque([root]), []
        while deficit > 0 and (
            frontier or heap and not (stop_reason and heap[0][0] > radius)
        ):
            radius, node = (radius, frontier.popleft()) if frontier else heappop(heap)
            if (
                node < 0
            ):  # Sentinel for the radius at which the price of node ~node reaches its limit.
                deficit = deficit - self.high[~node] + self.low[~node]
                stop_reason = _StopReason.FOUND
            if node < 0 or node in visited:
                continue
            visited[node] = radius
            if (surplus := self.spare(node, sign)) > 0:
                deficit = deficit - surplus
                stop_reason = _StopReason.FOUND
                if deficit <= 0:
                    break
            elif self.frozen[node]:
                stop_reason = stop_reason or _StopReason.BLOCKED
            elif (
                self.high[node] > self.low[node]
                and (gap := sign * (self.limit[node] - price[node])) > 0
            ):
                heappush(heap, (radius + gap, ~node))
            if (budget := budget - self.degree[node]) < 0:
                stop_reason = _StopReason.TIRED
                break
            for arc in range(self.first[node], self.first[node + 1]):
                neighbour = head[arc]
                flow_arc = reverse_arc[arc] if sign > 0 else arc
                if neighbour in visited or not capacity[flow_arc]:
                    continue
                distance = radius + sign * (price[neighbour] - price[node] - cost[arc])
                if neighbour not in distances or distance < distances[neighbour]:
                    distances[neighbour], predecessors[neighbour] = distance, [
                        (node, flow_arc)
                    ]
                    if distance == radius:
                        frontier.append(neighbour)
                    else:
                        heappush(heap, (distance, neighbour))
                elif distance == distances[neighbour]:
                    predecessors[neighbour].append((node, flow_arc))
        for node, distance in visited.items():
            price[node] += sign * (radius - distance)
        return visited, predecessors, stop_reason or _StopReason.BLOCKED

    def _route(
        self, visited: dict, predecessors: dict, sign: int, available: dict
    ) -> list[int]:
        """Push the root's deficit along all shortest paths to nodes with surplus or to the hub.

        Converging paths may give a node more deficit than it can forward. Returns the nodes on the paths.
        """
        steps = []
        for node in reversed(visited):
            if (amount := max(self.spare(node, sign), 0) + available.get(node, 0)) > 0:
                for predecessor, arc in predecessors[node]:
                    max_amount = min(amount, self.room[arc])
                    available[predecessor] = available.get(predecessor, 0) + max_amount
                    steps.append((predecessor, node, arc, max_amount))
        for predecessor, node, arc, max_amount in reversed(steps):
            if (amount := min(max_amount, -self.spare(predecessor, sign))) > 0:
                self.room[arc] -= amount
                self.room[self.twin[arc]] += amount
                self.outflow[predecessor] -= sign * amount
                self.outflow[node] += sign * amount
        return [node for _, node, _, _ in steps]


@dataclass(slots=True)
class _Branch:
    """A node in the search tree of a `_MultiSourceSearch`.

    `narrows` is the nearest ancestor that is a potential bottleneck: its residual capacity (`room`) may run out.
    """

    node: int
    parent: "_Branch | None"
    arc: int
    room: int
    narrows: "_Branch | None"
    is_narrow: bool
    drawn: int = 0
    children: dict = field(default_factory=dict)


class _MultiSourceSearch:
    """A single search that covers a deficit from multiple sources, each at its own price.

    Flow is augmented as surplus is found, and only the subtree below a saturated arc is searched again.
    While a node is in the tree, its price is stored relative to the radius and its arc flow is buffered in `drawn`.
    """

    def __init__(self, repair: _ImbalanceRepair, root: int, sign: int):
        self.net = repair
        self.root = root
        self.sign = sign
        self.need = -repair.spare(root, sign)
        self.radius = 0
        self.work = 0
        self.tree = {}
        self.events = []
        self.order = count()

    def run(self, budget: int) -> None:
        """Run the search, stopping early with valid prices after `budget` arcs or at a frozen node."""
        if self.need <= 1:
            return
        net = self.net
        tree = self.tree
        root_branch = _Branch(self.root, None, -1, self.need, None, False)
        if net.frozen[self.root]:
            return
        self._join(root_branch)
        while self.need > 0 and self.events and self.work < budget:
            radius, _, arc, branch = heappop(self.events)
            if tree.get(branch.node) is not branch:
                continue
            if arc is None:  # The node's price has reached its limit.
                self.radius = radius
                self._draw(branch)
                continue
            neighbour = net.head[arc]
            flow_arc = net.twin[arc] if self.sign > 0 else arc
            if (
                neighbour in tree
                or not net.room[flow_arc]
                or radius != self._length(branch.node, arc)
            ):
                continue
            self.radius = radius
            if net.frozen[neighbour]:
                break
            capacity = net.room[flow_arc]
            bottleneck = branch if branch.is_narrow else branch.narrows
            branch.children[neighbour] = _Branch(
                neighbour, branch, flow_arc, capacity, bottleneck, capacity < self.need
            )
            self._join(branch.children[neighbour])
        self._release(root_branch)

    def _length(self, node: int, arc: int) -> int:
        return self.sign * (
            self.net.price[self.net.head[arc]]
            - self.net.price[node]
            - self.net.cost[arc]
        )

    def _offer(self, branch: _Branch, arc: int) -> None:
        if self.net.room[self.net.twin[arc] if self.sign > 0 else arc]:
            heappush(
                self.events,
                (self._length(branch.node, arc), next(self.order), arc, branch),
            )

    def _join(self, branch: _Branch) -> None:
        net, node = self.net, branch.node
        if (
            net.high[node] > net.low[node]
            and (gap := self.sign * (net.limit[node] - net.price[node])) > 0
        ):
            heappush(self.events, (self.radius + gap, next(self.order), None, branch))
        has_surplus = net.spare(node, self.sign) > 0
        self.tree[node] = branch
        self.work += net.degree[node]
        net.price[node] -= self.sign * self.radius
        for arc in range(net.first[node], net.first[node + 1]):
            if net.head[arc] not in self.tree:
                self._offer(branch, arc)
        if has_surplus:
            self._draw(branch)

    def _draw(self, source: _Branch) -> None:
        net, sign, node = self.net, self.sign, source.node
        net.price[node] += sign * self.radius
        surplus = net.spare(node, sign)
        net.price[node] -= sign * self.radius
        if node == self.root:
            self.need = -surplus
        elif surplus > 0:
            bottlenecks = [source]
            while bottlenecks[-1].narrows:
                bottlenecks.append(bottlenecks[-1].narrows)
            amount = min(surplus, self.need, *(branch.room for branch in bottlenecks))
            source.drawn += amount
            self.need -= amount
            net.outflow[node] += sign * amount
            net.outflow[self.root] -= sign * amount
            for branch in bottlenecks:
                branch.room -= amount
            if saturated := [branch for branch in bottlenecks if not branch.room]:
                self._cut(saturated[-1])

    def _cut(self, branch: _Branch) -> None:
        del branch.parent.children[branch.node]
        for node in self._release(branch):
            for arc in range(self.net.first[node], self.net.first[node + 1]):
                if neighbour_branch := self.tree.get(self.net.head[arc]):
                    self._offer(neighbour_branch, self.net.twin[arc])

    def _release(self, subtree_root: _Branch) -> list[int]:
        """Remove a subtree, apply its pending price and flow updates, and return its nodes."""
        net, branches = self.net, [subtree_root]
        for branch in branches:
            branches += branch.children.values()
            branch.children.clear()
        for branch in reversed(branches):
            del self.tree[branch.node]
            net.price[branch.node] += self.sign * self.radius
            if branch.drawn and branch.parent:
                net.room[branch.arc] -= branch.drawn
                net.room[net.twin[branch.arc]] += branch.drawn
                branch.parent.drawn += branch.drawn
        return [branch.node for branch in branches]
