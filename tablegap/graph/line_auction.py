"""Auction solver (Bertsekas and Castañón, 1989) for a size-checked `lines` problem, without enumerating pairs.

For each line and direction, the cost of a pair separates into a buyer term and a seller *tag*: the seller's ask plus or
minus its position. A cell's best offers are therefore the minimum tags over two prefixes and two suffixes. All rows of
a cell bid together, and the cell's *ask* is the lowest price, or profit, among its rows.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from tablegap.graph.lines_in_task import CROSSING_COST, SOLUTION_COLUMN_TYPES
from tablegap.graph.market import UNBOUNDED, UNIT
from tablegap.plans.tasks import GroupBatch

# Epsilon scaling: each phase divides the bid increment by this factor and starts from the previous phase's prices.
_STEP_SCALING_FACTOR = 4

# Cells are bucketed only above this cell count, and only while the ratio of buckets to cells is at most this fraction.
_WORTH_CROWDS, _CROWD_SHARE = 2_000, 0.6

# For each kind of line: (grouping column, cost per unit of distance, fixed cost).
_OWN = ("own", 2, 0)
_COMMON = ("problem", 1, CROSSING_COST)
_UNASSIGNED = -1

# Maps (cell indices, direction, whether the match is on their own line) to the farthest `at` each cell can be paired with.
Reach = Callable[[np.ndarray, int, bool], np.ndarray]


def _unbounded_reach(cells: np.ndarray, way: int, same_key: bool) -> np.ndarray:
    return np.full(len(cells), way * np.finfo(float).max)


class _Shelves:
    """Index of seller tags. `runs` holds the slices each buyer can bid on, with their start offsets and buyer terms."""

    def __init__(self, buyers: pd.DataFrame, sellers: pd.DataFrame, reach: Reach):
        self._tags, self._seller_at, seller_terms = (
            np.zeros(4 * len(sellers), np.int64),
            [],
            [],
        )
        self.runs = {buyer: [] for buyer in buyers.index.tolist()}
        for line, slope, fixed_cost in (_OWN, _COMMON):
            sorted_sellers = sellers.sort_values([line, "at"])
            lower_bound, upper_bound = (
                reach(buyers.index.to_numpy(), direction, not fixed_cost)
                for direction in (-1, 1)
            )
            # Complex numbers sort by their real part first, so one binary search finds a position within a line.
            first, middle, end = (
                len(seller_terms)
                + np.searchsorted(
                    sorted_sellers[line] + 1j * sorted_sellers["at"],
                    buyers[line] + 1j * bound,
                    side,
                )
                for bound, side in (
                    (lower_bound, "left"),
                    (buyers["at"], "left"),
                    (upper_bound, "right"),
                )
            )
            for signed_slope, starts, stops in (
                (-slope, first, middle),
                (slope, middle + len(sorted_sellers), end + len(sorted_sellers)),
            ):
                buyer_terms = (
                    fixed_cost - UNIT - buyers["bonus"] - signed_slope * buyers["y"]
                )
                for runs, (start, stop, buyer_term) in zip(
                    self.runs.values(), np.c_[starts, stops, buyer_terms].tolist()
                ):
                    if start < stop:
                        runs.append((self._tags[start:stop], start, buyer_term))
                self._seller_at += sorted_sellers.index.tolist()
                seller_terms += (
                    signed_slope * sorted_sellers["y"] - sorted_sellers["bonus"]
                ).tolist()
        self._places = defaultdict(list)
        for index, (seller, seller_term) in enumerate(
            zip(self._seller_at, seller_terms)
        ):
            self._places[seller].append((index, seller_term))

    def post(self, seller: int, ask: int) -> None:
        for index, seller_term in self._places[seller]:
            self._tags[index] = ask + seller_term

    def post_all(self, asks: list[int]) -> None:
        for seller in self._places:
            self.post(seller, asks[seller])

    def offers(self, runs: list[tuple]) -> list[tuple[int, int]]:
        """Return the buyer's best net value and the corresponding seller for each run."""
        return [
            (
                -buyer_term - tags.item(offset := int(tags.argmin())),
                self._seller_at[start + offset],
            )
            for tags, start, buyer_term in runs
        ]

    def take_best(self, buyer: int) -> tuple[int, int, int]:
        """Return the best seller, its net value, and the second-best value (at least 0, for staying unmatched).

        The selected seller is masked in the index, so the caller must `post` it again.
        """
        offers = self.offers(self.runs[buyer])
        best_value, seller = max(offers, default=(0, _UNASSIGNED))
        if best_value <= 0:
            return _UNASSIGNED, 0, 0
        self.post(seller, UNBOUNDED)
        offers += self.offers(
            [run for run, offer in zip(self.runs[buyer], offers) if offer[1] == seller]
        )
        return (
            seller,
            best_value,
            max(
                [
                    0,
                    *(
                        value
                        for value, other_seller in offers
                        if other_seller != seller
                    ),
                ]
            ),
        )


class _Lot:
    """Allocation of one seller's rows: the quantity assigned to each of the `owners` and the price paid."""

    def __init__(self, ask: int, owners: dict[int, int]):
        self.owners = {owner: units for owner, units in owners.items() if units}
        self._paid = dict.fromkeys(self.owners, ask)
        self._cheapest_first = sorted((ask, owner) for owner in self.owners)

    @property
    def ask(self) -> int:
        return self._cheapest_first[0][0]

    def sell(self, buyer: int, bid: int, demand: int) -> Iterator[tuple[int, int]]:
        """Reassign up to `demand` rows priced below `bid` to the buyer, cheapest first. Yield (previous owner, units)."""
        heap, self._paid[buyer] = self._cheapest_first, bid
        while heap and heap[0][0] < bid:
            price, owner = heap[0]
            if price != self._paid[owner] or not self.owners[owner]:
                heappop(heap)
            elif units := min(self.owners[owner], demand):
                self.owners[owner] -= units
                self.owners[buyer], demand = (
                    self.owners.get(buyer, 0) + units,
                    demand - units,
                )
                yield owner, units
            else:
                break
        heappush(heap, (bid, buyer))


class _Auction:
    """Forward/reverse auction state. `deals` maps (buyer, seller) to assigned units; the two sides alternate as buyers."""

    def __init__(self, cells: pd.DataFrame, asks: np.ndarray):
        self._y, self._own, self._bonus = (
            cells[name].tolist() for name in ("y", "own", "bonus")
        )
        self._rows = cells["surplus"].abs().tolist()
        self.asks = asks.tolist()
        self.deals: dict[tuple[int, int], int] = {}

    def _value(self, buyer: int, seller: int) -> int:
        distance = abs(self._y[buyer] - self._y[seller])
        cost = distance + (
            min(distance, CROSSING_COST)
            if self._own[buyer] == self._own[seller]
            else CROSSING_COST
        )
        return (
            UNIT + self._bonus[buyer] + self._bonus[seller] - cost - self.asks[seller]
        )

    def release_unhappy(self, seller_index: _Shelves, step: int) -> None:
        """Remove assignments more than `step` below the buyer's best offer (epsilon-complementary slackness violations)."""
        seller_index.post_all(self.asks)
        for buyer, seller in list(self.deals):
            if (
                self._value(buyer, seller) + step
                < max(seller_index.offers(seller_index.runs[buyer]))[0]
            ):
                del self.deals[buyer, seller]

    def bid_until_quiet(self, seller_index: _Shelves, step: int) -> None:
        """Process bids until no buyer with unassigned rows has a profitable offer. Outbid buyers are requeued."""
        asks = self.asks
        unassigned = self._rows.copy()
        allocations = defaultdict(dict)
        lots = {}
        for (buyer, seller), units in self.deals.items():
            allocations[seller][buyer], unassigned[buyer], unassigned[seller] = (
                units,
                unassigned[buyer] - units,
                unassigned[seller] - units,
            )
        seller_index.post_all(asks)
        queue = deque(
            np.random.default_rng(0)
            .permutation([buyer for buyer in seller_index.runs if unassigned[buyer]])
            .tolist()
        )
        while queue:
            seller, best_value, second_best_value = seller_index.take_best(
                buyer := queue.popleft()
            )
            if seller == _UNASSIGNED:
                continue
            if seller not in lots:
                lots[seller] = _Lot(
                    asks[seller],
                    allocations[seller] | {_UNASSIGNED: unassigned[seller]},
                )
            for owner, units in lots[seller].sell(
                buyer,
                asks[seller] + best_value - max(second_best_value - step, 0),
                unassigned[buyer],
            ):
                unassigned[buyer] -= units
                if owner != _UNASSIGNED:
                    queue.extend([] if unassigned[owner] else [owner])
                    unassigned[owner] += units
            asks[seller] = lots[seller].ask
            seller_index.post(seller, asks[seller])
            if unassigned[buyer]:
                queue.append(buyer)
        self._change_roles(
            allocations | {seller: lot.owners for seller, lot in lots.items()},
            seller_index,
            unassigned,
        )

    def _change_roles(
        self,
        held: dict[int, dict[int, int]],
        seller_index: _Shelves,
        unassigned: list[int],
    ) -> None:
        self.deals = {}
        for buyer in seller_index.runs:
            self.asks[buyer] = 0 if unassigned[buyer] else UNBOUNDED
        for seller, owners in held.items():
            for buyer, units in owners.items():
                if units and buyer != _UNASSIGNED:
                    self.deals[seller, buyer] = units
                    self.asks[buyer] = min(self.asks[buyer], self._value(buyer, seller))


def _build_step_schedule(final_step: int) -> list[int]:
    steps = [UNIT + final_step]
    while steps[-1] > final_step:
        steps.append(max(steps[-1] // _STEP_SCALING_FACTOR, final_step))
    return steps[1:]


def _run_auction(
    cells: pd.DataFrame,
    asks: np.ndarray,
    steps: list[int],
    reach: Reach = _unbounded_reach,
) -> _Auction:
    """For each bid increment, run a forward auction (A bids for B), then a reverse auction (unassigned B rows bid for A)."""
    is_a = cells["surplus"] > 0
    auction = _Auction(cells, asks)
    forward_index = _Shelves(cells[is_a], cells[~is_a], reach)
    reverse_index = _Shelves(cells[~is_a], cells[is_a], reach)
    for step in steps:
        auction.release_unhappy(forward_index, step)
        auction.bid_until_quiet(forward_index, step)
        auction.bid_until_quiet(reverse_index, step)
    return auction


def _run_coarse_auction(
    cells: pd.DataFrame, asks: np.ndarray, steps: list[int]
) -> tuple[np.ndarray, list[int]]:
    """Run the coarse scaling phases on bucketed cells. Return the updated asks and the remaining steps (at least one).

    Cells with the same key and side that lie within half a step are indistinguishable, so each bucket bids as one cell.
    """
    is_a = cells["surplus"] > 0
    line = cells["own"].where(
        is_a.groupby(cells["own"]).transform("nunique") > 1, _UNASSIGNED
    )
    while len(steps) > 1:
        buckets = cells.groupby(
            ["problem", "bonus", line, is_a, cells["y"] // (steps[0] // 2 + 1)],
            sort=False,
        )
        if buckets.ngroups > _CROWD_SHARE * len(cells):
            break
        representatives = buckets.head(1)
        merged = representatives.assign(
            surplus=buckets["surplus"].sum().to_numpy()
        ).reset_index(drop=True)
        asks = np.array(
            _run_auction(merged, asks[representatives.index], steps[:1]).asks
        )[buckets.ngroup()]
        steps = steps[1:]
    return asks, steps


def _solve_by_auction(
    cells: pd.DataFrame, final_step: int, reach: Reach = _unbounded_reach
) -> pd.DataFrame:
    """Run the auction and return the cells with the `SOLUTION_COLUMN_TYPES` columns added."""
    is_a = cells["surplus"] > 0
    asks = np.zeros(len(cells), np.int64)
    steps = _build_step_schedule(final_step)
    if reach is _unbounded_reach and len(cells) > _WORTH_CROWDS:
        asks, steps = _run_coarse_auction(cells, asks, steps)
    auction = _run_auction(cells, asks, steps, reach)

    a, b, units = (
        np.array([(*pair, units) for pair, units in auction.deals.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    y = cells["y"].to_numpy()
    own_line = cells["own"].to_numpy()
    num_cells = len(cells)
    distance = abs(y[a] - y[b])
    is_cross_key = own_line[a] != own_line[b]
    cell_values = np.where(is_a, -UNIT, UNIT + cells["bonus"] - auction.asks)
    common_price = _best_values(cells, cell_values, *_COMMON)
    return cells.assign(
        traded=np.bincount(np.r_[a, b], np.r_[units, -units], num_cells).astype(
            np.int64
        ),
        crossed=np.bincount(
            np.r_[a, b], np.r_[units * is_cross_key, -units * is_cross_key], num_cells
        ).astype(np.int64),
        cost=np.bincount(
            a,
            units
            * ((distance + np.where(is_cross_key, CROSSING_COST, distance)) / UNIT),
            num_cells,
        ).astype(float),
        price=np.maximum(_best_values(cells, cell_values, *_OWN), common_price),
        common_price=common_price,
    )


def _best_values(
    cells: pd.DataFrame, worth: np.ndarray, line: str, slope: int, fixed_cost: int
) -> np.ndarray:
    """For each cell, return the maximum of `worth` minus transport cost over all cells on the same `line`."""
    sorted_cells = cells.assign(worth=worth, shift=slope * cells["y"]).sort_values("y")
    prefix_best = (sorted_cells["worth"] + sorted_cells["shift"]).groupby(
        sorted_cells[line]
    ).cummax() - sorted_cells["shift"]
    suffix_best = (sorted_cells["worth"] - sorted_cells["shift"])[::-1].groupby(
        sorted_cells[line]
    ).cummax()[::-1] + sorted_cells["shift"]
    return np.maximum(prefix_best, suffix_best).sort_index().to_numpy() - fixed_cost


def _unpack_cells(pack: GroupBatch) -> pd.DataFrame:
    own_line = np.where(pack["keyed"], pack.codes("line")[0], -1 - np.arange(len(pack)))
    line_columns = {"problem": pack.codes("problem")[0], "own": own_line}
    return pd.DataFrame(
        {
            **line_columns,
            "y": pack["y"],
            "at": pack["y"],
            "surplus": pack["surplus"],
            "bonus": 0,
        }
    )


def bid_along_lines(pack: GroupBatch, step: int) -> list[np.ndarray]:
    """Return the `SOLUTION_COLUMN_TYPES` columns, with prices at which no row can gain more than `step` by reassignment."""
    solved = _solve_by_auction(_unpack_cells(pack), step)
    return [solved[name].to_numpy() for name in SOLUTION_COLUMN_TYPES]


def bid_within_reach(pack: GroupBatch, step: int, reach: Reach) -> list[np.ndarray]:
    """Return `traded` and `crossed`, restricting each cell's bids to the `measure` range allowed by `reach`."""
    solved = _solve_by_auction(
        _unpack_cells(pack).assign(at=pack["measure"]), step, reach
    )
    return [solved["traded"].to_numpy(), solved["crossed"].to_numpy()]


def bid_in_ranges(pack: GroupBatch, step: int) -> list[np.ndarray]:
    """Recompute `traded`, `kept`, `price` and `common_price` within each range, keeping boundary flows fixed.

    Flow entering or leaving a range on a line is modeled as a virtual boundary cell, whose bonus makes it outbid all others.
    """
    cells = _unpack_cells(pack)

    def build_boundary_cells(
        line: str, outflow: np.ndarray, added_flow: np.ndarray
    ) -> pd.DataFrame:
        is_first, is_last = (
            ~cells[line].duplicated(keep).to_numpy() for keep in ("first", "last")
        )
        return cells.assign(
            surplus=is_first * (outflow - added_flow) - is_last * outflow,
            bonus=2 * UNIT,
        ).query("surplus != 0")

    own_boundary = build_boundary_cells("own", pack["own_flow"], pack["kept"])
    common_boundary = build_boundary_cells(
        "problem", pack["common_flow"], pack["traded"] - pack["kept"]
    )
    bidders = pd.concat(
        [
            cells,
            own_boundary,
            common_boundary.assign(own=len(cells) + common_boundary.index),
        ],
        ignore_index=True,
    )
    solved = _solve_by_auction(bidders, min(step, CROSSING_COST))
    traded, crossed, *prices = (
        solved[["traded", "crossed", "price", "common_price"]]
        .to_numpy()[: len(cells)]
        .T
    )
    same_key_units = traded - crossed
    same_key_units[own_boundary.index] -= solved["crossed"].to_numpy()[len(cells) :][
        : len(own_boundary)
    ]
    return [traded, same_key_units, *prices]
