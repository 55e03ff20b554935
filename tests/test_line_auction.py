"""Tests that the numeric auction needs few bids on densely packed rows and that its prices bound the optimum."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from tablegap.graph import line_auction
from tablegap.graph.lines_in_task import CROSSING_COST, solve_lines
from tablegap.graph.market import UNIT
from tablegap.plans.tasks import GroupBatch


def test_nearby_cells_bid_in_batches_at_coarse_step_sizes():
    rng = np.random.default_rng(5)
    size = 3_000
    step = UNIT // 1_000_000
    bids = []
    line = np.sort(rng.integers(5, size=size))
    y = rng.integers(CROSSING_COST // 2_000, size=size)
    y = y[np.lexsort((y, line))]
    surplus = rng.choice([-2, -1, -1, 1, 1, 1, 2], size)
    batch = GroupBatch(
        pa.table(
            {
                "problem": 0 * y,
                "line": line,
                "keyed": line > 0,
                "y": y,
                "surplus": surplus,
            }
        )
    )

    class BidRecorder(line_auction._Shelves):
        def take_best(self, buyer):
            bids.append(buyer)
            return super().take_best(buyer)

    with patch.object(line_auction, "_Shelves", BidRecorder):
        matched, _, cost, price, _ = line_auction.bid_along_lines(batch, step)
    assert len(bids) < 5 * size

    is_a = surplus > 0
    is_b = surplus < 0
    total_gain = matched.clip(0).sum() - cost.sum()
    gaps = abs(y[is_a, None] - y[is_b])
    same_key = (line[is_a, None] == line[is_b]) & (line[is_b] > 0)
    ask_prices = (UNIT - price[is_b]).clip(0)
    profits = (
        (UNIT - gaps - np.where(same_key, gaps, CROSSING_COST) - ask_prices)
        .max(axis=1)
        .clip(0)
    )
    dual_bound = surplus[is_a] @ (profits / UNIT) - surplus[is_b] @ (ask_prices / UNIT)
    optimal_matched, _, optimal_cost, *_ = solve_lines(batch)
    assert (
        total_gain - 1e-9
        <= optimal_matched.clip(0).sum() - optimal_cost.sum()
        <= dual_bound + 1e-9
    )
    assert dual_bound - total_gain <= surplus[is_a].sum() * step / UNIT
