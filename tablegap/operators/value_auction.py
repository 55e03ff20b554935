"""Auction matching on two categorical columns, where rows bid on shared values rather than on individual rows.

Each value of `x` and of `y` is a *market* with a single integer price, and each row without an exact match is assigned
to one of its two markets (see `value_matching`). A market without spare B rows raises its price until its excess demand
is exactly offset by A rows moving to their other market or B rows moving in from theirs. The markets of one column
share no rows, so they are cleared in parallel, alternating between the two columns.

Once prices rise past a level that no market has, no row can cross that gap again. The markets above the gap are
*high-priced*: their B rows go to the highest bidder at the full value of a one-column match. All others cost nothing.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key
from tablegap.operators.scores import AuctionResult
from tablegap.operators.sides import CELL_KEYS, filter_unbalanced_cells
from tablegap.operators.value_matching import (
    count_cells_with_ids,
    build_pairs_from_plan,
)
from tablegap.plans.groups import split_groups_by_size
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import (
    LoopState,
    row_count,
    collect_scalar,
    stage,
    temporary_stages,
)
from tablegap.plans.tasks import GroupBatch, apply_per_group

_HIGH_PRICE = 2**31
_OUTCOME_COLUMNS = ("moved", "x_price", "y_price")


def run_value_auction(rows: DataFrame, max_rows: int) -> AuctionResult:
    """Auction the B rows of an input of at most `max_rows` rows. No A row has a better option at the final prices."""
    cells = count_cells_with_ids(rows)
    small_scopes, large_scopes = split_groups_by_size(
        stage(filter_unbalanced_cells(cells).select(*CELL_KEYS, "surplus")),
        ["scope"],
        PIECE_ROWS.of(rows),
    )
    keyed = small_scopes.withColumns(
        {"problem": node_key(), **{f"{axis}_market": node_key(axis) for axis in "xy"}}
    )
    output_schema = ", ".join(f"{name} long" for name in _OUTCOME_COLUMNS)
    plan = apply_per_group(
        keyed,
        "problem",
        ["x_market", "y_market"],
        _bid_in_task,
        output_schema,
        row_count(cells),
    )
    plan = plan.select(*small_scopes.columns, *_OUTCOME_COLUMNS)
    plan = stage(
        plan if large_scopes is None else plan.unionByName(_bid_by_scans(large_scopes))
    )
    return AuctionResult(
        build_pairs_from_plan(rows, cells, plan, max_rows),
        _compute_prices(rows, cells, plan),
    )


def _compute_prices(rows: DataFrame, cells: DataFrame, plan: DataFrame) -> DataFrame:
    """Price each B row at 0.5 if either of its markets is high-priced, and at 0 otherwise.

    In cells with surplus A rows, the price must deter the extra bidders: 1 if both markets are high-priced, else 0.5.
    """
    for axis in "xy":
        high_priced = (
            plan.filter(f"{axis}_price = {_HIGH_PRICE}")
            .selectExpr(axis, "scope", f"true AS {axis}_dear")
            .distinct()
        )
        cells = join_on(cells, high_priced, [axis, "scope"], "left")
    price_expr = "if(rows_a > rows_b, if(x_dear AND y_dear, 1D, 0.5D), if(x_dear OR y_dear, 0.5D, 0D)) AS price"
    priced = join_on(
        rows.filter("NOT is_a"), cells.selectExpr(*CELL_KEYS, price_expr), CELL_KEYS
    )
    return priced.selectExpr("scope", "id AS id_b", "price")


def _bid_by_scans(cells: DataFrame) -> DataFrame:
    """Run the distributed auction, with one pass per column in each iteration.

    The number of iterations depends on the longest chain of displaced rows, not on market size.
    """
    max_market_sizes = {
        axis: collect_scalar(cells.groupBy(axis, "scope").count(), "max(count)")
        for axis in "xy"
    }
    plan_state, gap_state = LoopState(), LoopState()
    plan = cells.withColumns(dict.fromkeys(_OUTCOME_COLUMNS, F.lit(0).cast("long")))
    while True:
        with temporary_stages():
            plan = plan_state.save(
                _raise_prices(
                    _raise_prices(plan, "x", max_market_sizes["x"]),
                    "y",
                    max_market_sizes["y"],
                )
            )
        # The `y` markets are now cleared. If that moved no rows, the `x` markets are still cleared too.
        if plan.filter("shifted > 0").isEmpty():
            return plan.drop("shifted")
        levels = plan.selectExpr(
            "scope", "explode(array(-1, x_price, y_price)) AS level"
        ).distinct()
        unused_levels = join_on(
            levels.withColumn("level", F.expr("level + 1")),
            levels,
            ["level", "scope"],
            "left_anti",
        )
        gaps = gap_state.save(
            unused_levels.groupBy("scope").agg(F.min("level").alias("gap"))
        )
        price_updates = {
            name: F.expr(f"if({name} > gap, {_HIGH_PRICE}, {name})")
            for name in _OUTCOME_COLUMNS[1:]
        }
        plan = join_on(plan, gaps, ["scope"]).withColumns(price_updates)


def _raise_prices(plan: DataFrame, axis: str, max_market_size: int) -> DataFrame:
    """Clear the markets of one column. `movable` counts a cell's rows that would lower demand by switching markets."""
    other_axis, assigned_expr, direction = (
        ("y", "abs(surplus) - moved", 1) if axis == "x" else ("x", "moved", -1)
    )
    with_demand = plan.selectExpr(
        *CELL_KEYS,
        "surplus",
        *_OUTCOME_COLUMNS,
        f"if(surplus > 0, 1, -1) * ({assigned_expr}) AS demand",
        "demand - least(surplus, 0) AS movable",
        "xxhash64(x, y) AS tie",
    )
    market_keys = [axis, "scope"]
    order_by = [f"{other_axis}_price", "tie", other_axis]
    running_sums = {
        "upto": RunningAggregate("sum", "movable"),
        "behind": RunningAggregate("sum", "demand"),
        "ahead": RunningAggregate("sum", "demand", True),
    }
    excess_demand = "behind + ahead - demand"
    shifted = F.expr(
        f"if({other_axis}_price = {_HIGH_PRICE}, 0, greatest(movable + least({excess_demand} - upto, 0), 0))"
    )
    cleared = add_running_aggregates(
        with_demand, market_keys, order_by, max_market_size, **running_sums
    ).withColumn("shifted", shifted)
    price_bound = f"CASE WHEN {excess_demand} < 0 THEN 0 WHEN movable > shifted THEN {other_axis}_price + 1 END"
    with_bounds = add_running_aggregates(
        cleared,
        market_keys,
        order_by,
        max_market_size,
        low=RunningAggregate("min", price_bound),
        high=RunningAggregate("min", price_bound, True),
    )
    updates = {
        "moved": F.expr(
            f"moved + if(surplus > 0, {direction}, {-direction}) * shifted"
        ),
        f"{axis}_price": F.expr(f"least(low, high, {_HIGH_PRICE})"),
    }
    return with_bounds.withColumns(updates).select(
        *CELL_KEYS, "surplus", *_OUTCOME_COLUMNS, "shifted"
    )


def _bid_in_task(pack: GroupBatch) -> tuple[np.ndarray, ...]:
    """Run the same auction as `_bid_by_scans` on NumPy arrays within a single task."""
    surplus = pack["surplus"]
    markets = [pack.codes(f"{axis}_market")[0] for axis in "xy"]
    sign, (moved, *prices) = np.sign(surplus), np.zeros((3, len(pack)), np.int64)
    while True:
        for axis, market in enumerate(markets):
            demand = sign * (moved if axis else abs(surplus) - moved)
            other_prices = prices[1 - axis]
            movable = demand - surplus.clip(max=0)
            excess_demand = np.bincount(market, demand).astype(np.int64)[market]
            candidates = np.flatnonzero(
                (excess_demand > 0) & (other_prices < _HIGH_PRICE)
            )
            candidates = candidates[
                np.lexsort((other_prices[candidates], market[candidates]))
            ]
            prefix_sum = np.cumsum(movable[candidates]) - movable[candidates]
            prefix_sum -= prefix_sum[
                np.searchsorted(market[candidates], market[candidates])
            ]
            shifted = (excess_demand[candidates] - prefix_sum).clip(
                0, movable[candidates]
            )
            moved[candidates] += (-1 if axis else 1) * sign[candidates] * shifted
            movable[candidates] -= shifted
            new_prices = np.full(len(pack), _HIGH_PRICE)
            np.minimum.at(
                new_prices, market[movable > 0], other_prices[movable > 0] + 1
            )
            prices[axis] = np.where(excess_demand < 0, 0, new_prices[market])
        if not shifted.any():
            return moved, *prices
        gap = np.bincount(
            np.minimum(np.hstack(prices), 2 * len(pack) + 1),
            minlength=2 * len(pack) + 1,
        ).argmin()
        prices = [np.where(price > gap, _HIGH_PRICE, price) for price in prices]
