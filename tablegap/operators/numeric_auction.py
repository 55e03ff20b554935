"""Auction matching under the numeric metric, run directly on rows without materializing edges.

Identical rows are paired first, and the rest bid along lines (see `graph.line_auction`). Each B row's price is then
the minimum, over B rows, of their price plus the distance to them, computed with prefix and suffix minima.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.lines import flow_along_lines
from tablegap.graph.lines_in_task import CROSSING_COST
from tablegap.graph.market import UNIT
from tablegap.operators.numeric_matching import (
    POSITION_COLUMNS,
    assign_positions,
    plan_cells,
    build_pairs_from_plan,
)
from tablegap.operators.scores import AuctionResult
from tablegap.operators.sides import count_cells, filter_unbalanced_cells
from tablegap.plans.joins import join_on
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count, stage

# Pairing in sorted order may combine three separately auctioned path segments: onto, along and off the common line.
_STEPS_PER_PAIR = 3


def run_numeric_auction(
    rows: DataFrame, epsilon: float, with_prices: bool = True
) -> AuctionResult:
    """Auction the B rows in staged `rows` until no A row can gain more than `epsilon` by switching.

    If `with_prices` is false, large auctions first fix the pairs guaranteed to be in some optimal matching.
    """
    positioned_df = assign_positions(rows)
    cell_keys = [*POSITION_COLUMNS, "scope"]
    cells_df = count_cells(positioned_df, POSITION_COLUMNS)
    bid_increment = max(int(UNIT * epsilon) // _STEPS_PER_PAIR, 1)
    if not with_prices:
        return AuctionResult(
            build_pairs_from_plan(
                positioned_df,
                cells_df,
                plan_cells(filter_unbalanced_cells(cells_df), bid_increment),
                row_count(rows),
            ),
            None,
        )
    plan_df = stage(flow_along_lines(filter_unbalanced_cells(cells_df), bid_increment))
    ask_prices_df = plan_df.filter("surplus < 0").selectExpr(
        *cell_keys, f"greatest({UNIT} - price, 0) AS ask"
    )
    cell_prices_df = _compute_best_offers(
        join_on(cells_df, ask_prices_df, cell_keys, "left"), row_count(cells_df)
    ).select(*cell_keys, "price")
    prices_df = join_on(
        positioned_df.filter("NOT is_a"), cell_prices_df, cell_keys
    ).selectExpr("scope", "id AS id_b", "price")
    return AuctionResult(
        build_pairs_from_plan(positioned_df, cells_df, plan_df, row_count(rows)),
        prices_df,
    )


def _compute_best_offers(cells_df: DataFrame, max_rows: int) -> DataFrame:
    cells_df = cells_df.withColumn("price", F.least("ask", F.lit(UNIT)))
    for partition_cols, order_cols, ask_sql, slope in (
        (["x", "scope"], ["y", "keyless_side"], "if(x IS NULL, NULL, ask)", 2),
        (
            ["scope"],
            POSITION_COLUMNS[1:] + POSITION_COLUMNS[:1],
            f"ask + {CROSSING_COST}",
            1,
        ),
    ):
        running_minima = {
            "behind": RunningAggregate("min", f"{ask_sql} - {slope} * y"),
            "ahead": RunningAggregate("min", f"{ask_sql} + {slope} * y", True),
        }
        min_price = F.expr(f"least(price, behind + {slope} * y, ahead - {slope} * y)")
        cells_df = (
            add_running_aggregates(
                cells_df, partition_cols, order_cols, max_rows, **running_minima
            )
            .withColumn("price", min_price)
            .drop(*running_minima)
        )
    return cells_df.withColumn("price", F.col("price") / UNIT)
