"""Min-cost flow on line networks, the formulation used by the numeric metric.

A cell has a key `x`, an integer position `y` and a `surplus`. Flow moves along its key's line at
a cost of 2 per step, or pays `CROSSING_COST` to use the common line at 1 per step. Null keys have no
line of their own. This needs only a few links per cell instead of one per pair of rows.

A cold start is slow because augmenting paths are long. A coarsened problem is therefore solved first,
and its flows and prices provide a warm start that needs only local corrections. For large scopes,
these are made in position ranges, which serve as the blocks of a `two_level_flow`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key, set_key
from tablegap.graph.line_auction import bid_along_lines, bid_in_ranges
from tablegap.graph.lines_in_task import (
    CROSSING_COST,
    SOLUTION_COLUMN_TYPES,
    respond_to_prices,
    solve_lines,
)
from tablegap.graph.market import UNIT
from tablegap.graph.two_level_flow import (
    LARGE_CAPACITY,
    flow_in_blocks,
    link,
    trading_link,
)
from tablegap.plans.groups import split_groups_by_size
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, TASK_MAX_ROWS
from tablegap.plans.scans import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from tablegap.plans.staging import LoopState, row_count, collect_scalar, stage
from tablegap.plans.tasks import GroupBatchFunction, apply_per_group

_ARCS_PER_CELL = 6
_MIN_CELLS = 16
_CELL_COLUMNS = ("given", "scope", "x", "y", "surplus")

# Scopes with fewer cells than this are split into ranges only if they exceed the task size limit.
_RANGE_SPLIT_THRESHOLD = 240

# Target size reduction when coarsening, low enough to still approximate the flow between ranges. The reduction is
# up to twice as large if that avoids splitting the coarse problem into ranges too.
_COARSENING_FACTOR = 16

# Minimum bid increment within a range, in mean gaps between cells. The subsequent flow solve handles finer corrections faster.
_GAPS_PER_STEP = 8

# Fraction of a piece that a range fills. The rest is reserved for its ports and outline.
_RANGE_SHARE = 2 / 3


def flow_along_lines(cells: DataFrame, bid_step: int | None = None) -> DataFrame:
    """Solve the flow and add `traded` and `crossed` (signed like `surplus`), `cost`, `price` and `common_price`.

    `cost` is in multiples of `UNIT` and sums to the scope's total. If `bid_step` is set, tasks use the auction algorithm.
    The ranges of a large scope then run their auctions in parallel, and a flow solve resolves conflicts between them.
    """
    cells = stage(cells)
    max_cells = max(
        min(
            max(PIECE_ROWS.of(cells), _RANGE_SPLIT_THRESHOLD),
            TASK_MAX_ROWS.of(cells) // _ARCS_PER_CELL,
        ),
        _MIN_CELLS,
    )
    within_limit, oversized = split_groups_by_size(cells, ["scope"], max_cells)
    solver = (
        solve_lines if bid_step is None else partial(bid_along_lines, step=bid_step)
    )
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SOLUTION_COLUMN_TYPES.items()
    )
    solved = apply_per_group(
        with_line_columns(within_limit),
        "problem",
        ["line", "y", "surplus"],
        solver,
        output_schema,
        row_count(cells),
    )
    solved = solved.select(*cells.columns, *SOLUTION_COLUMN_TYPES)
    return (
        solved
        if oversized is None
        else solved.unionByName(_flow_in_ranges(oversized, max_cells, bid_step))
    )


def with_line_columns(rows: DataFrame) -> DataFrame:
    """Add the `problem`, `line` and `keyed` columns, which let tasks identify scopes and keys of any data type."""
    return rows.withColumns(
        {"problem": node_key(), "line": node_key("x"), "keyed": F.isnotnull("x")}
    )


def _flow_in_ranges(
    cells: DataFrame, max_cells: int, bid_step: int | None
) -> DataFrame:
    rows = row_count(cells)
    cells_per_range = int(max_cells * _RANGE_SHARE)
    bucketed, coarse_cells = _coarsen_cells(_rank_cells(cells), max_cells)
    # The coarse solution is only a warm start, so its bid increment need not be finer than its cell spacing.
    coarse_step = bid_step and max(bid_step, UNIT // row_count(coarse_cells))
    expanded = _expand_coarse_solution(
        bucketed, stage(flow_along_lines(coarse_cells, coarse_step)), rows
    )
    warm_start = pre_auction = _with_line_flows(
        _optimize_flows_per_key(expanded, cells_per_range, rows), rows
    )
    if bid_step is not None:
        ranges = with_line_columns(warm_start).withColumn(
            "problem", node_key(f"rank div {cells_per_range}")
        )
        ranges = ranges.withColumn("line", F.concat("problem", "line"))
        step = max(bid_step, _GAPS_PER_STEP * CROSSING_COST // rows)
        auction_result = _recompute_columns(
            ranges,
            partial(bid_in_ranges, step=step),
            ["traded", "kept", "price", "common_price"],
            rows,
        )
        warm_start = _with_line_flows(auction_result, rows)
    link_cost_sql = (
        f"link.flow * (if(link.flow > 0, link.cost, -link.back_cost) / {UNIT})"
    )
    return flow_in_blocks(
        _build_link_bundles(warm_start, cells_per_range),
        _build_link_bundles(pre_auction, cells_per_range),
    ).selectExpr(
        "given.*",
        "-links[0].flow AS traded",
        "links[1].flow AS crossed",
        f"aggregate(slice(links, 2, 3), 0D, (total, link) -> total + {link_cost_sql}) AS cost",
        "links[1].src_price AS price",
        "links[1].dst_price AS common_price",
    )


def _rank_cells(cells: DataFrame) -> DataFrame:
    """Stage the cells with their `rank` by position and the original row in `given`. One-sided keys are set to null."""
    two_sided = cells.groupBy("x", "scope").agg(
        F.expr("min(surplus) < 0 AND max(surplus) > 0 AS has_line")
    )
    flagged = join_on(
        cells.withColumn("given", F.struct("*")),
        two_sided.filter("has_line"),
        ["x", "scope"],
        "left",
    )
    ranked = add_row_numbers(
        flagged, ["scope"], ["y", "x", "surplus"], "rank", row_count(cells)
    )
    return stage(
        ranked.withColumn("x", F.expr("if(has_line, x, NULL)")).select(
            *_CELL_COLUMNS, "rank"
        )
    )


def _coarsen_cells(cells: DataFrame, max_cells: int) -> tuple[DataFrame, DataFrame]:
    """Return the cells with their rank `bucket`, and a much smaller set of representatives with the aggregated surplus.

    Cells that share a bucket, key and side are merged into the most central one. Keys covering the same buckets are merged too.
    """
    scope_counts = stage(cells.groupBy("scope").count())
    target_size = collect_scalar(scope_counts, "max(count)") // _COARSENING_FACTOR
    state = LoopState()
    target_size = target_size if target_size > 2 * max_cells else max_cells
    num_buckets = target_size // 8
    group_keys = ["x", "bucket", "is_a", "scope"]
    while True:
        bucket_sql = f"floor(rank / count * {num_buckets}) AS bucket"
        bucketed = join_on(cells, scope_counts, ["scope"]).selectExpr(
            *cells.columns, "surplus > 0 AS is_a", bucket_sql
        )
        centroids = bucketed.groupBy(*group_keys).agg(
            F.expr("try_divide(sum(double(y) * surplus), sum(surplus)) AS centre")
        )
        key_signatures = centroids.groupBy("x", "scope").agg(
            set_key("bucket", "is_a", "x IS NULL").alias("family")
        )
        coarse_cells = state.save(
            join_on(
                join_on(bucketed, centroids, group_keys), key_signatures, ["x", "scope"]
            )
            .groupBy("bucket", "is_a", "family", "scope")
            .agg(
                F.expr("min(struct(x, abs(y - centre), y, rank)) AS cell"),
                F.expr("sum(surplus) AS surplus"),
            )
            .select("scope", "cell.x", "cell.y", "cell.rank", "surplus")
        )
        max_scope_size = collect_scalar(
            coarse_cells.groupBy("scope").count(), "max(count)"
        )
        if max_scope_size <= target_size:
            return bucketed, coarse_cells
        num_buckets = max(2 * num_buckets * target_size // (3 * max_scope_size), 1)


def _expand_coarse_solution(
    cells: DataFrame, coarse: DataFrame, rows: int
) -> DataFrame:
    """Assign each cell the coarse flows, the lowest prices feasible under the coarse prices, and its share of `traded`.

    Also add the position of the next cell by rank, and the rank and position of the next cell on the same key's line.
    """
    coarse_values = coarse.selectExpr("*", "traded - crossed AS kept").drop(
        "x", "y", "surplus", "cost"
    )
    expanded = join_on(cells, coarse_values, ["rank", "scope"], "left").fillna(
        0, ["traded", "crossed", "kept"]
    )
    expanded = add_running_aggregates(
        expanded,
        ["scope"],
        ["rank"],
        rows,
        next_y=RunningAggregate("min", "y", backward=True, skip_own=True),
        common_left=RunningAggregate("max", "common_price + y"),
        common_right=RunningAggregate("max", "common_price - y", backward=True),
    )
    expanded = add_running_aggregates(
        expanded,
        ["x", "scope"],
        ["rank"],
        rows,
        own_flow=RunningAggregate("sum", "kept"),
        own_next=RunningAggregate(
            "min", "if(x IS NULL, NULL, struct(rank, y))", backward=True, skip_own=True
        ),
        own_left=RunningAggregate("max", "if(x IS NULL, NULL, price + 2 * y)"),
        own_right=RunningAggregate(
            "max", "if(x IS NULL, NULL, price - 2 * y)", backward=True
        ),
    )
    expanded = add_running_aggregates(
        expanded,
        ["bucket", "is_a", "scope"],
        ["rank"],
        rows,
        undealt=RunningAggregate("sum", "abs(traded) - abs(surplus)"),
        to_come=RunningAggregate("sum", "abs(traded)", backward=True),
    )
    common_price_sql = "greatest(common_left - y, common_right + y)"
    traded_share_sql = (
        "greatest(abs(surplus) + least(undealt + to_come - abs(traded), 0), 0)"
    )
    return expanded.selectExpr(
        *_CELL_COLUMNS,
        *("rank", "next_y", "own_next", "own_flow", "kept", "crossed"),
        f"if(is_a, 1, -1) * {traded_share_sql} AS traded",
        f"coalesce(price, greatest({common_price_sql}, own_left - 2 * y, own_right + 2 * y)) AS price",
        f"{common_price_sql} AS common_price",
    )


def _optimize_flows_per_key(
    cells: DataFrame, cells_per_chunk: int, rows: int
) -> DataFrame:
    """Optimize each key's flows independently at fixed common-line prices, undoing the key merging from coarsening.

    Keys with too many cells are processed in chunks.
    """
    chunk_key = node_key("x", f"place div {cells_per_chunk}")
    numbered = add_row_numbers(cells, ["x", "scope"], ["rank"], "place", rows)
    chunked = numbered.withColumns(
        {"problem": chunk_key, "line": chunk_key, "keyed": F.isnotnull("x")}
    )
    return _recompute_columns(
        chunked, respond_to_prices, ["kept", "price"], rows
    ).select(*cells.columns)


def _recompute_columns(
    cells: DataFrame, batch_func: GroupBatchFunction, columns: Sequence[str], rows: int
) -> DataFrame:
    result = apply_per_group(
        cells,
        "problem",
        ["rank"],
        batch_func,
        ", ".join(f"new_{name} long" for name in columns),
        rows,
    )
    return result.withColumns({name: F.col(f"new_{name}") for name in columns}).select(
        *cells.columns
    )


def _with_line_flows(cells: DataFrame, rows: int) -> DataFrame:
    """Stage the cells with `own_flow` and `common_flow`, the running sums of net inflow to each line."""
    cells = add_running_aggregates(
        cells, ["x", "scope"], ["rank"], rows, own_flow=RunningAggregate("sum", "kept")
    )
    return stage(
        add_running_aggregates(
            cells,
            ["scope"],
            ["rank"],
            rows,
            common_flow=RunningAggregate("sum", "traded - kept"),
        )
    )


def _build_link_bundles(cells: DataFrame, cells_per_range: int) -> DataFrame:
    """Build each cell's links: an external link, one to its common-line node, and one to the next node on each line."""
    block = f"rank div {cells_per_range}"
    next_block = f"(rank + 1) div {cells_per_range}"
    has_next_spot = F.expr(f"next_y > y OR next_y = y AND {next_block} > {block}")
    with_node_keys = cells.withColumns(
        {
            "block": F.expr(block),
            "cell": node_key("rank"),
            "next_cell": F.when(F.isnotnull("own_next"), node_key("own_next.rank")),
            "spot": node_key(block, "y"),
            "next_spot": F.when(has_next_spot, node_key(next_block, "next_y")),
        }
    )
    own_cost = "2 * (own_next.y - y)"
    common_cost = "next_y - y"
    capacity = str(LARGE_CAPACITY)
    links = (
        trading_link("cell", "surplus", "traded", "price"),
        link(
            "cell",
            "spot",
            "0L",
            capacity,
            str(CROSSING_COST),
            capacity,
            "traded - kept",
            "price",
            "common_price",
        ),
        link(
            "cell",
            "next_cell",
            own_cost,
            capacity,
            own_cost,
            capacity,
            "own_flow",
            "price",
            "price",
        ),
        link(
            "spot",
            "next_spot",
            common_cost,
            capacity,
            common_cost,
            capacity,
            "common_flow",
            *["common_price"] * 2,
        ),
    )
    bundle_sql = (
        f"filter(array({', '.join(links)}), link -> link.dst IS NOT NULL) AS links"
    )
    return with_node_keys.selectExpr("given", "scope", "block", bundle_sql)
