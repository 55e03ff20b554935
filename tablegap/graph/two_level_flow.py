"""Minimum-cost flow on a network partitioned into blocks that share few boundary nodes, called *ports*.

Each iteration has two passes. First, every block solves its own subproblem and emits an *outline*, a summary of how it
can route flow between its ports (see `outlines`). The outlines then form a small second-level network, whose solution
routes flow across any number of blocks at once and sets new port prices. The iteration count therefore does not scale
with the number of blocks.

The flow stays feasible throughout, and every iteration either lowers its cost or extends an outline. Once all blocks
have converged at the shared port prices, those prices certify that the flow is optimal.
"""

import logging
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegap.graph.components import solve_components
from tablegap.graph.distributed_flow import optimize_flow
from tablegap.graph.links import ENDPOINT_COLUMNS, explode_endpoints
from tablegap.graph.market import UNIT
from tablegap.graph.outlines import LINK_ATTRIBUTES, revise_block, solve_outline
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, TASK_MAX_ROWS, estimate_num_partitions
from tablegap.plans.scans import add_row_numbers
from tablegap.plans.staging import (
    LoopState,
    row_count,
    stage,
    temporary_stages,
    union_all,
)
from tablegap.plans.tasks import apply_per_group

LINK_COLUMNS = (*ENDPOINT_COLUMNS, *LINK_ATTRIBUTES, "flow", "src_price", "dst_price")

# Larger than any table's row count, but small enough to sum without overflow.
LARGE_CAPACITY = 2**44

# Non-binding chains are pruned during this many initial iterations to keep the outlines small.
_RESET_ITERATIONS = 8

# Outlines are mostly connected, so they are split into components only above this fraction of the task row limit.
_SPLIT_THRESHOLD = 0.025

# An outline too large for one task is partitioned into blocks if it is at most this fraction of the underlying network.
_NEW_LEVEL_THRESHOLD = 0.25

_LOG = logging.getLogger(__name__)
_PROGRESS_LOG_FORMAT = "Turn %(turn)d: %(blocks)d blocks of up to %(largest)d rows have outlined %(chains)d chains."

_SOLUTION_SCHEMA = "change long, new_src_price long, new_dst_price long"
_LINK_SCHEMA = ", ".join(
    [
        *(f"{endpoint} binary" for endpoint in ENDPOINT_COLUMNS),
        *(f"{name} long" for name in LINK_ATTRIBUTES),
    ]
)
_REVISED_SCHEMA = f"""
    links array<struct<{_LINK_SCHEMA}, flow long, src_price long, dst_price long, movable boolean, chain long>>,
    outline array<struct<{_LINK_SCHEMA}, src_price long, dst_price long, chain long>>,
    ports array<struct<node binary, price long>>,
    content boolean"""


def link(*values: str) -> str:
    """Build the SQL struct for a link from one SQL expression per field in `LINK_COLUMNS`."""
    return f"struct({', '.join(f'{value} AS {name}' for value, name in zip(values, LINK_COLUMNS, strict=True))})"


def trading_link(node: str, supply: str, traded: str = "0L", price: str = "0L") -> str:
    """Build SQL for the external link encoding a node's supply constraints (see `market`). Its flow is `-traded`."""
    reward = f"if({supply} < 0, {UNIT}, 0L)"
    attributes = (
        f"-{reward}",
        f"greatest(-{supply}, 0)",
        reward,
        f"greatest({supply}, 0)",
    )
    return link(node, node, *attributes, f"-{traded}", price, price)


def flow_in_blocks(
    blocks: DataFrame, initial_prices: DataFrame | None = None
) -> DataFrame:
    """Optimize the flows and prices in `links`, preserving each node's net outflow.

    Each row has a `scope`, a `block` number within that scope, and a small `links` array with the fields in
    `LINK_COLUMNS`. Other columns are passed through. The closer the input is to optimal, the smaller the outlines stay.
    If each block was priced independently, `initial_prices` can supply the same links with the initial port prices.
    """
    initial_links = F.transform(
        "links",
        lambda x: x.withField("movable", F.lit(False)).withField("chain", F.lit(0)),
    )
    passthrough_columns = [name for name in blocks.columns if name != "links"]
    state = LoopState()
    blocks = state.save(
        blocks.select(*passthrough_columns, initial_links.alias("links"))
    )
    schema = StructType(
        [
            *blocks.select(passthrough_columns).schema,
            *StructType.fromDDL(_REVISED_SCHEMA),
        ]
    )
    block_sizes = blocks.groupBy("scope", "block").agg(
        F.expr("count(*) AS size"), F.expr("sum(size(links)) AS links")
    )
    num_blocks, max_block_rows, num_links = block_sizes.selectExpr(
        "count(*)", "max(size)", "sum(links)"
    ).first()
    num_partitions = estimate_num_partitions(
        blocks, row_count(blocks), max(max_block_rows, PIECE_ROWS.of(blocks))
    )
    ports = _find_ports(blocks if initial_prices is None else stage(initial_prices))
    solution_state = LoopState()
    updates = ports.selectExpr("*", "bigint(NULL) AS chain", "bigint(NULL) AS change")
    for iteration in count():
        grouped = [
            df.repartition(num_partitions, "scope", "block").groupBy("scope", "block")
            for df in (blocks, updates)
        ]
        revised = state.save(
            grouped[0].cogroup(grouped[1]).applyInArrow(revise_block, schema)
        )
        blocks = revised.select(*passthrough_columns, "links")
        converged, chains = revised.selectExpr(
            "every(content)", "sum(size(outline))"
        ).first()
        _LOG.info(
            _PROGRESS_LOG_FORMAT,
            {
                "turn": iteration,
                "blocks": num_blocks,
                "largest": max_block_rows,
                "chains": chains,
            },
        )
        if converged:
            return blocks
        with temporary_stages():
            solution = solution_state.save(
                _solve_outline_components(
                    revised.select("scope", "block", F.inline("outline")),
                    chains,
                    num_links,
                )
            )
        updates = _collect_updates(
            revised.select("scope", "block", F.inline("ports")),
            solution,
            iteration < _RESET_ITERATIONS,
        )


def _find_ports(blocks: DataFrame) -> DataFrame:
    """Return each block's boundary nodes, taking the initial price from an outgoing link if one exists."""
    links = blocks.select("scope", "block", F.inline("links"))
    endpoints = explode_endpoints(
        links,
        "scope",
        "block",
        leaves=("true", "false"),
        price=("src_price", "dst_price"),
    )
    shared_nodes = (
        endpoints.groupBy("node")
        .agg(
            F.expr("min(block) < max(block) AS shared"),
            F.expr("max(struct(leaves, price)).price AS price"),
        )
        .filter("shared")
    )
    return stage(
        join_on(
            endpoints.select("scope", "block", "node"),
            stage(shared_nodes.drop("shared")),
            ["node"],
        ).distinct()
    )


def _collect_updates(
    ports: DataFrame, solution: DataFrame, prune_non_binding: bool
) -> DataFrame:
    nodes = explode_endpoints(
        solution, old=("src_price", "dst_price"), new=("new_src_price", "new_dst_price")
    )
    price_changes = nodes.filter("old != new").distinct()
    updated_ports = ports.join(price_changes, "node", "left").withColumn(
        "price", F.coalesce("new", "price")
    )
    price_diff = "if(src = dst, 0, new_dst_price) - new_src_price"
    is_binding = f"change != 0 OR capacity > 0 AND {price_diff} = cost OR back_capacity > 0 AND {price_diff} = -back_cost"
    flow_changes = solution.filter(is_binding if prune_non_binding else "true").select(
        "scope", "block", "chain", "change"
    )
    return union_all([flow_changes, updated_ports.select(*ports.columns)], pad=True)


def _solve_outline_components(
    outline: DataFrame, chains: int, links_below: int
) -> DataFrame:
    if chains <= _SPLIT_THRESHOLD * TASK_MAX_ROWS.of(outline):
        return apply_per_group(
            outline,
            "scope",
            ["block", "chain"],
            solve_outline,
            _SOLUTION_SCHEMA,
            chains,
        )
    return solve_components(
        outline,
        solve_outline,
        _SOLUTION_SCHEMA,
        partial(_solve_oversized, links_below=links_below),
    )


def _solve_oversized(outline: DataFrame, links_below: int) -> DataFrame:
    if row_count(outline) > _NEW_LEVEL_THRESHOLD * links_below:
        return _solve_as_arcs(outline)
    numbered = add_row_numbers(
        outline, ["scope"], ["block", "chain"], "place"
    ).withColumn("flow", F.lit(0).cast("long"))
    block = F.expr(f"place div {TASK_MAX_ROWS.of(outline) // 2 + 1} AS block")
    row = F.struct(*outline.columns).alias("row")
    links = F.array(F.struct(*LINK_COLUMNS)).alias("links")
    solution_exprs = (
        "links[0].flow AS change",
        *(
            f"links[0].{endpoint}_price AS new_{endpoint}_price"
            for endpoint in ENDPOINT_COLUMNS
        ),
    )
    return flow_in_blocks(numbered.select("scope", block, row, links)).selectExpr(
        "row.*", *solution_exprs
    )


def _solve_as_arcs(outline: DataFrame) -> DataFrame:
    """Solve the outline by expanding each link into two directed arcs.

    For an external link, one arc leads to a dedicated demand node and the other from a dedicated supply node.
    """
    directed_links = outline.selectExpr(
        "struct(*) AS row", "*", "explode(array(1, -1)) AS sign"
    ).withColumns(
        {
            "capacity": F.expr("if(sign > 0, capacity, back_capacity)"),
            "reward": F.expr(f"if(src = dst AND sign > 0, {UNIT}, 0L)"),
        }
    )
    exprs_by_suffix = {
        "": (
            "src",
            "if(src = dst, concat(src, binary(concat_ws(':', block, chain, sign))), dst)",
        ),
        "_price": ("src_price", "if(src = dst, reward, dst_price)"),
        "_supply": ("0L", "if(src = dst, -sign * capacity, 0L)"),
    }
    endpoint_exprs = [
        f"if(sign = {sign}, {src_expr}, {dst_expr}) AS {endpoint}{suffix}"
        for suffix, (src_expr, dst_expr) in exprs_by_suffix.items()
        for sign, endpoint in zip((1, -1), ENDPOINT_COLUMNS)
    ]
    arcs = directed_links.selectExpr(
        "row",
        "sign",
        "capacity",
        "if(sign > 0, cost, back_cost) + reward AS cost",
        *endpoint_exprs,
    )
    solution = optimize_flow(
        arcs.withColumn(
            "flow", F.expr("if(dst_price - src_price > cost, capacity, 0L)")
        )
    )
    return (
        solution.groupBy("row")
        .agg(
            F.expr("sum(sign * flow) AS change"),
            F.expr("max_by(src_price, sign) AS new_src_price"),
            F.expr(
                "max_by(if(row.src = row.dst, src_price, dst_price), sign) AS new_dst_price"
            ),
        )
        .selectExpr("row.*", "change", "new_src_price", "new_dst_price")
    )
