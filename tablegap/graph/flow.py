"""Minimum-cost and maximum flow solvers, which underlie every optimal matcher in this package.

Each arc has a `capacity` and the `src_supply` and `dst_supply` of its endpoints (see `market`).
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.blocks import in_blocks
from tablegap.graph.components import solve_components
from tablegap.graph.distributed_flow import optimize_flow
from tablegap.graph.islands import HAS_NEGATIVE_REDUCED_COST, flow_by_islands
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.graph.market import trading_nodes
from tablegap.graph.price_phases import clear_market
from tablegap.graph.price_search import Arcs
from tablegap.graph.two_level_flow import (
    LARGE_CAPACITY,
    flow_in_blocks,
    link,
    trading_link,
)
from tablegap.plans.groups import has_group_over, reduce_iteratively
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, TASK_MAX_ROWS
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch, apply_per_group

# Approximate number of arcs per node that are close enough to carrying flow to enter the block solver's reduced network.
_DENSE_ARCS_PER_NODE = 4


def _solve_local(pack: GroupBatch) -> tuple[np.ndarray, ...]:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    arcs = Arcs(
        *endpoints, pack["cost"], pack["capacity"], np.zeros(len(pack), np.int64)
    )
    flow, price = clear_market(
        arcs, trading_nodes(node_values(pack, endpoints, "supply"))
    )
    return flow, *price[endpoints]


def _solve_by_paths(arcs: DataFrame) -> DataFrame:
    return optimize_flow(
        arcs.selectExpr("*", "0L AS flow", "0L AS src_price", "0L AS dst_price")
    )


def _solve_by_islands(arcs: DataFrame) -> DataFrame:
    """Solve by island decomposition, falling back to the slower path solver for components that do not converge."""
    solved = stage(flow_by_islands(arcs))
    unconverged = stage(
        solved.filter(HAS_NEGATIVE_REDUCED_COST).select("component").distinct()
    )
    if not row_count(unconverged):
        return solved
    fallback_solution = _solve_by_paths(
        join_on(arcs, unconverged, ["component"], "left_semi")
    )
    return join_on(solved, unconverged, ["component"], "left_anti").unionByName(
        fallback_solution
    )


def _solve_distributed(
    arcs: DataFrame, if_sparse: Callable[[DataFrame], DataFrame] = _solve_by_islands
) -> DataFrame:
    """Solve components too large for one task: in blocks if they are dense, or with `if_sparse` if any has too many nodes."""
    nodes = stage(
        explode_endpoints(
            arcs, "scope", "component", supply=("src_supply", "dst_supply")
        ).distinct()
    )
    if has_group_over(
        nodes, ["component"], TASK_MAX_ROWS.of(arcs) // _DENSE_ARCS_PER_NODE
    ):
        return if_sparse(arcs)
    link_expr = link(
        *ENDPOINT_COLUMNS,
        "cost",
        f"least(capacity, {LARGE_CAPACITY})",
        "-cost",
        *["0L"] * 4,
    )
    arc_links = arcs.selectExpr(
        "scope", *ENDPOINT_COLUMNS, "struct(*) AS arc", f"array({link_expr}) AS links"
    )
    supply_links = nodes.selectExpr(
        "scope", "node AS src", f"array({trading_link('node', 'supply')}) AS links"
    )
    solved = flow_in_blocks(
        in_blocks(
            union_all([arc_links, supply_links], pad=True), ["scope", *ENDPOINT_COLUMNS]
        ).drop(*ENDPOINT_COLUMNS)
    )
    solution_exprs = (
        f"links[0].{name} AS {name}" for name in ("flow", "src_price", "dst_price")
    )
    return solved.filter("arc IS NOT NULL").selectExpr("arc.*", *solution_exprs)


def min_cost_flow(arcs: DataFrame, connected: bool = False) -> DataFrame:
    """Add the `flow` that minimizes total `cost`, and the dual prices `src_price` and `dst_price` that certify it.

    Set `connected` if the graph is known to be mostly connected. It is then split into components only if it exceeds
    the task row limit.
    """
    output_schema = "flow long, src_price long, dst_price long"
    if connected and row_count(arcs := stage(arcs)) <= TASK_MAX_ROWS.of(arcs):
        return apply_per_group(
            arcs, "scope", ENDPOINT_COLUMNS, _solve_local, output_schema
        )
    return solve_components(arcs, _solve_local, output_schema, _solve_distributed)


def balancing_flow(arcs: DataFrame, max_arcs: int | None = None) -> DataFrame:
    """Add a `flow` that offsets as much positive supply against negative supply as possible.

    Residual supply may end up at any node: only the sum of absolute residuals is minimized.
    This allows the flow on most arcs to be determined from a single endpoint.
    `max_arcs` is an optional upper bound on the number of arcs, used to avoid counting them.
    """
    if max_arcs is not None and max_arcs <= PIECE_ROWS.of(arcs):
        return apply_per_group(
            arcs, "scope", ENDPOINT_COLUMNS, _balance_local, "flow long", max_arcs
        )
    columns = [name for name in arcs.columns if not name.endswith("_supply")]
    solved_parts, remaining_arcs = reduce_iteratively(
        arcs, ["scope"], _presolve_fixed_sign_nodes
    )
    solved_parts.append(
        solve_components(
            remaining_arcs, _balance_local, "flow long", _balance_distributed
        )
    )
    return union_all(part.select(*columns, "flow") for part in solved_parts)


def _balance_local(pack: GroupBatch) -> tuple[np.ndarray]:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    zeros = np.zeros(len(pack), np.int64)
    nodes = trading_nodes(node_values(pack, endpoints, "supply"))
    return clear_market(Arcs(*endpoints, zeros, pack["capacity"], zeros), nodes)[:1]


def _balance_distributed(arcs: DataFrame) -> DataFrame:
    # Use the path solver: with zero costs all arcs tie, so the islands would merge.
    return _solve_distributed(arcs.selectExpr("*", "0L AS cost"), _solve_by_paths)


def _presolve_fixed_sign_nodes(arcs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fix the flow on the arcs of nodes whose residual supply has the same sign under any flow.

    A node that is always in surplus saturates its outgoing arcs and receives nothing, and vice versa for a deficit.
    """
    supply_columns = ("src_supply", "dst_supply")
    fixed_sign_nodes = (
        explode_endpoints(
            arcs,
            supply=supply_columns,
            outward=("capacity", "0L"),
            inward=("0L", "capacity"),
        )
        .groupBy("node", "supply")
        .agg(
            F.expr(
                "CASE WHEN supply >= sum(outward) THEN 1 WHEN -supply >= sum(inward) THEN -1 END AS lean"
            )
        )
        .filter("lean IS NOT NULL")
    )
    flow_expr = "CASE coalesce(src_lean, -dst_lean) WHEN 1 THEN capacity WHEN -1 THEN 0 END AS flow"
    presolved = stage(
        with_node_attributes(arcs, fixed_sign_nodes, "lean").selectExpr(
            *arcs.columns, flow_expr
        )
    )
    residual_supplies = (
        explode_endpoints(presolved, supply=supply_columns, sent=("flow", "-flow"))
        .groupBy("node")
        .agg(F.expr("max(supply) - coalesce(sum(sent), 0) AS supply"))
    )
    remaining_arcs = with_node_attributes(
        presolved.filter("flow IS NULL").drop("flow"), residual_supplies, "supply"
    )
    return presolved.filter("flow IS NOT NULL"), remaining_arcs
