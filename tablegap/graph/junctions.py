"""Minimum-cost flow for many small clusters of direct arcs connected through one small network of junctions.

A *member* is a node with nonzero supply. Besides its direct arcs to other members, it has at most one zero-cost arc to
or from a junction, called its *gate*. The gates connect everything into one component, but for fixed gate prices the
clusters are independent. Clusters are therefore hash-partitioned into blocks, and each block is first solved with its
own copy of the junctions. The flow on each direct arc then stays fixed until the arc is *opened*. Each iteration:

1. Solves the junctions together with the open arcs. Members with no open arc are aggregated into one node per gate.
2. Re-optimizes every block at the new gate prices, and opens the arcs whose flow should change.

When no block can improve, the prices certify optimality. Otherwise at least one arc is opened, so the loop terminates.
"""

import logging
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.components import component_roots, node_components
from tablegap.graph.flow import min_cost_flow
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.graph.market import MEMBER_CAPACITY, UNIT, Arcs, trading_nodes
from tablegap.graph.price_phases import clear_market
from tablegap.plans.groups import has_group_over
from tablegap.plans.joins import broadcast_if_small, join_on
from tablegap.plans.limits import PIECE_ROWS, TASK_MAX_ROWS
from tablegap.plans.staging import (
    LoopState,
    row_count,
    collect_scalar,
    stage,
    temporary_stages,
    union_all,
)
from tablegap.plans.tasks import GroupBatch, GroupBatchFunction, apply_per_group

# Target ratio of a block's own arcs to junction arcs, so that the block's prices approximate the global ones.
_ARCS_PER_JUNCTION_ARC = 4

_ARC_COLUMNS = ["scope", *ENDPOINT_COLUMNS, "src_supply", "dst_supply", "cost"]
_DIRECT_ARC_COLUMNS = [*_ARC_COLUMNS, "capacity", "src_gate", "dst_gate", "block"]
_ARC_STATE_SCHEMA = "flow long, is_open boolean, src_left long, dst_left long, src_spare long, dst_spare long"

_log = logging.getLogger(__name__)


def flow_around_junctions(arcs: DataFrame) -> DataFrame:
    """Return arcs with a minimum-cost `flow`. Zero-flow arcs may be omitted, and members sharing a gate may be merged.

    Falls back to `min_cost_flow` if the network is small, consists mostly of junctions, or has an oversized cluster.
    """
    arcs, target_rows, max_task_rows = (
        stage(arcs),
        PIECE_ROWS.of(arcs),
        TASK_MAX_ROWS.of(arcs),
    )
    if row_count(arcs) <= 2 * target_rows:
        return min_cost_flow(arcs)
    junction_arcs = stage(
        arcs.filter("src_supply = 0 AND dst_supply = 0").select(*_ARC_COLUMNS)
    )
    if (
        not 0
        < _ARCS_PER_JUNCTION_ARC * row_count(junction_arcs)
        <= min(row_count(arcs), max_task_rows)
    ):
        return min_cost_flow(arcs)
    num_blocks = (
        row_count(arcs)
        // min(
            max(_ARCS_PER_JUNCTION_ARC * row_count(junction_arcs), target_rows),
            max_task_rows // 4,
        )
        + 1
    )
    members, direct_arcs = _assign_blocks(arcs, num_blocks)
    if has_group_over(direct_arcs, ["block"], max_task_rows // 2):
        return min_cost_flow(arcs)

    direct_state = LoopState()
    master_state = LoopState()
    open_count = 0
    direct_arcs = direct_state.save(
        _solve_blocks_independently(
            direct_arcs, members, junction_arcs, num_blocks, row_count(arcs)
        )
    )
    isolated_supply = stage(
        _merge_gate_members(
            members.withColumn("supply", F.expr("if(is_lone, supply, 0)"))
        )
    )
    for iteration in count(1):
        with temporary_stages():
            master_solution = master_state.save(
                min_cost_flow(
                    _build_open_network(direct_arcs, isolated_supply, junction_arcs),
                    connected=True,
                )
            )
            priced = _with_flow_and_gain(direct_arcs, master_solution, isolated_supply)
            direct_arcs = direct_state.save(
                _apply_per_block(
                    priced, _open_improving_arcs, row_count(direct_arcs)
                ).select(*direct_arcs.columns)
            )
        previous_open_count = open_count
        open_count = collect_scalar(direct_arcs, "count_if(is_open)")
        metrics = {
            "turn": iteration,
            "arcs": row_count(master_solution),
            "open": open_count,
        }
        _log.info(
            "Turn %(turn)d: %(arcs)d arcs were solved together, and %(open)d direct ones are open.",
            metrics,
        )
        if open_count == previous_open_count:
            return union_all(
                part.select(*_ARC_COLUMNS, "flow")
                for part in (
                    direct_arcs.filter("flow > 0 AND NOT is_open"),
                    master_solution,
                )
            )


def _assign_blocks(arcs: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Return the members with their `gate` and `block`, and the direct arcs with their endpoints' gates and block."""
    direct_arcs = arcs.filter("src_supply != 0 AND dst_supply != 0")
    member_gates = arcs.filter("(src_supply = 0) != (dst_supply = 0)").selectExpr(
        "scope",
        "src_supply + dst_supply AS supply",
        "if(supply > 0, src, dst) AS node",
        "if(supply > 0, dst, src) AS gate",
    )
    block_expr = f"pmod(xxhash64(coalesce(component, node)), {blocks}) AS block"
    member_components = member_gates.join(
        node_components(direct_arcs.select("scope", *ENDPOINT_COLUMNS)), "node", "full"
    )
    members = stage(
        member_components.selectExpr(
            *member_gates.columns, block_expr, "component IS NULL AS is_lone"
        )
    )
    direct_arcs = with_node_attributes(
        direct_arcs, members, "gate", "block"
    ).withColumnRenamed("src_block", "block")
    return members, stage(direct_arcs.select(*_DIRECT_ARC_COLUMNS))


def _merge_gate_members(members: DataFrame, *keys: str) -> DataFrame:
    gate_supplies = members.groupBy("scope", "gate", *keys).agg(
        F.expr("sum(supply) AS supply")
    )
    return gate_supplies.withColumn("node", F.concat("gate", "gate"))


def _build_gate_arcs(members: DataFrame, *extra_columns: str) -> DataFrame:
    endpoint_exprs = (
        "if(supply > 0, node, gate) AS src",
        "if(supply > 0, gate, node) AS dst",
    )
    attribute_exprs = (
        "greatest(supply, 0) AS src_supply",
        "least(supply, 0) AS dst_supply",
        "0L AS cost",
    )
    return members.filter("gate IS NOT NULL AND supply != 0").selectExpr(
        "scope", *endpoint_exprs, *attribute_exprs, *extra_columns
    )


def _solve_blocks_independently(
    direct_arcs: DataFrame,
    members: DataFrame,
    junction_arcs: DataFrame,
    blocks: int,
    rows: int,
) -> DataFrame:
    parts = [
        direct_arcs,
        _build_gate_arcs(members.filter("NOT is_lone"), "block"),
        _build_gate_arcs(
            _merge_gate_members(members.filter("is_lone"), "block"), "block"
        ),
        junction_arcs.withColumn(
            "block", F.expr(f"explode(sequence(0L, {blocks - 1}))")
        ),
    ]
    block_arcs = union_all(parts, pad=True).withColumn(
        "capacity", F.expr(MEMBER_CAPACITY)
    )
    return _apply_per_block(block_arcs, _solve_blocks, rows).filter(
        "src_supply != 0 AND dst_supply != 0"
    )


def _build_open_network(
    direct_arcs: DataFrame, isolated_supply: DataFrame, junction_arcs: DataFrame
) -> DataFrame:
    """Build the master problem from the junctions and open arcs, using the supply not consumed by closed arcs."""
    gate_columns = ("src_gate", "dst_gate")
    residual_columns = {
        f"{endpoint}_supply": F.col(f"{endpoint}_left") for endpoint in ENDPOINT_COLUMNS
    }
    open_arcs = direct_arcs.filter("is_open").withColumns(residual_columns)
    open_members = explode_endpoints(
        open_arcs, "scope", gate=gate_columns, supply=tuple(residual_columns)
    ).distinct()
    spare_supply = explode_endpoints(
        direct_arcs, "scope", gate=gate_columns, supply=("src_spare", "dst_spare")
    ).filter("supply != 0")
    usable_arcs = open_arcs.filter("src_supply != 0 AND dst_supply != 0").select(
        *_ARC_COLUMNS
    )
    network = union_all(
        [
            junction_arcs,
            usable_arcs,
            _build_gate_arcs(open_members),
            _build_gate_arcs(
                _merge_gate_members(spare_supply.unionByName(isolated_supply))
            ),
        ]
    )
    return network.withColumn("capacity", F.expr(MEMBER_CAPACITY))


def _with_flow_and_gain(
    direct_arcs: DataFrame, master_solution: DataFrame, gates: DataFrame
) -> DataFrame:
    """Add each direct arc's current flow (`hold`) and its `gain` over routing both endpoints through their gates."""
    prices = explode_endpoints(
        master_solution, price=("src_price", "dst_price")
    ).withColumnRenamed("node", "gate")
    prices = stage(join_on(prices, gates, ["gate"], "left_semi").distinct())
    for endpoint in ENDPOINT_COLUMNS:
        endpoint_prices = broadcast_if_small(
            prices.toDF(f"{endpoint}_gate", f"{endpoint}_price"), row_count(prices)
        )
        direct_arcs = join_on(
            direct_arcs, endpoint_prices, [f"{endpoint}_gate"], "left"
        )
    master_flows = stage(
        master_solution.filter(
            "flow > 0 AND src_supply != 0 AND dst_supply != 0"
        ).selectExpr(*ENDPOINT_COLUMNS, "flow AS agreed")
    )
    return join_on(direct_arcs, master_flows, ENDPOINT_COLUMNS, "left").selectExpr(
        *_DIRECT_ARC_COLUMNS,
        "is_open AS was_open",
        "if(is_open, coalesce(agreed, 0), flow) AS hold",
        f"least(dst_price, {UNIT}) - greatest(src_price, 0) - cost AS gain",
    )


def _apply_per_block(arcs: DataFrame, func: GroupBatchFunction, rows: int) -> DataFrame:
    return apply_per_group(
        arcs, "block", ENDPOINT_COLUMNS, func, _ARC_STATE_SCHEMA, rows
    )


def _compute_optimal_flow(
    endpoints: np.ndarray, cost: np.ndarray, capacity: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    arcs = Arcs(*endpoints.reshape(2, -1), cost, capacity, np.zeros_like(cost))
    return clear_market(arcs, trading_nodes(supply[nodes]))[0]


def _solve_blocks(pack: GroupBatch) -> tuple[np.ndarray, ...]:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    endpoints += pack.codes("block") * (endpoints.max() + 1)
    flow = _compute_optimal_flow(
        endpoints,
        pack["cost"],
        pack["capacity"],
        node_values(pack, endpoints, "supply"),
    )
    return _compute_arc_state(pack, endpoints, flow, np.zeros(len(pack), bool))


def _open_improving_arcs(pack: GroupBatch) -> tuple[np.ndarray, ...]:
    """Open each connected set of arcs where the optimal flow differs from the current flow and has a higher gain."""
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    gain = pack["gain"]
    optimal_flow = np.zeros(len(pack), np.int64)
    supply = node_values(pack, endpoints, "supply")
    has_gain = gain > 0
    is_open = pack["was_open"].copy()
    if has_gain.any():
        optimal_flow[has_gain] = _compute_optimal_flow(
            endpoints[:, has_gain],
            UNIT - gain[has_gain],
            pack["capacity"][has_gain],
            supply,
        )
    is_changed = optimal_flow != pack["hold"]
    component = component_roots(*endpoints[:, is_changed], len(supply))[
        endpoints[0, is_changed]
    ]
    component_gain = np.zeros(len(supply), object)
    np.add.at(
        component_gain,
        component,
        gain[is_changed].astype(object)
        * (optimal_flow - pack["hold"])[is_changed].astype(object),
    )
    is_open[is_changed] |= component_gain[component] > 0
    return _compute_arc_state(pack, endpoints, pack["hold"], is_open)


def _compute_arc_state(
    pack: GroupBatch, endpoints: np.ndarray, flow: np.ndarray, is_open: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the `_ARC_STATE_SCHEMA` columns.

    `*_left` is the supply not consumed by a member's closed arcs. If the member has no open arc, exactly one of its
    arcs also reports that amount as `*_spare`.
    """
    is_closed = (pack["src_supply"] != 0) & (pack["dst_supply"] != 0) & ~is_open
    residual_supply = node_values(pack, endpoints, "supply")
    closed_indices = np.flatnonzero(is_closed)
    np.add.at(
        residual_supply,
        endpoints[:, closed_indices],
        np.stack([-flow[closed_indices], flow[closed_indices]]),
    )
    reporting_arc = np.full(len(residual_supply), -1)
    reporting_arc[endpoints[:, closed_indices]] = closed_indices
    reporting_arc[endpoints[:, is_open]] = -1
    return (
        flow,
        is_open,
        *residual_supply[endpoints],
        *(
            residual_supply[endpoints]
            * (reporting_arc[endpoints] == np.arange(len(pack)))
        ),
    )
