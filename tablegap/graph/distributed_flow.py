"""Distributed min-cost flow for a connected network too large for a single task.

The solver alternates between two steps. First, each block resolves as many imbalances as it can locally,
keeping the prices of shared nodes fixed. Then a global shortest-path job updates all prices and routes
each remaining imbalance to the nearest node that can absorb it. Complementary slackness holds throughout,
and the second step always resolves at least one unit, so the loop terminates at an exact optimum.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegap.graph.blocks import push_flow_upstream, in_blocks, shortest_paths
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.graph.market import UNIT
from tablegap.graph.price_search import Arcs, Nodes, rebalance
from tablegap.plans.staging import (
    LoopState,
    row_count,
    collect_scalar,
    stage,
    temporary_stages,
)
from tablegap.plans.tasks import GroupBatch, apply_per_group

_LIMIT_PRICE = f"if(supply < 0, {UNIT}, 0L)"
_MIN_OUTFLOW = f"if(price > {_LIMIT_PRICE}, greatest(supply, 0), least(supply, 0))"
_MAX_OUTFLOW = f"if(price < {_LIMIT_PRICE}, least(supply, 0), greatest(supply, 0))"


def optimize_flow(arcs: DataFrame, locality_cols: Sequence[str] = ()) -> DataFrame:
    """Optimize `flow`, `src_price` and `dst_price`. The initial values must satisfy complementary slackness.

    Arcs with similar values in `locality_cols` are colocated in the same block.
    """
    state = LoopState()
    arcs = state.save(arcs.withColumn("arc", F.monotonically_increasing_id()))
    for turn in count():
        with temporary_stages():
            order_cols = [
                *locality_cols,
                *(ENDPOINT_COLUMNS if turn % 2 else ENDPOINT_COLUMNS[::-1]),
            ]
            arcs = in_blocks(arcs, order_cols, turn % 3)
            # Without locality, skip the first local pass: it makes little progress until prices are initialized.
            arcs = state.save(
                _clear_in_blocks(arcs, turn) if locality_cols or turn else arcs
            )
            nodes = stage(_aggregate_outflows(arcs, "node"))
            sign_expr = f"CASE WHEN outflow > {_MAX_OUTFLOW} THEN 1 WHEN outflow < {_MIN_OUTFLOW} THEN -1 END"
            imbalance_signs = sorted(collect_scalar(nodes, f"collect_set({sign_expr})"))
            if not imbalance_signs:
                return arcs.drop("arc", "block")
            arcs = state.save(
                _clear_across_blocks(
                    arcs, nodes, imbalance_signs[turn % len(imbalance_signs)]
                )
            )


def _aggregate_outflows(arcs: DataFrame, *group_keys: str) -> DataFrame:
    endpoints = explode_endpoints(
        arcs,
        "block",
        supply=("src_supply", "dst_supply"),
        price=("src_price", "dst_price"),
        outflow=("flow", "-flow"),
    )
    return endpoints.groupBy(*group_keys, "supply", "price").agg(
        F.expr("sum(outflow) AS outflow")
    )


def _clear_block(pack: GroupBatch) -> tuple[np.ndarray, ...]:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    nodes = Nodes(*(node_values(pack, endpoints, field) for field in Nodes._fields))
    flow, price = rebalance(
        Arcs(*endpoints, pack["cost"], pack["capacity"], pack["flow"]), nodes
    )
    return flow, *price[endpoints]


def _clear_in_blocks(arcs: DataFrame, turn: int) -> DataFrame:
    """Rebalance each block locally, replicating shared nodes and splitting their slack evenly across replicas."""
    node_window = Window.partitionBy("node")
    replicas = _aggregate_outflows(arcs, "node", "block").withColumns(
        {
            "total": F.sum("outflow").over(node_window),
            "copies": F.count("block").over(node_window),
            "copy": F.row_number().over(
                node_window.orderBy(F.xxhash64("node", "block", F.lit(turn)), "block")
            ),
        }
    )

    def build_replica_bound(bound: str) -> str:
        offset_slack = f"({bound} - total + copy - 1)"
        return f"outflow + ({offset_slack} - pmod({offset_slack}, copies)) div copies"

    def build_replica_key(column: str) -> str:
        return f"concat({column}, binary(string(block)))"

    constraints = replicas.selectExpr(
        f"{build_replica_key('node')} AS node",
        f"if(copies > 1, {build_replica_bound(_MIN_OUTFLOW)}, least(supply, 0)) AS low",
        f"if(copies > 1, {build_replica_bound(_MAX_OUTFLOW)}, greatest(supply, 0)) AS high",
        f"if(copies > 1, price, {_LIMIT_PRICE}) AS limit",
        "copies > 1 AS frozen",
    )
    local_arcs = arcs.withColumns(
        {
            **{f"new_{end}": F.col(end) for end in ENDPOINT_COLUMNS},
            **{end: F.expr(build_replica_key(end)) for end in ENDPOINT_COLUMNS},
        }
    )
    rebalanced = apply_per_group(
        with_node_attributes(
            local_arcs, stage(constraints), "low", "high", "limit", "frozen"
        ),
        "block",
        ["arc"],
        _clear_block,
        "new_flow long, new_src_price long, new_dst_price long",
        row_count(arcs),
    )
    updated_cols = (*ENDPOINT_COLUMNS, "flow", "src_price", "dst_price")
    return rebalanced.withColumns(
        {name: F.col(f"new_{name}") for name in updated_cols}
    ).select(*arcs.columns)


def _clear_across_blocks(arcs: DataFrame, nodes: DataFrame, sign: int) -> DataFrame:
    """Resolve deficits (`sign` = 1) by raising prices, or surpluses (`sign` = -1) by lowering them."""
    nodes = nodes.selectExpr(
        "node",
        "supply",
        f"{sign} * ({_MAX_OUTFLOW if sign > 0 else _MIN_OUTFLOW} - outflow) AS spare",
        f"{sign} * ({_LIMIT_PRICE} - price) AS to_limit",
    )
    sources = nodes.filter("spare > 0 OR supply != 0 AND to_limit > 0").selectExpr(
        "node",
        "if(spare > 0, 0, to_limit) AS distance",
        "if(spare > 0, spare, spare + abs(supply)) AS stock",
    )
    demands = nodes.filter("spare < 0").selectExpr("node", "-spare AS load")
    start, end = ENDPOINT_COLUMNS if sign > 0 else ENDPOINT_COLUMNS[::-1]
    residual = stage(
        arcs.selectExpr(
            "block",
            "arc",
            f"""stack(2, {start}, {end}, 1, capacity - flow, cost + src_price - dst_price,
                         {end}, {start}, -1, flow, dst_price - src_price - cost)
                AS (src, dst, direction, room, length)""",
        ).filter("room > 0")
    )
    labels = shortest_paths(residual, sources)
    radius = collect_scalar(labels.join(demands, "node"), "max(distance)")
    # A source's capacity (`stock`) is usable only if no other source is closer; otherwise its price won't move enough.
    source_capacities = sources.select("node", "stock").join(
        labels.filter("hops = 0"), "node", "left_semi"
    )
    admissible_arcs = (
        with_node_attributes(
            residual,
            labels.join(source_capacities, "node", "left"),
            "distance",
            "hops",
            "stock",
        )
        .filter(
            f"src_distance + length = dst_distance AND src_hops + 1 = dst_hops AND dst_distance <= {radius}"
        )
        .selectExpr(
            "block",
            "arc",
            *ENDPOINT_COLUMNS,
            "direction",
            "dst_hops AS hops",
            "least(room, src_stock) AS room",
        )
        .filter("room > 0")
    )
    flow_deltas = (
        push_flow_upstream(stage(admissible_arcs), demands)
        .filter("moved > 0")
        .selectExpr("arc", "direction * moved AS change")
    )
    price_updates = {
        f"{end}_price": F.expr(
            f"{end}_price + {sign} * least({end}_distance, {radius}L)"
        )
        for end in ENDPOINT_COLUMNS
    }
    return (
        with_node_attributes(arcs.join(flow_deltas, "arc", "left"), labels, "distance")
        .withColumns({"flow": F.expr("flow + coalesce(change, 0)"), **price_updates})
        .select(*arcs.columns)
    )
