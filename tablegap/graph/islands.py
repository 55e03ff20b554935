"""Minimum-cost flow on a large sparse network, using a small working set of arcs.

An optimum is determined by the arcs that carry flow and those that are binding on a node price. This *working set* has
about one arc per node and splits into connected components (*islands*) even if the network is connected. Each iteration:

1. Solves every island exactly within a task, using the lowest optimal dual prices, and drops the arcs no longer needed.
2. Joins the prices onto all arcs. Each node's incoming arcs with the most negative reduced cost enter the working set,
   merging islands. If a merged island would exceed the task row limit, some arcs are deferred to a later iteration.

When no unsaturated arc has a negative reduced cost, the flow is optimal on the whole network. Every iteration either
lowers the cost or raises prices at the same cost, so the loop terminates. Islands are solved in parallel, so the number
of iterations depends on the length of the longest augmenting path, not on the number of flow units.
"""

import logging
from heapq import heappop, heappush
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.components import component_roots, node_components
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.graph.market import UNIT, Arcs, Nodes, Residual, trading_nodes
from tablegap.graph.price_phases import clear_market
from tablegap.plans.joins import join_on
from tablegap.plans.limits import TASK_MAX_ROWS
from tablegap.plans.scans import top_k_per_key
from tablegap.plans.staging import (
    LoopState,
    row_count,
    collect_scalar,
    stage,
    temporary_stages,
    union_all,
)
from tablegap.plans.tasks import GroupBatch, apply_per_group

# SQL predicate for an unsaturated arc with negative reduced cost. A flow with no such arc is optimal.
HAS_NEGATIVE_REDUCED_COST = "flow < capacity AND src_price + cost < dst_price"

# Maximum entering arcs per node per iteration. Nodes with nonzero supply are also limited to one per unit of supply.
_JUNCTION_ENTERING_ARCS = 16

# Stop after this many iterations without a new minimum in the number of entering arcs.
_MAX_STALLED_ITERATIONS = 20

_ARC_COLUMNS = [
    "scope",
    "arc",
    *ENDPOINT_COLUMNS,
    "cost",
    "capacity",
    "src_supply",
    "dst_supply",
]
_SOLUTION_SCHEMA = "flow long, src_price long, dst_price long, island binary, island_arcs long, is_working boolean"

_log = logging.getLogger(__name__)


def flow_by_islands(arcs: DataFrame) -> DataFrame:
    """Add a minimum-cost `flow` with its `src_price` and `dst_price`, keeping every task within the row limit.

    If a component's islands exceed the limit or stall, it is returned with at least one arc that still matches
    `HAS_NEGATIVE_REDUCED_COST`.
    """
    arcs_with_id = stage(arcs.withColumn("arc", F.monotonically_increasing_id()))
    base_arcs = arcs_with_id.select(*_ARC_COLUMNS)
    state = LoopState()
    working_set = state.save(
        _solve_merged_islands(base_arcs.selectExpr("*", "src AS merged").limit(0), 0)
    )
    entering_counts = []
    for iteration in count(1):
        with temporary_stages():
            entering = stage(_select_entering_arcs(base_arcs, working_set))
            entering_counts.append(row_count(entering))
            if (
                not entering_counts[-1]
                or iteration - np.argmin(entering_counts) > _MAX_STALLED_ITERATIONS
            ):
                break
            merged_arcs, max_island_size = _merge_islands(
                working_set, entering, iteration
            )
            solved = _solve_merged_islands(
                merged_arcs.filter("merged IS NOT NULL"), row_count(merged_arcs)
            )
            working_set = state.save(
                solved.unionByName(
                    merged_arcs.filter("merged IS NULL").select(*solved.columns)
                )
            )
            metrics = {
                "turn": iteration,
                "entering": entering_counts[-1],
                "largest": max_island_size,
            }
            _log.info(
                "Turn %(turn)d: %(entering)d arcs wanted in, the largest island had %(largest)d.",
                metrics,
            )
    flows = _with_endpoint_prices(arcs_with_id, working_set).join(
        working_set.select("arc", "flow"), "arc", "left"
    )
    return flows.select(
        *arcs.columns, F.expr("coalesce(flow, 0) AS flow"), "src_price", "dst_price"
    )


def _with_endpoint_prices(arcs: DataFrame, working_set: DataFrame) -> DataFrame:
    """Add `price`, `island` and `island_arcs` for both endpoints. A node outside the working set is its own island."""
    nodes = stage(
        explode_endpoints(
            working_set, "island", "island_arcs", price=("src_price", "dst_price")
        ).distinct()
    )
    priced = with_node_attributes(arcs, nodes, "price", "island", "island_arcs")
    for endpoint in ENDPOINT_COLUMNS:
        defaults = {
            f"{endpoint}_price": f"if({endpoint}_supply < 0, {UNIT}, 0)",
            f"{endpoint}_island": endpoint,
            f"{endpoint}_island_arcs": "0",
        }
        priced = priced.withColumns(
            {
                name: F.expr(f"coalesce({name}, {value})")
                for name, value in defaults.items()
            }
        )
    return priced


def _select_entering_arcs(arcs: DataFrame, working_set: DataFrame) -> DataFrame:
    """Select each node's unsaturated incoming arcs with the most negative reduced cost, of those whose islands fit in one task."""
    merged_size_expr = (
        "src_island_arcs + if(src_island = dst_island, 0, dst_island_arcs)"
    )
    candidates = (
        _with_endpoint_prices(arcs, working_set)
        .filter(
            f"src_price + cost < dst_price AND {merged_size_expr} < {TASK_MAX_ROWS.of(arcs)}"
        )
        .join(working_set.filter("flow = capacity"), "arc", "left_anti")
    )
    top_candidates = top_k_per_key(
        candidates,
        ["dst"],
        [F.expr("src_price + cost"), F.xxhash64(*ENDPOINT_COLUMNS), "arc"],
        _JUNCTION_ENTERING_ARCS,
    )
    return top_candidates.filter(
        "dst_supply = 0 OR place <= abs(dst_supply)"
    ).selectExpr(*_ARC_COLUMNS, "src_island AS island", "dst_island AS other_island")


def _merge_islands(
    working_set: DataFrame, entering: DataFrame, turn: int
) -> tuple[DataFrame, int]:
    """Return the working and entering arcs labeled with their `merged` island, if any, and the largest merged size.

    An oversized island repeatedly drops about half of its entering arcs, keeping at least one, until it splits.
    """
    for attempt in count():
        island_edges = entering.selectExpr(
            "scope", "island AS src", "other_island AS dst"
        )
        island_mapping = stage(
            node_components(island_edges).selectExpr(
                "node AS island", "component AS merged"
            )
        )
        merged_arcs = stage(
            join_on(
                union_all([working_set, entering], pad=True),
                island_mapping,
                ["island"],
                "left",
            )
        )
        sizes = (
            merged_arcs.filter("merged IS NOT NULL")
            .groupBy("merged")
            .agg(
                F.expr("count(*) AS arcs"),
                F.expr("min(arc) FILTER (WHERE other_island IS NOT NULL) AS spared"),
            )
        )
        max_island_size = collect_scalar(sizes, "max(arcs)")
        max_task_rows = TASK_MAX_ROWS.of(merged_arcs)
        if max_island_size <= max_task_rows:
            return merged_arcs, max_island_size
        keep_condition = f"arcs <= {max_task_rows} OR arc = spared OR xxhash64(arc, {turn}, {attempt}) > 0"
        entering_with_sizes = join_on(
            merged_arcs.filter("other_island IS NOT NULL"), sizes, ["merged"]
        )
        entering = stage(
            entering_with_sizes.filter(keep_condition).select(*entering.columns)
        )


def _solve_merged_islands(merged_arcs: DataFrame, rows: int) -> DataFrame:
    """Solve each `merged` island and return the arcs that remain in the working set, labeled with their new islands."""
    solved = apply_per_group(
        merged_arcs.select(*_ARC_COLUMNS, "merged"),
        "merged",
        [*ENDPOINT_COLUMNS, "arc"],
        _solve_islands,
        _SOLUTION_SCHEMA,
        rows,
    )
    return solved.filter("is_working").drop("merged", "is_working")


def _solve_islands(pack: GroupBatch) -> tuple:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    arcs = Arcs(
        *endpoints, pack["cost"], pack["capacity"], np.zeros(len(pack), np.int64)
    )
    nodes = trading_nodes(node_values(pack, endpoints, "supply"))
    flow, price = clear_market(arcs, nodes)
    price, is_binding = lowest_prices(
        arcs._replace(flow=flow), nodes._replace(price=price)
    )
    is_working = is_binding | (flow > 0)
    island = component_roots(*endpoints[:, is_working], len(price))[arcs.src]
    _, first_row, island = np.unique(island, return_index=True, return_inverse=True)
    sizes = np.bincount(island[is_working], minlength=len(first_row))
    return (
        flow,
        *price[endpoints],
        pack.take("src", first_row[island]),
        sizes[island],
        is_working,
    )


def lowest_prices(arcs: Arcs, nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest non-negative dual prices for an optimal flow, and a mask of the arcs that are binding on them."""
    network = Residual.of(arcs, len(nodes.price))
    min_price = np.where(network.outflow() > nodes.low, nodes.limit, 0)
    reduced_cost = network.cost + nodes.price[network.tail] - nodes.price[network.head]
    offsets = network.first.tolist()
    head = network.head.tolist()
    price_drop = (nodes.price - min_price).tolist()
    has_capacity = (network.room > 0)[network.twin].tolist()
    length = reduced_cost[network.twin].tolist()
    predecessor_arc = {}
    queue = sorted(zip(price_drop, range(len(price_drop))))
    while queue:
        distance, node = heappop(queue)
        for arc in (
            range(offsets[node], offsets[node + 1])
            if distance == price_drop[node]
            else ()
        ):
            if has_capacity[arc] and distance + length[arc] < price_drop[head[arc]]:
                price_drop[head[arc]], predecessor_arc[head[arc]] = (
                    distance + length[arc],
                    arc,
                )
                heappush(queue, (price_drop[head[arc]], head[arc]))
    return nodes.price - np.array(price_drop), np.isin(
        network.backward, list(predecessor_arc.values())
    )
