"""Traversals of a graph whose edges are partitioned into blocks.

In each iteration, blocks with updated nodes traverse their local edges, and a shuffle propagates the
results to the other blocks. The iteration count depends on a path's block crossings, not its length.
"""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.links import ENDPOINT_COLUMNS, explode_endpoints
from tablegap.plans.joins import join_on
from tablegap.plans.limits import TASK_MAX_ROWS
from tablegap.plans.scans import (
    RunningAggregate,
    assign_range_buckets,
    add_running_aggregates,
)
from tablegap.plans.staging import LoopState, row_count, collect_scalar, stage
from tablegap.plans.tasks import GroupBatch, apply_per_group

_UNREACHED = (2**63 - 1, -1)


def in_blocks(
    edges: DataFrame, order_cols: Sequence[str], extra_blocks: int = 0
) -> DataFrame:
    """Add a `block` id by range-bucketing on `order_cols`, sizing each block at a quarter of the task row limit."""
    num_blocks = 4 * row_count(edges) // TASK_MAX_ROWS.of(edges) + 1 + extra_blocks
    return assign_range_buckets(edges, order_cols, num_blocks, "block")


def _block_shortest_paths(pack: GroupBatch) -> np.ndarray:
    src, dst = pack.codes(*ENDPOINT_COLUMNS).tolist()
    adjacency = defaultdict(list)
    for start, end, length in zip(src, dst, pack["length"].tolist()):
        adjacency[start].append((end, length))
    seeds = zip(pack["start_distance"].tolist(), pack["start_hops"].tolist(), src)
    queue = [seed for seed in set(seeds) if seed[1] >= 0]
    heapify(queue)
    settled = {}
    while queue:
        distance, hops, node = heappop(queue)
        if node not in settled:
            settled[node] = (distance, hops)
            for end, length in adjacency[node]:
                heappush(queue, (distance + length, hops + 1, end))
    return np.array([settled.get(end, _UNREACHED) for end in dst]).T


def shortest_paths(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the shortest `distance` to each reachable `node` and the minimum `hops` among its shortest paths.

    `arcs` must have a `block` and a non-negative `length`. `seeds` holds the initial `distance` of each source `node`.
    """
    arcs = stage(arcs)
    topology = arcs.select("block", *ENDPOINT_COLUMNS, "length")
    state = LoopState()
    labels = seeds.selectExpr(
        "node", "struct(distance, 0L AS hops) AS label", "true AS fresh"
    )
    while True:
        frontier = labels.filter("fresh").selectExpr(
            "node AS src",
            "label.distance AS start_distance",
            "label.hops AS start_hops",
        )
        active_blocks = collect_scalar(
            join_on(topology, frontier, ["src"], "left_semi"), "collect_set(block)"
        )
        if not active_blocks:
            return labels.select("node", "label.*")
        seeded = join_on(
            topology.filter(F.col("block").isin(active_blocks)),
            frontier,
            ["src"],
            "left",
        )
        seeded = seeded.fillna(-1, ["start_distance", "start_hops"])
        paths = apply_per_group(
            seeded,
            "block",
            (),
            _block_shortest_paths,
            "distance long, hops long",
            row_count(arcs),
        )
        candidates = paths.filter("hops >= 0").selectExpr(
            "dst AS node", "struct(distance, hops) AS label", "true AS fresh"
        )
        all_labels = labels.withColumn("fresh", F.lit(False)).unionByName(candidates)
        best_labels = all_labels.groupBy("node").agg(
            F.expr("min(struct(label, fresh)) AS best")
        )
        labels = state.save(best_labels.select("node", "best.*"))


def _push_upstream_in_block(pack: GroupBatch) -> tuple[np.ndarray]:
    src, dst = pack.codes(*ENDPOINT_COLUMNS)
    load = np.bincount(dst, pack["portion"], src.max() + 1).astype(np.int64).tolist()
    pushed_flow = np.zeros(len(pack), np.int64)
    deepest_first = np.argsort(-pack["hops"], kind="stable")
    for arc, start, end, capacity in np.c_[
        np.arange(len(pack)), src, dst, pack["room"]
    ][deepest_first].tolist():
        if units := min(load[end], capacity):
            pushed_flow[arc], load[end], load[start] = (
                units,
                load[end] - units,
                load[start] + units,
            )
    return (pushed_flow,)


def push_flow_upstream(arcs: DataFrame, loads: DataFrame) -> DataFrame:
    """Push each `node`'s `load` upstream, up to each arc's residual capacity (`room`). Adds the amount as `moved`.

    Each arc has an id `arc` and a `hops` column with the depth of its `dst`, one more than that of its `src`.
    A node's load is split across its arcs, so all blocks can process a high-degree node in parallel.
    """
    num_arcs = row_count(arcs)
    arcs = arcs.withColumn("moved", F.lit(0).cast("long"))
    state = LoopState()
    while True:
        pending_loads = (
            loads.unionByName(
                explode_endpoints(arcs.filter("moved > 0"), load=("moved", "-moved"))
            )
            .groupBy(F.col("node").alias("dst"))
            .agg(F.expr("sum(load) AS load"))
            .filter("load > 0")
        )
        candidates = join_on(
            arcs.filter("room > 0"), pending_loads, ["dst"]
        ).selectExpr("*", "least(room, load) AS offer")
        allocations = add_running_aggregates(
            candidates,
            ["dst"],
            ["arc"],
            num_arcs,
            upto=RunningAggregate("sum", "double(offer)"),
        ).selectExpr(
            "arc", "bigint(least(offer, greatest(load - upto + offer, 0))) AS portion"
        )
        allocations = stage(allocations.filter("portion > 0"))
        if not row_count(allocations):
            return arcs
        allocated_arcs = arcs.join(allocations, "arc", "left").fillna(0, ["portion"])
        pushed_arcs = apply_per_group(
            allocated_arcs,
            "block",
            ["arc"],
            _push_upstream_in_block,
            "step long",
            num_arcs,
        )
        flow_updates = {"moved": F.expr("moved + step"), "room": F.expr("room - step")}
        arcs = state.save(pushed_arcs.withColumns(flow_updates).drop("portion", "step"))
