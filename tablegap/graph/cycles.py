"""Detect the arcs of a directed graph that lie on a cycle.

Assign each node a label and propagate the minimum label forwards and backwards. Nodes on the same
cycle converge to the same label pair, so arcs whose endpoints have different pairs can be pruned.
Once no more arcs can be pruned, only cycles remain.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.blocks import in_blocks, shortest_paths
from tablegap.graph.components import solve_components
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch


def mark_cycles(arcs: DataFrame) -> DataFrame:
    """Add an `on_cycle` flag. A path from a node with `door` = 1 to one with `door` = -1 also counts as a cycle."""
    return solve_components(
        arcs, _mark_cycles_local, "on_cycle boolean", _mark_cycles_distributed
    )


def _propagate_min_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    node_by_label = np.argsort(labels)
    labels = labels.copy()
    while (labels[src] < labels[dst]).any():
        np.minimum.at(labels, dst, labels[src])
        labels = labels[node_by_label[labels]]
    return labels


def _mark_cycles_local(pack: GroupBatch) -> tuple[np.ndarray]:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    terminal_sign = node_values(pack, endpoints, "door")
    terminals = np.flatnonzero(terminal_sign)
    virtual_node = len(terminal_sign)
    src = np.r_[
        endpoints[0], np.where(terminal_sign[terminals] > 0, virtual_node, terminals)
    ]
    dst = np.r_[
        endpoints[1], np.where(terminal_sign[terminals] > 0, terminals, virtual_node)
    ]
    labels = np.random.default_rng(0).permutation(virtual_node + 1)
    candidate_arcs = np.arange(len(src))
    while True:
        tail = src[candidate_arcs]
        head = dst[candidate_arcs]
        forward = _propagate_min_labels(labels, tail, head)
        backward = _propagate_min_labels(labels, head, tail)
        labels_match = (forward[tail] == forward[head]) & (
            backward[tail] == backward[head]
        )
        if labels_match.all():
            return (np.isin(np.arange(len(pack)), candidate_arcs),)
        candidate_arcs = candidate_arcs[labels_match]


def _mark_cycles_distributed(arcs: DataFrame) -> DataFrame:
    terminals = (
        explode_endpoints(arcs, door=("src_door", "dst_door"))
        .filter("door != 0")
        .distinct()
    )
    virtual_arcs = terminals.selectExpr(
        "if(door > 0, X'', node) AS src", "if(door > 0, node, X'') AS dst"
    )
    candidate_arcs = in_blocks(
        stage(union_all([arcs.select(*ENDPOINT_COLUMNS), virtual_arcs])),
        ENDPOINT_COLUMNS,
    )
    while True:
        seeds = (
            explode_endpoints(candidate_arcs)
            .distinct()
            .selectExpr("node", "xxhash64(node) AS distance")
        )
        remaining_arcs = candidate_arcs
        for tail, head in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1]):
            oriented_arcs = candidate_arcs.selectExpr(
                "block", f"{tail} AS src", f"{head} AS dst", "0L AS length"
            )
            labelled = with_node_attributes(
                remaining_arcs, shortest_paths(oriented_arcs, seeds), "distance"
            )
            remaining_arcs = labelled.filter("src_distance = dst_distance").select(
                *candidate_arcs.columns
            )
        remaining_arcs = stage(remaining_arcs)
        if row_count(remaining_arcs) == row_count(candidate_arcs):
            cycle_flags = candidate_arcs.select(
                *ENDPOINT_COLUMNS, F.lit(True).alias("on_cycle")
            ).distinct()
            return arcs.join(cycle_flags, list(ENDPOINT_COLUMNS), "left").fillna(
                False, ["on_cycle"]
            )
        candidate_arcs = remaining_arcs
