"""Find connected components and solve graph problems per component."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    with_node_attributes,
)
from tablegap.plans.groups import has_group_over, split_groups_by_size
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, TASK_MAX_ROWS
from tablegap.plans.staging import row_count, stage
from tablegap.plans.tasks import GroupBatch, GroupBatchFunction, apply_per_group


def component_roots(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Runs locally within a task."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _get_root_nodes(pack: GroupBatch) -> tuple:
    src, dst = pack.codes(*ENDPOINT_COLUMNS)
    root = component_roots(src, dst, max(src.max(), dst.max()) + 1)
    first_row = np.unique(src, return_index=True)[1]
    return (pack.take("src", first_row[root[src]]),)


def node_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node`, with `component` set to the key of a representative node in its component.

    Each node is contracted into its smallest neighbour. Keys are hashes, so even a long path shrinks
    by a constant factor. Contraction is applied recursively until the graph fits in a single task.
    """
    edges = stage(edges)
    topology = edges.select("scope", *ENDPOINT_COLUMNS)
    if not has_group_over(edges, ["scope"], PIECE_ROWS.of(edges)):
        solved = apply_per_group(
            topology,
            "scope",
            ENDPOINT_COLUMNS,
            _get_root_nodes,
            "component binary",
            row_count(edges),
        )
        return explode_endpoints(solved, "component").distinct()

    parents = stage(
        explode_endpoints(topology, "least(src, dst) AS parent")
        .groupBy("node")
        .agg(F.expr("min(parent) AS parent"))
    )
    contracted_edges = (
        with_node_attributes(topology, parents, "parent")
        .filter("src_parent != dst_parent")
        .selectExpr(
            "scope",
            "least(src_parent, dst_parent) AS src",
            "greatest(src_parent, dst_parent) AS dst",
        )
        .distinct()
    )
    parent_components = node_components(contracted_edges).withColumnRenamed(
        "node", "parent"
    )
    return join_on(parents, parent_components, ["parent"], "left").selectExpr(
        "coalesce(component, parent) AS component", "node"
    )


def solve_components(
    edges: DataFrame,
    local_solver: GroupBatchFunction,
    output_schema: str,
    distributed_solver: Callable[[DataFrame], DataFrame],
    order_cols: Sequence[str] = ENDPOINT_COLUMNS,
) -> DataFrame:
    """Solve each connected component and add the `output_schema` columns to its edges.

    Components that fit in a single task use `local_solver`; larger ones use `distributed_solver`.
    Edges that already have a `known_component` column are not staged, so they should be cheap to read.
    """
    if "known_component" in edges.columns:
        labelled = edges.withColumnRenamed("known_component", "component")
    elif has_group_over(edges := stage(edges), ["scope"], PIECE_ROWS.of(edges)):
        labelled = stage(
            join_on(
                edges, node_components(edges).withColumnRenamed("node", "src"), ["src"]
            )
        )
    else:
        return apply_per_group(edges, "scope", order_cols, local_solver, output_schema)

    within_limit, oversized = split_groups_by_size(
        labelled, ["component"], TASK_MAX_ROWS.of(edges)
    )
    solved = apply_per_group(
        within_limit,
        "component",
        order_cols,
        local_solver,
        output_schema,
        row_count(edges),
    ).drop("component")
    return (
        solved
        if oversized is None
        else solved.unionByName(distributed_solver(oversized).select(*solved.columns))
    )
