"""Greedy matching in ascending order of distance.

An edge that ranks first at both endpoints would also be selected by a sequential scan, so all such
edges are matched in one pass and their ids removed (Preis 1999). Ties are broken by a hash because
ordering by id would yield only one match per pass for a block of equal-distance edges.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.components import solve_components
from tablegap.graph.links import ENDPOINT_COLUMNS
from tablegap.matchers.edge_table import (
    EDGE_COLUMNS,
    to_graph_links,
    residual_edges,
    scoped_edges,
)
from tablegap.operators.sides import unpack_scope
from tablegap.plans.groups import reduce_iteratively
from tablegap.plans.joins import join_on
from tablegap.plans.limits import TASK_MAX_ROWS
from tablegap.plans.scans import top_k_per_key, add_row_numbers
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch, apply_per_group

_ORDER = ("distance", "tie", "id_a", "id_b")


def greedy_matching(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select edges by ascending distance when both ids are unmatched, independent of input row order."""
    edges = scoped_edges(edges, by).withColumn("tie", F.xxhash64("id_a", "id_b"))
    matched_dfs, remaining_edges = reduce_iteratively(
        edges, ["scope"], _match_mutual_best
    )
    flagged_edges = solve_components(
        to_graph_links(remaining_edges),
        _match_locally,
        "taken boolean",
        _match_distributed,
        _ORDER,
    )
    return unpack_scope(
        union_all(
            df.select("scope", *EDGE_COLUMNS)
            for df in [*matched_dfs, flagged_edges.filter("taken")]
        ),
        by,
    )


def _match_mutual_best(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    best_for_a, best_for_b = (
        top_k_per_key(edges, [id_col, "scope"], _ORDER, 1).drop("place")
        for id_col in ("id_a", "id_b")
    )
    matched_edges = stage(
        join_on(best_for_a, best_for_b, ["id_a", "id_b", "scope"], "left_semi")
    )
    return matched_edges, residual_edges(edges, matched_edges, ["scope"])


def _match_locally(pack: GroupBatch) -> tuple[np.ndarray]:
    is_matched = np.zeros(len(pack), bool)
    matched_nodes = set()
    for edge_idx, endpoints in enumerate(pack.codes(*ENDPOINT_COLUMNS).T.tolist()):
        if matched_nodes.isdisjoint(endpoints):
            matched_nodes.update(endpoints)
            is_matched[edge_idx] = True
    return (is_matched,)


def _match_distributed(edges: DataFrame) -> DataFrame:
    """Match sequentially dependent edges by ascending distance, in batches capped at the task row limit."""
    matched_dfs = []
    while row_count(edges):
        closest_edges = add_row_numbers(edges, ["scope"], _ORDER, "place").filter(
            f"place < {TASK_MAX_ROWS.of(edges)}"
        )
        flagged_edges = apply_per_group(
            closest_edges.drop("place"),
            "scope",
            _ORDER,
            _match_locally,
            "taken boolean",
        )
        matched_dfs.append(stage(flagged_edges.filter("taken").drop("taken")))
        mutual_best_dfs, edges = reduce_iteratively(
            residual_edges(edges, matched_dfs[-1], ["scope"]),
            ["scope"],
            _match_mutual_best,
        )
        matched_dfs += mutual_best_dfs
    return union_all(matched_dfs).withColumn("taken", F.lit(True))
