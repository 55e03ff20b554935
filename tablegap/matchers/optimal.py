"""Minimum-distance matching, maximum-cardinality matching, and forced edges (those in every optimum).

Most edges can be fixed or pruned using local bounds (see `bounds`). A few presolve passes split
even a giant component into small ones, which are then solved as min-cost flow problems.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.cycles import mark_cycles
from tablegap.graph.flow import min_cost_flow, balancing_flow
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    with_node_attributes,
)
from tablegap.graph.market import UNBOUNDED, UNIT
from tablegap.matchers.bounds import OPPOSITE_SIDE
from tablegap.matchers.edge_table import (
    EDGE_COLUMNS,
    to_graph_links,
    build_solver_links,
    scoped_edges,
)
from tablegap.matchers.parcels import Turn, prune_edges_iteratively, join_outcomes
from tablegap.operators.sides import unpack_scope
from tablegap.plans.groups import has_group_over
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.staging import stage, union_all


def with_gain(edges: DataFrame, resolution: int = UNIT) -> DataFrame:
    """Add `gain`, the cost saved relative to no match, in integer units of 1 / `resolution`."""
    return edges.withColumn(
        "gain", F.expr(f"bigint(round({resolution} * (1 - distance)))")
    )


def optimal_matching(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a one-to-one matching that maximises the sum of 1 - distance."""
    return unpack_scope(
        find_optimal_pairs(with_gain(scoped_edges(edges, by))).drop("gain"), by
    )


def find_optimal_pairs(edges: DataFrame) -> DataFrame:
    """Return a one-to-one matching of deduplicated, scoped edges that maximises total `gain`."""
    forced_dfs, undecided = _split_forced_and_undecided(edges)
    solved = _solve_min_cost_flow(undecided).where("flow > 0")
    return union_all(df.select(*edges.columns) for df in [*forced_dfs, solved])


def certain_matches(
    edges: DataFrame, resolution: int = 10**6, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges in every optimal matching, comparing gains at a precision of 1 / `resolution`."""
    forced, _ = split_forced_and_tied(with_gain(scoped_edges(edges, by), resolution))
    return unpack_scope(forced.drop("gain"), by)


def split_forced_and_tied(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges in every optimal matching and, as graph links, those in only some.

    `flow` marks the links of the computed optimum. Any other optimum differs from it by alternating
    cycles of tight edges (zero reduced cost), or by alternating paths of tight edges between two ids
    whose prices allow them to be either matched or unmatched. Those ids have a non-zero `door`.
    """
    forced_dfs, undecided = _split_forced_and_undecided(edges)
    tight_edges = stage(
        _solve_min_cost_flow(undecided).where("src_price + cost = dst_price")
    )
    terminal_flags = (
        explode_endpoints(
            tight_edges,
            "flow",
            side=("1", "-1"),
            indifferent=("src_price = 0", f"dst_price = {UNIT}"),
        )
        .groupBy("node", "side", "indifferent")
        .agg(F.expr("int(indifferent) * if(sum(flow) = 0, side, -side) AS door"))
    )
    residual_graph = tight_edges.withColumns(
        {
            "src": F.expr("if(flow = 0, src, dst)"),
            "dst": F.expr("if(flow = 0, dst, src)"),
        }
    )
    marked = stage(
        mark_cycles(with_node_attributes(residual_graph, terminal_flags, "door"))
    )
    forced = marked.where("flow > 0 AND NOT on_cycle")
    tied = marked.where("on_cycle")
    original_direction_cols = {
        f"{endpoint}{suffix}": F.expr(
            f"if(flow = 0, {endpoint}{suffix}, {opposite}{suffix})"
        )
        for endpoint, opposite in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1])
        for suffix in ("", "_door")
    }
    return union_all(
        df.select(*edges.columns) for df in [*forced_dfs, forced]
    ), tied.withColumns(original_direction_cols)


def maximum_matching(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a maximum-cardinality matching, regardless of total distance."""
    arcs = to_graph_links(scoped_edges(edges, by)).selectExpr(
        "*", "1L AS capacity", "1L AS src_supply", "-1L AS dst_supply"
    )
    # A balancing flow may use several edges of one id, forming a star. Keep one edge per star.
    matches = balancing_flow(arcs).where("flow > 0")
    for id_col, other_id_col in (("id_a", "id_b"), ("id_b", "id_a")):
        closest = matches.groupBy(id_col, "scope").agg(
            F.expr(f"min(struct(distance, {other_id_col})) AS edge")
        )
        matches = closest.select("scope", id_col, "edge.*")
    return unpack_scope(matches.select("scope", *EDGE_COLUMNS), by)


def _solve_min_cost_flow(edges: DataFrame) -> DataFrame:
    return min_cost_flow(
        build_solver_links(edges).selectExpr(
            "*",
            f"{UNIT} - gain AS cost",
            f"{UNBOUNDED} AS capacity",
            "1L AS src_supply",
            "-1L AS dst_supply",
        )
    )


def _split_forced_and_undecided(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    edges = stage(edges)
    if not has_group_over(edges, ["scope"], PIECE_ROWS.of(edges)):
        return [], edges
    forced_dfs, undecided = _presolve_edges(edges)
    presolved = stage(
        join_outcomes(edges, union_all([*forced_dfs, undecided]), is_sure="settled > 0")
    )
    return [presolved.where("is_sure")], presolved.where("NOT is_sure").drop("is_sure")


def _presolve_edges(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Extract forced edges and prune those in no optimum, until few edges remain or progress slows."""
    phase_a, phase_b = map(_tighten_bounds, "ab")
    return prune_edges_iteratively(
        edges,
        phase_a,
        [phase_b, phase_a],
        gain="gain",
        least_b="0",
        most_b="gain",
        unbeatable="0",
    )


def _tighten_bounds(side: str) -> Turn:
    """Build the phase that tightens the bounds on each edge's opportunity cost on `side`.

    The opportunity cost is the best gain among the endpoint's other edges, net of the opportunity
    cost at their opposite endpoints. An `unbeatable` edge is marked `settled` one phase later, once
    the competing edges at its other endpoint have also been pruned.
    """

    def compute_values(edges: pd.DataFrame) -> dict[str, pd.Series]:
        upper, lower = (
            edges["gain"] - edges[f"{bound}_{OPPOSITE_SIDE[side]}"]
            for bound in ("least", "most")
        )
        return {
            f"most_{side}": upper,
            f"least_{side}": lower,
            "beaten": edges["unbeatable"],
        }

    def prune_and_flag(edges: pd.DataFrame) -> pd.DataFrame:
        edges = edges[
            (edges["gain"] >= edges["least_a"] + edges["least_b"])
            & (edges["beaten"] == 0)
        ]
        is_settled = edges["unbeatable"] > 0
        return edges.assign(
            settled=is_settled,
            unbeatable=is_settled | (edges["gain"] > edges["most_a"] + edges["most_b"]),
        )

    return Turn(
        side,
        compute_values,
        ["gain", f"most_{side}", f"least_{side}", "unbeatable", "settled"],
        prune_and_flag,
    )
