"""Matching on two categorical columns without enumerating candidate pairs.

Exact matches are paired first, which preserves optimality. Every other useful pair matches on
one column and costs 0.5. Each remaining row is therefore assigned to either its `x` or its `y`
value, and rows from opposite sides assigned to the same value are paired. A *plan* records how
many rows of each unbalanced cell are `moved` to their `y` value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key
from tablegap.graph.flow import balancing_flow
from tablegap.operators.pairing import pair_by_rank
from tablegap.operators.scores import compute_scores
from tablegap.operators.sides import CELL_KEYS, count_cells, filter_unbalanced_cells
from tablegap.operators.twins import (
    find_equivalence_classes,
    merge_equivalent_keys,
    should_merge_keys,
)
from tablegap.plans.joins import join_on
from tablegap.plans.limits import LOOKUP_MAX_ROWS, PIECE_ROWS
from tablegap.plans.scans import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from tablegap.plans.staging import row_count, collect_scalar, stage, union_all

# Scopes up to this fraction of PIECE_ROWS are fast to solve without merging equivalent keys.
_SMALL_SCOPE = 0.02


def value_scores(
    cells: DataFrame, by: Sequence[str] = (), greedy: bool = False
) -> DataFrame:
    """Compute the scores of `cells` (see `scores`) from row counts alone."""
    cells = stage(cells)
    unbalanced = filter_unbalanced_cells(cells)
    if greedy:
        plan = _greedy_plan(unbalanced, row_count(cells))
    elif should_merge_keys(cells):
        merged = (
            (
                subset
                if axis is None
                else _swap_axes(
                    merge_equivalent_keys(_swap_axes(subset, axis)), axis
                ).select(*subset.columns)
            )
            for axis, subset in _split_by_merge_axis(unbalanced)
        )
        plan = _optimal_plan(stage(union_all(merged)))
    else:
        plan = _optimal_plan(unbalanced, row_count(cells))
    exact_matches = cells.selectExpr(
        "scope",
        "rows_a",
        "rows_b",
        "least(rows_a, rows_b) AS matched",
        "matched AS exact_pairs",
    )
    assignments = plan.selectExpr(
        "scope",
        "surplus",
        "stack(2, 'x', x, NULL, abs(surplus) - moved, 'y', NULL, y, moved) AS (waits_at, x, y, units)",
    )
    partial_matches = (
        assignments.filter("units > 0")
        .groupBy("waits_at", *CELL_KEYS)
        .agg(
            F.expr(
                "least(sum(if(surplus > 0, units, 0)), sum(if(surplus < 0, units, 0))) AS matched"
            )
        )
    )
    return compute_scores(
        [
            exact_matches,
            partial_matches.selectExpr("scope", "matched", "matched / 2 AS cost"),
        ],
        by,
    )


def value_matches(rows: DataFrame, max_rows: int, greedy: bool = False) -> DataFrame:
    """Return the matched pairs as `scope`, `id_a`, `id_b` and `distance`.

    `max_rows` is an upper bound on the size of `rows`, which is read twice.
    """
    cells = count_cells_with_ids(rows)
    unbalanced = filter_unbalanced_cells(cells)
    if greedy:
        plan = _greedy_plan(unbalanced, row_count(cells))
    elif should_merge_keys(cells):
        plan = union_all(
            _plan_along_axis(axis, subset, row_count(cells))
            for axis, subset in _split_by_merge_axis(unbalanced)
        )
    else:
        plan = _optimal_plan(unbalanced, row_count(cells))
    return build_pairs_from_plan(rows, cells, plan, max_rows)


def count_cells_with_ids(rows: DataFrame) -> DataFrame:
    return count_cells(
        rows,
        also=["min(if(is_a, id, NULL)) AS id_a", "min(if(is_a, NULL, id)) AS id_b"],
    )


def build_pairs_from_plan(
    rows: DataFrame, cells: DataFrame, plan: DataFrame, max_rows: int
) -> DataFrame:
    """Expand a cell-level `plan` into row pairs. `cells` must come from `count_cells_with_ids`."""
    # Most cells have at most one row per side and already carry the ids, so their rows are not read again.
    one_to_one_pairs = cells.filter("rows_a = 1 AND rows_b = 1").selectExpr(
        "scope", "id_a", "id_b", "0D AS distance"
    )
    remaining_cells = cells.filter("rows_a != 1 OR rows_b != 1")
    planned_cells = stage(
        join_on(
            remaining_cells,
            plan.select(*CELL_KEYS, "moved").filter("moved > 0"),
            CELL_KEYS,
            "left",
        )
    )
    unique_rows = planned_cells.filter("rows_a + rows_b = 1").selectExpr(
        "*", "rows_a = 1 AS is_a", "coalesce(id_a, id_b) AS id", "0L AS copy"
    )
    duplicate_rows = join_on(
        rows, planned_cells.filter("rows_a + rows_b > 1"), CELL_KEYS
    )
    numbered_rows = unique_rows.unionByName(
        add_row_numbers(duplicate_rows, [*CELL_KEYS, "is_a"], ["id"], "copy", max_rows)
    )
    return one_to_one_pairs.unionByName(_pair_as_planned(numbered_rows, max_rows))


def _pair_as_planned(numbered_rows: DataFrame, max_rows: int) -> DataFrame:
    """Pair each cell's rows in order: exact matches first, the next `moved` rows on `y`, and the rest on `x`."""
    assignments = numbered_rows.selectExpr(
        "scope",
        "is_a",
        "id",
        """CASE WHEN copy < least(rows_a, rows_b) THEN 'both'
                WHEN copy < least(rows_a, rows_b) + moved THEN 'y' ELSE 'x' END AS waits_at""",
        "if(waits_at = 'y', NULL, x) AS x",
        "if(waits_at = 'x', NULL, y) AS y",
    )
    pairs = pair_by_rank(assignments, [*CELL_KEYS, "waits_at"], at_most=max_rows)
    return pairs.dropna(subset=["id_a", "id_b"]).selectExpr(
        "scope", "id_a", "id_b", "if(waits_at = 'both', 0D, 0.5D) AS distance"
    )


def _split_by_merge_axis(unbalanced: DataFrame) -> list[tuple[str | None, DataFrame]]:
    """Split scopes by which column, if any, has equivalent keys because the other has much lower cardinality.

    If there are too many scopes to broadcast, small ones get no merge axis, so that no join shuffles a whole scope
    into a single task.
    """
    scope_sizes = stage(unbalanced.groupBy("scope").count())
    can_broadcast = row_count(scope_sizes) <= LOOKUP_MAX_ROWS.of(unbalanced)
    candidate_scopes = (
        scope_sizes
        if can_broadcast
        else stage(
            scope_sizes.filter(
                f"count > {int(_SMALL_SCOPE * PIECE_ROWS.of(unbalanced))}"
            )
        )
    )
    scope_axes = stage(
        (
            unbalanced
            if can_broadcast
            else join_on(unbalanced, candidate_scopes, ["scope"], "left_semi")
        )
        .groupBy("scope")
        .agg(
            F.expr("approx_count_distinct(x) AS xs"),
            F.expr("approx_count_distinct(y) AS ys"),
        )
        .selectExpr(
            "scope",
            "CASE WHEN xs > 4 * ys THEN 'x' WHEN ys > 4 * xs THEN 'y' END AS axis",
        )
    )
    distinct_axes = [
        row.axis for row in collect_scalar(scope_axes, "collect_set(struct(axis))")
    ] or [None]
    if None not in distinct_axes and row_count(scope_axes) < row_count(scope_sizes):
        distinct_axes.append(None)
    if len(distinct_axes) == 1:
        return [(distinct_axes[0], unbalanced)]
    with_axis = join_on(unbalanced, scope_axes, ["scope"], "left")
    return [
        (axis, with_axis.filter(F.col("axis").eqNullSafe(axis)).drop("axis"))
        for axis in distinct_axes
    ]


def _swap_axes(cells: DataFrame, axis: str) -> DataFrame:
    """Swap `x` and `y` if needed so that `axis` becomes `x`. Applying it twice restores the input."""
    return (
        cells if axis == "x" else cells.withColumns({"x": F.col("y"), "y": F.col("x")})
    )


def _plan_along_axis(
    axis: str | None, unbalanced: DataFrame, max_rows: int
) -> DataFrame:
    if axis is None:
        return _optimal_plan(unbalanced, max_rows)
    plan = _swap_axes(
        _optimal_plan_by_equivalence_class(_swap_axes(unbalanced, axis), max_rows), axis
    )
    return (
        plan
        if axis == "x"
        else plan.withColumn("moved", F.expr("abs(surplus) - moved"))
    )


def _with_net_of_x(unbalanced: DataFrame) -> DataFrame:
    net_surplus = unbalanced.groupBy("x", "scope").agg(F.expr("sum(surplus) AS net"))
    return join_on(unbalanced, net_surplus, ["x", "scope"])


def _greedy_plan(unbalanced: DataFrame, max_rows: int) -> DataFrame:
    """Match as many rows as possible on `x` and move the rest to `y`, leaving no cheaper pair available."""
    with_side = _with_net_of_x(unbalanced).withColumn("is_a", F.expr("surplus > 0"))
    with_running_total = add_running_aggregates(
        with_side,
        ["x", "scope", "is_a"],
        ["y"],
        max_rows,
        upto=RunningAggregate("sum", "abs(surplus)"),
    )
    unmatched_expr = "if(is_a, net, -net) - (upto - abs(surplus))"
    return with_running_total.withColumn(
        "moved", F.expr(f"greatest(0, least(abs(surplus), {unmatched_expr}))")
    )


def _optimal_plan(unbalanced: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Compute the optimal plan by solving a maximum flow problem.

    Moving an A row shifts one unit of surplus from `x` to `y`, and moving a B row shifts one back.
    The number of pairs is maximized when the values are as balanced as possible.
    """
    arcs = (
        _with_net_of_x(unbalanced)
        .withColumns({"at_x": node_key("'x'", "x"), "at_y": node_key("'y'", "y")})
        .selectExpr(
            *unbalanced.columns,
            "if(surplus > 0, at_x, at_y) AS src",
            "if(surplus > 0, at_y, at_x) AS dst",
            "if(surplus > 0, net, 0) AS src_supply",
            "if(surplus > 0, 0, net) AS dst_supply",
            "abs(surplus) AS capacity",
        )
    )
    flows = balancing_flow(
        arcs, row_count(unbalanced) if max_rows is None else max_rows
    )
    return flows.selectExpr(*unbalanced.columns, "flow AS moved")


def _optimal_plan_by_equivalence_class(
    unbalanced: DataFrame, max_rows: int
) -> DataFrame:
    """Solve with equivalent keys merged, then distribute each class's moves round-robin among its members.

    Distributing along the running total keeps the net surpluses within a class at most one unit apart,
    so no pair of the merged solution is lost.
    """
    members = stage(find_equivalence_classes(unbalanced))
    merged = merge_equivalent_keys(unbalanced, members)
    shifts = _optimal_plan(merged).selectExpr(
        "scope", "family", "y", "twins", "if(surplus > 0, moved, -moved) AS shift"
    )
    shifts = add_running_aggregates(
        shifts,
        ["family", "scope"],
        ["y"],
        row_count(merged),
        upto=RunningAggregate("sum", "shift"),
    )
    numbered_members = add_row_numbers(
        members, ["family", "scope"], ["x"], "seat", max_rows
    )
    member_shifts = join_on(
        join_on(unbalanced, numbered_members, ["x", "scope"]),
        shifts,
        ["y", "family", "scope"],
    )

    def build_share_expr(total: str) -> str:
        return f"(({total} + seat) - pmod({total} + seat, twins)) div twins"

    return member_shifts.selectExpr(
        *unbalanced.columns,
        f"abs({build_share_expr('upto')} - {build_share_expr('upto - shift')}) AS moved",
    )
