"""Optimal matching under the numeric metric, exact or within a tolerance.

Nearly every pair of rows has a distance below 1, so no edge table is built. Equal rows are matched first,
which the triangle inequality allows, and the remainder is solved as a flow along lines (see `graph.lines`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import gap_cost
from tablegap.graph.lines import flow_along_lines
from tablegap.graph.lines_bracket import compute_line_bounds
from tablegap.graph.lines_in_task import CROSSING_COST
from tablegap.operators.numeric_levels import presolve_within_keys
from tablegap.operators.numeric_reach import split_imbalanced_scopes
from tablegap.operators.numeric_scale import filter_measurable_rows
from tablegap.operators.pairing import pair_by_rank
from tablegap.operators.scores import sum_by_scope, row_counts, compute_scores
from tablegap.operators.sides import (
    CELL_KEYS,
    quoted,
    count_cells,
    filter_unbalanced_cells,
)
from tablegap.operators.twins import merge_equivalent_keys
from tablegap.plans.groups import split_groups_by_size
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.scans import add_row_numbers
from tablegap.plans.staging import row_count, stage, union_all

# Positions per unit of scaled gap. A gap of 1 costs slightly more than UNIT on either line, so
# rows at distance 1 are never matched.
POSITIONS = CROSSING_COST + 4

# Null keys never compare equal, so null-key cells are also grouped by side.
_KEYLESS_SIDE = "if(x IS NULL, is_a, NULL) AS keyless_side"
POSITION_COLUMNS = ("x", "y", "keyless_side")

# Fractions of the tolerance allocated to grid rounding (in each direction) and to approximating the flow.
_GRID_SHARE = 0.4
_FLOW_SHARE = 0.19


def numeric_matches(rows: DataFrame) -> DataFrame:
    """Return the pairs of an optimal matching as `scope`, `id_a`, `id_b` and `distance`."""
    rows = stage(rows)
    positioned_rows = assign_positions(rows)
    cells = count_cells(positioned_rows, POSITION_COLUMNS)
    return build_pairs_from_plan(
        positioned_rows,
        cells,
        plan_cells(filter_unbalanced_cells(cells)),
        row_count(rows),
    )


def build_pairs_from_plan(
    positioned_rows: DataFrame, cells: DataFrame, plan: DataFrame, max_rows: int
) -> DataFrame:
    """Return the exact matches plus the pairs implied by the `plan` for the unbalanced `cells`."""
    join_keys = [*POSITION_COLUMNS, "scope"]
    plan = plan.selectExpr(
        *CELL_KEYS, "surplus > 0 AS is_a", "traded", "crossed", _KEYLESS_SIDE
    )
    quotas = join_on(cells, plan.drop("is_a"), join_keys, "left").selectExpr(
        *join_keys,
        "least(rows_a, rows_b) + coalesce(abs(traded), 0) AS used",
        "coalesce(abs(crossed), 0) AS crossing",
    )
    return pair_in_order(positioned_rows, quotas, join_keys, max_rows)


def pair_in_order(
    positioned_rows: DataFrame,
    quotas: DataFrame,
    join_keys: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Pair `used` rows per side of each cell: the last `crossing` on the common line, the others on their key line."""
    selected_rows = (
        join_on(
            add_row_numbers(
                positioned_rows, [*CELL_KEYS, "is_a"], ["id"], "copy", max_rows
            ),
            quotas,
            join_keys,
        )
        .filter("copy < used")
        .selectExpr(
            "*",
            "if(copy < used - crossing, x, NULL) AS line",
            "struct(id, x, measure) AS row",
        )
    )
    # On a single line, pairing in sorted order is optimal.
    pairs = pair_by_rank(
        selected_rows, ["line", "scope", "scale"], ["y", "id"], ["row"], max_rows
    )
    distance = gap_cost("row_a.x = row_b.x", "row_a.measure", "row_b.measure", "scale")
    return pairs.selectExpr(
        "scope", "row_a.id AS id_a", "row_b.id AS id_b", f"{distance} AS distance"
    ).filter("distance < 1")


def numeric_scores(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the scores of an optimal matching (see `scores`) without materialising its pairs."""
    return compute_scores(_compute_score_components(rows, tolerance=0), by)


def numeric_bounds(
    rows: DataFrame, tolerance: float, by: Sequence[str] = (), replicas: bool = False
) -> DataFrame:
    """Return row counts, `size`, and bounds on the optimal score that are at most `tolerance` apart.

    Measures are snapped to a grid, after which most keys can be merged with equivalent keys. The size of
    the flow problem then depends on the tolerance rather than on the row count. `match_cost` is its total
    cost for matching every row of the smaller side, and `distance` is the resulting score.
    """
    totals = sum_by_scope(
        _compute_score_components(rows, tolerance, replicas), by
    ).selectExpr(
        "*",
        "matched - exact_pairs - cost AS gain",
        "least(usable_a, usable_b) - exact_pairs AS unequal_pairs",
        # Snapping changes the cost of each pair of unequal rows by at most one grid step.
        f"unequal_pairs * {tolerance * _GRID_SHARE}D AS error",
    )

    def score_sql(gain: str) -> str:
        return f"1 - (exact_pairs + greatest(0, least({gain}, unequal_pairs))) / greatest(size, 1)"

    return totals.selectExpr(
        *map(quoted, by),
        "rows_a",
        "rows_b",
        "greatest(rows_a, rows_b) AS size",
        "least(rows_a, rows_b) - matched + cost AS match_cost",
        f"{score_sql('gain')} AS distance",
        f"{score_sql('gain + error + more')} AS lower_bound",
        f"{score_sql('gain - error')} AS upper_bound",
    )


def _compute_score_components(
    rows: DataFrame, tolerance: float, replicas: bool = False
) -> list[DataFrame]:
    """Return the additive score components, `usable` row counts, and a bound on the grid flow's remaining gain (`more`)."""
    rows = stage(rows)
    cells = count_cells(assign_positions(rows), POSITION_COLUMNS)
    matched_expr = "least(rows_a, rows_b) AS matched"
    unbalanced = filter_unbalanced_cells(cells)
    exact_counts = cells.selectExpr(
        "scope",
        matched_expr,
        "matched AS exact_pairs",
        "rows_a AS usable_a",
        "rows_b AS usable_b",
    )
    components = [row_counts(rows), exact_counts]
    if step := int(POSITIONS * tolerance * _GRID_SHARE):
        snapped = unbalanced.withColumn(
            "y", F.expr(f"(y + {step // 2}) div {step} * {step}")
        )
        cells = count_cells(
            snapped.selectExpr("*", "surplus > 0 AS is_a", "abs(surplus) AS copies"),
            POSITION_COLUMNS,
        )
        components.append(cells.selectExpr("scope", matched_expr))
        unbalanced = stage(_merge_equivalent_cells(filter_unbalanced_cells(cells)))
        if replicas:
            bounded_totals, unbalanced = _bound_oversized_scopes(
                unbalanced, tolerance * _FLOW_SHARE
            )
            components += bounded_totals
    return [
        *components,
        plan_cells(unbalanced).selectExpr(
            "scope", "greatest(traded, 0) AS matched", "cost", "0D AS more"
        ),
    ]


def _bound_oversized_scopes(
    cells: DataFrame, tolerance: float
) -> tuple[list[DataFrame], DataFrame]:
    """Return totals for oversized scopes that can be bounded within `tolerance`, and the remaining cells."""
    _, oversized = split_groups_by_size(cells, ["scope"], PIECE_ROWS.of(cells))
    if oversized is None:
        return [], cells
    larger_side_count = (
        "greatest(sum(greatest(surplus, 0)), sum(greatest(-surplus, 0)))"
    )
    error_budgets = oversized.groupBy("scope").agg(
        F.expr(f"{larger_side_count} * {tolerance}D AS allowed")
    )
    bounded_totals = stage(
        join_on(compute_line_bounds(oversized), error_budgets, ["scope"])
        .filter("more <= allowed")
        .drop("allowed")
    )
    return [bounded_totals], join_on(cells, bounded_totals, ["scope"], "left_anti")


def assign_positions(rows: DataFrame) -> DataFrame:
    """Return measurable rows with their integer position as `y` and their original value as `measure`."""
    position = F.expr(f"bigint(rint((y - origin) / scale * {POSITIONS}))")
    return (
        filter_measurable_rows(rows)
        .withColumns({"measure": F.col("y"), "y": position})
        .selectExpr("*", _KEYLESS_SIDE)
    )


def _merge_equivalent_cells(cells: DataFrame) -> DataFrame:
    keyed = cells.filter("x IS NOT NULL")
    return cells.filter("x IS NULL").unionByName(
        merge_equivalent_keys(keyed).select(*cells.columns)
    )


def plan_cells(cells: DataFrame, bid_step: int | None = None) -> DataFrame:
    """Return the cells used by the optimal matching, with `traded`, `crossed` and `cost`.

    If `bid_step` is set, the auction algorithm solves whatever running totals cannot resolve.
    """
    cells = stage(cells.select(*CELL_KEYS, "surplus"))
    if row_count(cells) <= PIECE_ROWS.of(cells):
        return _flow(cells, bid_step)
    presolved = presolve_within_keys(cells)
    plan_exprs = ("paired AS traded", "0L AS crossed", f"gaps / {POSITIONS} AS cost")
    partial_plans = [
        presolved.filter("paired != 0").selectExpr(*cells.columns, *plan_exprs)
    ]
    remaining = presolved.filter("paired != surplus").selectExpr(
        *CELL_KEYS, "surplus - paired AS surplus"
    )
    segments, cells = split_imbalanced_scopes(stage(remaining))
    if segments is not None:
        scoped_segments = segments.selectExpr(
            "struct(scope, stretch) AS scope", "x", "y", "surplus"
        )
        partial_plans.append(
            _flow(scoped_segments, bid_step).withColumn("scope", F.col("scope.scope"))
        )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("surplus", "traded", "crossed", "cost")
    ]
    partial_plans.append(_flow(cells, bid_step))
    return (
        union_all(partial_plans)
        .groupBy(*CELL_KEYS, F.expr("surplus > 0 AS is_a"))
        .agg(*sum_exprs)
        .drop("is_a")
    )


def _flow(cells: DataFrame, bid_step: int | None) -> DataFrame:
    return flow_along_lines(cells, bid_step).drop("price", "common_price")
