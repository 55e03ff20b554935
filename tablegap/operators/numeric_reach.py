"""Partition a numeric comparison in which one side has far more rows than the other.

Rows of the smaller side match nearby, so most of the lines carry no flow. A cell's `need` is its demand: positive for
the smaller side, negative for the larger. A *cut* is a point on a line where no run of cells that starts or ends there
has positive net demand. Some optimal flow crosses no cut. The runs between cuts are *segments* (the `stretch` column).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key
from tablegap.graph.lines_in_task import CROSSING_COST
from tablegap.operators.sides import CELL_KEYS
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count, stage

# Pruning keeps up to four rows of the larger side per row of the smaller side.
_IMBALANCE_RATIO = 6

_OWN_LINE = ["x", "scope"]
_COMMON_LINE = ["scope"]
_AFTER_CUT = "(upto - need BETWEEN peak AND trough)"


def split_imbalanced_scopes(cells: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Split staged `cells` into independently solvable segments and the remaining cells an optimum may need.

    Scopes with similarly sized sides are not split. If no scope is imbalanced, the first result is None.
    """
    imbalanced_scopes = stage(
        cells.groupBy("scope")
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS of_a"),
            F.expr("sum(greatest(-surplus, 0)) AS of_b"),
        )
        .filter(
            f"greatest(of_a, of_b) > {_IMBALANCE_RATIO} * least(of_a, of_b) + {PIECE_ROWS.of(cells)}"
        )
        .selectExpr("scope", "if(of_a < of_b, 1, -1) AS scarce")
    )
    if not row_count(imbalanced_scopes):
        return None, cells
    max_rows = row_count(cells)
    segmented = _assign_segments(
        join_on(cells, imbalanced_scopes, ["scope"]).selectExpr(
            "*", "surplus * scarce AS need"
        ),
        max_rows,
    )
    independent_segments = _find_independent_segments(segmented)
    pruned = _prune_unreachable_rows(
        join_on(segmented, independent_segments, ["stretch"], "left_anti"), max_rows
    )
    return (
        join_on(segmented, independent_segments, ["stretch"], "left_semi").select(
            *CELL_KEYS, "surplus", "stretch"
        ),
        join_on(cells, imbalanced_scopes, ["scope"], "left_anti").unionByName(pruned),
    )


def _scan_line(
    cells: DataFrame,
    line_keys: Sequence[str],
    max_rows: int,
    **aggregates: RunningAggregate,
) -> DataFrame:
    return add_running_aggregates(
        cells,
        line_keys,
        [name for name in ("y", "x", "surplus") if name not in line_keys],
        max_rows,
        **aggregates,
    )


def _with_running_extrema(
    cells: DataFrame, line_keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Add cumulative demand (`upto`), its minimum before each cell (`trough`) and its maximum from there on (`peak`)."""
    running_totals = _scan_line(
        cells, line_keys, max_rows, upto=RunningAggregate("sum", "need")
    )
    return _scan_line(
        running_totals,
        line_keys,
        max_rows,
        trough=RunningAggregate("min", "upto - need"),
        peak=RunningAggregate("max", "upto", backward=True),
    )


def _assign_segments(cells: DataFrame, max_rows: int) -> DataFrame:
    extrema = _with_running_extrema(cells, _OWN_LINE, max_rows)
    cut_counts = _scan_line(
        extrema, _OWN_LINE, max_rows, cuts=RunningAggregate("sum", f"int({_AFTER_CUT})")
    )
    return stage(
        cut_counts.select(*cells.columns, node_key("x", "cuts").alias("stretch"))
    )


def _find_independent_segments(cells: DataFrame) -> DataFrame:
    """Find segments that meet their own demand and that no other row of the smaller side can reach.

    Leaving a segment adds a crossing and saves at most three times its width, so a narrow segment with enough supply
    is self-sufficient (`content`). All other rows of the smaller side may use the common line, as far as needed to
    reach rows in supply-only (`idle`) segments.
    """
    segment_flags = cells.groupBy("stretch").agg(
        F.expr("max(need) < 0 AS idle"),
        F.expr(
            f"every(x IS NOT NULL) AND sum(need) <= 0 AND 3 * (max(y) - min(y)) <= {CROSSING_COST} AS content"
        ),
    )
    common_line_demand = (
        "CASE WHEN idle THEN need WHEN content THEN 0 ELSE greatest(need, 0) END"
    )
    common_line_cells = join_on(cells, stage(segment_flags), ["stretch"]).withColumn(
        "need", F.expr(common_line_demand)
    )
    return stage(
        _with_running_extrema(common_line_cells, _COMMON_LINE, row_count(cells))
        .filter("content AND NOT idle")
        .groupBy("stretch")
        .agg(F.expr(f"every({_AFTER_CUT}) AS alone"))
        .filter("alone")
        .select("stretch")
    )


def _prune_unreachable_rows(cells: DataFrame, max_rows: int) -> DataFrame:
    """Drop rows of the larger side that an optimal matching does not need. `scarce` is the smaller side's sign.

    Each row of the smaller side reserves the nearest unreserved row to its left and to its right, first on
    its key line and then on the common line. A match with an unreserved row would have to skip
    an unmatched reserved row that is at least as close.
    """
    for line_keys, predicate in ((_OWN_LINE, "x IS NOT NULL"), (_COMMON_LINE, "true")):
        unreserved_expr = f"if(need < 0 AND {predicate}, least(peak - trough, 0), need)"
        cells = (
            _with_running_extrema(cells, line_keys, max_rows)
            .withColumn("need", F.expr(unreserved_expr))
            .select(*cells.columns)
        )
    reserved = cells.withColumn("surplus", F.expr("surplus - least(need, 0) * scarce"))
    return reserved.filter("surplus != 0").select(*CELL_KEYS, "surplus")
