"""K-nearest-neighbour search between two tables under the numeric metric.

A *point* is a distinct measure value on one line. Each row maps to two points, on its key line and
the common line, and takes the best neighbours of both. A point's neighbours are nearly always among
the few adjacent points on either side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegap.functions.distances import gap_cost
from tablegap.operators.numeric_scale import (
    filter_measurable_rows,
    expand_to_key_and_common_lines,
)
from tablegap.operators.sides import CELL_KEYS, union_sides, unpack_scope
from tablegap.plans.joins import join_on
from tablegap.plans.scans import RunningAggregate, top_k_per_key, add_running_aggregates
from tablegap.plans.staging import row_count, stage, union_all

_LINE_KEYS = ["x", "scope"]
_RANK_ORDER = ["distance", "id_a"]
_FAN_OUT_BITS = 5


def find_nearest_rows(
    a: DataFrame,
    b: DataFrame,
    key: str,
    measure: str,
    id_col: str,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each `id_b`, return the `k` nearest `id_a` with distance below 1, ranked by distance and then ID."""
    rows_df = stage(
        filter_measurable_rows(union_sides(a, b, by, x=key, y=measure, id=id_col))
    )
    lines_df = expand_to_key_and_common_lines(rows_df)
    reference_df = top_k_per_key(lines_df.filter("is_a"), CELL_KEYS, ["id"], k)
    queries_df = lines_df.filter("NOT is_a")
    points_df = (
        union_all([reference_df, queries_df], pad=True)
        .groupBy(*CELL_KEYS, "scale")
        .agg(
            F.expr("collect_list(if(is_a, id, NULL)) AS ids"),
            F.expr("bool_or(NOT is_a) AS asked"),
        )
    )
    points_df = stage(
        add_running_aggregates(
            points_df,
            _LINE_KEYS,
            ["y"],
            row_count(rows_df),
            spot=RunningAggregate("sum", "int(size(ids) > 0)"),
        )
    )
    neighbours_df = stage(_search_adjacent_points(points_df, k))
    if not (sentinels_df := neighbours_df.filter("id_a IS NULL")).isEmpty():
        unresolved_df = stage(
            join_on(points_df, sentinels_df, CELL_KEYS, "left_semi").select(
                *CELL_KEYS, "scale"
            )
        )
        neighbours_df = join_on(
            neighbours_df, unresolved_df, CELL_KEYS, "left_anti"
        ).unionByName(_search_range_tree(unresolved_df, points_df, k))
    candidates_df = (
        join_on(queries_df, neighbours_df, CELL_KEYS)
        .groupBy(F.col("id").alias("id_b"), "scope", "id_a")
        .agg(F.expr("min(distance) AS distance"))
    )
    nearest_df = top_k_per_key(candidates_df, ["id_b", "scope"], _RANK_ORDER, k)
    return unpack_scope(
        nearest_df.selectExpr(
            "scope", "id_b", "place AS neighbour_rank", "id_a", "distance"
        ),
        by,
    )


def _distance_sql(measure: str) -> str:
    return f"{gap_cost('x IS NOT NULL', measure, 'y', 'scale')} AS distance"


def _search_adjacent_points(points_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates from the `k` adjacent points on either side.

    The next point out on each side is a sentinel with a null ID. A sentinel in the top `k` means
    that farther rows round to the same distance and may win the tie-break on ID.
    """
    reference_df = points_df.filter("size(ids) > 0").selectExpr(
        *_LINE_KEYS, "spot AS other", "y AS y_a", "ids"
    )
    bounds_sql = f"spot - {k}, spot + {k + 1}"
    probes_df = points_df.filter("asked").selectExpr(
        *CELL_KEYS, "scale", "spot", f"explode(sequence({bounds_sql})) AS other"
    )
    candidates_df = join_on(probes_df, reference_df, ["other", *_LINE_KEYS]).selectExpr(
        *CELL_KEYS,
        f"explode(if(other IN ({bounds_sql}), array(NULL), ids)) AS id_a",
        _distance_sql("y_a"),
    )
    return top_k_per_key(
        candidates_df.filter("distance < 1"), CELL_KEYS, _RANK_ORDER, k
    ).drop("place")


def _search_range_tree(
    queries_df: DataFrame, points_df: DataFrame, k: int
) -> DataFrame:
    """Search a whole line using a range tree whose nodes store their value bounds and minimum ID.

    No row in a range can outrank that ID at the range's minimum distance, so only the top `k` ranges
    are expanded. Leaves (`height` 0) are single rows.
    """
    root_height = row_count(points_df).bit_length() // _FAN_OUT_BITS + 2
    ranges_df = stage(
        points_df.selectExpr(*_LINE_KEYS, "y", "spot", "explode(ids) AS id")
        .selectExpr("*", f"explode(sequence(0, {root_height - 1})) AS height")
        .groupBy(
            *_LINE_KEYS,
            "height",
            F.expr(f"shiftright(spot, height * {_FAN_OUT_BITS}) AS part"),
            F.expr("if(height = 0, id, NULL) AS single"),
        )
        .agg(
            F.expr("min(y) AS low"), F.expr("max(y) AS high"), F.expr("min(id) AS id_a")
        )
        .withColumn("parent", F.shiftright("part", _FAN_OUT_BITS))
    )
    frontier_df = queries_df.selectExpr("*", f"{root_height} AS height", "0L AS part")
    deferred_dfs = []
    while True:
        parents_df = frontier_df.selectExpr(
            *queries_df.columns, "height - 1 AS height", "part AS parent"
        )
        children_df = join_on(
            parents_df, ranges_df, ["parent", "height", *_LINE_KEYS]
        ).selectExpr(
            *queries_df.columns,
            "height",
            "part",
            "id_a",
            _distance_sql("greatest(low, least(y, high))"),
        )
        rank = F.row_number().over(Window.partitionBy(*CELL_KEYS).orderBy(*_RANK_ORDER))
        ranked_df = stage(
            union_all([children_df.filter("distance < 1"), *deferred_dfs]).withColumn(
                "best", rank <= k
            )
        )
        frontier_df = ranked_df.filter("best AND height > 0")
        deferred_dfs = [ranked_df.filter("NOT best OR height = 0").drop("best")]
        if frontier_df.isEmpty():
            return ranked_df.filter("best").select(*CELL_KEYS, "id_a", "distance")
