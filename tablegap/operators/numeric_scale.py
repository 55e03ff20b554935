"""Scaling for the numeric metric, where `x` is a key and `y` is a measure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import finite
from tablegap.operators.sides import quoted, union_sides, unpack_scope
from tablegap.plans.joins import join_on
from tablegap.plans.staging import stage

_MAX_GAP_SQL = "greatest(abs(max_a - min_b), abs(max_b - min_a))"
_SCALE_SQL = f"if({_MAX_GAP_SQL} = 0, 1D, {_MAX_GAP_SQL}) AS scale"


def _min_max_aggregates() -> list[Column]:
    return [
        F.expr(f"{agg_func}(if({predicate}, {finite('y')}, NULL)) AS {agg_func}_{side}")
        for side, predicate in (("a", "is_a"), ("b", "NOT is_a"))
        for agg_func in ("min", "max")
    ]


def difference_scale(
    a: DataFrame, b: DataFrame, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each side's finite minimum and maximum, and the largest gap between the sides as `scale`.

    The scale is 1 if that gap is 0, and null if either side has no finite measure.
    """
    rows = unpack_scope(union_sides(a, b, by, y=measure), by)
    return (
        rows.groupBy(*map(quoted, by))
        .agg(*_min_max_aggregates())
        .selectExpr("*", _SCALE_SQL)
    )


def filter_measurable_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows that can be closer than 1 to another row, and add their scope's `scale` and `origin`."""
    scales = (
        rows.groupBy("scope")
        .agg(*_min_max_aggregates())
        .selectExpr("scope", _SCALE_SQL, "least(min_a, min_b) AS origin")
    )
    finite_rows = rows.withColumn("y", F.expr(finite("y"))).filter("y IS NOT NULL")
    return join_on(finite_rows, stage(scales.filter("scale IS NOT NULL")), ["scope"])


def expand_to_key_and_common_lines(rows: DataFrame) -> DataFrame:
    """Emit each row on its key line, if it has a key, and on the common line (null `x`).

    For a scaled gap `g`, the distance is `g` on the key line and (1 + g) / 2 on the common line.
    """
    common_line = rows.withColumn("x", F.lit(None).cast(rows.schema["x"].dataType))
    return rows.filter("x IS NOT NULL").unionByName(common_line)
