"""Reports on how clusters and their records change between two labellings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.labels import align_cell_labels, find_best_mapping
from tablegap.operators.sides import union_sides, count_cells, unpack_scope
from tablegap.plans.joins import join_on


def label_drift(
    a: DataFrame, b: DataFrame, value: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """For each `label_a`, count the distinct values that B `kept` under the matched label, `moved` or `lost`."""
    cells_df = count_cells(union_sides(a, b, by, x=value, y=label))
    mapping_df = find_best_mapping(cells_df).filter("paired")
    overlaps_df = mapping_df.selectExpr(
        "scope", "if(renamed_side = 'a', label_from, label_to) AS y", "overlap"
    )
    b_values_df = (
        cells_df.filter("rows_b > 0 AND x IS NOT NULL")
        .selectExpr("scope", "x", "true AS in_b")
        .distinct()
    )
    counts_df = (
        join_on(cells_df.filter("rows_a > 0"), b_values_df, ["x", "scope"], "left")
        .groupBy("y", "scope")
        .agg(F.expr("count(x) AS held"), F.expr("count(in_b) AS found"))
    )
    report_df = join_on(counts_df, overlaps_df, ["y", "scope"], "left").selectExpr(
        "scope",
        "y AS label_a",
        "coalesce(overlap, 0) AS kept",
        "found - kept AS moved",
        "held - found AS lost",
    )
    return unpack_scope(report_df, by)


def label_stability(
    a: DataFrame, b: DataFrame, value: str, label: str, by: Sequence[str]
) -> DataFrame:
    """For each value in A, count the `by` groups where its aligned label `agreed`, `moved` or is `missing` in B."""
    return (
        align_cell_labels(count_cells(union_sides(a, b, by, x=value, y=label)))
        .filter("x IS NOT NULL")
        .groupBy("x", "scope")
        .agg(
            F.expr("bool_or(rows_a > 0) AS in_a"),
            F.expr("bool_or(rows_b > 0) AS in_b"),
            F.expr("bool_or(rows_a > 0 AND rows_b > 0) AS agrees"),
        )
        .filter("in_a")
        .groupBy(F.col("x").alias(value))
        .agg(
            F.expr("count_if(agrees) AS agreed"),
            F.expr("count_if(in_b AND NOT agrees) AS moved"),
            F.expr("count_if(NOT in_b) AS missing"),
        )
    )
