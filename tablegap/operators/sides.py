"""Intermediate schemas used to compare two tables.

*Rows* are the union of both tables: `scope`, `is_a`, the compared columns (`x` and `y` for the
two-column metrics) and `id` when pairs are needed. *Cells* are counts of identical rows: `scope`, the
compared columns, `rows_a` and `rows_b`. `scope` packs the `by` columns into one nullable column. Rows
are only compared within their scope, so one job can run any number of comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.plans.staging import stage

CELL_KEYS = ("x", "y", "scope")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def make_column_aliases(columns: Sequence) -> dict:
    """Map positional aliases to the caller's columns, avoiding collisions with internal column names."""
    return {f"c{position}": column for position, column in enumerate(columns)}


def build_scope_column(by: Sequence[str]) -> Column:
    """Pack `by` into a `scope` column. Structs are slower to hash and sort, so one is used only for multiple columns."""
    fields = ", ".join(map(quoted, by))
    return F.expr(
        f"struct({fields}) AS scope" if len(by) > 1 else f"{fields or 'true'} AS scope"
    )


def unpack_scope(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand `scope` back into the `by` columns."""
    scope_exprs = [
        f"scope.{quoted(name)}" if len(by) > 1 else f"scope AS {quoted(name)}"
        for name in by
    ]
    return df.selectExpr(
        *scope_exprs, *[quoted(name) for name in df.columns if name != "scope"]
    )


def union_sides(
    a: DataFrame, b: DataFrame, by: Sequence[str] = (), **columns: str
) -> DataFrame:
    """Union both tables in the row format. `columns` maps each output name to a column present in both tables."""
    projections = [
        F.expr(f"{quoted(source)} AS {name}") for name, source in columns.items()
    ]
    side_a, side_b = (
        df.select(build_scope_column(by), F.lit(is_a).alias("is_a"), *projections)
        for df, is_a in ((a, True), (b, False))
    )
    return side_a.unionByName(side_b)


def build_run_sides(
    outputs: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the outputs of each `base_run_id` and `run_id` in `pairs` as two DataFrames, both keyed by `run_id`."""
    run_outputs = outputs.withColumnRenamed("run_id", "writer")
    return tuple(
        run_outputs.join(
            pairs.selectExpr("run_id", f"{run_col} AS writer"), "writer"
        ).drop("writer")
        for run_col in ("base_run_id", "run_id")
    )


def count_cells(
    rows: DataFrame, columns: Sequence[str] = ("x", "y"), also: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows into staged cells, weighted by `copies` if present. `also` lists extra SQL aggregates."""
    weight = "copies" if "copies" in rows.columns else "1"
    return stage(
        rows.groupBy(*columns, "scope").agg(
            F.expr(f"sum(if(is_a, {weight}, 0)) AS rows_a"),
            F.expr(f"sum(if(is_a, 0, {weight})) AS rows_b"),
            *map(F.expr, also),
        )
    )


def sum_counts_by(cells: DataFrame, *keys: str) -> DataFrame:
    """Sum `rows_a` and `rows_b` by `keys` within each scope."""
    return cells.groupBy(*keys, "scope").agg(
        F.expr("sum(rows_a) AS rows_a"), F.expr("sum(rows_b) AS rows_b")
    )


def filter_unbalanced_cells(cells: DataFrame) -> DataFrame:
    """Keep cells whose row counts differ, with a `surplus` that is positive for extra A rows and negative for B."""
    unbalanced = cells.filter("rows_a != rows_b").withColumn(
        "surplus", F.expr("rows_a - rows_b")
    )
    return unbalanced.drop("rows_a", "rows_b")
