"""Checking, projecting, numbering and sizing tables before they are compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.sides import quoted, union_sides, unpack_scope
from tablegap.plans.scans import add_row_numbers
from tablegap.roles import ColumnRef


def validate_table_pair(a: DataFrame | None, b: DataFrame | None) -> None:
    """Reject a missing table, or tables of unequal width. Runs no job."""
    if a is None or b is None:
        raise ValueError("A comparison needs two tables.")
    if len(a.columns) != len(b.columns):
        raise ValueError(
            f"The tables have {len(a.columns)} and {len(b.columns)} columns."
        )


def column_name(names: Sequence[str], column: ColumnRef) -> str:
    """The one of `names` that `column` gives, by name or by zero-based position."""
    if isinstance(column, int) and 0 <= column < len(names):
        return names[column]
    if column in names:
        return column
    raise ValueError(f"There is no column {column!r} among {list(names)}.")


def select_columns(
    frame: DataFrame, cols: Sequence[ColumnRef], suffix: str = ""
) -> DataFrame:
    """Keep `cols`, in the order given, and mark their side with `suffix`."""
    if not cols:
        raise ValueError("Select at least one column.")
    names = [column_name(frame.columns, column) for column in cols]
    return frame.selectExpr(
        *[f"{quoted(name)} AS {quoted(name + suffix)}" for name in names]
    )


def limit_rows(frame: DataFrame, k: int, order_by: Sequence[str] = ()) -> DataFrame:
    """The first `k` rows; repeatable if `order_by` leaves no ties."""
    return (frame.orderBy(*order_by) if order_by else frame).limit(k)


def index_rows(
    frame: DataFrame, name: str, order_by: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Put dense ids from 0 in front, ascending by `order_by` (default: all columns), nulls last.

    Equal rows get consecutive ids, so the result does not depend on how the input is laid out.
    """
    plain = {column: f"c{position}" for position, column in enumerate(frame.columns)}
    ordered = [plain[column] for column in order_by or frame.columns]
    sortable = frame.toDF(*plain.values()).selectExpr(
        "*",
        *[f"{column} IS NULL AS no_{column}" for column in ordered],
        "monotonically_increasing_id() AS copy",
    )
    order = [key for column in ordered for key in (f"no_{column}", column)]
    indexed = add_row_numbers(
        sortable, [plain[column] for column in by], [*order, "copy"], "index"
    )
    return indexed.select("index", *plain.values()).toDF(name, *frame.columns)


def pair_profile(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both row counts, the larger as `size`, and `swapped` if that is strictly the second."""
    validate_table_pair(a, b)
    counts = (
        unpack_scope(union_sides(a, b, by), by)
        .groupBy(*map(quoted, by))
        .agg(F.expr("count_if(is_a) AS rows_a"), F.expr("count_if(NOT is_a) AS rows_b"))
    )
    return counts.selectExpr(
        "*", "greatest(rows_a, rows_b) AS size", "rows_b > rows_a AS swapped"
    )
