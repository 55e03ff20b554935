"""From a caller's tables and roles to rows of a metric, checking schemas on the way."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType

from tablegap.operators.prepare import validate_table_pair, column_name, index_rows
from tablegap.operators.sides import quoted, build_scope_column
from tablegap.plans.staging import union_all
from tablegap.roles import ColumnRef, Metric, Roles


def prepare_metric_rows(
    a: DataFrame,
    b: DataFrame,
    roles: Roles | Mapping,
    cols: Sequence[ColumnRef] | None = None,
    id_col: str | None = None,
    by: Sequence[str] = (),
) -> tuple[Metric, DataFrame]:
    """The metric that `roles` choose, and both tables as its rows (see `sides`). Runs no job."""
    validate_table_pair(a, b)
    metric, *compared = Roles.of(roles).metric()
    first, second = (
        _project_side(frame, is_a, compared, cols, id_col, by)
        for frame, is_a in ((a, True), (b, False))
    )
    labels, numbers = (
        ["y"] if metric is wanted else [] for wanted in (Metric.LABEL, Metric.NUMERIC)
    )
    return metric, union_all(validate_sides(first, second, labels, numbers))


def validate_sides(
    a: DataFrame, b: DataFrame, labels: Sequence[str], numbers: Sequence[str]
) -> list[DataFrame]:
    """Refuse equally named columns that cannot be compared, and `numbers` that are none.

    Labels mean nothing across tables, so where their types differ they are just turned into text.
    """
    as_text = {}
    for name in a.columns:
        left = a.schema[name].dataType
        right = b.schema[name].dataType
        if name in numbers and not isinstance(left, NumericType):
            raise ValueError(f"A difference needs numbers, not {left.simpleString()}.")
        if are_types_comparable(left, right):
            continue
        if name not in labels:
            raise ValueError(
                f"Cannot compare {left.simpleString()} with {right.simpleString()}."
            )
        as_text[name] = F.col(name).cast("string")
    return [side.withColumns(as_text) if as_text else side for side in (a, b)]


def are_types_comparable(left: DataType, right: DataType) -> bool:
    """Whether values of the two types can be tested for equality without guessing."""
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return True
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return are_types_comparable(left.elementType, right.elementType)
    if isinstance(left, StructType) and isinstance(right, StructType):
        fields = zip(left.fields, right.fields)
        return left.names == right.names and all(
            are_types_comparable(x.dataType, y.dataType) for x, y in fields
        )
    return left == right and not isinstance(left, MapType)


def with_ids(rows: DataFrame) -> DataFrame:
    """Number each side's rows by content, unless they bring an `id`."""
    return (
        rows
        if "id" in rows.columns
        else index_rows(rows, "id", ["x", "y"], by=["scope", "is_a"])
    )


def _project_side(
    frame: DataFrame,
    is_a: bool,
    compared: Sequence[ColumnRef],
    cols: Sequence[ColumnRef] | None,
    id_col: str | None,
    by: Sequence[str],
) -> DataFrame:
    selected = (
        frame.columns
        if cols is None
        else [column_name(frame.columns, column) for column in cols]
    )
    sources = {
        name: column_name(selected, column) for name, column in zip("xy", compared)
    }
    if id_col is not None:
        sources["id"] = column_name(frame.columns, id_col)
    return frame.select(
        build_scope_column([column_name(frame.columns, name) for name in by]),
        F.lit(is_a).alias("is_a"),
        *[F.expr(f"{quoted(source)} AS {name}") for name, source in sources.items()],
    )
