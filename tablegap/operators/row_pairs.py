"""Build explicit tables of row pairs and compute metrics on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import finite, gap_cost, value_cost
from tablegap.operators.sides import quoted, build_scope_column, unpack_scope
from tablegap.plans.joins import pair_join
from tablegap.plans.staging import stage

SUFFIXES = ("_n1", "_n2")


def _both(column: str) -> tuple[str, str]:
    return quoted(column + SUFFIXES[0]), quoted(column + SUFFIXES[1])


def _suffix_columns(df: DataFrame, suffix: str, exclude: Sequence[str]) -> list:
    return [
        F.col(quoted(name)).alias(name + suffix)
        for name in df.columns
        if name not in exclude
    ]


def row_pairs(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cross join A and B within each `by` group, suffixing their columns with `_n1` and `_n2`.

    The output is quadratic in group size. Scoring and matching do not require it.
    """
    left, right = (
        stage(df.select(build_scope_column(by), *_suffix_columns(df, suffix, by)))
        for df, suffix in zip((a, b), SUFFIXES)
    )
    return unpack_scope(pair_join(left, right, ["scope"]), by)


def attach_rows(pairs: DataFrame, a: DataFrame, b: DataFrame, id_col: str) -> DataFrame:
    """Join the suffixed columns of both tables on `id_a` and `id_b`, dropping pairs with an unknown id."""
    for df, suffix, join_key in zip((a, b), SUFFIXES, ("id_a", "id_b")):
        pairs = pairs.join(
            df.select(
                F.col(id_col).alias(join_key), *_suffix_columns(df, suffix, [id_col])
            ),
            join_key,
        )
    return pairs


def value_distance(pairs: DataFrame, *columns: str) -> DataFrame:
    """Add `distance`: the fraction of `columns` on which a pair differs."""
    return pairs.withColumn("distance", F.expr(value_cost(*map(_both, columns))))


def numeric_distance(
    pairs: DataFrame, key: str, measure: str, scale: float | None
) -> DataFrame:
    """Add `distance` under the numeric metric, with `scale` from `difference_scale`."""
    left, right = map(finite, _both(measure))
    same_key = " = ".join(_both(key))
    return pairs.withColumn(
        "distance", F.expr(gap_cost(same_key, left, right, f"{float(scale or 1)!r}D"))
    )


def count_column_differences(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each `column_name`, count the pairs whose value is `equal`, or was `lost`, `gained` or `changed` in B."""
    count_exprs = (
        f"""struct('{name}' AS column_name,
                   count_if({left} <=> {right}) AS equal,
                   count_if({left} IS NOT NULL AND {right} IS NULL) AS lost,
                   count_if({left} IS NULL AND {right} IS NOT NULL) AS gained,
                   count_if({left} != {right}) AS changed)"""
        for name, (left, right) in zip(columns, map(_both, columns))
    )
    return pairs.selectExpr(f"array({', '.join(count_exprs)}) AS counted").selectExpr(
        "inline(counted)"
    )
