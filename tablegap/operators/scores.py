"""Compute distance scores from a matching.

`distance` is the mean over the larger table's rows, where an unmatched row costs 1, and is
comparable across matchers. `matched_distance` is the mean over matched pairs only. Both are
1 if there are no matches.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.operators.sides import (
    quoted,
    build_scope_column,
    union_sides,
    unpack_scope,
)
from tablegap.plans.joins import join_on
from tablegap.plans.staging import stage, union_all

_SCORE_EXPRESSIONS = (
    "size",
    "matched",
    "exact_pairs",
    "if(matched = 0, 1D, (cost + (size - matched)) / size) AS distance",
    "if(matched = 0, 1D, cost / matched) AS matched_distance",
)


class AuctionResult(NamedTuple):
    """The result of an auction: scoped `matches` and the `price` of every candidate `id_b`.

    `prices` may be None if they were not requested.
    """

    matches: DataFrame
    prices: DataFrame | None


def match_totals() -> list[Column]:
    """Return aggregate expressions for match counts and total cost. A pair at distance 1 counts as unmatched."""
    return [
        F.expr("count_if(distance < 1) AS matched"),
        F.expr("count_if(distance = 0) AS exact_pairs"),
        F.expr("coalesce(sum(if(distance < 1, distance, 0D)), 0D) AS cost"),
    ]


def sum_by_scope(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Union `dfs` and sum every column by scope. Each input has `scope` and a subset of the columns.

    Without `by` the result is exactly one row, even for empty input.
    """
    combined = union_all(dfs, pad=True)
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name != "scope"
    ]
    return unpack_scope(combined, by).groupBy(*map(quoted, by)).agg(*sums)


def compute_scores(partial_totals: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Compute scores from partial totals of `rows_a`, `rows_b`, `matched`, `exact_pairs` and `cost`."""
    totals = sum_by_scope(partial_totals, by).withColumn(
        "size", F.greatest("rows_a", "rows_b")
    )
    return totals.selectExpr(*map(quoted, by), "rows_a", "rows_b", *_SCORE_EXPRESSIONS)


def row_counts(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("scope", "int(is_a) AS rows_a", "int(NOT is_a) AS rows_b")


def score_matches(rows: DataFrame, matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-scope scores for `matches` over `rows`."""
    return compute_scores(
        [row_counts(rows), matches.groupBy("scope").agg(*match_totals())], by
    )


def build_match_report(
    a: DataFrame, b: DataFrame, matches: DataFrame, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Report each A row's match (null at distance 1 if unmatched), with `dataset_distance` and `matched_distance`."""
    matches = stage(matches)
    scores = score_matches(
        union_sides(a, b, by), matches.select(build_scope_column(by), "distance"), by
    )
    scores = scores.select(
        *by, F.col("distance").alias("dataset_distance"), "matched_distance"
    )
    ids = a.select(*by, F.col(id_col).alias("id_a"))
    report = join_on(ids, matches, ["id_a", *by], "left").fillna(1.0, ["distance"])
    if by:
        return join_on(report, stage(scores), by)
    return report.withColumns(
        {name: F.lit(value) for name, value in scores.first().asDict().items()}
    )


def matching_score(matches: DataFrame, size: int) -> DataFrame:
    """Score one-to-one `matches`, where `size` is the larger table's row count. Returns one row."""
    totals = matches.agg(*match_totals())
    return totals.withColumn("size", F.lit(size).cast("long")).selectExpr(
        *_SCORE_EXPRESSIONS
    )
