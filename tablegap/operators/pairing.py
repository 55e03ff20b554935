"""Pair interchangeable rows by rank, without generating candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.sides import make_column_aliases, union_sides, unpack_scope
from tablegap.plans.scans import add_row_numbers
from tablegap.plans.staging import stage


def pair_by_rank(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str] = ("id",),
    value_cols: Sequence[str] = ("id",),
    at_most: int | None = None,
) -> DataFrame:
    """Pair the k-th A row of each partition with its k-th B row; unmatched rows get nulls for the other side.

    Returns the `partition_by` columns, and each of `value_cols` twice, suffixed `_a` and `_b`.
    """
    ranked = add_row_numbers(rows, [*partition_by, "is_a"], order_by, "_rank", at_most)
    side_aggs = [
        F.expr(f"max(if({condition}, {name}, NULL)) AS {name}_{side}")
        for name in value_cols
        for side, condition in (("a", "is_a"), ("b", "NOT is_a"))
    ]
    return ranked.groupBy("_rank", *partition_by).agg(*side_aggs).drop("_rank")


def exact_matches(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str],
    id_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pair rows that are equal on `columns`, by ascending id: p copies in A and q in B give min(p, q) pairs."""
    aliases = make_column_aliases(columns)
    pairs = pair_by_rank(
        union_sides(a, b, by, id=id_col, **aliases), [*aliases, "scope"]
    )
    matched = pairs.dropna(subset=["id_a", "id_b"]).select(
        "scope", "id_a", "id_b", *aliases
    )
    return unpack_scope(matched, by).toDF(*by, "id_a", "id_b", *columns)


def match_unique_keys(a: DataFrame, b: DataFrame, key: str, id_col: str) -> DataFrame:
    """Pair the rows whose `key` is not null and occurs exactly once on each side."""
    return (
        union_sides(a, b, key=key, id=id_col)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("max(if(is_a, id, NULL)) AS id_a"),
            F.expr("max(if(is_a, NULL, id)) AS id_b"),
            F.expr("count(1) = 2 AND count_if(is_a) = 1 AS once_each"),
        )
        .filter("once_each")
        .select("id_a", "id_b")
    )


def find_unmatched_rows(
    a: DataFrame, b: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of `columns` whose row counts, `rows_a` and `rows_b`, differ."""
    aliases = make_column_aliases(columns)
    return (
        union_sides(a, b, **aliases)
        .groupBy(*aliases)
        .agg(F.expr("count_if(is_a) AS rows_a"), F.expr("count_if(NOT is_a) AS rows_b"))
        .filter("rows_a != rows_b")
        .toDF(*columns, "rows_a", "rows_b")
    )


def mark_conflicts(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs and add a `conflict` flag, true where another pair shares either id."""
    flagged = pairs = stage(pairs.select("id_a", "id_b").distinct())
    for side in "ab":
        duplicate_flags = pairs.groupBy(f"id_{side}").agg(
            F.expr(f"count(1) > 1 AS shared_{side}")
        )
        flagged = flagged.join(
            stage(duplicate_flags.filter(f"shared_{side}")), f"id_{side}", "left"
        )
    return flagged.selectExpr(
        "id_a", "id_b", "coalesce(shared_a, shared_b, false) AS conflict"
    )


def complete_matching(
    matches: DataFrame, ids_a: DataFrame, ids_b: DataFrame
) -> DataFrame:
    """Extend `matches` to cover all ids in the single-column DataFrames `ids_a` and `ids_b`.

    `kind` is `matched` for the input pairs. Remaining ids are paired in ascending order (`leftover`),
    and extra ids on the larger side are paired with null (`surplus`). All added rows have distance 1.
    """
    matches = stage(matches.select("id_a", "id_b", "distance"))
    unmatched_a, unmatched_b = (
        add_row_numbers(
            ids.toDF(name).join(matches, name, "left_anti"), [], [name], "rank"
        )
        for ids, name in ((ids_a, "id_a"), (ids_b, "id_b"))
    )
    fallback_pairs = unmatched_a.join(unmatched_b, "rank", "full").selectExpr(
        "id_a",
        "id_b",
        "1D AS distance",
        "if(id_a IS NULL OR id_b IS NULL, 'surplus', 'leftover') AS kind",
    )
    return matches.withColumn("kind", F.lit("matched")).unionByName(fallback_pairs)
