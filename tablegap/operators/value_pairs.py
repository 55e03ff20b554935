"""Row pairs under the value metric: enumeration, counts and nearest-neighbour lookup."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.sides import CELL_KEYS, quoted, sum_counts_by, count_cells
from tablegap.plans.joins import join_on, pair_join
from tablegap.plans.staging import stage


def value_edges(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Return the pairs with a distance below `threshold`, using one equi-join per column they can match on."""
    rows = stage(rows)

    def join_sides(*keys: str) -> DataFrame:
        df_a, df_b = (
            rows.filter(predicate).selectExpr(
                *keys, f"id AS id_{side}", f"x AS x_{side}", f"y AS y_{side}"
            )
            for side, predicate in (("a", "is_a"), ("b", "NOT is_a"))
        )
        return pair_join(df_a, df_b, keys)

    if threshold <= 0.5:
        return join_sides(*CELL_KEYS).selectExpr(
            "scope", "id_a", "id_b", "0D AS distance"
        )
    x_matches = join_sides("x", "scope").drop("x")
    y_only_matches = join_sides("y", "scope").drop("y").filter("NOT (x_a <=> x_b)")
    return x_matches.unionByName(y_only_matches).selectExpr(
        "scope", "id_a", "id_b", "if(x_a <=> x_b AND y_a <=> y_b, 0D, 0.5D) AS distance"
    )


def partner_counts(rows: DataFrame) -> DataFrame:
    """For each A row, count the B rows at distance 0 (`exact_edges`) and 0.5 (`half_edges`)."""
    rows = stage(rows)
    cells = count_cells(rows.filter("NOT is_a"))
    with_counts = rows.filter("is_a")
    for keys in (["x", "y"], ["x"], ["y"]):
        count_col = "on_" + "".join(keys)
        match_counts = sum_counts_by(cells, *keys).selectExpr(
            "scope", *keys, f"rows_b AS {count_col}"
        )
        with_counts = join_on(
            with_counts, match_counts, [*keys, "scope"], "left"
        ).fillna(0, [count_col])
    return with_counts.selectExpr(
        "scope",
        "id AS id_a",
        "on_xy AS exact_edges",
        "on_x + on_y - 2 * on_xy AS half_edges",
    )


def pair_histogram(rows: DataFrame) -> DataFrame:
    """Count the row pairs that differ in 0, 1 and 2 columns, using inclusion-exclusion."""
    match_counts = (
        count_cells(rows)
        .cube("x", "y")
        .agg(
            F.expr("grouping(x) + grouping(y) AS ignored"),
            F.expr("sum(rows_a) * sum(rows_b) AS pairs"),
        )
        .agg(
            *[
                F.expr(f"coalesce(sum(if(ignored = {n}, pairs, 0)), 0) AS free_{n}")
                for n in range(3)
            ]
        )
    )
    return match_counts.selectExpr(
        """stack(3, 0, 0D, free_0, 1, 0.5D, free_1 - 2 * free_0, 2, 1D, free_2 - free_1 + free_0)
           AS (differing_columns, distance, pair_count)"""
    )


class ClosestRows(NamedTuple):
    """Precomputed aggregates of a table for nearest-neighbour lookups."""

    columns: tuple[str, str]
    on_both: DataFrame
    on_first: DataFrame
    on_second: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, first_col: str, second_col: str, id_col: str
    ) -> "ClosestRows":
        def build_lookup(*keys: str) -> DataFrame:
            hit_expr = (
                f"named_struct('rows', count(1), 'id', min({quoted(id_col)})) AS hit"
            )
            return stage(df.groupBy(*keys).agg(F.expr(hit_expr)))

        return cls(
            (first_col, second_col),
            build_lookup(first_col, second_col),
            build_lookup(first_col),
            build_lookup(second_col),
        )

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Add the minimum `distance`, the number of `candidates` at that distance, and their smallest id as `id_a`."""
        joined = probes
        for name, lookup, keys in (
            ("_both", self.on_both, self.columns),
            ("_first", self.on_first, self.columns[:1]),
            ("_second", self.on_second, self.columns[1:]),
        ):
            joined = join_on(
                joined, lookup.withColumnRenamed("hit", name), keys, "left"
            )
        return joined.selectExpr(
            *map(quoted, probes.columns),
            "coalesce(_both.id, least(_first.id, _second.id)) AS id_a",
            "CASE WHEN _both IS NOT NULL THEN 0D WHEN id_a IS NOT NULL THEN 0.5D ELSE 1D END AS distance",
            "coalesce(_both.rows, coalesce(_first.rows, 0) + coalesce(_second.rows, 0)) AS candidates",
        )
