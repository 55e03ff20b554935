"""Merging keys that look alike, which keeps a flow network small however many keys there are.

Two values of `x` are twins if their cells agree in `y` and in their counts: say, all records that
moved from cluster 3 to cluster 7. A flow cannot tell twins apart, so one of them can stand for
all, with its counts multiplied, and the optimum stays the same. A null `x` has no twins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import set_key
from tablegap.plans.groups import has_group_over
from tablegap.plans.joins import broadcast_if_small, join_on
from tablegap.plans.limits import PIECE_ROWS, SLICE_ROWS, estimate_num_partitions
from tablegap.plans.staging import row_count, stage


def _counts(cells: DataFrame) -> list[str]:
    return [
        name
        for name in ("surplus", "rows_a", "rows_b", "twins")
        if name in cells.columns
    ]


def should_merge_keys(cells: DataFrame) -> bool:
    """Merging takes a few jobs of its own, which a handful of small scopes does not repay."""
    piece = PIECE_ROWS.of(cells)
    return row_count(cells) > 5 * piece or has_group_over(cells, ["scope"], piece)


def find_equivalence_classes(cells: DataFrame) -> DataFrame:
    """One row per `x`, with a `family` that it shares with its twins."""
    return cells.groupBy("x", "scope").agg(
        set_key("y", "x IS NULL", *_counts(cells)).alias("family")
    )


def merge_equivalent_keys(
    cells: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """The staged cells of one `x` per `family`, with their counts multiplied by its `twins`.

    Cells that stand for several twins already can be merged further.
    """
    members = find_equivalence_classes(cells) if members is None else members
    leaders = members.groupBy("family", "scope").agg(
        F.expr("min(x) AS x"), F.expr("count(1) AS alike")
    )
    merged = join_on(cells, stage(leaders), ["x", "scope"])
    counts = {
        "twins": F.col("alike"),
        **{name: F.expr(f"{name} * alike") for name in _counts(cells)},
    }
    return stage(merged.withColumns(counts).drop("alike"))


def merge_keys_per_run_pair(merged: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each pair of runs, the rows of one `x` per family of twins in those two runs, ready for `tally`.

    `merged` has `x`, `run`, a label `y`, and the `copies` of all the `twins` that it stands for. Staged `pairs` has
    `run_a` and `run_b`. An `x` meets the pairs as one row and is counted at once, so only families are shuffled.
    """
    alike = set_key("y", "x IS NULL", "copies div twins")
    profiles = (
        merged.groupBy("x", "twins", "run")
        .agg(alike.alias("profile"))
        .filter("run IS NOT NULL")
        .groupBy("x", "twins")
        .agg(F.expr("map_from_entries(collect_list(struct(run, profile))) AS profiles"))
    )
    halves = [
        F.expr(f"profiles[run_{side}].{half} AS {half}_{side}")
        for side in "ab"
        for half in ("high", "low")
    ]
    leaders = stage(
        profiles.repartition(
            estimate_num_partitions(merged, row_count(merged), SLICE_ROWS.of(merged)),
            "x",
        )
        .crossJoin(broadcast_if_small(pairs, row_count(pairs)))
        .groupBy("run_a", "run_b", *halves)
        .agg(F.expr("min(x) AS x"), F.expr("sum(twins) AS alike"))
        .selectExpr(
            "run_a",
            "run_b",
            "x",
            "alike",
            "stack(2, true, run_a, false, run_b) AS (is_a, run)",
        )
    )
    return join_on(merged, leaders, ["x", "run"]).selectExpr(
        "run_a",
        "run_b",
        "is_a",
        "x",
        "y",
        "copies div twins * alike AS copies",
        "alike AS twins",
    )
