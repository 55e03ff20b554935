"""Validate a candidate greedy matching under the numeric metric without comparing all pairs.

A matching is greedy unless it has a *blocking pair*: two rows closer to each other than to their current matches. Each
row therefore defines an interval on a line, with its match distance (`got`) as the radius. An interval tree finds the
nearest row whose interval covers a query row: each interval is indexed under both halves of the smallest power-of-two
bucket that contains it, where a single running minimum answers all queries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.numeric_rivals import LINE_KEYS, ROW_KEYS
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count, collect_scalar, stage, union_all

# Fixed-point positions per unit of scaled difference. Distances within a few positions (about 1e-14) count as tied.
_POSITIONS = 2**50
_TIED = 8


def find_blocking_pairs(lines_df: DataFrame) -> DataFrame:
    """For each query row (`asks`) on a line, return the `distance` of its closest blocking pair there, if any.

    `lines_df` holds the rows on the relevant lines (see `expand_to_key_and_common_lines`), each with its
    current match distance in `got`.
    """
    mirrored_df = stage(
        lines_df.selectExpr(
            *ROW_KEYS,
            *("x", "asks", "explode(array(1, -1)) AS way"),
            f"bigint({2 * _POSITIONS} + way * rint((y - origin) / scale * {_POSITIONS})) AS at",
            f"bigint(if(x IS NULL, 2 * got - 1, got) * {_POSITIONS}) - {_TIED} AS radius",
            "greatest(at - radius, 0) AS start",
            "length(bin(start ^ at)) - 1 AS shift",
        ).filter("radius >= 0")
    )
    shifts = F.lit(collect_scalar(mirrored_df, "collect_set(shift)")).cast("array<int>")
    intervals_df = mirrored_df.selectExpr(
        *LINE_KEYS, "id", "way", "shift", "NOT is_a AS is_a", "at AS suitor", "start"
    )
    queries_df = mirrored_df.filter("asks").withColumns(
        {"shift": F.explode(shifts), "mark": F.col("at")}
    )
    events_df = union_all(
        [
            intervals_df.withColumn("mark", F.explode(F.array("start", "suitor"))),
            queries_df,
        ],
        pad=True,
    )
    # Each interval crosses its bucket's midpoint, so scan the lower half ascending and the upper half descending.
    bucketed_df = events_df.selectExpr(
        "*", "shiftright(mark, shift) AS half", "if(half % 2 = 0, mark, -mark) AS depth"
    )
    partition_cols = ["half", "shift", "way", "is_a", *LINE_KEYS]
    max_rows = 3 * row_count(mirrored_df)
    nearest_df = add_running_aggregates(
        bucketed_df,
        partition_cols,
        ["depth", "asks", "id"],
        max_rows,
        nearest=RunningAggregate("min", "suitor"),
    )
    gap_sql = f"(nearest - at) / {_POSITIONS}"
    return (
        nearest_df.filter("asks AND nearest - at <= radius")
        .groupBy("x", *ROW_KEYS)
        .agg(F.expr(f"min(if(x IS NULL, (1 + {gap_sql}) / 2, {gap_sql})) AS distance"))
    )
