"""Running aggregates and row numbers within groups of any size.

A window function processes a whole group in one task. Groups too large for that are
range-partitioned into slices; each slice is aggregated independently and then combined with
the aggregate of the preceding slices.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegap.plans.groups import split_groups_by_size
from tablegap.plans.joins import join_on
from tablegap.plans.limits import SLICE_ROWS, estimate_num_partitions
from tablegap.plans.staging import row_count, stage

_COMBINE_TEMPLATES = {
    "sum": "{0} + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over the current row and all preceding rows (following rows if `backward`).

    With `skip_own`, a `min` or `max` excludes the current row.
    """

    function: Literal["sum", "min", "max"]
    value: str
    backward: bool = False
    skip_own: bool = False

    def aggregate(self) -> Column:
        return F.expr(f"{self.function}({self.value})")

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate().over(
            window.rowsBetween(Window.unboundedPreceding, -self.skip_own)
        )


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, output_col: str
) -> DataFrame:
    """Range-partition `df` into roughly equal buckets and stage it with the bucket id in `output_col`."""
    return stage(
        df.repartitionByRange(num_buckets, *order_by).withColumn(
            output_col, F.spark_partition_id()
        )
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    at_most: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `keys` and ordered by `order_by`, which must have no ties.

    `at_most` is an optional upper bound on group size, used to avoid counting the rows of each group.
    """
    limit, large_groups = SLICE_ROWS.of(df), None
    if at_most is None or at_most > limit:
        if not keys:
            return _add_running_aggregates_by_slice(
                stage(df), keys, order_by, aggregates
            )
        df, large_groups = split_groups_by_size(stage(df), keys, limit)
    result = df.withColumns(
        {name: agg.over(keys, order_by) for name, agg in aggregates.items()}
    )
    return (
        result
        if large_groups is None
        else result.unionByName(
            _add_running_aggregates_by_slice(large_groups, keys, order_by, aggregates)
        )
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add zero-based row numbers within each group, ordered by `order_by`."""
    with_count = add_running_aggregates(
        df, keys, order_by, at_most, _count=RunningAggregate("sum", "1")
    )
    return with_count.withColumn(output_col, F.expr("_count - 1")).drop("_count")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with their one-based rank in `place`.

    Spark also applies this limit before the shuffle, so a skewed key shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def _add_running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    num_slices = estimate_num_partitions(df, row_count(df), SLICE_ROWS.of(df))
    sliced = assign_range_buckets(df, [*keys, *order_by], num_slices, "_slice")
    slice_keys = [*keys, "_slice"]
    carry_aggregates = {f"_carry_{name}": agg for name, agg in aggregates.items()}
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[agg.aggregate().alias(name) for name, agg in carry_aggregates.items()]
    )
    carries = slice_totals.withColumns(
        {
            name: agg._replace(value=name, skip_own=True).over(keys, ["_slice"])
            for name, agg in carry_aggregates.items()
        }
    ).dropna(how="all", subset=list(carry_aggregates))
    partial_results = sliced.withColumns(
        {name: agg.over(slice_keys, order_by) for name, agg in aggregates.items()}
    )
    # Only a slice's first and last groups can span slices, so at most two carry rows per slice are broadcast.
    joined = join_on(partial_results, F.broadcast(carries), slice_keys, "left")
    return joined.withColumns(
        {
            name: F.expr(
                _COMBINE_TEMPLATES[agg.function].format(name, f"_carry_{name}")
            )
            for name, agg in aggregates.items()
        }
    ).drop("_slice", *carry_aggregates)
