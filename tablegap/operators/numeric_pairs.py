"""List close row pairs and compute all-pairs statistics under the numeric metric."""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import finite, gap_cost
from tablegap.operators.numeric_scale import (
    difference_scale,
    filter_measurable_rows,
    expand_to_key_and_common_lines,
)
from tablegap.operators.sides import union_sides
from tablegap.plans.joins import join_on, pair_join
from tablegap.plans.scans import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from tablegap.plans.staging import row_count, stage, union_all


def numeric_edges(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Find the pairs closer than `threshold` by joining adjacent bands of each line."""
    rows = filter_measurable_rows(stage(rows)).withColumn("key", F.col("x"))
    lines = (
        expand_to_key_and_common_lines(rows)
        if threshold > 0.5
        else rows.filter("x IS NOT NULL")
    )
    band_width = f"if(x IS NULL, {2 * threshold - 1}D, {threshold}D) + 1e-12"
    banded = lines.withColumn(
        "band", F.expr(f"floor((y - origin) / scale / ({band_width}))")
    )
    a = banded.filter("is_a").selectExpr(
        "scope", "x", "band", "scale", "id AS id_a", "key AS key_a", "y AS y_a"
    )
    b = banded.filter("NOT is_a").selectExpr(
        "scope",
        "x",
        "explode(sequence(band - 1, band + 1)) AS band",
        "id AS id_b",
        "key AS key_b",
        "y AS y_b",
    )
    return (
        pair_join(a, b, ["x", "band", "scope"])
        .filter("x IS NOT NULL OR (key_a = key_b) IS NOT TRUE")
        .selectExpr(
            "scope",
            "id_a",
            "id_b",
            f"{gap_cost('x IS NOT NULL', 'y_a', 'y_b', 'scale')} AS distance",
        )
        .filter(F.col("distance") < threshold)
    )


def numeric_partner_counts(
    a: DataFrame, b: DataFrame, key: str, measure: str, id_col: str, threshold: float
) -> DataFrame:
    """For each `id_b`, count the A rows closer than `threshold` and compute the `mean_distance` to all A rows.

    `same_key_edges` counts the close rows with the same key, and `other_key_edges` counts the rest.
    """
    stats = difference_scale(a, b, measure).first()
    scale = stats.scale or 1.0
    origin = stats.min_a or 0.0
    rows = (
        union_sides(a, b, x=key, y=measure, id=id_col)
        .withColumn("y", F.expr(finite("y")))
        .drop("scope")
    )
    points = stage(
        expand_to_key_and_common_lines(rows.filter("y IS NOT NULL"))
        .groupBy("x", "y")
        .agg(F.expr("count_if(is_a) AS held"), F.expr("bool_or(NOT is_a) AS asked"))
        .withColumn("offset", (F.col("y") - origin) / scale)
    )
    return (
        join_on(
            expand_to_key_and_common_lines(rows.filter("NOT is_a")),
            _summarize_points(points, scale, threshold),
            ["y", "x"],
            "left",
        )
        .fillna(0, ["same", "other", "saved"])
        .groupBy(F.col("id").alias("id_b"))
        .agg(
            F.expr("sum(if(x IS NULL, 0, same)) AS same_key_edges"),
            F.expr("sum(if(x IS NULL, other, -other)) AS other_key_edges"),
            F.expr(f"1 - sum(saved) / {max(a.count(), 1)} AS mean_distance"),
        )
    )


def _summarize_points(points: DataFrame, scale: float, threshold: float) -> DataFrame:
    """For each query point (`asked`), count its line's A rows in range at the `same`-key and `other`-key costs.

    Range boundary markers are sorted together with the A rows, so the counts come from running totals.
    `saved` sums (1 - g) / 2, which a same-key row contributes on both lines and any other row on one.
    """
    markers = [
        points.selectExpr("*", "'own' AS mark", "y AS at", "0 AS nudge", "0 AS side")
    ]
    for name, in_range in (
        ("same", lambda gap: gap / scale < threshold),
        ("other", lambda gap: (1 + gap / scale) / 2 < threshold),
    ):
        if in_range(0.0):
            markers.append(
                _build_range_markers(
                    points.filter("asked"), _bisect_largest_double(in_range)
                ).withColumn("mark", F.lit(name))
            )
    aggregates = {
        "below": RunningAggregate("sum", "held"),
        "offsets": RunningAggregate("sum", "held * offset"),
    }
    per_point = (
        add_running_aggregates(
            union_all(markers),
            ["x"],
            ["at", "nudge", "y", "mark", "side"],
            5 * row_count(points),
            **aggregates,
        )
        .filter("asked")
        .groupBy("x", "y", "offset")
        .agg(
            F.expr("sum(if(mark = 'same', side * below, 0)) AS same"),
            F.expr("sum(if(mark = 'other', side * below, 0)) AS other"),
            F.expr("sum(if(mark = 'own', below * offset - offsets, 0)) AS gaps_below"),
        )
    )
    per_line = points.groupBy("x").agg(
        F.expr("sum(held) AS held"), F.expr("sum(held * offset) AS offsets")
    )
    total_gap = "2 * gaps_below + offsets - held * offset"
    return join_on(per_point, stage(per_line), ["x"]).selectExpr(
        "x", "y", "same", "other", f"(held - ({total_gap})) / 2 AS saved"
    )


def _bisect_largest_double(predicate: Callable[[float], bool]) -> float:
    """Find the largest non-negative double satisfying `predicate` by bisecting bit patterns, which sort in numeric order."""
    bit_patterns = range(np.float64("inf").view(np.int64))
    first_failing = bisect_left(
        bit_patterns,
        True,
        key=lambda bits: not predicate(float(np.int64(bits).view(np.float64))),
    )
    return float(np.int64(first_failing - 1).view(np.float64))


def _build_range_markers(points: DataFrame, radius: float) -> DataFrame:
    """Build markers enclosing exactly the measures whose gap to `y`, as a double, is within `radius`.

    `at` is the double adjacent to the true boundary (`lost` is the rounding error of the sum), and
    `nudge` sorts the marker immediately before or after it.
    """
    return (
        points.withColumns(
            {
                "reach": F.lit(radius),
                "slack": F.lit(math.ulp(radius) / 2),
                "held": F.lit(0),
            }
        )
        .selectExpr("*", "explode(array(-1, 1)) AS side")
        .selectExpr(
            "*",
            "y + side * reach AS rough",
            "(y - (rough - (rough - y))) + (side * reach - (rough - y)) AS lost",
            "nanvl(rough + (lost + side * slack), rough) AS at",
            "if(abs(at - y) <= reach, side, -side) AS nudge",
        )
        .drop("reach", "slack", "rough", "lost")
    )


def pair_distance_quantiles(
    a: DataFrame,
    b: DataFrame,
    key: str,
    measure: str,
    percents: Sequence[int],
    draws: int = 400_000,
) -> DataFrame:
    """Estimate distance quantiles over all row pairs from a reproducible random sample of `draws` pairs.

    The default keeps a quantile's rank error within half a percent, with a margin of over five standard errors.
    """
    scale = difference_scale(a, b, measure).first().scale or 1.0
    samples, counts = [], []
    for side, df in (("a", a), ("b", b)):
        sample_df = df.select(F.col(key).alias(f"x_{side}"), F.col(measure).alias("y"))
        sample_df = stage(
            sample_df.sample(
                min(1.0, 4 * draws / max(df.count(), 1)), seed=len(samples)
            )
        )
        sample_df = sample_df.selectExpr(
            f"x_{side}",
            f"{finite('y')} AS y_{side}",
            "monotonically_increasing_id() AS copy",
        )
        samples.append(
            add_row_numbers(
                sample_df, [], [f"y_{side}", f"x_{side}", "copy"], f"row_{side}"
            ).drop("copy")
        )
        counts.append(max(sample_df.count(), 1))
    pair_indices = a.sparkSession.range(draws).selectExpr(
        f"pmod(xxhash64(id, 'a'), {counts[0]}) AS row_a",
        f"pmod(xxhash64(id, 'b'), {counts[1]}) AS row_b",
    )
    distance = F.expr(gap_cost("x_a = x_b", "y_a", "y_b", f"{scale!r}D"))
    quantiles = F.percentile_approx(
        distance, [percent / 100 for percent in percents], 5_000
    )
    quantiles_df = (
        pair_indices.join(samples[0], "row_a")
        .join(samples[1], "row_b")
        .agg(quantiles.alias("found"))
    )
    stack_args = ", ".join(
        f"{percent}, get(found, {index})" for index, percent in enumerate(percents)
    )
    return quantiles_df.selectExpr(
        f"stack({len(percents)}, {stack_args}) AS (quantile_percent, distance)"
    )
