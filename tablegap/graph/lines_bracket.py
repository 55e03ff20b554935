"""Approximate line flow with a certified optimality gap, for high-cardinality keys on few positions.

Keys interact only through the common line, so they are hash-partitioned across *replicas* of the
problem. Each replica scales its keys up to the full problem size and is solved in one task. The mean
of the replica flows is a feasible flow. The mean of their common-line prices is dual feasible, and
the total gain of all keys at those prices bounds the optimum from the other side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.lines import with_line_columns, flow_along_lines
from tablegap.graph.lines_in_task import gains_at_prices
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.staging import row_count, collect_scalar, stage, union_all
from tablegap.plans.tasks import apply_per_group


def compute_line_bounds(cells: DataFrame) -> DataFrame:
    """Return the `matched` units, their `cost` and the duality gap (`more`) for each scope of the staged `cells`."""
    cells_per_replica = PIECE_ROWS.of(cells) // 4 + 1
    num_replicas = (
        collect_scalar(cells.groupBy("scope").count(), "max(count)")
        // cells_per_replica
        + 1
    )
    solved = stage(
        flow_along_lines(
            _replicate_cells(cells, num_replicas, cells_per_replica)
        ).withColumn("scope", F.col("scope.scope"))
    )
    mean_price = F.expr(
        "bigint(floor(avg(cast(common_price AS decimal(26, 6))))) AS common_price"
    )
    prices = solved.groupBy("y", "scope").agg(mean_price)
    priced_cells = with_line_columns(join_on(cells, stage(prices), ["y", "scope"]))
    dual_terms = apply_per_group(
        priced_cells,
        "line",
        ["y", "surplus"],
        gains_at_prices,
        "more double",
        row_count(cells),
    )
    primal_terms = solved.selectExpr(
        "scope",
        f"greatest(traded, 0) / {num_replicas} AS matched",
        f"cost / {num_replicas} AS cost",
    ).withColumn("more", F.expr("cost - matched"))
    combined = union_all([primal_terms, dual_terms.select("scope", "more")], pad=True)
    return combined.groupBy("scope").agg(
        *[F.sum(name).alias(name) for name in ("matched", "cost", "more")]
    )


def _replicate_cells(
    cells: DataFrame, num_replicas: int, max_shared_cells: int
) -> DataFrame:
    """Hash-partition keys across replicas. Null keys and keys heavy enough to cause skew go to every replica, unscaled.

    Every replica also gets a zero-surplus cell at each position, so that it computes a price there.
    """
    totals = stage(cells.groupBy("scope").agg(F.expr("sum(abs(surplus)) AS total")))
    weights = cells.groupBy("x", "scope").agg(F.expr("avg(abs(surplus)) AS weight"))
    weighted_cells = join_on(join_on(cells, weights, ["x", "scope"]), totals, ["scope"])
    placeholder_cells = cells.selectExpr("scope", "y", "0L AS surplus").distinct()
    is_shared_sql = f"x IS NULL OR weight * {max_shared_cells} > total"
    replica_sql = f"explode(if({is_shared_sql}, sequence(0, {num_replicas - 1}), array(pmod(hash(x), {num_replicas}))))"
    return (
        union_all([weighted_cells, placeholder_cells], pad=True)
        .withColumn("replica", F.expr(replica_sql))
        .selectExpr(
            "struct(scope, replica) AS scope",
            "x",
            "y",
            f"surplus * if({is_shared_sql}, 1, {num_replicas}) AS surplus",
        )
        .groupBy("scope", "x", "y", F.expr("surplus > 0"))
        .agg(F.expr("sum(surplus) AS surplus"))
        .select("scope", "x", "y", "surplus")
    )
