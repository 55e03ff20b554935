"""Jobs on `candidate_edges`, a table of row pairs scored by an external metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.api import match_edges
from tablegap.matchers import auction, edge_table, optimal
from tablegap.matchers.edge_table import clean_edges, problem_size
from tablegap.operators.scores import matching_score
from tablegap.plans.joins import join_on
from tablegap.plans.staging import row_count, collect_scalar, stage, tidy, union_all
from tablegap.plans.threads import side_by_side
from tablegap.roles import Algorithm
from tablegap.sources.tables import load_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_edges(load_table(spark, data_dir, "candidate_edges"))


def _join_matches_by_id_a(edges: DataFrame, matches: DataFrame) -> DataFrame:
    return edges.select("id_a").distinct().join(matches, "id_a", "left")


@tidy
def residual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that remain after excluding ids with an exact match."""
    edges = _edges(spark, data_dir)
    return edge_table.residual_edges(edges, edges.filter("distance = 0"))


@tidy
def edge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the edge table into connected components, each an independent matching problem."""
    return edge_table.edge_components(_edges(spark, data_dir))


@tidy
def greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `id_a` with its greedy match, selecting edges in ascending order of distance."""
    edges = _edges(spark, data_dir)
    return _join_matches_by_id_a(edges, match_edges(edges, "greedy"))


@tidy
def optimal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `id_a` with its match in a matching that minimizes total distance, plus the `total_gain`."""
    edges = _edges(spark, data_dir)
    matches = stage(match_edges(edges, "hungarian"))
    return _join_matches_by_id_a(edges, matches).withColumn(
        "total_gain", F.lit(collect_scalar(matches, "sum(1 - distance)") or 0.0)
    )


@tidy
def auction_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `id_b` with its assigned `id_a` and the final price that certifies near-optimality."""
    return auction.auction_prices(_edges(spark, data_dir))


@tidy
def approx_edge_matching(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Return a matching within `tolerance` of the optimal score, with the lower bound that certifies it."""
    edges = _edges(spark, data_dir)
    result = auction.approximate_matching(edges, tolerance)
    scores = {
        "dataset_distance": F.lit(result.distance),
        "lower_bound": F.lit(result.lower_bound),
    }
    return _join_matches_by_id_a(edges, result.matches).withColumns(scores)


@tidy
def maximum_matching(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute a maximum-cardinality matching over edges with distance below `threshold`."""
    edges = _edges(spark, data_dir).filter(F.col("distance") < threshold)
    matches = stage(optimal.maximum_matching(edges))
    return _join_matches_by_id_a(edges, matches).withColumn(
        "matched_pairs", F.lit(row_count(matches)).cast("long")
    )


@tidy
def certain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that appear in every optimal matching, regardless of tie-breaking."""
    return optimal.certain_matches(_edges(spark, data_dir))


@tidy
def component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected component's minimum cost, showing its contribution to the overall distance."""
    edges = stage(_edges(spark, data_dir))
    components, matches = side_by_side(
        spark, lambda job: job(edges), [edge_table.edge_components, match_edges]
    )
    stats_per_id = (
        edges.groupBy("id_a")
        .count()
        .join(matches, "id_a", "left")
        .selectExpr("'a' AS side", "id_a AS row_id", "count", "1 - distance AS gain")
    )
    return (
        components.join(stats_per_id, ["row_id", "side"], "left")
        .groupBy("component")
        .agg(
            F.expr("count_if(side = 'a') AS rows_a"),
            F.expr("count_if(side = 'b') AS rows_b"),
            F.expr("sum(count) AS edge_count"),
            F.expr("sum(gain) AS gain"),
        )
        .withColumn(
            "least_cost", F.expr("greatest(rows_a, rows_b) - coalesce(gain, 0)")
        )
        .drop("gain")
    )


@tidy
def threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 25, 50, 75, 100)
) -> DataFrame:
    """Report the trade-off between edge count and optimal score at each distance threshold."""
    edges = stage(_edges(spark, data_dir))
    group_columns = ["threshold_percent"]
    size = problem_size(edges)
    thresholds = F.explode(F.lit(list(percents))).alias(*group_columns)
    filtered_edges = edges.select("*", thresholds).filter(
        "distance < threshold_percent / 100"
    )
    gains = (
        match_edges(filtered_edges, by=group_columns)
        .groupBy(*group_columns)
        .agg(F.expr("sum(1 - distance) AS gain"))
    )
    edge_counts = join_on(
        spark.range(1).select(thresholds),
        filtered_edges.groupBy(*group_columns).count(),
        group_columns,
        "left",
    )
    return join_on(edge_counts, gains, group_columns, "left").selectExpr(
        *group_columns,
        f"{size}L AS size",
        "coalesce(count, 0) AS edge_count",
        f"1 - coalesce(gain, 0) / {max(size, 1)} AS distance",
    )


@tidy
def matcher_comparison(
    spark: SparkSession,
    data_dir: str,
    matchers: Sequence[str] = ("hungarian", "greedy", "auction"),
) -> DataFrame:
    """Run the named matchers on the same edge table and report each score alongside the optimum."""
    algorithms = [Algorithm.named(name) for name in matchers]
    edges = stage(_edges(spark, data_dir))
    size = problem_size(edges)
    algorithms_to_run = {Algorithm.HUNGARIAN, *algorithms}
    results = side_by_side(
        spark,
        lambda algorithm: stage(matching_score(match_edges(edges, algorithm), size)),
        algorithms_to_run,
    )
    scores = dict(zip(algorithms_to_run, results))
    best_distance = scores[Algorithm.HUNGARIAN].first().distance
    output_columns = (
        "size",
        F.col("matched").alias("matched_pairs"),
        "distance",
        "matched_distance",
    )
    return union_all(
        scores[algorithm].select(
            F.lit(algorithm.value).alias("matcher"),
            *output_columns,
            F.lit(best_distance).alias("best_distance"),
        )
        for algorithm in algorithms
    )
