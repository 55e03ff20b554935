import pytest
from pyspark.sql import functions as F

from tablegap.jobs.runs import sampled_run_distance
from tablegap.models.analyses import cluster, fit_classifier, fit_linear
from tablegap.models.learned_distance import fit_pair_distance
from tablegap.operators.estimates import (
    estimate_overlaps,
    find_skewed_keys,
    build_label_sketches,
    sample_by_key,
)
from tablegap.plans.staging import new_scratch_path
from tests.helpers import INF, NAN, normalize_rows, create_df, parametrize_plans


@parametrize_plans("usual")
def test_sketches_are_compact_and_accurate_on_large_clusters(spark):
    df = spark.range(400_000).selectExpr("id", "0 AS run", "0 AS label")
    a, b = (
        build_label_sketches(df.filter(predicate), "id", ["run", "label"])
        for predicate in ("id < 300000", "id >= 200000")
    )
    assert len(a.first().sketch) < 140_000
    assert estimate_overlaps(
        a, b, "label", ["run"]
    ).first().overlap_estimate == pytest.approx(100_000, abs=15_000)


@parametrize_plans("usual")
def test_sample_by_key_keeps_key_groups_and_samples_placeholders_per_row(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 0 WHEN 2 THEN -1 ELSE id div 12 + 1 END"
    df = spark.range(120_000).selectExpr(f"{key_expr} AS k", "'same' AS v")
    skewed_keys = find_skewed_keys(df, "k", "v", 20)
    sample, repartitioned_sample = (
        normalize_rows(
            sample_by_key(input_df, "k", 0.1, [0], skewed_keys)
            .groupBy("k")
            .sum("sampled", "copies")
        )
        for input_df in (df, df.repartition(3))
    )
    counts_by_key = {key: (sampled, copies) for key, sampled, copies in sample}
    assert sample == repartitioned_sample and counts_by_key.pop(-1) == (30_000, 30_000)
    assert counts_by_key.pop(None) + counts_by_key.pop(0) == pytest.approx(
        [3000, 30_000] * 2, rel=0.1
    )
    assert set(counts_by_key.values()) == {(3, 30)} and len(
        counts_by_key
    ) == pytest.approx(1000, rel=0.15)


@parametrize_plans("usual")
def test_sampled_distance_stays_within_error_bound_with_skewed_key(spark):
    tables_dir = new_scratch_path(spark, "tables")
    size = 120_000
    runs = [(1, "classification", None), (2, "classification", 1)]
    create_df(spark, runs, "run_id long, task string, base_run_id long").write.parquet(
        f"{tables_dir}/runs.parquet"
    )
    # Record 7 accounts for a third of the rows. The second run changes the class of those and another sixth of all rows.
    spark.range(size).selectExpr("id", "explode(array(1L, 2L)) AS run_id").selectExpr(
        "run_id",
        "if(id % 3 = 0, 7, id + 10) AS record_id",
        "if(run_id = 2 AND id % 6 IN (0, 1, 3), 'changed', 'kept') AS predicted_class",
    ).write.parquet(f"{tables_dir}/class_outputs.parquet")
    [row] = sampled_run_distance(spark, tables_dir).collect()
    assert row.size == size and row.sampled_rows - 2 * size / 3 == pytest.approx(
        0.1 * 4 * size / 3, rel=0.05
    )
    assert row.distance_estimate == pytest.approx(0.25, abs=0.01)


@parametrize_plans("usual")
def test_clustering_handles_constant_columns_and_few_points(spark):
    df = create_df(
        spark,
        [(1.0, 5), (1.0, 5), (3.0, 5), (NAN, None), (INF, 5)],
        "x double, constant int",
    )
    labels = [
        row.cluster_label
        for row in cluster(df, ["x", "constant"], 8, 0.35).orderBy("x").collect()
    ]
    assert labels[0] == labels[1] and labels[3] == labels[4] and len(set(labels)) == 3
    assert normalize_rows(
        cluster(df, ["constant"], 8, 0.35).select("cluster_label").distinct()
    ) == [(0,)]


@parametrize_plans("usual")
def test_classifier_learns_split_direction_for_missing_values(spark):
    df = create_df(
        spark,
        [(1.0, False), (2.0, False), (8.0, True), (None, True), (NAN, True)],
        "x double, y boolean",
    )
    assert fit_classifier(df, ["x"], "y")(df, "answer").filter("answer != y").isEmpty()
    assert normalize_rows(
        fit_classifier(df.limit(0), ["x"], "y")(df, "answer")
        .select("answer")
        .distinct()
    ) == [(False,)]


@parametrize_plans("usual")
def test_linear_regression_handles_collinear_features(spark):
    df = spark.range(20).selectExpr(
        "id AS p", "2 * id AS q", "if(id = 3, double('nan'), 5 + 3 * id) AS y"
    )
    fit = fit_linear(df, ["p", "q"], "y")
    assert (
        fit.rows_used == 19
        and fit.predictions.agg(F.expr("max(abs(prediction - y))")).first()[0] < 1e-9
    )


@parametrize_plans("usual")
def test_learned_distance_uses_predictive_column(spark):
    pairs_df = spark.range(200).selectExpr(
        "id",
        "id % 2 = 0 AS same",
        "id AS code_n1",
        "if(same, id, -id) AS code_n2",
        "0 AS mood_n1",
        "id div 2 % 2 AS mood_n2",
    )
    scored_df = fit_pair_distance(
        pairs_df.filter("id < 150"), ["code", "mood"], "same"
    )(pairs_df.filter("id >= 150"))
    assert scored_df.filter("same != (distance < 0.5)").isEmpty()
    fallback_df = fit_pair_distance(pairs_df.filter("same"), ["code", "mood"], "same")(
        pairs_df
    )
    assert normalize_rows(fallback_df.select("distance").distinct()) == [
        (0,),
        (0.5,),
        (1,),
    ]
