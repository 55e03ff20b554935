"""Jobs that run an analysis on the clean and noisy registers and measure how noise affects the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.api import dataset_distance, match_edges, numeric_score
from tablegap.jobs.register_values import PERSON_COLUMNS
from tablegap.models.analyses import cluster, fit_classifier, fit_linear
from tablegap.models.learned_distance import fit_pair_distance
from tablegap.operators.labels import label_mapping
from tablegap.operators.row_pairs import attach_rows
from tablegap.plans.staging import collect_scalar, stage, tidy, union_all
from tablegap.plans.threads import side_by_side
from tablegap.roles import Roles
from tablegap.sources.tables import load_register, load_table

_SIDES = ("clean", "noisy")


def _union_sides(dfs: list[DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(side).alias("side"), "*") for side, df in zip(_SIDES, dfs)
    )


@tidy
def cluster_and_compare(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster each register independently, align the cluster labels, and compute the dataset distance."""
    feature_columns = ["schooling", "weekly_hours", "income"]

    def assign_clusters(side: DataFrame) -> DataFrame:
        return stage(
            cluster(
                side.select("row_id", "record_id", *feature_columns),
                feature_columns,
                k,
                unexplained=0.35,
            ).drop(*feature_columns)
        )

    sides = side_by_side(spark, assign_clusters, load_register(spark, data_dir))
    mapping = (
        label_mapping(*sides, "record_id", "cluster_label")
        .orderBy("label_from")
        .take(k)
    )
    if mapping:
        unused_labels = iter(sorted(set(range(k)) - {row.label_to for row in mapping}))
        replacements = {
            row.label_from: row.label_to if row.paired else next(unused_labels)
            for row in mapping
        }
        side_index = "ab".index(mapping[0].renamed_side)
        sides[side_index] = sides[side_index].replace(
            replacements, subset=["cluster_label"]
        )
    distance = (
        dataset_distance(*sides, Roles(values=["record_id", "cluster_label"]))
        .first()
        .distance
    )
    return (
        _union_sides(sides)
        .drop("record_id")
        .withColumn("dataset_distance", F.lit(distance))
    )


@tidy
def classify_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on each register and apply both models to every row.

    Both sets of predictions for the clean rows share the same ids, so each mismatch has distance 0.5.
    """
    feature_columns = ["birth_date", "schooling", "weekly_hours", "income"]
    sides = load_register(spark, data_dir)
    rows = _union_sides([side.select("row_id", *feature_columns) for side in sides])
    for name, side in zip(_SIDES, sides):
        predict = fit_classifier(
            side, ["unix_date(birth_date)", *feature_columns[1:]], "home_owner"
        )
        rows = predict(rows, f"{name}_prediction")
    predictions = stage(rows.drop(*feature_columns))
    mismatch_rate = collect_scalar(
        predictions.filter("side = 'clean'"),
        "avg(int(clean_prediction != noisy_prediction))",
    )
    return predictions.withColumn(
        "dataset_distance", F.lit(1.0 if mismatch_rate is None else mismatch_rate / 2)
    )


@tidy
def regress_and_compare(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Fit a linear income model on each register, and score the two sets of predictions to within `tolerance`."""
    fits = [
        fit_linear(side, ["schooling", "weekly_hours"], "income")
        for side in load_register(spark, data_dir)
    ]
    score = numeric_score(
        *(fit.predictions for fit in fits), "record_id", "prediction", tolerance
    )
    model_summaries = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(fit.rows_used).cast("long").alias("rows_used"),
            F.lit(fit.intercept).alias("intercept"),
            F.lit(fit.slopes[0]).alias("per_school_year"),
            F.lit(fit.slopes[1]).alias("per_hour"),
        )
        for side, fit in zip(_SIDES, fits)
    ]
    return score.select(
        F.inline(F.array(*model_summaries)), F.col("distance").alias("dataset_distance")
    )


def _attach_person_records(
    spark: SparkSession, data_dir: str, pairs: DataFrame
) -> DataFrame:
    df_a, df_b = (
        side.select("row_id", *PERSON_COLUMNS)
        for side in load_register(spark, data_dir)
    )
    return attach_rows(pairs, df_a, df_b, "row_id")


def learned_distances(
    spark: SparkSession, data_dir: str, pairs: DataFrame
) -> DataFrame:
    """Add a `distance` column to `pairs` using a model fitted on the labelled training pairs."""
    training_pairs = _attach_person_records(
        spark,
        data_dir,
        load_table(spark, data_dir, "reviewed_pairs").filter("NOT held_out"),
    )
    score_pairs = fit_pair_distance(training_pairs, PERSON_COLUMNS, "same_person")
    return score_pairs(_attach_person_records(spark, data_dir, pairs)).select(
        *pairs.columns, "distance"
    )


@tidy
def learned_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a row distance from the labelled training pairs, and apply it to the held-out pairs."""
    held_out = load_table(spark, data_dir, "reviewed_pairs").filter("held_out")
    return learned_distances(
        spark, data_dir, held_out.select("review_id", "id_a", "id_b")
    )


@tidy
def learned_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all candidate pairs with the learned distance, and optimally match those with distance below 0.5."""
    candidates = (
        load_table(spark, data_dir, "candidate_edges").select("id_a", "id_b").distinct()
    )
    return match_edges(
        learned_distances(spark, data_dir, candidates).filter("distance < 0.5")
    )
