"""Jobs on clustering runs, whose labels must be aligned before they can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.api import dataset_distance, match_rows
from tablegap.jobs import output_folder
from tablegap.jobs.runs import BY_RUN, Experiment
from tablegap.operators import labels
from tablegap.operators.estimates import estimate_overlaps, build_label_sketches
from tablegap.operators.label_reports import label_drift, label_stability
from tablegap.operators.scores import build_match_report
from tablegap.operators.sides import (
    build_scope_column,
    union_sides,
    count_cells,
    unpack_scope,
)
from tablegap.operators.twins import merge_equivalent_keys, merge_keys_per_run_pair
from tablegap.operators.value_pairs import partner_counts
from tablegap.plans.staging import row_count, stage, tidy, union_all
from tablegap.roles import Roles
from tablegap.sources.stored_table import StoredTable
from tablegap.sources.tables import load_table

_COLUMNS = ("record_id", "cluster_label")
_ROLES = Roles(values=["record_id"], matches=["cluster_label"])


def _load_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return Experiment.load(spark, data_dir, "clustering").sides()


@tidy
def label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each clean cluster shares with each cluster of every noisy run."""
    return labels.label_overlap(*_load_sides(spark, data_dir), *_COLUMNS, BY_RUN)


@tidy
def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster label mapping that maximizes total overlap for each noisy run."""
    return labels.label_mapping(*_load_sides(spark, data_dir), *_COLUMNS, BY_RUN)


@tidy
def relabel_clusterings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each comparison's larger side to the other side's labels and upsert it. Reruns overwrite a run's rows."""
    sides = _load_sides(spark, data_dir)
    mapping = labels.label_mapping(*sides, *_COLUMNS, BY_RUN)
    rows = union_all(
        side.join(mapping.filter(F.col("renamed_side") == name), "run_id", "left_semi")
        for side, name in zip(sides, "ab")
    ).selectExpr(
        "run_id",
        "row_id",
        "record_id",
        "cluster_label AS label_from",
        "cluster_label AS label_to",
    )
    table = StoredTable(
        spark, output_folder(spark, output), rows.schema, BY_RUN, partition_by=BY_RUN
    )
    table.upsert(labels.relabel(rows, "label_to", mapping, BY_RUN))
    return table.read()


def _match_report(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    df_a, df_b = _load_sides(spark, data_dir)
    matches = match_rows(
        df_a, df_b, _ROLES, algorithm=algorithm, id_col="row_id", by=BY_RUN
    )
    return build_match_report(df_a, df_b, matches, "row_id", BY_RUN)


@tidy
def clustering_matches_optimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the rows of each noisy clustering to its base run, minimizing total distance."""
    return _match_report(spark, data_dir, "hungarian").drop("matched_distance")


@tidy
def clustering_matches_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match the rows of each noisy clustering to its base run, closest pairs first."""
    return _match_report(spark, data_dir, "greedy").drop("dataset_distance")


@tidy
def label_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each base row's candidate matches by distance, as the full edge table is too large to materialize."""
    rows = union_sides(
        *_load_sides(spark, data_dir),
        BY_RUN,
        x="record_id",
        y="cluster_label",
        id="row_id"
    )
    return unpack_scope(partner_counts(labels.align_row_labels(rows)), BY_RUN)


@tidy
def noise_sweep_clustering(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs_at_once: int = 16,
) -> DataFrame:
    """Score noisy clusterings in batches and upsert the results. A restart skips runs that are already scored."""
    experiment = Experiment.load(spark, data_dir, "clustering")
    schema = "run_id bigint, noise_kind string, noise_level double, distance double"
    table = StoredTable(spark, output_folder(spark, output), schema, BY_RUN)
    while True:
        unscored_pairs = experiment.pairs.join(table.read(), "run_id", "left_anti")
        batch_pairs = stage(unscored_pairs.orderBy("run_id").limit(runs_at_once))
        if not row_count(batch_pairs):
            return table.read()
        run_ids = {
            run_id
            for pair in batch_pairs.select("run_id", "base_run_id").collect()
            for run_id in pair
        }
        batch = Experiment(
            batch_pairs, experiment.outputs.filter(F.col("run_id").isin(run_ids))
        )
        table.upsert(
            batch.report(
                dataset_distance(*batch.sides(), _ROLES, by=BY_RUN), distance=1.0
            )
        )


@tidy
def clustering_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between all clustering runs to assess their stability."""
    runs = load_table(spark, data_dir, "runs")
    group_columns = ["run_a", "run_b"]
    pairs = stage(
        runs.selectExpr("task", "run_id AS run_a")
        .join(runs.selectExpr("task", "run_id AS run_b"), "task")
        .filter("task = 'clustering' AND run_a < run_b")
        .select(*group_columns)
    )
    # Merge records that have the same labels in every run before the runs fan out into pairs.
    label_counts = (
        load_table(spark, data_dir, "cluster_outputs")
        .groupBy(*_COLUMNS, "run_id")
        .count()
    )
    cell_exprs = (
        "true AS scope",
        "record_id AS x",
        "struct(run_id, cluster_label) AS y",
        "count AS rows_a",
    )
    merged = merge_equivalent_keys(stage(label_counts.selectExpr(*cell_exprs)))
    run_labels = merged.selectExpr(
        "x", "y.run_id AS run", "y.cluster_label AS y", "rows_a AS copies", "twins"
    )
    rows = merge_keys_per_run_pair(run_labels, pairs).select(
        build_scope_column(group_columns), "is_a", "x", "y", "copies", "twins"
    )
    cells = count_cells(rows, also=["max(twins) AS twins"])
    scores = labels.label_scores(cells, group_columns)
    return pairs.join(scores, group_columns, "left").selectExpr(
        *group_columns, "coalesce(distance, 1) AS distance"
    )


@tidy
def record_label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the noisy runs in which each record stayed in its cluster, was reassigned, or was missing."""
    stability = label_stability(*_load_sides(spark, data_dir), *_COLUMNS, BY_RUN)
    return stability.toDF("record_id", "runs_agreed", "runs_moved", "runs_missing")


@tidy
def cluster_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, reassigned and missing records for each clean cluster and noisy run."""
    return label_drift(*_load_sides(spark, data_dir), *_COLUMNS, BY_RUN)


@tidy
def approx_label_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate overlaps from one stored sketch per run and label. Sketches are built only for new runs."""
    experiment = Experiment.load(spark, data_dir, "clustering")
    table = StoredTable(
        spark,
        output_folder(spark, output),
        "run_id bigint, cluster_label int, sketch binary",
        BY_RUN,
    )
    new_outputs = experiment.outputs.join(table.read(), "run_id", "left_anti")
    table.upsert(
        build_label_sketches(new_outputs, "record_id", ["run_id", "cluster_label"])
    )
    return estimate_overlaps(
        *experiment._replace(outputs=table.read()).sides(), "cluster_label", BY_RUN
    )
