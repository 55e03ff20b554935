"""Backfills that replay a table through a streaming job in several batches, stopping after each.

Rerunning a job with the same `output` resumes where it stopped.
For a live source, pass the same trackers to `start_stream` or `catch_up` in `streaming.runner`.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.jobs import output_folder
from tablegap.jobs.exports import CLUSTER_FOLDERS
from tablegap.jobs.runs import Experiment
from tablegap.operators.changes import CorrectedTable
from tablegap.operators.prepare import index_rows
from tablegap.plans.staging import row_count, stage, tidy
from tablegap.sources.csv_export import csv_folders, write_csv_files
from tablegap.sources.tables import load_table
from tablegap.streaming.bounds import BoundsTracker
from tablegap.streaming.closest import ClosestRowTracker
from tablegap.streaming.csv_ingest import ingest_new_files
from tablegap.streaming.drift import DailyDriftTracker
from tablegap.streaming.matching import GreedyTracker
from tablegap.streaming.overlaps import OverlapTracker
from tablegap.streaming.runner import NUM_REPLAY_BATCHES, write_once, replay

_ARRIVAL = "unix_seconds(arrived_at)"


@tidy
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each clustering CSV file exactly once as it arrives in its landing folder."""
    folder = output_folder(spark, output)
    landing_dir = f"{folder}/landing"
    lines = load_table(spark, data_dir, "csv_lines")
    sources = csv_folders(
        load_table(spark, data_dir, "csv_folders"),
        f"{landing_dir}/start",
        CLUSTER_FOLDERS,
    )
    glob_sources = {
        name: replace(s, path=f"{landing_dir}/*/{s.path.rpartition('/')[2]}")
        for name, s in sources.items()
    }
    lines = lines.filter(F.col("folder").isin(*CLUSTER_FOLDERS))
    files = stage(index_rows(lines.select("file_name", "folder").distinct(), "place"))
    files = files.withColumn(
        "delivery",
        F.expr(f"place * {NUM_REPLAY_BATCHES} div {max(row_count(files), 1)}"),
    )
    for batch_id in range(NUM_REPLAY_BATCHES):
        batch_lines = lines.join(
            files.filter(F.col("delivery") == batch_id),
            ["folder", "file_name"],
            "left_semi",
        )
        write_once(
            spark,
            folder,
            f"landing/{batch_id}",
            partial(write_csv_files, batch_lines, sources),
        )
        table = ingest_new_files(
            spark, glob_sources, {"record_id": "bigint", "cluster_label": "int"}, folder
        )
    return table


@tidy
def stream_label_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the overlaps between clean and noisy clusters as run outputs arrive."""
    folder = output_folder(spark, output)
    experiment = Experiment.load(spark, data_dir, "clustering")
    tracker = OverlapTracker(experiment.pairs, folder)
    replay(experiment.outputs.drop("written_at"), tracker, folder, arrival="row_id")
    return tracker.overlaps.read()


@tidy
def stream_distance_bounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each classification run's distance bounds as its predictions arrive."""
    folder = output_folder(spark, output)
    experiment = Experiment.load(spark, data_dir, "classification")
    tracker = BoundsTracker(experiment.pairs, folder)
    replay(experiment.outputs, tracker, folder)
    return tracker.bounds.read().select(
        "run_id", "size", "exact_pairs", "lower_bound", "upper_bound"
    )


@tidy
def stream_apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the noisy register."""
    folder = output_folder(spark, output)
    noisy = load_table(spark, data_dir, "records_noisy")
    table = CorrectedTable(
        noisy.select("row_id", "full_name", "address", "occupation", "income"),
        f"{folder}/table",
    )
    replay(
        load_table(spark, data_dir, "record_changes"),
        lambda batch, _: table.merge(batch),
        folder,
        _ARRIVAL,
    )
    return table.read()


@tidy
def stream_nearest_clean_row(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find and store the nearest row in the clean register for each incoming correction."""
    folder = output_folder(spark, output)
    tracker = ClosestRowTracker(
        load_table(spark, data_dir, "records_clean"), "full_name", "address", folder
    )
    replay(load_table(spark, data_dir, "record_changes"), tracker, folder, _ARRIVAL)
    return tracker.results.read()


@tidy
def stream_daily_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor events for drift by comparing each day's users and event types with the previous day's."""
    folder = output_folder(spark, output)
    columns = ("ts", "user_id", "event_type")
    events = load_table(spark, data_dir, "events").select("event_id", *columns)
    tracker = DailyDriftTracker(events, *columns, folder)
    replay(events, tracker, folder, arrival="event_id")
    return tracker.scores.read()


@tidy
def stream_greedy_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a greedy matching, replacing existing matches when better edges arrive."""
    folder = output_folder(spark, output)
    tracker = GreedyTracker(spark, folder)
    replay(load_table(spark, data_dir, "candidate_edges"), tracker, folder)
    return tracker.matching.read()
