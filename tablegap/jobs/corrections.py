"""Jobs on `record_changes`, the change feed of corrections to the noisy register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.api import dataset_distance
from tablegap.jobs import output_folder
from tablegap.jobs.register_values import NAME_AND_ADDRESS
from tablegap.operators.changes import CorrectedTable, compute_distance_history
from tablegap.plans.staging import tidy, union_all
from tablegap.sources.tables import load_register, load_table


@tidy
def merge_changes_and_rescore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the noisy register, and score it before and after."""
    clean, noisy = load_register(spark, data_dir)
    table = CorrectedTable(noisy, output_folder(spark, output))
    table.merge(load_table(spark, data_dir, "record_changes"))
    return union_all(
        dataset_distance(clean, snapshot, NAME_AND_ADDRESS).select(
            F.lit(name).alias("stage"), "rows_b", "distance"
        )
        for name, snapshot in (
            ("before", noisy),
            ("after", table.read().select(*noisy.columns)),
        )
    )


@tidy
def daily_distance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day distance between the clean and noisy registers for each day with corrections."""
    changes = load_table(spark, data_dir, "record_changes")
    history = compute_distance_history(
        *load_register(spark, data_dir), changes, *NAME_AND_ADDRESS.values
    )
    return history.select("as_of", "rows_b", "distance")
