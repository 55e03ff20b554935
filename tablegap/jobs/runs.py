"""Jobs that compare each noisy analysis run with its clean base run."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.api import dataset_distance, numeric_score
from tablegap.operators import numeric_scale, prepare
from tablegap.operators.estimates import find_skewed_keys, sample_by_key
from tablegap.operators.sides import build_run_sides, union_sides, count_cells
from tablegap.operators.value_matching import value_scores
from tablegap.plans.staging import stage, tidy, union_all
from tablegap.roles import Roles
from tablegap.sources.tables import load_table

OUTPUT_TABLES = {
    "clustering": "cluster_outputs",
    "classification": "class_outputs",
    "regression": "regression_outputs",
}
BY_RUN = ("run_id",)


class Experiment(NamedTuple):
    """The noisy runs of one task (`pairs`), and the `outputs` of all its runs."""

    pairs: DataFrame
    outputs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, task: str) -> "Experiment":
        runs = load_table(spark, data_dir, "runs").filter(F.col("task") == task)
        return cls(
            runs.filter("base_run_id IS NOT NULL"),
            load_table(spark, data_dir, OUTPUT_TABLES[task]),
        )

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Return the base and noisy output rows, both keyed by the noisy run's `run_id`."""
        return build_run_sides(self.outputs, self.pairs)

    def report(self, results: DataFrame, **defaults: float | bool) -> DataFrame:
        """Left join the noisy runs to `results`, filling nulls with the per-column `defaults`."""
        joined = self.pairs.join(results, "run_id", "left")
        return joined.fillna(defaults) if defaults else joined


@tidy
def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run pair: both row counts, their maximum, and which side is larger."""
    experiments = (Experiment.load(spark, data_dir, task) for task in OUTPUT_TABLES)
    return union_all(
        experiment.report(
            prepare.pair_profile(*experiment.sides(), BY_RUN),
            rows_a=0,
            rows_b=0,
            size=0,
            swapped=False,
        )
        for experiment in experiments
    ).select("run_id", "rows_a", "rows_b", "size", "swapped")


@tidy
def index_selected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the keyless classifier outputs for matching: select columns, add a side suffix and index the rows."""
    selected = prepare.select_columns(
        load_table(spark, data_dir, "class_outputs"), [2, 1, 0], "_n1"
    )
    return prepare.index_rows(selected, "row_index")


@tidy
def difference_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regression run's scale: the maximum difference between its predictions and its base run's."""
    experiment = Experiment.load(spark, data_dir, "regression")
    scales = numeric_scale.difference_scale(*experiment.sides(), "prediction", BY_RUN)
    return experiment.report(scales).select(*scales.columns)


@tidy
def noise_sweep_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between noisy and base classifier outputs for each noise kind and level."""
    experiment = Experiment.load(spark, data_dir, "classification")
    scores = dataset_distance(
        *experiment.sides(), Roles(values=["record_id", "predicted_class"]), by=BY_RUN
    )
    report = experiment.report(scores, exact_pairs=0, distance=1.0)
    return report.select(
        "run_id", "noise_kind", "noise_level", "exact_pairs", "distance"
    )


@tidy
def noise_sweep_regression(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compute an upper bound on each noisy regression run's distance, within `tolerance` of the exact value."""
    experiment = Experiment.load(spark, data_dir, "regression")
    scores = numeric_score(
        *experiment.sides(), "record_id", "prediction", tolerance, BY_RUN
    )
    report = experiment.report(scores, size=0, upper_bound=1.0)
    return report.selectExpr(
        "run_id", "noise_kind", "noise_level", "size", "upper_bound AS distance"
    )


@tidy
def sampled_run_distance(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, heavy_rows: int = 20
) -> DataFrame:
    """Estimate each classifier's distance, sampling by record id to keep true matches together.

    Skewed keys (more than `heavy_rows` rows in any run) are always included, so they cannot distort the estimate.
    """
    experiment = Experiment.load(spark, data_dir, "classification")
    predictions = experiment.outputs.select("run_id", "record_id", "predicted_class")
    skewed_keys = find_skewed_keys(predictions, "record_id", "run_id", heavy_rows)
    sample = stage(
        sample_by_key(
            predictions, "record_id", fraction, placeholders=[0], always=skewed_keys
        )
    )
    a, b = experiment._replace(outputs=sample).sides()
    scores = value_scores(
        count_cells(
            union_sides(
                a, b, BY_RUN, x="record_id", y="predicted_class", copies="copies"
            )
        ),
        BY_RUN,
    )
    results = (
        prepare.pair_profile(*experiment.sides(), BY_RUN)
        .join(
            a.union(b).groupBy("run_id").agg(F.expr("sum(sampled) AS sampled_rows")),
            "run_id",
            "left",
        )
        .join(
            scores.selectExpr("run_id", "distance AS distance_estimate"),
            "run_id",
            "left",
        )
    )
    report = experiment.report(results, size=0, sampled_rows=0, distance_estimate=1.0)
    return report.select("run_id", "size", "sampled_rows", "distance_estimate")
