"""Distance bounds for classification runs, maintained incrementally from cumulative counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.sides import build_run_sides, union_sides
from tablegap.plans.staging import union_all
from tablegap.sources.stored_table import StoredTable
from tablegap.streaming.counters import add_counts

# Rows are counted at four grains, each identified by its `grouping_id` (a bitmask of the omitted columns).
_GRAINS = {"exact_pairs": 0, "on_id": 1, "on_class": 2, "smaller": 3}


class BoundsTracker:
    """Tracks distance bounds over batches of `run_id`, `record_id` and `predicted_class`.

    `run_pairs` maps each run to its base run. Matching on a single column is a feasible matching,
    so it gives an upper bound on the distance. No matching has more pairs than the two
    single-column matchings combined, which gives the lower bound.
    """

    def __init__(self, run_pairs: DataFrame, folder: str):
        spark = run_pairs.sparkSession
        self._pairs = run_pairs
        self._counts = StoredTable(
            spark,
            f"{folder}/counts",
            "x bigint, y string, run_id bigint, grain bigint, rows_a bigint, rows_b bigint",
            ["x", "y", "run_id", "grain"],
        )
        totals_ddl = ", ".join(
            f"{name} bigint" for name in ("run_id", "size", *_GRAINS)
        )
        schema = f"{totals_ddl}, lower_bound double, upper_bound double"
        self.bounds = StoredTable(spark, f"{folder}/bounds", schema, ["run_id"])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        rows = union_sides(
            *build_run_sides(batch_df, self._pairs),
            run_id="run_id",
            x="record_id",
            y="predicted_class",
        )
        grouping_sets = [["run_id", *columns] for columns in ("xy", "x", "y", "")]
        increments = rows.groupingSets(grouping_sets, "run_id", "x", "y").agg(
            F.expr("grouping_id() AS grain"),
            F.expr("count_if(is_a) AS rows_a"),
            F.expr("count_if(NOT is_a) AS rows_b"),
        )
        pair_delta_sql = "least(rows_a, rows_b) - least(old_rows_a, old_rows_b)"
        deltas = add_counts(self._counts, increments, batch_id).selectExpr(
            "run_id",
            "if(grain = 3, greatest(rows_a, rows_b) - greatest(old_rows_a, old_rows_b), 0) AS size",
            *[
                f"if(grain = {grain}, {pair_delta_sql}, 0) AS {name}"
                for name, grain in _GRAINS.items()
            ],
        )
        totals = (
            union_all(
                [
                    self.bounds.read(before=batch_id),
                    deltas,
                    self._pairs.select("run_id"),
                ],
                pad=True,
            )
            .groupBy("run_id")
            .agg(
                *[
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in ("size", *_GRAINS)
                ]
            )
        )
        bounds = totals.selectExpr(
            "*",
            "1 - (exact_pairs + least(smaller, on_id + on_class - exact_pairs)) / 2 / greatest(size, 1) AS lower_bound",
            "1 - (exact_pairs + greatest(on_id, on_class)) / 2 / greatest(size, 1) AS upper_bound",
        )
        self.bounds.upsert(bounds, batch_id)
