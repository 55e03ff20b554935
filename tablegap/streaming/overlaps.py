"""Incremental cluster overlap counts between in-progress runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.sides import build_run_sides
from tablegap.plans.joins import pair_join
from tablegap.plans.staging import stage
from tablegap.sources.stored_table import StoredTable
from tablegap.streaming.counters import add_counts

_MEMBER_COLUMNS = ["record_id", "run_id", "cluster_label"]
_MEMBERS_SCHEMA = "record_id bigint, run_id bigint, cluster_label int"
_OVERLAPS_SCHEMA = "run_id bigint, label_a int, label_b int, overlap bigint"


class OverlapTracker:
    """Tracks cluster overlaps over batches of `run_id`, `record_id` and `cluster_label`.

    `run_pairs` maps each run to its base run.
    """

    def __init__(self, run_pairs: DataFrame, folder: str):
        spark = run_pairs.sparkSession
        self._pairs = run_pairs
        self._members = StoredTable(
            spark, f"{folder}/members", _MEMBERS_SCHEMA, _MEMBER_COLUMNS
        )
        self.overlaps = StoredTable(
            spark,
            f"{folder}/overlaps",
            _OVERLAPS_SCHEMA,
            ["run_id", "label_a", "label_b"],
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Increment overlaps only for label co-occurrences that involve a new cluster membership."""
        incoming = batch_df.filter("record_id IS NOT NULL").selectExpr(
            *_MEMBER_COLUMNS, "true AS fresh"
        )
        record_ids = incoming.select("record_id").distinct()
        existing = self._members.read(before=batch_id).join(
            record_ids, "record_id", "left_semi"
        )
        combined = incoming.unionByName(existing.withColumn("fresh", F.lit(False)))
        members = stage(
            combined.groupBy(*_MEMBER_COLUMNS).agg(F.expr("bool_and(fresh) AS fresh"))
        )
        a, b = (
            df.selectExpr(
                "run_id",
                "record_id",
                f"cluster_label AS label_{side}",
                f"fresh AS fresh_{side}",
            )
            for side, df in zip("ab", build_run_sides(members, self._pairs))
        )
        cooccurrences = pair_join(a, b, ["record_id", "run_id"]).filter(
            "fresh_a OR fresh_b"
        )
        add_counts(
            self.overlaps, cooccurrences.withColumn("overlap", F.lit(1)), batch_id
        )
        self._members.upsert(members.filter("fresh"), batch_id)
