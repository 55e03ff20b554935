"""Nearest-neighbor lookup of streaming change records against a static table."""

from pyspark.sql import DataFrame

from tablegap.operators.value_pairs import ClosestRows
from tablegap.sources.stored_table import StoredTable


class ClosestRowTracker:
    """Finds the closest row for each non-delete change. Redelivered changes are deduplicated in `results`."""

    def __init__(self, reference_df: DataFrame, first: str, second: str, folder: str):
        self._closest = ClosestRows.of(reference_df, first, second, "row_id")
        schema = "change_id bigint, id_a bigint, distance double, candidates bigint"
        self.results = StoredTable(
            reference_df.sparkSession, f"{folder}/closest", schema, ["change_id"]
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = (
            batch_df.filter("NOT is_delete")
            .select("change_id", *self._closest.columns)
            .distinct()
        )
        self.results.upsert(self._closest.look_up(changes), batch_id)
