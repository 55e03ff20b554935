"""Day-over-day drift scores for an event stream."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tablegap.functions.dates import utc_date
from tablegap.operators.sides import union_sides, count_cells
from tablegap.operators.value_matching import value_scores
from tablegap.plans.staging import collect_scalar
from tablegap.sources.stored_table import StoredTable
from tablegap.streaming.counters import add_counts

_DAY = timedelta(days=1)


def _event_date_in(days: Iterable[date]) -> Column:
    return F.col("event_date").isin([F.expr(f"DATE '{day}'") for day in days])


class DailyDriftTracker:
    """Tracks day-over-day drift in the columns `first` and `second`. Batches share the schema of `events`."""

    def __init__(
        self, events: DataFrame, time_col: str, first: str, second: str, folder: str
    ):
        spark = events.sparkSession
        self._columns = (first, second)
        self._date = utc_date(events.schema[time_col])
        key_fields = [
            StructField("event_date", DateType()),
            events.schema[first],
            events.schema[second],
        ]
        self._counts = StoredTable(
            spark,
            f"{folder}/counts",
            StructType([*key_fields, StructField("copies", LongType())]),
            [field.name for field in key_fields],
        )
        self.scores = StoredTable(
            spark,
            f"{folder}/scores",
            "event_date date, rows_a bigint, rows_b bigint, distance double",
            ["event_date"],
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the score for each event date in the batch and for the following day."""
        increments = batch_df.selectExpr(
            *self._columns, f"{self._date} AS event_date", "1L AS copies"
        )
        batch_days = collect_scalar(increments, "collect_set(event_date)")
        stale_days = {*batch_days, *(day + _DAY for day in batch_days)}
        add_counts(
            self._counts,
            increments.filter(_event_date_in(batch_days)),
            batch_id,
            _event_date_in(batch_days),
        )
        counts = self._counts.read(before=batch_id + 1)
        a = counts.filter(_event_date_in(day - _DAY for day in stale_days)).withColumn(
            "event_date", F.expr("event_date + 1")
        )
        b = counts.filter(_event_date_in(stale_days))
        cells = count_cells(
            union_sides(
                a,
                b,
                ["event_date"],
                x=self._columns[0],
                y=self._columns[1],
                copies="copies",
            )
        )
        self.scores.upsert(
            value_scores(cells, ["event_date"]).filter("rows_b > 0"), batch_id
        )
