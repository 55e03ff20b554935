"""Apply a change data capture (CDC) feed to a table, allowing for out-of-order changes.

Each change has a `change_id`, a target `row_id`, `changed_at`, `is_delete` and the new values.
For each row, the latest change by (`changed_at`, `change_id`) takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegap.functions.dates import utc_date
from tablegap.functions.keys import node_key
from tablegap.graph.components import node_components
from tablegap.operators.sides import (
    quoted,
    build_scope_column,
    union_sides,
    sum_counts_by,
    count_cells,
    filter_unbalanced_cells,
)
from tablegap.operators.value_matching import value_scores
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, estimate_num_partitions
from tablegap.plans.scans import top_k_per_key
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.sources.stored_table import StoredTable

_VERSION_COLUMNS = ("changed_at", "change_id")
_TOTALS = ("rows_a", "rows_b", "gain")

# Each row is exploded into one row per day, so limit task input to a small multiple of PIECE_ROWS.
_PIECES_PER_TASK = 2


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    return top_k_per_key(
        changes, keys, [F.desc(name) for name in _VERSION_COLUMNS], 1
    ).drop("place")


class CorrectedTable:
    """A persisted copy of `original` that changes are merged into.

    Each row stores the version of its last change, and deletes are kept as tombstones, so a
    late-arriving older change can neither overwrite a row nor restore a deleted one.
    """

    def __init__(self, original: DataFrame, path: str):
        cdc_defaults = (
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
            "false AS is_delete",
        )
        initial_df = original.selectExpr("*", *cdc_defaults)
        self._table = StoredTable(
            original.sparkSession, path, initial_df.schema, ["row_id"]
        )
        if self._table.is_new():
            self._table.upsert(initial_df)

    def read(self) -> DataFrame:
        """Return the non-deleted rows, with the `changed_at` of their last change, if any."""
        return self._table.read().filter("NOT is_delete").drop("change_id", "is_delete")

    def merge(self, changes: DataFrame) -> int:
        """Upsert the changes that are newer than the stored version and return the number of affected rows."""
        target_df = self._table.read()
        update_cols = [name for name in target_df.columns if name in changes.columns]
        preserved_cols = [
            name for name in target_df.columns if name not in changes.columns
        ]
        latest_changes = stage(get_latest_changes(changes.select(*update_cols)))
        existing_rows = join_on(target_df, latest_changes, ["row_id"], "left_semi")
        joined = latest_changes.join(
            existing_rows.select(
                "row_id",
                *preserved_cols,
                F.struct(*_VERSION_COLUMNS).alias("stored_stamp"),
            ),
            "row_id",
            "left",
        )
        upserts = stage(
            joined.filter(
                F.isnull("stored_stamp")
                | (F.struct(*_VERSION_COLUMNS) > F.col("stored_stamp"))
            )
        )
        if row_count(upserts):
            self._table.upsert(upserts)
        return row_count(upserts)


def compute_distance_history(
    a: DataFrame, b: DataFrame, changes: DataFrame, x_col: str, y_col: str
) -> DataFrame:
    """Return `rows_a`, `rows_b` and the value-metric `distance` between `a` and `b` for each UTC date `as_of`.

    Each result reflects the changes to `b` up to that date. The tables are aggregated once and exact
    matches are counted separately. The remaining rows are split into components connected by shared
    values, and each component is recomputed only for the days on which it gained or lost rows.
    """
    value_exprs = [f"{quoted(x_col)} AS x", f"{quoted(y_col)} AS y"]
    dated_changes = changes.withColumn(
        "since", F.expr(utc_date(changes.schema["changed_at"]))
    )
    daily_changes = stage(
        get_latest_changes(dated_changes, ["row_id", "since"]).selectExpr(
            "row_id", "since", "is_delete", *value_exprs
        )
    )
    original_rows = b.join(daily_changes, "row_id", "left_semi").selectExpr(
        "row_id", *value_exprs
    )
    count_deltas = (
        union_all([daily_changes, original_rows], pad=True)
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy("row_id").orderBy("since"))
        )
        .filter("is_delete IS NOT TRUE")
        .selectExpr(
            "x", "y", "0L AS rows_a", "stack(2, since, 1L, until, -1L) AS (day, rows_b)"
        )
        .filter("day IS NOT NULL")
    )
    cells = count_cells(union_sides(a, b, x=x_col, y=y_col))
    unmatched = filter_unbalanced_cells(cells).selectExpr(
        "x", "y", "greatest(surplus, 0) AS rows_a", "greatest(-surplus, 0) AS rows_b"
    )
    exact_matches = cells.selectExpr("least(rows_a, rows_b) AS gain").selectExpr(
        "gain AS rows_a", "gain AS rows_b", "gain"
    )
    change_days = daily_changes.selectExpr(
        "since AS as_of", *[f"0L AS {name}" for name in _TOTALS]
    )
    deltas = union_all(
        [
            exact_matches,
            change_days,
            _compute_daily_deltas(union_all([count_deltas, unmatched], pad=True)),
        ],
        pad=True,
    )
    # The unpartitioned window is safe because its input has only one row per calendar day.
    running_totals = [
        F.sum(F.sum(name)).over(Window.orderBy("as_of")).alias(name) for name in _TOTALS
    ]
    totals = deltas.groupBy("as_of").agg(*running_totals).filter("as_of IS NOT NULL")
    return totals.selectExpr(
        "as_of",
        "rows_a",
        "rows_b",
        "1 - gain / greatest(rows_a, rows_b, 1) AS distance",
    )


def _compute_daily_deltas(counts: DataFrame) -> DataFrame:
    """Return each component's `_TOTALS` deltas for each `day` it changes. A null day is the initial state."""
    # Each cell's window partition has at most one row per day. Its counts are valid `until` the next row's day.
    cell_window = Window.partitionBy("x", "y").orderBy("day")
    running_totals = {
        name: F.sum(name).over(cell_window) for name in ("rows_a", "rows_b")
    }
    endpoints = {"src": node_key("'x'", "x"), "dst": node_key("'y'", "y")}
    daily_counts = sum_counts_by(
        counts.select(build_scope_column(()), "*"), "x", "y", "day"
    )
    links = stage(
        daily_counts.withColumns(
            {**running_totals, "until": F.lead("day").over(cell_window)}
        ).withColumns(endpoints)
    )
    with_component = stage(
        join_on(
            links, node_components(links).withColumnRenamed("node", "src"), ["src"]
        ).drop("src", "dst")
    )
    snapshots = (
        _with_change_days(with_component)
        .withColumn("as_of", F.explode("days"))
        .filter("(day IS NULL OR day <= as_of) AND (as_of >= until) IS NOT TRUE")
        .select(
            build_scope_column(["component", "as_of"]), "x", "y", "rows_a", "rows_b"
        )
    )
    scores = value_scores(snapshots, ["component", "as_of"])
    component_window = Window.partitionBy("component").orderBy("as_of")
    deltas = [
        (F.col(name) - F.lag(name, default=0).over(component_window)).alias(name)
        for name in _TOTALS
    ]
    return scores.withColumn("gain", F.expr("(matched + exact_pairs) / 2")).select(
        "as_of", *deltas
    )


def _with_change_days(df: DataFrame) -> DataFrame:
    """Add each component's change `days` to staged rows, salting large components into groups of about `PIECE_ROWS`."""
    rows_per_salt = PIECE_ROWS.of(df)
    component_days = stage(
        df.groupBy("component").agg(
            F.expr("array_append(collect_set(day), date(NULL)) AS days"),
            F.expr(f"ceil(count(*) / {rows_per_salt}) AS stripes"),
        )
    )
    large_components = stage(component_days.filter("stripes > 1").drop("days"))
    salted_df = join_on(df, large_components, ["component"], "left").selectExpr(
        *df.columns, "pmod(xxhash64(x, y), coalesce(stripes, 1)) AS stripe"
    )
    replicated_days = component_days.selectExpr(
        "component", "days", "explode(sequence(0, stripes - 1)) AS stripe"
    )
    num_partitions = estimate_num_partitions(
        df, row_count(df), _PIECES_PER_TASK * rows_per_salt
    )
    join_keys = ["component", "stripe"]
    return (
        salted_df.repartition(num_partitions, *join_keys)
        .join(replicated_days.repartition(num_partitions, *join_keys), join_keys)
        .drop("stripe")
    )
