"""Cumulative counts, updated incrementally per micro-batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.plans.joins import join_on
from tablegap.plans.staging import stage
from tablegap.sources.stored_table import StoredTable


def add_counts(
    table: StoredTable,
    increments: DataFrame,
    batch_id: int,
    predicate: Column | str = "true",
) -> DataFrame:
    """Add `increments` to the table's non-key columns, upserting only the affected keys.

    `predicate` prunes the table scan and must hold for every affected key.
    Returns the upserted rows, with each count's previous value as `old_<count>`.
    """
    count_cols = [name for name in table.schema.names if name not in table.keys]
    deltas = increments.groupBy(*table.keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    existing = join_on(
        table.read(before=batch_id).filter(predicate), deltas, table.keys, "left_semi"
    )
    updated = stage(
        join_on(
            deltas,
            existing.withColumnsRenamed({name: f"old_{name}" for name in count_cols}),
            table.keys,
            "left",
        )
        .fillna(0, [f"old_{name}" for name in count_cols])
        .withColumns({name: F.expr(f"{name} + old_{name}") for name in count_cols})
    )
    table.upsert(updated, batch_id)
    return updated
