"""Utilities for applying a NumPy function to batches of size-bounded groups."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegap.plans.limits import PIECE_ROWS, estimate_num_partitions
from tablegap.plans.staging import row_count

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules["tablegap"])


class GroupBatch:
    """A columnar batch of one or more complete groups."""

    def __init__(self, table: pa.Table):
        self._table = table

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._table[name].to_numpy()

    def codes(self, *names: str) -> np.ndarray:
        """Dictionary-encode the columns jointly, from 0 in order of appearance. Returns one row of codes per column."""
        values = pa.concat_arrays(
            [self._table[name].combine_chunks() for name in names]
        )
        codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        return codes.astype(np.int64).reshape(len(names), -1)

    def take(self, name: str, rows: np.ndarray) -> pa.Array:
        """Return a column's values at the given row indices, preserving its type. Negative indices yield null."""
        return self._table[name].combine_chunks().take(pa.array(rows, mask=rows < 0))


GroupBatchFunction = Callable[[GroupBatch], Sequence[np.ndarray]]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches sorted by `_group` into tables of about `rows` rows without splitting any group."""
    buffer: list[pa.RecordBatch] = []
    current_group = None
    for batch in batches:
        groups = batch["_group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if (
            groups[-1] != current_group
            and sum(map(len, buffer)) + last_group_start >= rows
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
        current_group = groups[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def apply_per_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: GroupBatchFunction,
    output_schema: str,
    rows: int | None = None,
) -> DataFrame:
    """Append the columns in `output_schema` (DDL), which `func` returns as arrays aligned with its input batch.

    Each group is loaded in full and sorted by `order_by`, so the caller must check that it fits in one task.
    """
    added_schema = StructType.fromDDL(output_schema)
    batch_size = PIECE_ROWS.of(df)
    rows = row_count(df) if rows is None else rows

    def append_outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, batch_size):
            for name, values in zip(
                added_schema.names, func(GroupBatch(table)), strict=True
            ):
                table = table.append_column(name, pa.array(values))
            yield from table.drop_columns("_group").to_batches()

    return (
        df.withColumn("_group", F.xxhash64(key))
        .repartition(estimate_num_partitions(df, rows, batch_size), "_group")
        .sortWithinPartitions("_group", key, *order_by)
        .mapInArrow(append_outputs, StructType(df.schema.fields + added_schema.fields))
    )
