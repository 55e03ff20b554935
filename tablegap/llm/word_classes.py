"""Exchange clustering (Kneser and Ney, 1993), parallelized following Uszkoreit and Brants (2008).

The items to cluster are integer IDs (*units*), assigned to *shards* round-robin. Their successor and predecessor counts
form a co-occurrence matrix, stored as one *tile* per shard pair and side. Class assignments are stored as one row per
shard and joined to the tiles, so only the class bigram matrix is collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.llm.batches import (
    pack_numbers,
    slice_batches,
    run_bounds,
    value_counts,
    unpack_numbers,
)
from tablegap.llm.rows import stage_bucketed
from tablegap.plans.limits import ConfigurableLimit
from tablegap.plans.staging import collect_scalar, stage

# Broadcast class assignments (two bytes per unit) for up to this many units. Above that, the tiles are shuffled.
BROADCAST_UNITS = ConfigurableLimit("spark.tablegap.broadcastUnits", 16_000_000)

PARTIAL_CONTEXTS_SCHEMA = "strip long, cells binary, counts binary"

# Unit 0 is the end-of-text marker, which also precedes the first word. It is the only member of class 0.
END = 0

_AFTER, _BEFORE = 0, 1
_CLASS_DTYPE = np.dtype("<u2")
_UNITS_PER_SHARD = 16_384
_UNITS_PER_CALL = 1024
_INITIAL_PARTS = 2
_ROUNDING_TOLERANCE = 1e-6


class Sharding(NamedTuple):
    """Shard layout that maps unit u to row u // `shards` of shard u % `shards`.

    A *cell* is the index of one count, encoding the shard, neighbour shard, side, row and neighbour row.
    Partial counts are aggregated in *strips* of a few tiles, so no single task gets all contexts of a frequent unit.
    """

    units: int
    shards: int

    @classmethod
    def of(cls, num_units: int, df: DataFrame) -> "Sharding":
        """Choose an odd shard count, so the load stays balanced when only every second unit is reassigned."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            num_units,
            max(
                min(cores - 1, num_units // _UNITS_PER_CALL),
                num_units // _UNITS_PER_SHARD,
            )
            | 1,
        )

    @property
    def row_bits(self) -> int:
        return (self.units // self.shards).bit_length()

    @property
    def tile_bits(self) -> int:
        return 2 * self.row_bits

    @property
    def strip_bits(self) -> int:
        return self.tile_bits + math.isqrt(self.shards).bit_length()

    def units_in(self, shard: int) -> np.ndarray:
        return np.arange(shard, self.units, self.shards)


class _ContextProfiles(NamedTuple):
    """Per-unit data for a shard: class (`own`), neighbour class counts (`after`, `before`) and self-loops (`loops`)."""

    shard: int
    own: np.ndarray
    after: np.ndarray
    before: np.ndarray
    loops: np.ndarray


def _delta_encode_cells(
    cells: np.ndarray, counts: np.ndarray, offset_bits: int, key_column: str
) -> pa.RecordBatch:
    """Delta-encode ascending cell indices. Cells that differ only in their lowest `offset_bits` bits share a row."""
    keys = cells >> offset_bits
    offsets = cells & (2**offset_bits - 1)
    bounds = run_bounds(keys)
    packed_deltas = [
        pack_numbers(np.diff(offsets[start:end], prepend=0))
        for start, end in pairwise(bounds)
    ]
    packed_counts = [pack_numbers(counts[start:end]) for start, end in pairwise(bounds)]
    return pa.record_batch(
        {key_column: keys[bounds[:-1]], "cells": packed_deltas, "counts": packed_counts}
    )


def _delta_decode_cells(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack_numbers(row["cells"])[0]), unpack_numbers(row["counts"])[0]


def count_contexts(
    streams: Iterable[np.ndarray], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams within each unit sequence, yielding batches with `PARTIAL_CONTEXTS_SCHEMA`."""
    sequences = [
        stream.astype(np.min_scalar_type(sharding.units)) for stream in streams
    ]
    bounds = np.cumsum([0, *(len(sequence) - 1 for sequence in sequences)])
    cells_by_side = np.empty((2, bounds[-1]), np.int64)
    for sequence, (start, end) in zip(sequences, pairwise(bounds)):
        row, shard = np.divmod(sequence.astype(np.int64), sharding.shards)
        unit_key = (2 * sharding.shards * shard << sharding.tile_bits) + (
            row << sharding.row_bits
        )
        neighbour_key = (2 * shard << sharding.tile_bits) + row
        cells_by_side[:, start:end] = unit_key[:-1] + neighbour_key[1:], unit_key[
            1:
        ] + neighbour_key[:-1] + (_BEFORE << sharding.tile_bits)
    cells = cells_by_side.ravel()
    strip_bits = sharding.strip_bits
    cells.sort()
    while len(cells):
        strip_cells, cells = np.split(
            cells,
            [np.searchsorted(cells, ((cells[0] >> strip_bits) + 1) << strip_bits)],
        )
        yield _delta_encode_cells(*value_counts(strip_cells), strip_bits, "strip")


def merge_contexts(partial_counts: DataFrame, sharding: Sharding) -> DataFrame:
    """Aggregate partial context counts into staged tiles."""

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (cells, counts), strip_bits = np.empty((2, 0), np.int64), sharding.strip_bits
        for batch in slice_batches(batches, 1 << 20, "cells"):
            rows = batch.to_pylist()
            new_cells, new_counts = zip(*map(_delta_decode_cells, rows))
            cells = np.concatenate(
                [
                    cells,
                    *(
                        row["strip"] << strip_bits | offsets
                        for row, offsets in zip(rows, new_cells)
                    ),
                ]
            )
            order = np.argsort(cells, kind="stable")
            starts = run_bounds(cells[order])[:-1]
            cells = cells[order[starts]]
            counts = np.add.reduceat(
                np.concatenate([counts, *new_counts])[order], starts
            )
            # Keep the last strip buffered, since it may continue in the next batch.
            if num_complete := np.searchsorted(cells, rows[-1]["strip"] << strip_bits):
                yield _delta_encode_cells(
                    cells[:num_complete],
                    counts[:num_complete],
                    sharding.tile_bits,
                    "tile",
                )
            cells = cells[num_complete:]
            counts = counts[num_complete:]
        if len(cells):
            yield _delta_encode_cells(cells, counts, sharding.tile_bits, "tile")

    sorted_strips = partial_counts.repartition("strip").sortWithinPartitions("strip")
    tiles = sorted_strips.mapInArrow(
        sum_counts, "tile long, cells binary, counts binary"
    ).selectExpr(
        f"tile div {2 * sharding.shards} AS shard",
        f"tile div 2 % {sharding.shards} AS neighbours",
        *("tile % 2 AS side", "cells", "counts"),
    )
    # Each shard reads its own class assignments from a diagonal tile, so add an empty one to ensure it exists.
    shards = partial_counts.sparkSession.range(sharding.shards)
    diagonal_tiles = shards.selectExpr(
        "id AS shard", "id AS neighbours", f"{_AFTER}L AS side"
    )
    return stage_bucketed(
        tiles.unionByName(diagonal_tiles, allowMissingColumns=True),
        "shard",
        2 * sharding.shards,
    )


def _map_shard_profiles(
    tiles: DataFrame,
    assignments: DataFrame,
    sharding: Sharding,
    classes: int,
    transform: Callable[[_ContextProfiles], dict],
    schema: str,
) -> DataFrame:
    """Build each shard's context profiles under `assignments` and map them to output columns with `transform`."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_rows = len(sharding.units_in(0))
        sums = np.zeros((2, num_rows, classes), np.int64)
        loops = np.zeros(num_rows)
        for tile in (row for batch in batches for row in batch.to_pylist()):
            neighbour_labels = np.frombuffer(tile["classes"], _CLASS_DTYPE)
            is_diagonal = tile["shard"] == tile["neighbours"]
            if is_diagonal:
                shard, labels = tile["shard"], neighbour_labels
            if tile["cells"]:
                cells, counts = _delta_decode_cells(tile)
                row, neighbour = cells >> sharding.row_bits, cells & (
                    2**sharding.row_bits - 1
                )
                np.add.at(
                    sums[tile["side"]].ravel(),
                    row * classes + neighbour_labels.take(neighbour),
                    counts,
                )
                if is_diagonal:
                    loops[row[row == neighbour]] = counts[row == neighbour]
        yield pa.record_batch(
            transform(
                _ContextProfiles(
                    shard, labels, *sums[:, : len(labels)], loops[: len(labels)]
                )
            )
        )

    class_lookup = assignments.selectExpr("shard AS neighbours", "classes")
    joined = tiles.join(
        (
            F.broadcast(class_lookup)
            if sharding.units <= BROADCAST_UNITS.of(tiles)
            else class_lookup
        ),
        "neighbours",
    )
    return joined.groupBy("shard").applyInArrow(process_shard, schema)


def _count_class_bigrams(
    tiles: DataFrame, assignments: DataFrame, sharding: Sharding, classes: int
) -> np.ndarray:
    """Return a matrix whose (i, j) entry counts how often class i is followed by class j."""

    def count_bigrams(profiles: _ContextProfiles) -> dict:
        matrix = np.zeros((classes, classes), np.int64)
        np.add.at(matrix, profiles.own, profiles.after)
        return {"place": np.flatnonzero(matrix), "count": matrix[matrix > 0]}

    partial_counts = _map_shard_profiles(
        tiles.filter(f"side = {_AFTER}"),
        assignments,
        sharding,
        classes,
        count_bigrams,
        "place long, count long",
    )
    flat_indices, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("place").sum("count").toArrow()
    )
    return (
        np.bincount(flat_indices, totals, classes**2)
        .reshape(classes, classes)
        .astype(float)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    return float(_x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum())


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _row_gains(
    bigrams: np.ndarray,
    is_current: np.ndarray,
    context_counts: np.ndarray,
    class_row: np.ndarray,
    class_column: np.ndarray,
) -> np.ndarray:
    """Compute the gain from adding each unit's `context_counts` to each row of `bigrams`.

    `class_row` and `class_column` hold the counts of the unit's current class, excluding the unit itself.
    """
    gains = _x_log_x_delta(class_column, context_counts[is_current][:, None])
    for column, increments in zip(bigrams.T, np.where(is_current, 0, context_counts).T):
        # Evaluate each distinct count once, since most units are rare and share a few small counts.
        unique_increments, inverse = np.unique(increments, return_inverse=True)
        gains += _x_log_x_delta(column, unique_increments[:, None])[inverse]
    gains[is_current] = _x_log_x_delta(class_row, context_counts).sum(axis=1)
    return gains


def move_gains(
    bigrams: np.ndarray,
    labels: np.ndarray | int,
    after: np.ndarray,
    before: np.ndarray,
    loops: np.ndarray | float,
) -> np.ndarray:
    """Compute the exact change in `log_likelihood` from moving a unit from its class in `labels` to each class.

    Accepts one unit or a batch. Each move is evaluated with all other units fixed.
    """
    shape = after.shape
    labels = np.atleast_1d(labels)
    loops = np.reshape(loops, (-1, 1))
    is_current = labels[:, None] == np.arange(len(bigrams))
    after = after - is_current * loops
    before = before - is_current * loops
    class_row = bigrams[labels] - after - is_current * (before + loops)
    class_column = bigrams.T[labels] - before - is_current * (after + loops)
    diagonal = np.where(is_current, class_row, bigrams.diagonal())
    frequency = after.sum(axis=1, keepdims=True) + loops
    gains = (
        _row_gains(bigrams, is_current, after, class_row, class_column)
        + _row_gains(bigrams.T, is_current, before, class_column, class_row)
        + _x_log_x_delta(diagonal + after, before + loops)
        - _x_log_x_delta(diagonal, before)
        - 2 * _x_log_x_delta(bigrams.sum(axis=1) - is_current * frequency, frequency)
    )
    return (gains - gains[is_current][:, None]).reshape(shape)


def _reassign_units(
    tiles: DataFrame,
    assignments: DataFrame,
    sharding: Sharding,
    bigrams: np.ndarray,
    subset: int,
    num_subsets: int,
) -> DataFrame:
    """Reassign each unit in `subset` to its best class, adding each shard's predicted `gain`.

    Ties prefer the current class, then the lowest class ID.
    """

    def reassign_shard(profiles: _ContextProfiles) -> dict:
        units = sharding.units_in(profiles.shard)
        labels = profiles.own.copy()
        gain = 0.0
        active_rows = np.flatnonzero((units % num_subsets == subset) & (units != END))
        for rows in (
            active_rows[start : start + _UNITS_PER_CALL]
            for start in range(0, len(active_rows), _UNITS_PER_CALL)
        ):
            gains = move_gains(bigrams, *(column[rows] for column in profiles[1:]))[
                :, 1:
            ]
            improves = gains.max(axis=1) > _ROUNDING_TOLERANCE
            labels[rows[improves]], gain = (
                1 + gains[improves].argmax(axis=1),
                gain + gains[improves].max(axis=1).sum(),
            )
        return {
            "shard": [profiles.shard],
            "classes": [labels.tobytes()],
            "gain": [gain],
        }

    return _map_shard_profiles(
        tiles,
        assignments,
        sharding,
        len(bigrams),
        reassign_shard,
        "shard long, classes binary, gain double",
    )


def cluster_units(
    tiles: DataFrame, sharding: Sharding, classes: int, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the `word_class` of each `unit` and the class bigram counts.

    Units must be numbered by descending frequency. The most frequent start in singleton classes, and the rest share
    the last class. Each sweep reassigns all units, one subset at a time. If a subset's moves conflict and lower the
    likelihood, they are rolled back. If their predicted gain exceeded `tolerance` nats per token, the subset is split
    and each half is retried. Clustering stops when a sweep gains no more than that threshold.
    """

    @F.arrow_udf("binary")
    def init_classes(shards: pa.Array) -> pa.Array:
        return pa.array(
            sharding.units_in(s).clip(max=classes - 1).astype(_CLASS_DTYPE).tobytes()
            for s in shards.to_pylist()
        )

    @F.arrow_udf("array<int>")
    def decode_classes(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.frombuffer(row, _CLASS_DTYPE).astype(np.int32)
                for row in packed.to_pylist()
            ]
        )

    shards = tiles.sparkSession.range(sharding.shards).toDF("shard")
    assignments = stage(shards.withColumn("classes", init_classes("shard")))
    bigrams = _count_class_bigrams(tiles, assignments, sharding, classes)
    min_gain = tolerance * bigrams.sum()
    sweep_gain = math.inf
    while sweep_gain > min_gain:
        pending = [
            (subset, _INITIAL_PARTS) for subset in reversed(range(_INITIAL_PARTS))
        ]
        sweep_gain = 0.0
        while pending:
            subset, num_subsets = pending.pop()
            new_assignments = stage(
                _reassign_units(
                    tiles, assignments, sharding, bigrams, subset, num_subsets
                )
            )
            new_bigrams = _count_class_bigrams(
                tiles, new_assignments, sharding, classes
            )
            if (
                gain := log_likelihood(new_bigrams) - log_likelihood(bigrams)
            ) > _ROUNDING_TOLERANCE:
                assignments = new_assignments
                bigrams = new_bigrams
                sweep_gain = sweep_gain + gain
            elif (
                num_subsets < sharding.units
                and collect_scalar(new_assignments, "sum(gain)") > min_gain
            ):
                pending += (subset + num_subsets, 2 * num_subsets), (
                    subset,
                    2 * num_subsets,
                )
    exploded = assignments.select(
        "shard", F.posexplode(decode_classes("classes")).alias("row", "word_class")
    )
    return (
        exploded.selectExpr(
            f"bigint(row) * {sharding.shards} + shard AS unit", "word_class"
        ),
        bigrams,
    )
