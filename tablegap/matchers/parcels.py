"""Iterative comparison of each id's edges with low shuffle volume.

Phases alternate between the two sides, and each phase repartitions all edges. In row format, most shuffled bytes would
be padding, so the edges a task sends to one bucket of ids are encoded as a single row: a *shuffle block* of compressed
integer columns.

To handle skew, the edges of a hub (see `bounds`) are spread across all buckets and its top edges are replicated to each.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType, IntegralType

from tablegap.functions.keys import key_halves
from tablegap.matchers.bounds import Neighbourhoods
from tablegap.plans.groups import SHRINK_RATIO_THRESHOLD
from tablegap.plans.limits import (
    PIECE_ROWS,
    SLICE_ROWS,
    TASK_MAX_ROWS,
    estimate_num_partitions,
)
from tablegap.plans.staging import row_count, collect_scalar, stage

_BUCKETS_PER_TASK = 3

_PAIR_KEY_COLUMNS = [
    f"{name}_{half}" for name in ("id_a", "id_b", "scope") for half in ("high", "low")
]
_NODE_KEY_COLUMNS = {
    side: [f"id_{side}_high", f"id_{side}_low", "scope_high", "scope_low"]
    for side in "ab"
}
_FIXED_COLUMNS = [*_PAIR_KEY_COLUMNS, "is_hub_a", "is_hub_b"]

_ENCODED_COLUMN_TYPE = pa.struct(
    {"name": pa.string(), "unit": pa.int64(), "planes": pa.list_(pa.binary())}
)
_COUNT_FIELDS = dict.fromkeys(["size", "copies"], pa.int64())
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "settled": pa.bool_(),
        **_COUNT_FIELDS,
        "columns": pa.list_(_ENCODED_COLUMN_TYPE),
    }
)


class Turn(NamedTuple):
    """One pruning phase, which groups edges by their id on `side`.

    For each of the `values`, every edge gets a column holding the maximum over the other edges in its group, floored
    at 0. `conclude` then returns the edges to retain, and their `carried` columns are passed to the next phase.
    """

    side: str
    values: Callable[[pd.DataFrame], dict[str, pd.Series]]
    carried: Sequence[str]
    conclude: Callable[[pd.DataFrame], pd.DataFrame] = lambda edges: edges


def prune_edges_iteratively(
    edges: DataFrame, initial_phase: Turn, phases: Sequence[Turn], **initial_exprs: str
) -> tuple[list[DataFrame], DataFrame]:
    """Prune staged `edges` by running `initial_phase`, then repeating `phases` until few remain or progress slows.

    `initial_exprs` defines the starting columns in SQL. Returns the edges marked `settled` in each pass, and the
    remaining edges. Both contain only the last phase's `carried` columns and the join keys for `join_outcomes`.
    """
    rows_per_task = max(SLICE_ROWS.of(edges), TASK_MAX_ROWS.of(edges) // 4)
    num_remaining = row_count(edges)
    tasks = estimate_num_partitions(edges, num_remaining, rows_per_task)
    schema = from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    columns = _build_key_columns(edges) | {
        name: F.expr(expr) for name, expr in initial_exprs.items()
    }
    projected = (
        Neighbourhoods(edges)
        .mark_hubs(edges)
        .withColumns(columns)
        .select(*_FIXED_COLUMNS, *initial_exprs)
    )
    blocks = projected.mapInArrow(
        partial(
            _emit_shuffle_blocks, turn=initial_phase, tasks=tasks, rows=rows_per_task
        ),
        schema,
    )
    settled_dfs = []
    pass_phases = [initial_phase, *phases]
    names = [*_PAIR_KEY_COLUMNS, *phases[-1].carried]
    decode_args = partial(_blocks_to_rows, names=names), ", ".join(
        f"{name} long" for name in names
    )
    while True:
        for phase_num, phase in enumerate(pass_phases, 1):
            is_last = phase_num == len(pass_phases)
            next_phase = phases[0] if is_last else pass_phases[phase_num]
            phase_fn = partial(
                _run_phase, turn=phase, then=next_phase, tasks=tasks, is_last=is_last
            )
            blocks = blocks.repartition(tasks, "bucket").mapInArrow(phase_fn, schema)
        staged_blocks = stage(blocks)
        settled_dfs.append(staged_blocks.where("settled").mapInArrow(*decode_args))
        blocks = staged_blocks.where("NOT settled")
        num_previous = num_remaining
        num_remaining = collect_scalar(blocks, "coalesce(sum(size - copies), 0)")
        if (
            not PIECE_ROWS.of(edges)
            < num_remaining
            <= SHRINK_RATIO_THRESHOLD * num_previous
        ):
            return settled_dfs, blocks.mapInArrow(*decode_args)
        pass_phases = phases
        tasks = estimate_num_partitions(edges, num_remaining, rows_per_task)


def join_outcomes(
    edges: DataFrame, outcomes: DataFrame, **column_exprs: str
) -> DataFrame:
    """Inner-join `edges` to the `outcomes` of `prune_edges_iteratively`, adding SQL `column_exprs` over the outcomes."""
    outcomes = outcomes.selectExpr(
        *_PAIR_KEY_COLUMNS,
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
    # Force a sort-merge join: the planner sizes the outcomes from their compressed blocks and might broadcast them.
    return edges.join(
        outcomes.hint("merge"),
        [key == F.col(name) for name, key in _build_key_columns(edges).items()],
    ).drop(*_PAIR_KEY_COLUMNS)


def _build_key_columns(edges: DataFrame) -> dict[str, Column]:
    """Encode `id_a`, `id_b` and `scope` as two integer columns each, regardless of data type."""
    halves = []
    for name in ("id_a", "id_b", "scope"):
        if isinstance(edges.schema[name].dataType, IntegralType | BooleanType):
            halves += [
                F.expr(f"coalesce(bigint({name}), 0)"),
                F.expr(f"bigint({name} IS NULL)"),
            ]
        else:
            halves += [key_halves(name)["high"], key_halves(name)["low"]]
    return dict(zip(_PAIR_KEY_COLUMNS, halves))


def _emit_shuffle_blocks(
    batches: Iterable[pa.RecordBatch], turn: Turn, tasks: int, rows: int
) -> Iterator[pa.RecordBatch]:
    def encode_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer).to_pandas().astype(np.int64)
        return _encode_blocks(
            _assign_buckets(
                _sort_and_group(edges, _NODE_KEY_COLUMNS[turn.side])[0], turn, tasks
            )
        )

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield encode_buffer(buffer)
            buffer = []
    if buffer:
        yield encode_buffer(buffer)


def _run_phase(
    batches: Iterable[pa.RecordBatch], turn: Turn, then: Turn, tasks: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    if not (blocks := [block for batch in batches for block in batch.to_pylist()]):
        return
    edges, group_ids = _sort_and_group(
        _decode_blocks(blocks), ["bucket", *_NODE_KEY_COLUMNS[turn.side]]
    )
    edges = edges.assign(
        **{
            name: _max_excluding_self(values.to_numpy(), group_ids)
            for name, values in turn.values(edges).items()
        }
    )
    edges = turn.conclude(edges[edges["is_copy"] == 0])[
        [*_FIXED_COLUMNS, *turn.carried]
    ]
    if is_last and "settled" in edges:
        yield _encode_blocks(
            edges[edges["settled"] > 0].assign(bucket=0, is_copy=0), settled=True
        )
        edges = edges[edges["settled"] == 0]
    yield _encode_blocks(_assign_buckets(edges, then, tasks))


def _blocks_to_rows(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            edges = _decode_blocks([block])
            yield pa.RecordBatch.from_pandas(
                edges.loc[edges["is_copy"] == 0, names], preserve_index=False
            )


def _sort_and_group(
    edges: pd.DataFrame, keys: list[str]
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the edges sorted by `keys` (the last key is primary) and each edge's group id."""
    edges = edges.take(np.lexsort([edges[key].to_numpy() for key in keys]))
    is_new_group = np.any([np.diff(edges[key].to_numpy()) != 0 for key in keys], axis=0)
    return edges, np.r_[0, np.cumsum(is_new_group)]


def _max_excluding_self(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    group_max = np.maximum.reduceat(values, group_starts)[group_ids]
    is_unique_max = (values == group_max) & (
        np.bincount(group_ids, values == group_max) == 1
    )[group_ids]
    return np.where(
        is_unique_max,
        np.maximum.reduceat(np.where(is_unique_max, 0, values), group_starts)[
            group_ids
        ],
        group_max,
    ).clip(0)


def _assign_buckets(edges: pd.DataFrame, turn: Turn, tasks: int) -> pd.DataFrame:
    """Add the `bucket` for the given phase, replicating each hub's top two edges per value to all other buckets."""
    num_buckets = _BUCKETS_PER_TASK * tasks
    node_cols = _NODE_KEY_COLUMNS[turn.side]
    is_hub = edges[f"is_hub_{turn.side}"].to_numpy() > 0

    def hash_to_bucket(keys: pd.DataFrame) -> np.ndarray:
        return (
            pd.util.hash_pandas_object(keys, index=False).to_numpy() % num_buckets
        ).astype(np.int64)

    bucket_ids = hash_to_bucket(edges[node_cols])
    bucket_ids[is_hub] = hash_to_bucket(edges.loc[is_hub, _PAIR_KEY_COLUMNS])
    edges = edges.assign(bucket=bucket_ids, is_copy=0)
    if not is_hub.any():
        return edges
    hub_edges = edges[is_hub]
    values_by_hub = pd.DataFrame(turn.values(hub_edges)).groupby(
        [hub_edges[key] for key in node_cols]
    )
    top_edges = hub_edges[
        (values_by_hub.rank(method="first", ascending=False) <= 2).any(axis=1)
    ]
    replicas = top_edges.loc[top_edges.index.repeat(num_buckets - 1)]
    replica_buckets = (
        replicas["bucket"].to_numpy()
        + np.tile(np.arange(1, num_buckets), len(top_edges))
    ) % num_buckets
    return pd.concat(
        [edges, replicas.assign(bucket=replica_buckets, is_copy=1)], ignore_index=True
    )


def _encode_blocks(edges: pd.DataFrame, settled: bool = False) -> pa.RecordBatch:
    columns = {
        name: edges[name].to_numpy(np.int64) for name in edges if name != "bucket"
    }
    blocks = []
    for bucket, row_indices in edges.groupby("bucket").indices.items():
        encoded_cols = [
            {"name": name, **_compress_column(values[row_indices])}
            for name, values in columns.items()
        ]
        counts = {
            "size": len(row_indices),
            "copies": int(columns["is_copy"][row_indices].sum()),
        }
        blocks.append(
            {
                "bucket": int(bucket),
                "settled": settled,
                **counts,
                "columns": encoded_cols,
            }
        )
    return pa.RecordBatch.from_pylist(blocks, _SHUFFLE_BLOCK_SCHEMA)


def _compress_column(values: np.ndarray) -> dict:
    """Encode values as their GCD (`unit`) and the quotients' compressed byte `planes`, least significant first."""
    divisor = int(np.gcd.reduce(values)) or 1
    quotients = (values // divisor).astype("<u8")
    planes = (
        quotients.view(np.uint8)
        .reshape(-1, 8)
        .T[: (int(quotients.max()).bit_length() + 7) // 8]
    )
    return {
        "unit": divisor,
        "planes": [
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        ],
    }


def _decode_blocks(blocks: list[dict]) -> pd.DataFrame:
    sizes = [block["size"] for block in blocks]
    columns = {"bucket": np.repeat([block["bucket"] for block in blocks], sizes)}
    for chunks in zip(*(block["columns"] for block in blocks)):
        quotient_bytes = np.zeros((sum(sizes), 8), np.uint8)
        for chunk, chunk_bytes in zip(
            chunks, np.split(quotient_bytes, np.cumsum(sizes))
        ):
            for byte_idx, plane in enumerate(chunk["planes"]):
                chunk_bytes[:, byte_idx] = np.frombuffer(
                    pa.decompress(plane, len(chunk_bytes), "zstd"), np.uint8
                )
        columns[chunks[0]["name"]] = quotient_bytes.view("<i8").ravel() * np.repeat(
            [chunk["unit"] for chunk in chunks], sizes
        )
    return pd.DataFrame(columns)
