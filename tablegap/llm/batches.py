"""Utilities for processing Arrow batches of text in size-bounded slices within a task."""

import ctypes
import struct
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules["tablegap.llm"])

_MAX_SLICE_BYTES = 2 << 20

# Header fields for packed integers: bytes per value, value count and uncompressed payload size.
_PACKED_HEADER = "<BII"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: word i is `distinct[codes[i]]` and belongs to text `rows[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    rows = pc.list_parent_indices(word_lists)
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows.filter(non_empty).to_numpy(),
    )


def array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a data buffer and value offsets."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def pack_numbers(numbers: np.ndarray, suffix: bytes = b"") -> bytes:
    """Byte-shuffle non-negative integers, since their high bytes are mostly 0, and compress them with `suffix`."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    payload = (
        numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
        + suffix
    )
    return struct.pack(_PACKED_HEADER, width, len(numbers), len(payload)) + pa.compress(
        payload, "zstd", asbytes=True
    )


def unpack_numbers(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the output of `pack_numbers` into the integers and the suffix bytes."""
    width, count, size = struct.unpack_from(_PACKED_HEADER, packed)
    payload = np.frombuffer(
        pa.decompress(packed[struct.calcsize(_PACKED_HEADER) :], size, "zstd", True),
        np.uint8,
    )
    numbers = np.empty((count, width), np.uint8)
    for byte in range(width):
        numbers[:, byte] = payload[byte * count : (byte + 1) * count]
    return numbers.ravel().view(f"<u{width}").astype(np.int64), payload[width * count :]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    bounds = run_bounds(values)
    return values[bounds[:-1]], np.diff(bounds)


def release_memory() -> None:
    """Return freed memory to the OS, so reused workers do not hold their peak usage on top of the executor heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = _MAX_SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of `column` data plus one value, since values are never split."""
    for batch in batches:
        offsets = array_to_buffers(batch[column])[1][:-1]
        for start, end in pairwise(run_bounds(offsets // max_bytes)):
            yield batch.slice(start, end - start)
        release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by the numeric `key` so that no group is split. Yield each batch with its group bounds."""
    pending: list[pa.RecordBatch] = []

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(pending)
        pending.clear()
        return combined, run_bounds(combined[key].to_numpy())

    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            pending.append(batch[:last_group_start])
            yield flush()
        pending.append(batch[last_group_start:])
    if pending:
        yield flush()
