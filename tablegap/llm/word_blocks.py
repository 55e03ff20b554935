"""Store texts as dictionary-encoded blocks, so a corpus can be joined by word without shuffling the full text.

A *block* holds a few megabytes of complete texts: a dictionary of distinct words, and a dictionary index (*slot*) for
each token. A lookup shuffles each distinct word of a block once to its hash *bucket*, then joins the responses back
without shuffling the block. This per-block deduplication keeps frequent words from becoming hot keys.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tablegap.llm.batches import (
    TokenizedTexts,
    array_from_buffers,
    pack_numbers,
    slice_batches,
    array_to_buffers,
    release_memory,
    run_bounds,
    unpack_numbers,
)
from tablegap.llm.rows import (
    configure_arrow_batch_size,
    get_shuffle_partitions,
    stage_bucketed,
)
from tablegap.plans.limits import ConfigurableLimit
from tablegap.plans.staging import collect_scalar, union_all

# Flush a block once it reaches this many tokens. Texts are never split across blocks.
BLOCK_WORDS = ConfigurableLimit("spark.tablegap.blockWords", 3_000_000)

# Approximate maximum number of word lookups per bucket, used to choose the bucket count.
BUCKET_WORDS = ConfigurableLimit("spark.tablegap.bucketWords", 1_000_000)

_CHUNK_BYTES = 1 << 20
_POSITIONS_PER_CHUNK = 300_000
_NUMBER_DTYPE = np.dtype(">i8")

# A message holds all requested words, or all responses, for one (block, bucket) pair.
_MESSAGE_SCHEMA = "block long, bucket int, values binary"

RequestHandler = Callable[[bytes], bytes]


class TextChunk(NamedTuple):
    """A chunk of complete texts from a block. Text i has ID `ids[i]` and tokens `slots[bounds[i] : bounds[i + 1]]`."""

    ids: pa.Array
    bounds: np.ndarray
    slots: np.ndarray


def _pack(values: pa.Array) -> bytes:
    data, offsets = array_to_buffers(values)
    return pack_numbers(np.diff(offsets), data.tobytes())


def _unpack(packed: bytes) -> pa.Array:
    lengths, data = unpack_numbers(packed)
    return array_from_buffers(
        data, np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.binary()
    )


def _order_slots_by_bucket(
    words: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and their buckets, sorted by bucket. Requests and responses both use this order."""
    bucket_ids = (
        np.fromiter(
            map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        % num_buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def _flush_block(
    metadata_buffer: list[pa.RecordBatch], token_buffer: list[pa.DictionaryArray]
) -> pa.RecordBatch:
    """Build a block from both buffers and clear them. Frequent words get the lowest slots for better compression."""
    ids, sizes = pa.concat_batches(metadata_buffer).columns
    encoded = pa.chunked_array(token_buffer).unify_dictionaries().combine_chunks()
    metadata_buffer.clear()
    token_buffer.clear()
    release_memory()
    codes = encoded.indices.to_numpy()
    frequency_order = np.argsort(
        -np.bincount(codes, minlength=len(encoded.dictionary)), kind="stable"
    )
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(sizes)], ids),
            "sizes": [pack_numbers(sizes.to_numpy())],
            "slots": [
                pack_numbers(np.argsort(frequency_order).astype(np.uint32)[codes])
            ],
            "words": [_pack(encoded.dictionary.take(frequency_order))],
            "n_words": [len(encoded.dictionary)],
        }
    )


def _iter_text_chunks(block: pa.Table) -> Iterator[TextChunk]:
    ids, (sizes, slots) = block["ids"][0].values, (
        unpack_numbers(block[c][0].as_py())[0] for c in ("sizes", "slots")
    )
    bounds = np.append(0, np.cumsum(sizes, dtype=np.int64))
    for start, end in pairwise(run_bounds(bounds[:-1] // _POSITIONS_PER_CHUNK)):
        yield TextChunk(
            ids[start:end],
            bounds[start : end + 1] - bounds[start],
            slots[bounds[start] : bounds[end]],
        )


def _handle_requests(
    answer: RequestHandler, requests: pa.RecordBatch
) -> pa.RecordBatch:
    word_arrays = (
        _unpack(packed).to_numpy(zero_copy_only=False)
        for packed in requests["values"].to_pylist()
    )
    responses = [
        _pack(pa.array(list(map(answer, words)), pa.binary())) for words in word_arrays
    ]
    return requests.select(["block", "bucket"]).append_column(
        "values", pa.array(responses, pa.binary())
    )


def decode_numbers(responses: pa.Array) -> np.ndarray:
    return array_to_buffers(responses)[0].view(_NUMBER_DTYPE).astype(np.int64)


class WordBlocks:
    """Staged, dictionary-encoded blocks for a DataFrame of `id` and `text`, tokenized with `split`."""

    def __init__(self, texts: DataFrame, split: Callable[[pa.Array], TokenizedTexts]):
        configure_arrow_batch_size(texts.sparkSession)
        flush_threshold = BLOCK_WORDS.of(texts)

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            metadata_buffer, token_buffer = [], []
            for batch in slice_batches(batches, _CHUNK_BYTES):
                tokens = split(batch["text"])
                # Copy the IDs, since a slice would keep the whole batch's texts in memory.
                ids = batch["id"].take(np.arange(len(batch)))
                sizes = np.bincount(tokens.rows, minlength=len(batch))
                metadata_buffer.append(pa.record_batch({"id": ids, "size": sizes}))
                token_buffer.append(
                    pa.DictionaryArray.from_arrays(tokens.codes, tokens.distinct)
                )
                if sum(map(len, [*metadata_buffer, *token_buffer])) >= flush_threshold:
                    yield _flush_block(metadata_buffer, token_buffer)
            if metadata_buffer:
                yield _flush_block(metadata_buffer, token_buffer)
            release_memory()

        self.id_field = texts.schema["id"]
        payload_schema = StructType.fromDDL(
            "sizes binary, slots binary, words binary, n_words long"
        )
        blocks = texts.mapInArrow(
            build_blocks,
            StructType(
                [StructField("ids", ArrayType(self.id_field.dataType)), *payload_schema]
            ),
        )
        blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
        self._blocks = stage_bucketed(
            blocks_with_id, "block", get_shuffle_partitions(texts)
        )
        num_lookups = collect_scalar(self._blocks, "coalesce(sum(n_words), 0)")
        self._buckets = max(
            get_shuffle_partitions(texts), num_lookups // BUCKET_WORDS.of(texts)
        )

    def word_counts(self) -> DataFrame:
        """Return each distinct `word` with its `count`."""

        def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = pa.schema({"word": pa.string(), "count": pa.int64()}).empty_table()
            for batch in slice_batches(batches, column="values"):
                words = pa.concat_arrays(map(_unpack, batch["values"].to_pylist()))
                counts = np.concatenate(
                    [
                        unpack_numbers(packed)[0]
                        for packed in batch["counts"].to_pylist()
                    ]
                )
                merged = pa.concat_tables(
                    [
                        totals,
                        pa.table([words, counts], totals.column_names).cast(
                            totals.schema
                        ),
                    ]
                )
                summed = merged.group_by("word", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                totals = summed.select(["word", "count_sum"]).rename_columns(
                    totals.column_names
                )
            yield from totals.to_batches()

        requests = self._requests(counted=True).repartitionById(self._buckets, "bucket")
        return requests.mapInArrow(sum_counts, "word string, count long")

    def answers(self, handler_factory: Callable[[], RequestHandler]) -> DataFrame:
        """Shuffle words by bucket and compute responses. Each bucket is one task that calls `handler_factory` once."""

        def process_bucket(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(partial(_handle_requests, handler_factory()), batches)

        return (
            self._requests()
            .repartitionById(self._buckets, "bucket")
            .mapInArrow(process_bucket, _MESSAGE_SCHEMA)
        )

    def looked_up(self, lookup_df: DataFrame) -> DataFrame:
        """Look up the `number` for each `word`, defaulting to 0. Decode the responses with `decode_numbers`."""

        def process_bucket(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = defaultdict(partial(bytes, _NUMBER_DTYPE.itemsize))
            for batch in batches:
                lookup.update(
                    zip(
                        *(
                            batch[name].drop_null().to_numpy(False)
                            for name in ("word", "number")
                        )
                    )
                )
                yield _handle_requests(
                    lookup.__getitem__, batch.filter(batch["block"].is_valid())
                )

        entries = lookup_df.selectExpr(
            f"int(crc32(word) % {self._buckets}) AS bucket",
            "binary(word) AS word",
            f"unhex(lpad(hex(number), {2 * _NUMBER_DTYPE.itemsize}, '0')) AS number",
        )
        combined = union_all([self._requests(), entries], pad=True).repartitionById(
            self._buckets, "bucket"
        )
        return combined.sortWithinPartitions(F.isnotnull("block")).mapInArrow(
            process_bucket, _MESSAGE_SCHEMA
        )

    def _requests(self, counted: bool = False) -> DataFrame:
        num_buckets = self._buckets

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                words = _unpack(block["words"])
                order, bucket_ids = _order_slots_by_bucket(words, num_buckets)
                starts = run_bounds(bucket_ids)[:-1]
                slot_groups = np.split(order, starts)[1:]
                counts = (
                    np.bincount(unpack_numbers(block["slots"])[0]) if counted else None
                )
                yield pa.record_batch(
                    {
                        "block": np.full(len(slot_groups), block["block"]),
                        "bucket": bucket_ids[starts].astype(np.int32),
                        "values": pa.array(
                            [_pack(words.take(slots)) for slots in slot_groups],
                            pa.binary(),
                        ),
                        "counts": pa.array(
                            [
                                pack_numbers(counts[s]) if counted else None
                                for s in slot_groups
                            ],
                            pa.binary(),
                        ),
                    }
                )

        projected = self._blocks.select("block", "words", *["slots"] * counted)
        return projected.mapInArrow(build_requests, f"{_MESSAGE_SCHEMA}, counts binary")

    def joined(
        self,
        responses: DataFrame,
        process_block: Callable[
            [pa.Array, pa.Array, Iterator[TextChunk]], Iterable[pa.RecordBatch]
        ],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `process_block` to each block's words and responses (both indexed by slot) and its text chunks."""
        num_buckets = self._buckets

        def join_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            words = _unpack(block["words"][0].as_py())
            order = _order_slots_by_bucket(words, num_buckets)[0]
            bucket_responses = map(
                _unpack, messages.sort_by("bucket")["values"].to_pylist()
            )
            slot_responses = (
                pa.chunked_array(bucket_responses, pa.binary())
                .combine_chunks()
                .take(np.argsort(order))
            )
            result = pa.Table.from_batches(
                process_block(words, slot_responses, _iter_text_chunks(block))
            )
            release_memory()
            return result

        return (
            self._blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(join_block, schema)
        )
