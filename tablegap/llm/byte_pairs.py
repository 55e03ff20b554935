"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Texts are split into words (pre-tokens) with their positions. The words are shuffled into buckets and encoded there,
then their token ids are joined back and ordered by position (see `word_blocks`).
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegap.llm.batches import TokenizedTexts, array_from_buffers, array_to_buffers
from tablegap.llm.rows import configure_arrow_batch_size, sanitize_text
from tablegap.llm.word_blocks import RequestHandler, TextChunk, WordBlocks

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<i4")

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64 token and its rank per line. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as a single id if it is in the vocabulary, otherwise by applying all possible BPE merges.

    The adjacent pair with the lowest rank is merged first, with ties broken left to right.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # The token starting at i ends at `next_start[i]`, which is 0 if no token starts at i any more.
    prev_start = list(range(-1, size))
    next_start = [*range(1, size + 1), 0]
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heappush(merge_heap, (rank, start, next_start[end]))
    return [ranks[word[start:end]] for start, end in enumerate(next_start) if end]


def _pretokenize(pattern: str, texts: pa.Array) -> TokenizedTexts:
    find_all = regex.compile(pattern).findall
    matches = [
        pa.array(find_all(text, concurrent=False), pa.string())
        for text in texts.to_pylist()
    ]
    encoded = pa.concat_arrays(matches).dictionary_encode()
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, matches)))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), rows)


def _build_token_id_batches(
    _: pa.Array, ids_of_slot: pa.Array, passages: Iterator[TextChunk]
) -> Iterator[pa.RecordBatch]:
    for chunk in passages:
        data, offsets = array_to_buffers(ids_of_slot.take(chunk.slots))
        bounds = (offsets[chunk.bounds] // _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        yield pa.record_batch(
            {
                "id": chunk.ids,
                "ids": pa.ListArray.from_arrays(bounds, data.view(_TOKEN_ID_DTYPE)),
            }
        )


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and its array of token `ids`. Each match of `pattern` is encoded independently.

    Special tokens are treated as ordinary text. Null or empty text produces no ids, and invalid UTF-8 is replaced
    before encoding. Texts and words are never truncated. Duplicate rows and rows with null or duplicate ids each get
    their own result. Other columns are dropped, and empty input produces empty output.
    """
    if regex.compile(pattern).groups or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "The pattern must have no capturing groups, and the ranks must hold every single byte."
        )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def create_encoder() -> RequestHandler:
        return cache(
            lambda word: np.array(
                encode_word(word, broadcast_ranks.value), _TOKEN_ID_DTYPE
            ).tobytes()
        )

    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    blocks = WordBlocks(texts, partial(_pretokenize, pattern))
    schema = StructType([blocks.id_field, *StructType.fromDDL("ids array<int>")])
    return blocks.joined(
        blocks.answers(create_encoder), _build_token_id_batches, schema
    ).toDF(id_col, "ids")


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy()))


def decode_ids(
    encoded: DataFrame, ranks: Ranks, ids_col: str = "ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Decode each row's token ids into `bytes_col`, preserving all other columns.

    The vocabulary is broadcast to avoid a shuffle. An empty array decodes to empty bytes. The result is null if the
    array is null, or if it contains a null or an id that is not in `ranks`.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    tokens = np.full(max(ranks.values()) + 2, None)
    tokens[list(ranks.values())] = np.array(list(ranks), object)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        pa.array(tokens, pa.binary())
    )

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        vocab = broadcast_vocab.value
        ids = lists.flatten().fill_null(-1).to_numpy()
        bounds = _list_offsets(lists)
        token_bytes = vocab.take(
            np.where((ids >= 0) & (ids < len(vocab)), ids, len(vocab) - 1)
        )
        data, offsets = array_to_buffers(token_bytes)
        is_valid = lists.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(bounds, np.flatnonzero(token_bytes.is_null()), side="right")
            - 1
        ] = False
        return pc.if_else(
            is_valid, array_from_buffers(data, offsets[bounds], pa.binary()), None
        )

    return encoded.withColumn(bytes_col, decode(ids_col))


def packed_ids(ids: Column | str) -> Column:
    """Pack an array of token ids as little-endian uint32 values, the format that training data loaders memory-map."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        return array_from_buffers(
            lists.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
            _list_offsets(lists) * _TOKEN_ID_DTYPE.itemsize,
            pa.binary(),
        )

    return pack(ids)
