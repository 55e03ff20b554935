"""Tokenise documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tablegap.llm.batches import (
    array_from_buffers,
    positions_in_runs,
    slice_batches,
    array_to_buffers,
)
from tablegap.llm.rows import configure_arrow_batch_size, sanitize_text

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_CACHE_SLOTS = 1 << 21
_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 500


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never span a word and the following space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where text can be split without changing a plain byte-level tokenizer's output.

    Split points fall before a space that ends or starts a word, around a single newline, and before a period or comma
    that ends a word.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    # 0xC3 is the UTF-8 lead byte of accented Latin letters and never starts a whitespace character.
    starts_word = (is_letter | (data == 0xC3))[2:]
    current = data[1:-1]
    split_mask = np.zeros(len(data) + 1, bool)
    is_newline = (current == ord("\n")) & is_visible[:-2]
    is_punctuation = ((current == ord(".")) | (current == ord(","))) & is_letter[:-2]
    split_mask[1:-2] = (
        (current == ord(" ")) & (is_visible[:-2] | starts_word)
        | is_newline
        | is_punctuation
    )
    split_mask[2:-1] |= is_newline & starts_word
    return split_mask


class _WordCache:
    """Array-backed cache of token ids for the first words seen, using a third of the memory of a dict.

    A word is cached only if its hash slot is free. Row 0 holds the empty word, a sentinel that all free slots point to.
    """

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._row_of_slot = np.zeros(_CACHE_SLOTS, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of `words`, which must be distinct, calling `encode` for cache misses."""
        slots = (
            np.fromiter(
                map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
            )
            % _CACHE_SLOTS
        )
        rows = self._row_of_slot[slots]
        is_miss = pc.not_equal(self._words.take(rows), words)
        misses = words.filter(is_miss)
        slots = slots[is_miss.to_numpy(zero_copy_only=False)]
        ids = encode(misses)
        if len(self._words) < _MAX_CACHED_WORDS:
            is_cacheable = (self._row_of_slot[slots] == 0) & (
                pc.binary_length(misses).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )
            self._row_of_slot[slots[is_cacheable]] = len(self._words) + np.arange(
                is_cacheable.sum()
            )
            self._words = pa.concat_arrays([self._words, misses.filter(is_cacheable)])
            self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])
        return pc.replace_with_mask(self._ids.take(rows), is_miss, ids)


class _CachingEncoder:
    """Tokenizer wrapper that deduplicates and caches words when doing so leaves the token ids unchanged."""

    def __init__(self, definition: str, by_word: bool, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._id_type = by_word, id_type
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            data, offsets = self._encode_by_word(texts)
        else:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            data, offsets = array_to_buffers(
                pa.array(
                    [np.array(text_ids, self._id_type).tobytes() for text_ids in ids],
                    pa.binary(),
                )
            )
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = array_to_buffers(texts)
        split_mask = _find_safe_split_points(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = array_from_buffers(data, word_offsets, pa.string()).dictionary_encode()
        ids, id_offsets = array_to_buffers(
            self._memory.recall(words.dictionary, self._encode_words).take(
                words.indices
            )
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], pa.binary())]
        for word_batch in batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
                * self._id_type.itemsize
            )
            encoded_batches.append(
                array_from_buffers(
                    np.array(encoding.ids, self._id_type), offsets, pa.binary()
                )
            )
        return pa.concat_arrays(encoded_batches)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_bytes: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append `end_id` and split into chunks of `capacity` tokens; only the first may be shorter.

    Returns the id, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian unsigned integers of `id_bytes` bytes). A null or empty text yields one chunk with only `end_id`.
    Each row is processed independently and without truncation, regardless of id or length. Other columns are dropped.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    if capacity < 1 or id_bytes not in (2, 4) or max_token_id >= 256**id_bytes:
        raise ValueError(
            "capacity must be positive, and id_bytes 2 or 4 and enough for every id."
        )
    by_word = _splits_at_spaces(json.loads(definition))
    id_type = np.dtype(f"<u{id_bytes}")
    # Workers reuse a broadcast value across tasks, so an encoder stored in it is reused too, along with its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(docs[id_col].alias("id"), sanitize_text(text_col).alias("text"))
    schema = StructType(
        [
            texts.schema["id"],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(
                worker_state["definition"], by_word, id_type
            )
        for batch in slice_batches(batches, _CHUNK_BYTES):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_idx = positions_in_runs(chunk_counts)
            end = (
                token_counts[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            packed_ids = array_from_buffers(
                ids, np.append(0, np.cumsum(end - start)) * id_bytes, pa.binary()
            )
            columns = [
                batch["id"].take(row_idx),
                chunk_idx.astype(np.int32),
                start,
                end - start,
                packed_ids,
            ]
            yield pa.record_batch(columns, names=schema.names)

    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)
