"""Context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever a rolling hash of the last seven bytes falls below 1 / block size of its range. Each chunk
hashes to one character, so an edit changes only the characters of the affected chunks. The fingerprint format is
`block size:signature:signature at twice the block size`.

A periodic text can trigger far more chunk boundaries than its length suggests. The tail of a long run of previously
seen chunks is therefore merged into one chunk, and if a signature is still too long, the block size is doubled.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.llm.batches import array_to_buffers
from tablegap.llm.rows import configure_arrow_batch_size, sanitize_text
from tablegap.plans.scans import RunningAggregate, add_running_aggregates

# The Base64 alphabet.
_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
# Odd multipliers that mix a value across all 64 bits.
_WINDOW_MIX = np.uint64(0x9E3779B97F4A7C15)
_PIECE_MIX = np.uint64(0xBF58476D1CE4E5B9)

_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_TARGET_CHUNKS = 64
_MAX_CHUNKS = 2 * _TARGET_CHUNKS
_MAX_REPEAT_LENGTH = _TARGET_CHUNKS // 2
_MIN_COMMON_SUBSTRING_LENGTH = 4


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Return the hash of the window ending at each byte."""
    padded = b"\xff" * _WINDOW_BYTES + data
    hashes = np.ndarray(len(data), "<u8", padded, strides=1) | np.uint64(0xFF)
    hashes ^= hashes >> np.uint64(29)
    hashes *= _WINDOW_MIX
    return hashes


def _find_chunk_starts(hashes: np.ndarray, block_size: int) -> np.ndarray:
    is_start = np.ones(len(hashes), bool)
    np.less(hashes[:-1], np.uint64(2**64 // block_size), out=is_start[1:])
    return is_start.nonzero()[0]


def _signature(content_hashes: np.ndarray, starts: np.ndarray) -> str:
    chunk_hashes = np.add.reduceat(content_hashes, starts)
    if len(chunk_hashes) - len(set(chunk_hashes.tolist())) > _MAX_REPEAT_LENGTH:
        positions = np.arange(len(chunk_hashes))
        first_occurrences = np.sort(np.unique(chunk_hashes, return_index=True)[1])
        repeat_lengths = (
            positions
            - first_occurrences[
                np.searchsorted(first_occurrences, positions, "right") - 1
            ]
        )
        chunk_hashes = np.add.reduceat(
            chunk_hashes, positions[repeat_lengths <= _MAX_REPEAT_LENGTH]
        )
    return _ALPHABET[chunk_hashes * _PIECE_MIX >> np.uint64(58)].tobytes().decode()


def fingerprint_bytes(data: bytes) -> str:
    """Compute the fingerprint of a UTF-8 encoded text."""
    block_size = _MIN_BLOCK_SIZE
    if not data:
        return f"{block_size}::"
    while block_size * _TARGET_CHUNKS < len(data):
        block_size *= 2
    hashes = _rolling_hashes(data)
    starts = _find_chunk_starts(hashes, block_size)
    while block_size > _MIN_BLOCK_SIZE and len(starts) < _TARGET_CHUNKS // 2:
        block_size //= 2
        starts = _find_chunk_starts(hashes, block_size)
    content_hashes = hashes ^ (hashes >> np.uint64(32))
    fine = _signature(content_hashes, starts)
    coarse = _signature(content_hashes, _find_chunk_starts(hashes, 2 * block_size))
    while max(len(fine), len(coarse)) > _MAX_CHUNKS:
        block_size *= 2
        fine = coarse
        coarse = _signature(content_hashes, _find_chunk_starts(hashes, 2 * block_size))
    return f"{block_size}:{fine}:{coarse}"


def fingerprint(text_col: str) -> Column:
    """Compute each text's fingerprint, at most about 270 characters long. Null is treated as empty and gives `3::`.

    The result depends only on the text, so equal texts get equal fingerprints regardless of other columns. Very long
    texts use larger chunks and are never truncated.
    """

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        data, offsets = array_to_buffers(texts)
        results = [
            fingerprint_bytes(data[start:end].tobytes())
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(results, pa.string())

    return fingerprints(sanitize_text(text_col))


def _signature_similarity(left: Column, right: Column) -> Column:
    def score_pair(pair: Column) -> Column:
        first, second = pair["first"], pair["second"]
        substring_length = F.greatest(
            F.lit(1),
            F.least(
                F.lit(_MIN_COMMON_SUBSTRING_LENGTH),
                F.ceil(F.least(F.length(first), F.length(second)) / 4),
            ),
        )
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(first) - substring_length + 1, F.lit(1))
        )
        has_common_substring = (first != "") & F.exists(
            starts,
            lambda start: F.contains(
                second, F.substring(first, start, substring_length)
            ),
        )
        similarity = 1 - F.levenshtein(first, second) / F.greatest(
            F.length(first), F.length(second)
        )
        return F.when(has_common_substring, similarity).otherwise(0.0)

    # Bind the inputs to a lambda variable so they are evaluated once, however often they are referenced.
    return F.transform(
        F.array(F.struct(left.alias("first"), right.alias("second"))), score_pair
    )[0]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints: 1 if equal, else 1 - edit distance / length at the best shared block size.

    The result is 0 if the block sizes differ by more than a factor of two. To exclude chance matches, it is also 0 if
    the signatures share no four-character substring (shorter for very short signatures). It is null if either input is.
    """
    left_parts = F.split(left, ":")
    right_parts = F.split(right, ":")
    left_block_size = left_parts[0].cast("long")
    right_block_size = right_parts[0].cast("long")
    best_similarity = F.greatest(
        _signature_similarity(left_parts[1], right_parts[1]),
        _signature_similarity(left_parts[2], right_parts[2]),
    )
    return (
        F.when(F.isnull(left) | F.isnull(right), None)
        .when(left_parts == right_parts, 1.0)
        .when(left_block_size == right_block_size, best_similarity)
        .when(
            2 * left_block_size == right_block_size,
            _signature_similarity(left_parts[2], right_parts[1]),
        )
        .when(
            left_block_size == 2 * right_block_size,
            _signature_similarity(left_parts[1], right_parts[2]),
        )
        .otherwise(0.0)
    )


def compare_with_next(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compare each document with the next one by descending id, such as a revision with the one that it replaced.

    Returns one row per input row: its id, `n_chars` (code points), `fingerprint`, `next_id`, and `near_next`, the
    pair's `fingerprint_similarity`. The last row wraps around to the first, so a single row is compared with itself.
    Texts are never shuffled or truncated, and null texts are treated as empty. Null ids sort last, ties on id are
    broken by descending fingerprint, other columns are dropped, and empty input gives an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    fingerprinted_docs = docs.select(
        F.col(id_col).alias("id"),
        F.length(sanitize_text(text_col)).cast("long").alias("n_chars"),
        fingerprint(text_col).alias("fingerprint"),
    )
    row_expr = "struct(id, fingerprint)"
    aggregates = {
        "below": RunningAggregate("max", row_expr, skip_own=True),
        "top": RunningAggregate("max", row_expr, backward=True),
    }
    next_row = F.coalesce("below", "top")
    return add_running_aggregates(
        fingerprinted_docs, [], ["id", "fingerprint"], **aggregates
    ).select(
        F.col("id").alias(id_col),
        "n_chars",
        "fingerprint",
        next_row["id"].alias("next_id"),
        fingerprint_similarity("fingerprint", next_row["fingerprint"]).alias(
            "near_next"
        ),
    )
