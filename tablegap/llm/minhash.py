"""Shingle sets, b-bit MinHash signatures (Li and König, 2010) and their multi-index keys (Norouzi et al., 2012)."""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from tablegap.llm.batches import positions_in_runs, split_words, value_counts

# An odd multiplier that mixes the input across all 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048

SYMBOL_DTYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles.

    A text with fewer than `shingle_size` words produces a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded_hashes = np.zeros(
        len(words.codes) + (len(texts) + 1) * shingle_size, np.uint64
    )
    padded_hashes[np.arange(len(words.codes)) + words.rows * shingle_size] = (
        word_hashes[words.codes]
    )
    shingles = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles += padded_hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    word_counts = np.bincount(words.rows, minlength=len(texts))
    starts = np.cumsum(word_counts + shingle_size) - (word_counts + shingle_size)
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        value_counts(shingles[start:end])[0]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def shared_counts(shingles: np.ndarray, other_sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted `shingles` with each of `other_sets`, which must all be non-empty."""
    all_shingles = np.concatenate(other_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, all_shingles), mode="clip")
        == all_shingles
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, other_sets[:-1])]), dtype=np.int64
    )


class OverlapIndex:
    """Inverted index for computing exact intersection sizes between a shingle set and many similar sets.

    Each set is indexed by its symmetric difference (delta) from the shingles present in a majority of the sets, so
    shared boilerplate adds no per-pair cost.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        shingles, doc_freqs = value_counts(np.concatenate(sets))
        self._common = shingles[2 * doc_freqs > len(sets)]
        deltas = [self._departures(shingle_set) for shingle_set in sets]
        self._counts = np.array([len(delta) for delta in deltas])
        self._shingles = np.concatenate(deltas)
        self._owners = np.repeat(np.arange(len(sets), dtype=np.int32), self._counts)[
            np.argsort(self._shingles)
        ]
        self._shingles.sort()

    def _departures(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._common, assume_unique=True)

    def shared_counts(self, shingles: np.ndarray) -> np.ndarray:
        """Return the intersection size of `shingles` with each indexed set."""
        delta = self._departures(shingles)
        starts = self._shingles.searchsorted(delta)
        match_counts = self._shingles.searchsorted(delta, "right") - starts
        delta_overlaps = np.bincount(
            self._owners[
                np.repeat(starts, match_counts) + positions_in_runs(match_counts)
            ],
            minlength=len(self.sizes),
        )
        symmetric_diff_sizes = len(delta) + self._counts - 2 * delta_overlaps
        return (len(shingles) + self.sizes - symmetric_diff_sizes) // 2


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing to find all pairs of MinHash signatures within a Hamming radius.

    A signature has `chunks * chunk_symbols` symbols, each a 16-bit MinHash value. By the pigeonhole principle, two
    signatures that differ in at most `radius` symbols have a chunk with at most `chunk_errors` mismatches. A key is
    generated for each chunk and each combination of that many ignored symbols, so the two signatures share a key.
    With the defaults, the false negative rate is 1 in 5,000 at similarity 0.75 and below 1 in a million at 0.8.
    """

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "An index needs at least one chunk, with fewer errors than symbols."
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def key_count(self) -> int:
        return self.chunks * comb(self.chunk_symbols, self.chunk_errors)

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per shingle set."""
        seeds = [
            xxhash.xxh32_intdigest(b"%d" % position, self.seed) | 1
            for position in range(self.symbols)
        ]
        multipliers = np.array(seeds, np.uint32)[:, None]
        min_hashes = np.full((len(sets), self.symbols), 2**32 - 1, np.uint32)
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                high_bits = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE] >> np.uint64(32)
                ).astype(np.uint32)
                np.minimum(
                    signature, (multipliers * high_bits).min(axis=1), out=signature
                )
        return min_hashes.astype(SYMBOL_DTYPE)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute 64-bit bucket keys, one row per signature."""
        key_positions = np.array(
            [
                positions
                for start in range(0, self.symbols, self.chunk_symbols)
                for positions in combinations(
                    range(start, start + self.chunk_symbols),
                    self.chunk_symbols - self.chunk_errors,
                )
            ]
        )
        keys = np.tile(
            np.arange(1, len(key_positions) + 1, dtype=np.uint64) * _HASH_MULTIPLIER,
            (len(signatures), 1),
        )
        for positions in key_positions.T:
            keys += signatures[:, positions]
            keys *= _HASH_MULTIPLIER
            keys ^= keys >> np.uint64(32)
        return keys.view(np.int64)

    def is_close(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return whether each candidate is within the Hamming radius of `signature`, compared row-wise if it is 2-D."""
        return (candidates != signature).sum(axis=1, dtype=np.uint16) <= self.radius
