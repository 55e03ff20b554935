"""Restore obfuscated words (`1d10t`, `i d i o t`, `idiiiiot`) with a noisy channel model.

Each candidate span is expanded into a lattice of possible decodings. Viterbi decoding picks the most likely path
under the channel costs and a character 4-gram model of the corpus.

A span is a candidate if it mixes letters with symbols, is spaced out, or has a letter three times in a row. Doubled
letters and single spaces are usually legitimate, so they are flagged only if removing them makes the text much more
likely. A 4-gram is too short to tell that `fool` is spelled correctly, so decodings that are common words take priority.
"""

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.llm.batches import (
    array_from_buffers,
    slice_batches,
    array_to_buffers,
    split_words,
)
from tablegap.llm.rows import configure_arrow_batch_size, sanitize_text
from tablegap.plans.staging import collect_scalar, stage

# The letters that each leetspeak character can stand for. An asterisk masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}

# Channel costs, as negative natural log probabilities.
_SUBSTITUTE = 2.0
_DIGIT_IN_WORD = 5.0
_DROP_SPACER = 2.0
_SHORTEN_DOUBLE = 3.0
_KEEP_LONG_RUN = 3.0
# A space between plain letters rarely splits a word, so flagging one requires strong evidence.
_WORD_SPLIT_COST = 6.0

# The model's 32 symbols: 0 for word boundaries, 26 letters, and five buckets for the bytes of all other scripts.
_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 1 << _BITS
_CONTEXT_MASK = _NUM_SYMBOLS ** (_ORDER - 1) - 1
_SYMBOL_OF_BYTE = bytes(
    27 + b % 5 if b >= 0x80 else b & 31 if chr(b).isalpha() else 0 for b in range(256)
)
_LEAD_BYTES = bytes(range(0xC0, 0x100))

_SEPARATORS = " ._-*"
_LEET_CHARS = "".join(LEETSPEAK)
_GLYPH_PATTERN = rf"[\p{{L}}{_LEET_CHARS}]"
_OBFUSCATION_PATTERN = (
    rf"\p{{L}}[{_LEET_CHARS}]|[{_LEET_CHARS}]\p{{L}}|\p{{L}}[._-]\p{{L}}"
)
_SPACED_LETTERS_PATTERN = (
    rf"{_GLYPH_PATTERN}(?:[ ._-]{{1,3}}{_GLYPH_PATTERN}(?![\p{{L}}0-9])){{2,}}"
)
_OBFUSCATED_WORD_PATTERN = rf"(?=(?:{_GLYPH_PATTERN}[._-]?)*?(?:{_OBFUSCATION_PATTERN}|([a-z])\1\1)){_GLYPH_PATTERN}++(?:[._-]{_GLYPH_PATTERN}++)*+"
_CANDIDATE_SPAN_REGEX = regex.compile(
    rf"(?<!{_GLYPH_PATTERN}[._-]?)(?:{_SPACED_LETTERS_PATTERN}(?![._-]{_GLYPH_PATTERN})|{_OBFUSCATED_WORD_PATTERN})"
)
# Matches every line that has a candidate span, and needs no backtracking, so Arrow can evaluate it quickly.
_PREFILTER_PATTERN = "|".join(
    [
        _OBFUSCATION_PATTERN,
        rf"(?:^|\PL){_GLYPH_PATTERN}(?:[ ._-]{{1,3}}{_GLYPH_PATTERN}){{2}}(?:\PL|$)",
        *(3 * c for c in string.ascii_lowercase),
    ]
)

_SPAN_CACHE_SIZE = 50_000
_MAX_CACHED_SPAN_LENGTH = 100

# The minimum relative frequency bounds the number of common words, and the minimum count filters out typos.
_COMMON_SHARE = 1e-5
_FEWEST_COMMON_USES = 5
_LONGEST_COMMON = 40
_NON_LETTERS_AS_SPACES = bytes(
    byte if symbol else ord(" ") for byte, symbol in enumerate(_SYMBOL_OF_BYTE)
)
_DOUBLED_LETTER_PATTERN = "|".join(2 * letter for letter in string.ascii_lowercase)


def _encode_symbols(data: bytes) -> bytes:
    return data.translate(_SYMBOL_OF_BYTE, _LEAD_BYTES)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
    for batch in slice_batches(batches):
        symbols = np.frombuffer(
            bytes(_ORDER - 1)
            + _encode_symbols(array_to_buffers(batch["text"])[0].tobytes()),
            np.uint8,
        )
        bigrams = symbols[:-1].astype(np.uint16) << _BITS | symbols[1:]
        counts += np.bincount(
            bigrams[:-2].astype(np.int32) << 2 * _BITS | bigrams[2:],
            minlength=len(counts),
        )
    ngrams = np.flatnonzero(counts)
    counts = counts[ngrams]
    # Reset the context at word boundaries: discard preceding symbols, and don't count consecutive boundaries.
    for position in range(1, _ORDER):
        ngrams = np.where(
            (ngrams >> position * _BITS) % _NUM_SYMBOLS == 0,
            ngrams % _NUM_SYMBOLS**position,
            ngrams,
        )
    yield pa.record_batch({"gram": ngrams[ngrams > 0], "count": counts[ngrams > 0]})


def fit_character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Estimate the cost of every symbol in every context from all texts, with Witten-Bell smoothing.

    The table has 32 ** 4 entries for any corpus. If the input is empty, all symbols are equally likely.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.concat(sanitize_text(text_col), F.lit(" ")).alias("text"))
    ngram_counts = (
        texts.mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(_NUM_SYMBOLS**_ORDER)
    counts[ngram_counts[0].to_numpy()] = ngram_counts[1].to_numpy()

    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for order in range(1, _ORDER + 1):
        successor_counts = (
            counts.reshape(-1, _NUM_SYMBOLS**order)
            .sum(axis=0)
            .reshape(-1, _NUM_SYMBOLS)
        )
        distinct_successors = np.maximum(
            np.count_nonzero(successor_counts, axis=1, keepdims=True), 1
        )
        lower_order_probs = np.tile(probs, (len(successor_counts) // len(probs), 1))
        probs = (successor_counts + distinct_successors * lower_order_probs) / (
            successor_counts.sum(axis=1, keepdims=True) + distinct_successors
        )
    costs = -np.log(probs).ravel().astype(np.float32)
    costs[0] = 0
    return costs


def _count_doubled_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words with a doubled letter in each batch. A row with a null word holds the total word count."""
    for batch in slice_batches(batches):
        data, offsets = array_to_buffers(batch["text"])
        words = split_words(
            array_from_buffers(
                data.tobytes().translate(_NON_LETTERS_AS_SPACES), offsets, pa.string()
            )
        )
        word_counts = pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )
        yield word_counts.filter(
            pc.match_substring_regex(words.distinct, _DOUBLED_LETTER_PATTERN)
        )
        yield pa.record_batch(
            {"word": [None], "count": [len(words.codes)]}, word_counts.schema
        )


def common_doubled_words(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """Return the frequent words in the corpus that contain a doubled letter. There are at most 100,000."""
    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_doubled_words, "word string, count long"
    )
    counts = stage(
        partial_counts.groupBy(F.lower("word").alias("word")).agg(
            F.sum("count").alias("count")
        )
    )
    min_count = max(
        collect_scalar(counts, "coalesce(max(count), 0)") * _COMMON_SHARE,
        _FEWEST_COMMON_USES,
    )
    common_words = counts.filter(
        (F.col("count") >= min_count) & (F.length("word") <= _LONGEST_COMMON)
    )
    return frozenset(common_words.toArrow()["word"].to_pylist())


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (replacement, channel cost) candidates for each run of identical characters."""
    for character, run in groupby(span):
        count = len(list(run))
        unchanged_cost = (
            _DIGIT_IN_WORD
            if character.isdigit()
            else _KEEP_LONG_RUN if count > 2 else 0.0
        )
        candidates = [(character * count, unchanged_cost)]
        if character in _SEPARATORS:
            candidates.append(("", _DROP_SPACER))
        for letter in LEETSPEAK.get(
            character, character if character.isalpha() else ""
        ):
            cost = 0.0 if letter == character else _SUBSTITUTE
            candidates.append((letter, cost + _SHORTEN_DOUBLE * (count == 2)))
            if count > 1:
                candidates.append((2 * letter, cost))
        yield list(dict.fromkeys(candidates))


class Deobfuscator:
    """Lowercases texts and decodes their candidate spans, leaving everything else unchanged."""

    def __init__(
        self, character_costs: np.ndarray, common_words: frozenset[str] = frozenset()
    ):
        self._costs = memoryview(character_costs)
        self._common = common_words
        self._beginnings = {
            word[:end] for word in common_words for end in range(len(word) + 1)
        }
        self._decode_again = lru_cache(_SPAN_CACHE_SIZE)(self.decode)

    def advance(self, context: int, text: str) -> tuple[int, float]:
        """Return the model context after consuming `text`, and the cost incurred. A word starts in context 0."""
        cost = 0.0
        for symbol in _encode_symbols(text.encode()):
            ngram = context << _BITS | symbol
            cost += self._costs[ngram]
            context = ngram & _CONTEXT_MASK if symbol else 0
        return context, cost

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding, preferring common words. Viterbi search keeps the best path per context."""
        if not any(map(str.isalpha, span)) or self._common.issuperset(span.split()):
            return span
        if common_word := self._common_reading(span):
            return common_word
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in build_lattice(span):
            next_states: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, path) in states.items():
                for replacement, channel_cost in candidates:
                    next_context, model_cost = self.advance(context, replacement)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_states
                        or total_cost < next_states[next_context][0]
                    ):
                        next_states[next_context] = total_cost, (path, replacement)
            states = next_states
        path = states[
            min(
                states,
                key=lambda context: states[context][0] + self.advance(context, " ")[1],
            )
        ][1]
        parts = []
        while path:
            path, replacement = path
            parts.append(replacement)
        return "".join(reversed(parts))

    def _common_reading(self, span: str) -> str | None:
        """Return the common-word decoding with the lowest channel cost, or None. Trailing `!` is allowed."""
        costs = {"": 0.0}
        for candidates in (
            build_lattice(span) if len(span) <= _MAX_CACHED_SPAN_LENGTH else ()
        ):
            extensions = sorted(
                (cost + channel_cost, prefix + replacement)
                for prefix, cost in costs.items()
                for replacement, channel_cost in candidates
            )
            costs = {
                decoded: cost
                for cost, decoded in extensions[::-1]
                if decoded in self._beginnings or self._is_common(decoded)
            }
            if not costs:
                break
        return min(filter(self._is_common, costs), key=costs.get, default=None)

    def _is_common(self, word: str) -> bool:
        return word.rstrip("!") in self._common

    def restore(self, texts: pa.Array) -> pa.Array:
        lines_by_text = pc.split_pattern(pc.utf8_lower(texts.cast(pa.string())), "\n")
        lines = lines_by_text.flatten()
        is_candidate = pc.match_substring_regex(lines, _PREFILTER_PATTERN)
        restored_lines = [
            _CANDIDATE_SPAN_REGEX.sub(lambda match: self._mend(match[0]), line)
            for line in lines.filter(is_candidate).to_pylist()
        ]
        lines = pc.replace_with_mask(
            lines, is_candidate, pa.array(restored_lines, pa.string())
        )
        return self._mend_unlikely(
            pc.binary_join(pa.ListArray.from_arrays(lines_by_text.offsets, lines), "\n")
        )

    def _mend(self, span: str) -> str:
        return (
            self._decode_again(span)
            if len(span) <= _MAX_CACHED_SPAN_LENGTH
            else self.decode(span)
        )

    def _savings(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the reduction in model cost from deleting the symbol at each of `positions`."""

        def advance_contexts(
            context: np.ndarray, steps: list[np.ndarray]
        ) -> tuple[np.ndarray, np.ndarray]:
            cost = np.zeros(len(positions), np.float32)
            for symbol in steps:
                ngram = context << _BITS | symbol
                cost += np.asarray(self._costs).take(ngram)
                context = (ngram & _CONTEXT_MASK) * (symbol > 0)
            return context, cost

        padded = np.pad(symbols, _ORDER - 1)
        window = [padded[shift:].take(positions) for shift in range(2 * _ORDER - 1)]
        context = advance_contexts(
            np.zeros(len(positions), np.int32), window[: _ORDER - 1]
        )[0]
        return (
            advance_contexts(context, window[_ORDER - 1 :])[1]
            - advance_contexts(context, window[_ORDER:])[1]
        )

    def _unlikely_stretches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of words with an unlikely doubled letter or space. `data` must end in a separator."""
        symbols = np.frombuffer(_encode_symbols(data.tobytes()), np.uint8)
        byte_offsets = np.flatnonzero(data < _LEAD_BYTES[0])
        doubled_positions = np.flatnonzero(
            (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)
        )
        separators = np.flatnonzero(symbols == 0)
        is_word_split = (
            (data[byte_offsets[separators]] == ord(" "))
            & (symbols[separators - 1] > 0)
            & (symbols.take(separators + 1, mode="clip") > 0)
        )
        is_word_split[is_word_split] = (
            self._savings(symbols, separators[is_word_split]) > _WORD_SPLIT_COST
        )
        unlikely_positions = np.append(
            doubled_positions[
                self._savings(symbols, doubled_positions) > _SHORTEN_DOUBLE
            ],
            separators[is_word_split],
        )
        word_indices = np.unique(
            np.searchsorted(separators[~is_word_split], unlikely_positions)
        )
        bounds = np.append(-1, byte_offsets[separators[~is_word_split]])
        return bounds[word_indices] + 1, bounds[word_indices + 1]

    def _mend_unlikely(self, texts: pa.Array) -> pa.Array:
        data, offsets = array_to_buffers(pc.binary_join_element_wise(texts, "", "\n"))
        (starts, ends), original_bytes = self._unlikely_stretches(data), data.tobytes()
        parts, removed_byte_counts, cursor = [], [0], 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            parts += (
                original_bytes[cursor:start],
                self._mend(original_bytes[start:end].decode()).encode(),
            )
            removed_byte_counts.append(end - start - len(parts[-1]))
            cursor = end
        offsets = (
            offsets - np.cumsum(removed_byte_counts)[np.searchsorted(ends, offsets)]
        )
        restored_bytes = np.frombuffer(
            b"".join([*parts, original_bytes[cursor:]]), np.uint8
        )
        return array_from_buffers(
            np.delete(restored_bytes, offsets[1:] - 1),
            offsets - np.arange(len(offsets)),
            pa.string(),
        )


def deobfuscate_texts(
    docs: DataFrame,
    character_costs: np.ndarray,
    common_words: frozenset[str] = frozenset(),
    text_col: str = "text",
) -> DataFrame:
    """Add (or replace) `restored`: the full text, lowercased, with obfuscated words decoded. Null becomes ""."""
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (character_costs, common_words)
    )

    @F.arrow_udf("string")
    def restore_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Deobfuscator(*broadcast_model.value).restore, batches)

    return docs.withColumn("restored", restore_batches(sanitize_text(text_col)))
