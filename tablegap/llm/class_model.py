"""A class-based bigram language model (Brown et al., 1992): p(word | previous) = p(class | class) * p(word | class).

Tokens are the words of a text, with A-Z lowercased, plus one end token. Frequent words are clustered individually.
Rare words have too few contexts for that, so rare and unseen words are bucketed by suffix and each bucket is clustered
as one unit. Counts are exact for every word. The vocabulary remains a DataFrame, joined to texts via `word_blocks`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegap.llm.batches import array_to_buffers, split_words
from tablegap.llm.rows import stage_with_broadcast_hint, sanitize_text
from tablegap.llm.word_blocks import TextChunk, WordBlocks, decode_numbers
from tablegap.llm.word_classes import (
    END,
    PARTIAL_CONTEXTS_SCHEMA,
    Sharding,
    cluster_units,
    count_contexts,
    merge_contexts,
)
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import LoopState, row_count, stage, temporary_stages

_SUFFIX_BYTES = 3
_MAX_CLASSES = 4096


class ClassModel(NamedTuple):
    """A fitted model. `vocabulary` has the `count` and `word_class` of every training `word`.

    `class_of_ending` maps the suffix bucket of an unseen word to its class. The other arrays are indexed by class.
    """

    vocabulary: DataFrame
    class_of_ending: np.ndarray
    bigrams: np.ndarray
    distinct_tokens: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.bigrams.sum())

    def emission_totals(self) -> np.ndarray:
        """Return the denominators of p(token | class) = (count + 1) / total, with one unseen word per word class."""
        totals = self.bigrams.sum(axis=0) + self.distinct_tokens + 1
        totals[END] = self.bigrams[END].sum() + 1
        return totals

    def transitions(self) -> np.ndarray:
        """Return p(class | previous class), smoothed towards the overall class frequencies."""
        totals = self.emission_totals()
        smoothed = self.bigrams + len(totals) * totals / totals.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)


def suffix_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash the last bytes of each word into one of `num_buckets` buckets."""
    (data, offsets), suffix_hashes = array_to_buffers(words), np.zeros(
        len(words), np.int64
    )
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        suffix_hashes = (
            suffix_hashes * 131
            + data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return suffix_hashes % num_buckets


def _build_label_sequence(chunk: TextChunk, slot_labels: np.ndarray) -> np.ndarray:
    """Return the label of every word in text order, with `END` before and after each text."""
    return np.insert(slot_labels[chunk.slots], chunk.bounds, END)


def _index_frequent_words(word_counts: DataFrame, min_count: int) -> DataFrame:
    """Assign 1-based unit ids to words with at least `min_count` occurrences, by descending frequency."""
    frequent_words = word_counts.filter(F.col("count") >= min_count).withColumn(
        "rarity", -F.col("count")
    )
    return stage(
        add_running_aggregates(
            frequent_words, [], ["rarity", "word"], unit=RunningAggregate("sum", "1")
        ).drop("rarity")
    )


def _cluster_vocabulary(
    blocks: WordBlocks, classes: int, tolerance: float, min_count: int, endings: int
) -> tuple:
    """Return the vocabulary with class assignments, the class of each suffix bucket, and the class bigram counts."""
    word_counts = stage(blocks.word_counts())
    frequent_words = _index_frequent_words(word_counts, min_count)
    first_suffix_unit = 1 + row_count(frequent_words)
    sharding = Sharding.of(first_suffix_unit + endings, word_counts)

    def count_block_contexts(
        words: pa.Array, lookup_values: pa.Array, chunks: Iterator[TextChunk]
    ) -> Iterator[pa.RecordBatch]:
        word_units = decode_numbers(lookup_values)
        units = np.where(
            word_units > 0,
            word_units,
            first_suffix_unit + suffix_buckets(words, endings),
        )
        return count_contexts(
            (_build_label_sequence(chunk, units) for chunk in chunks), sharding
        )

    @F.arrow_udf("long")
    def get_suffix_unit(words: pa.Array) -> pa.Array:
        return pa.array(first_suffix_unit + suffix_buckets(words, endings))

    contexts = blocks.joined(
        blocks.looked_up(frequent_words.selectExpr("word", "unit AS number")),
        count_block_contexts,
        PARTIAL_CONTEXTS_SCHEMA,
    )
    unit_classes, bigrams = cluster_units(
        merge_contexts(contexts, sharding), sharding, classes, tolerance
    )
    unit_classes = stage_with_broadcast_hint(unit_classes)
    rare_words = word_counts.filter(F.col("count") < min_count).withColumn(
        "unit", get_suffix_unit("word")
    )
    suffix_classes = (
        unit_classes.filter(F.col("unit") >= first_suffix_unit)
        .toArrow()
        .sort_by("unit")["word_class"]
        .to_numpy()
    )
    return (
        frequent_words.unionByName(rare_words).join(unit_classes, "unit").drop("unit"),
        suffix_classes,
        bigrams,
    )


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    tolerance: float = 0.01,
    min_count: int = 20,
    endings: int = 4093,
    text_col: str = "text",
) -> ClassModel:
    """Count all words and bigrams in the corpus, and learn `classes` classes with the parallel exchange algorithm.

    Words with at least `min_count` occurrences are clustered individually, and rarer ones in `endings` suffix buckets.
    Training stops once a full pass gains at most `tolerance` nats per token, roughly that fraction of the perplexity.
    On a tie, a word keeps its current class; ties between new classes go to the first.

    Texts are never truncated. Null texts are treated as empty, duplicate rows are each counted, and other columns are
    ignored. If the input is empty, every token is unseen.
    """
    if not 2 <= classes <= _MAX_CLASSES or endings < 1 or tolerance < 0:
        raise ValueError(
            f"A model needs 2 to {_MAX_CLASSES} classes, some endings, and a tolerance of at least 0."
        )
    persistent_state = LoopState()
    with temporary_stages():
        blocks = WordBlocks(
            docs.select(
                F.lit(False).alias("id"), sanitize_text(text_col).alias("text")
            ),
            split_words,
        )
        vocabulary, suffix_classes, bigrams = _cluster_vocabulary(
            blocks, classes, tolerance, min_count, endings
        )
        vocabulary = persistent_state.save(vocabulary)
    distinct_tokens = np.zeros(classes, np.int64)
    distinct_tokens[END] = bigrams[END].any()
    for word_class, count in vocabulary.groupBy("word_class").count().collect():
        distinct_tokens[word_class] = count
    return ClassModel(vocabulary, suffix_classes, bigrams, distinct_tokens)


def score_texts(
    docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity`.

    `score` is the model's log10 probability of the untruncated text, and `base_score` is the add-one unigram baseline.
    A null or empty text has only the end token. Duplicate rows and rows with null or duplicate ids are scored
    independently. Other columns are dropped, and empty input gives an empty result.
    """
    suffix_classes = model.class_of_ending
    classes = len(model.bigrams)
    end_count = model.bigrams[END].sum()
    log_transition_weights = np.log10(model.transitions() / model.emission_totals())
    log_total = np.log10(model.train_tokens + model.distinct_tokens.sum() + 1)

    def score_block(
        words: pa.Array, lookup_values: pa.Array, chunks: Iterator[TextChunk]
    ) -> Iterator[pa.RecordBatch]:
        count, word_class = np.divmod(decode_numbers(lookup_values), classes)
        word_class = np.where(
            count > 0,
            word_class,
            suffix_classes[suffix_buckets(words, len(suffix_classes))],
        )
        log_count = np.log10(count + 1)
        for chunk in chunks:
            num_texts = len(chunk.ids)
            num_words = np.diff(chunk.bounds)
            labels = _build_label_sequence(chunk, word_class)
            row_indices = np.repeat(np.arange(num_texts), num_words)
            log_count_sums = np.bincount(
                row_indices, log_count[chunk.slots], num_texts
            ) + np.log10(end_count + 1)
            log_transition_sums = np.add.reduceat(
                log_transition_weights[labels[:-1], labels[1:]],
                chunk.bounds[:-1] + np.arange(num_texts),
            )
            yield pa.record_batch(
                {
                    "id": chunk.ids,
                    "n_tokens": num_words + 1,
                    "n_known": np.bincount(
                        row_indices[count[chunk.slots] > 0], minlength=num_texts
                    )
                    + (end_count > 0),
                    "base_score": log_count_sums - (num_words + 1) * log_total,
                    "score": log_count_sums + log_transition_sums,
                }
            )

    blocks = WordBlocks(
        docs.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")),
        split_words,
    )
    vocabulary_lookup = blocks.looked_up(
        model.vocabulary.selectExpr("word", f"count * {classes} + word_class AS number")
    )
    score_schema = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    scored = blocks.joined(
        vocabulary_lookup, score_block, StructType([blocks.id_field, *score_schema])
    ).toDF(id_col, *score_schema.names)
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
