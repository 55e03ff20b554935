"""Mix sources to target weights, in fixed-size blocks of words.

The documents of each source are concatenated in pseudorandom order and split into equal-length blocks. Each output
shard samples how many of its slots each source fills. A source's slots follow a new permutation of its blocks in each
epoch, so no block is repeated before all have been used. A single equi-join then matches slots to blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.llm.batches import positions_in_runs
from tablegap.llm.rows import add_cumulative_offsets, row_key, select_rows_by_key
from tablegap.plans.joins import join_on
from tablegap.plans.staging import stage

MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHARDS_PER_TASK = 256
_FEISTEL_ROUNDS = 4
# An odd multiplier that diffuses the input across all 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


def capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: float
) -> np.ndarray:
    """Allocate `total` by weight, capping each source at `max_epochs` and redistributing the excess to the others."""
    caps = max_epochs * sizes.astype(float)
    targets = np.zeros(len(sizes))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (total - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = uncapped & (targets > caps)
        if not over_cap.any():
            break
        targets[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return targets


def draw_counts(
    quotas: np.ndarray, slots: int, seed: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each shard, the number of slots each source filled in earlier shards and fills in this one.

    Each draw is multinomial over the remaining quotas, so sampling noise cancels out and the totals are exact.
    """
    rng = np.random.default_rng(seed)
    used = np.zeros_like(quotas)
    while (remaining := quotas - used).any():
        counts = np.zeros_like(quotas)
        while unfilled := min(slots, remaining.sum()) - counts.sum():
            available = remaining - counts
            counts += np.minimum(
                rng.multinomial(unfilled, available / available.sum()), available
            )
        yield used, counts
        used = used + counts


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER >> np.uint64(16)


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map `index` through the permutation of range(`size`) defined by `key`, without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    result = index.astype(np.uint64)
    size = size.astype(np.uint64)
    key = key.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _mix_bits(right + _mix_bits(key[pending] + np.uint64(round_idx))) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def _allocate_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per `shard` and `slot`, with its `source_number`, `epoch`, `block` and number of `words` used."""
    full_blocks = sizes // block_words
    blocks = -(-sizes // block_words)
    epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = epochs * blocks + -(-remainder // block_words)
    slots_per_task = _SHARDS_PER_TASK * shard_blocks
    num_tasks = int(-(-quotas.sum() // slots_per_task))
    columns = ["shard", "slot", "source_number", "epoch", "block", "words"]

    def build_shard(shard: int, used: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(
            used[source] + positions_in_runs(counts), blocks[source]
        )
        # A source's partial block comes last in each epoch, and its last slot is truncated to hit the target exactly.
        block = position.copy()
        is_full = position < full_blocks[source]
        key = _mix_bits(
            _mix_bits(source.astype(np.uint64) + np.uint64(seed << 32))
            + epoch.astype(np.uint64)
        )
        block[is_full] = permute(
            position[is_full], full_blocks[source][is_full], key[is_full]
        )
        epoch_words = np.minimum(sizes[source], targets[source] - epoch * sizes[source])
        words = np.minimum(block_words, epoch_words - position * block_words)
        slot = np.random.default_rng([seed, 2, shard]).permutation(len(source))
        return pa.record_batch(
            [np.full(len(source), shard), slot, source, epoch, block, words],
            names=columns,
        )

    def generate_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch["id"].to_pylist()):
            task_offsets, task_quotas = next(
                islice(draw_counts(quotas, slots_per_task, [seed, 0]), task, None)
            )
            shards = draw_counts(task_quotas, shard_blocks, [seed, 1, task])
            for shard, (used, counts) in enumerate(shards, task * _SHARDS_PER_TASK):
                yield build_shard(shard, task_offsets + used, counts)

    return spark.range(0, num_tasks, 1, max(num_tasks, 1)).mapInArrow(
        generate_shards, ", ".join(f"{name} long" for name in columns)
    )


@dataclass(frozen=True)
class Mixture:
    """Result of `mix_sources`, available as blocks, whole documents or a report."""

    _docs: DataFrame
    _id_col: str
    _text_col: str
    _key: Column
    _laid: DataFrame
    _spans: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's id, `size`, words sampled (`taken`), and `source` with its `source_size` and `target`."""
        sampled_words = self._spans.groupBy("number").agg(
            F.sum("length").alias("taken")
        )
        return self._laid.join(sampled_words, "number", "left").select(
            F.col("key.id").alias(self._id_col),
            *("size", "source_size", "target"),
            F.expr("coalesce(taken, 0) AS taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with the block's `source`, `epoch`, `doc_ids` and `words`."""
        texts = self._docs.select(
            self._key.alias("key"), F.col(self._text_col).alias("text")
        ).dropDuplicates(["key"])
        span = F.struct("shard", "slot", "source", "epoch", "offset", "start", "length")
        return (
            self._spans.groupBy("number", "key")
            .agg(F.collect_list(span).alias("spans"))
            .join(texts, "key")
            .withColumn(
                "split",
                F.explode(
                    F.array(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
                ),
            )
            .selectExpr(
                "key.id",
                "inline(transform(spans, s -> struct(s AS s, slice(split, s.start + 1, s.length) AS words)))",
            )
            .groupBy("s.shard", "s.slot", "s.source", "s.epoch")
            .agg(
                F.expr("sort_array(collect_list(struct(s.offset, id, words))) AS parts")
            )
            .selectExpr(
                "shard",
                "slot",
                "source",
                "epoch",
                "parts.id AS doc_ids",
                "flatten(parts.words) AS words",
            )
        )

    def documents(self) -> DataFrame:
        """Return whole input rows, once for each time their middle word is sampled. Meets the targets in expectation."""
        midpoint_counts = (
            self._spans.filter("size div 2 BETWEEN start AND start + length - 1")
            .groupBy("number")
            .count()
        )
        return select_rows_by_key(
            self._docs,
            self._key,
            self._laid.join(midpoint_counts, "number", "left"),
            F.sum("count"),
        )


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix weighs at most {MAX_SOURCES} sources; group them more coarsely."
        )
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if len(source_weights) != len(names) or not np.all(
        np.isfinite(source_weights) & (source_weights >= 0)
    ):
        raise ValueError("Every source needs a finite weight of at least 0.")
    targets = capped_targets(sizes, source_weights, share * sizes.sum(), max_epochs)
    return sources.append_column("target", [targets]).append_column(
        "source_number", [np.arange(len(names))]
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Sample `share` times the corpus's word count by source weight, using each word at most `max_epochs` times.

    `weights` maps sources to weights (0 if absent), or is a function of the list of sources in code point order. Null
    is a valid source and sorts last. Each source contributes its target, rounded to a whole word. Null or empty texts
    have no words and are never sampled. Duplicate rows count as separate documents, ids may be null, other columns are
    ignored, and empty input gives an empty mixture. Very long texts span multiple blocks. The result is deterministic
    for the same rows and seed, regardless of partitioning.
    """
    if (
        share < 0
        or min(max_epochs, block_words, shard_blocks) < 1
        or not 0 <= seed < 2**32
    ):
        raise ValueError(
            "share must not be negative, seed must fit 32 bits, and the other numbers must be positive."
        )
    key = row_key(id_col, text_col, source_col)
    word_count = F.coalesce(
        F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = stage(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            key.alias("key"),
            F.col(source_col).cast("string").alias("source"),
            word_count.alias("size"),
        )
    )
    sources = _build_source_table(doc_sizes, weights, share, max_epochs)
    doc_offsets = add_cumulative_offsets(
        doc_sizes, "source", "size", F.xxhash64("key", F.lit(seed)), ["key", "number"]
    )
    doc_offsets = stage(
        join_on(
            doc_offsets,
            F.broadcast(docs.sparkSession.createDataFrame(sources)),
            ["source"],
        )
    )

    sizes = sources["source_size"].to_numpy()
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    block_range_expr = (
        f"sequence(before div {block_words}, (before + size - 1) div {block_words})"
    )
    spans = (
        doc_offsets.filter("size > 0")
        .withColumn("block", F.explode(F.expr(block_range_expr)))
        .join(
            _allocate_slots(
                docs.sparkSession, sizes, targets, block_words, shard_blocks, seed
            ),
            ["source_number", "block"],
        )
        .withColumn("offset", F.expr(f"greatest(before - block * {block_words}, 0)"))
        .withColumn("start", F.expr(f"greatest(block * {block_words} - before, 0)"))
        .withColumn("length", F.expr("least(size - start, words - offset)"))
        .filter("length > 0")
    )
    return Mixture(docs, id_col, text_col, key, doc_offsets, spans)
