"""Batch BM25 ranking of documents against many queries, using integer arithmetic.

Queries are broadcast in blocks of bounded size. For each block, a single scan of the documents builds postings for the
block's terms. Each task then scores its documents against all queries using a graph of shared partial sums (see
`query_sharing`), and only the top candidates for each query are shuffled.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegap.llm.batches import (
    TokenizedTexts,
    array_from_buffers,
    positions_in_runs,
    slice_batches,
    array_to_buffers,
    run_bounds,
    split_words,
    value_counts,
)
from tablegap.llm.query_sharing import build_sharing_graph
from tablegap.llm.rows import configure_arrow_batch_size, sanitize_text
from tablegap.plans.joins import join_on
from tablegap.plans.limits import ConfigurableLimit
from tablegap.plans.scans import RunningAggregate, top_k_per_key, add_running_aggregates
from tablegap.plans.staging import (
    LoopState,
    collect_scalar,
    stage,
    temporary_stages,
    union_all,
)

# Terms per collected and broadcast query block. Queries are never split, so a block may exceed this by one query.
MAX_QUERY_TERMS = ConfigurableLimit("spark.tablegap.queryTerms", 100_000)

_ACCUMULATORS_PER_TASK = 4_000_000

_SEPARATORS_AS_SPACES = np.array(
    [
        (
            byte
            if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
            else ord(" ")
        )
        for byte in range(256)
    ],
    np.uint8,
)


class Bm25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 90


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = array_to_buffers(texts)
    return split_words(
        array_from_buffers(_SEPARATORS_AS_SPACES[data], offsets, pa.string())
    )


def _to_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _stage_query_blocks(items: DataFrame) -> DataFrame:
    """Stage each `item` with a unique query id (`number`), its distinct `terms` and its `block`."""

    @F.arrow_udf("array<string>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        row_term_pairs = np.unique(words.rows << 32 | words.codes)
        return _to_list_array(
            row_term_pairs >> 32,
            words.distinct.take(row_term_pairs & 0xFFFFFFFF),
            len(texts),
        )

    tokenized = items.select(
        "item",
        distinct_terms("text").alias("terms"),
        F.monotonically_increasing_id().alias("number"),
    )
    with_totals = add_running_aggregates(
        stage(tokenized),
        [],
        ["number"],
        items.count(),
        upto=RunningAggregate("sum", "size(terms)"),
    )
    block_id = F.expr(f"(upto - size(terms)) div {MAX_QUERY_TERMS.of(items)}")
    return stage(with_totals.filter("size(terms) > 0").withColumn("block", block_id))


def _build_postings(texts: DataFrame, terms: pa.Array) -> DataFrame:
    """For each text with any tokens, return its `length`, the ids of the given `terms` in it, and their `counts`."""
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(terms)
    schema = StructType(
        [
            texts.schema["id"],
            *StructType.fromDDL("length long, terms array<int>, counts array<int>"),
        ]
    )

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, num_rows = split_terms(batch["text"]), len(batch)
            term_ids = (
                pc.index_in(words.distinct, broadcast_terms.value)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            row_term_pairs, counts = value_counts(
                words.rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0]
            )
            posting_arrays = [
                _to_list_array(row_term_pairs >> 32, values.astype(np.int32), num_rows)
                for values in (row_term_pairs & 0xFFFFFFFF, counts)
            ]
            yield pa.record_batch(
                [
                    batch["id"],
                    np.bincount(words.rows, minlength=num_rows),
                    *posting_arrays,
                ],
                names=schema.names,
            )

    return texts.mapInArrow(count_terms, schema).filter("length > 0")


def _select_top_k(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, document) indices of each query's top `k` scores that meet its threshold.

    Updates `thresholds` in place, raising each to the query's k-th highest score if that is greater.
    """
    if scores.shape[1] >= k:
        np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k], out=thresholds)
    query_idx, doc_idx = np.nonzero(scores >= thresholds[:, None])
    sort_order = np.lexsort((doc_idx, -scores[query_idx, doc_idx], query_idx))
    top_k = sort_order[positions_in_runs(np.diff(run_bounds(query_idx))) < k]
    return query_idx[top_k], doc_idx[top_k]


def _score_candidates(
    texts: DataFrame, block: pa.Table, k: int, bm25: Bm25Params
) -> DataFrame:
    """Return candidate documents (`id`, `score`) for each query `number` in the block: a superset of its top `k`."""
    term_lists = block["terms"].combine_chunks()
    query_ids = block["number"].to_numpy()
    terms = term_lists.flatten().dictionary_encode()
    postings = stage(_build_postings(texts, terms.dictionary))
    num_docs, total_length = postings.selectExpr(
        "count(*)", "coalesce(sum(length), 1)"
    ).first()
    idf_expr = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * count + 1)))"
    doc_counts = (
        postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    matched_term_ids, *stat_columns = (
        column.to_numpy()
        for column in doc_counts.selectExpr("term", "count", idf_expr).toArrow()
    )
    doc_freqs, idf = term_stats = np.zeros((2, len(terms.dictionary)), np.int64)
    term_stats[:, matched_term_ids] = stat_columns

    queries = pa.ListArray.from_arrays(term_lists.offsets, terms.indices).to_pylist()
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (build_sharing_graph(queries, doc_freqs / max(num_docs, 1)), idf)
    )
    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL("number long, score long")]
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, idf = broadcast_model.value
        thresholds = np.ones(graph.queries, np.int64)
        batch_size = _ACCUMULATORS_PER_TASK // graph.nodes + 1
        for batch in (
            input_batch.slice(start, batch_size)
            for input_batch in batches
            for start in range(0, len(input_batch), batch_size)
        ):
            batch = batch.sort_by("id")
            rows = pc.list_parent_indices(batch["terms"]).to_numpy()
            term_ids, term_freqs = (
                batch[name].flatten().to_numpy().astype(np.int64)
                for name in ("terms", "counts")
            )
            term_scores = idf[term_ids] * (
                10**9
                * term_freqs
                // (1000 * term_freqs + batch["damping"].to_numpy()[rows])
            )
            scores = graph.totals(rows, term_ids, term_scores, len(batch))
            query_idx, doc_idx = _select_top_k(scores, thresholds, k)
            yield pa.record_batch(
                [
                    batch["id"].take(doc_idx),
                    query_ids[query_idx],
                    scores[query_idx, doc_idx],
                ],
                names=schema.names,
            )

    relative_length = f"(cast(length AS decimal(12, 0)) * {bm25.b_percent * num_docs}) div {total_length}"
    length_norm = F.expr(
        f"{bm25.k1_tenths} * ({100 - bm25.b_percent} + {relative_length}) AS damping"
    )
    return postings.select("id", "terms", "counts", length_norm).mapInArrow(
        score_batches, schema
    )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top `k` documents for each item's text as item id, 1-based `rank`, document id and `score`.

    The score is approximately 10**9 times BM25 without the (k1 + 1) factor, summed over the item's distinct terms. Only
    positive scores are returned, so an item may have fewer than `k` rows. Empty input produces an empty result. Ties
    are broken by ascending document id, nulls last.

    Texts are never truncated. Null or empty texts have no terms, and documents without terms are excluded from corpus
    statistics. Neither items nor documents are deduplicated: duplicate rows and rows with null or duplicate ids are
    counted and ranked independently. All other columns are dropped.
    """
    if k < 1 or bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            "k must be positive, k1 not negative, and b between 0 and 100 percent."
        )
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    queries = _stage_query_blocks(
        items.select(
            F.col(item_col).alias("item"), sanitize_text(text_col).alias("text")
        )
    )
    block_results = [
        texts.limit(0).selectExpr("id", "0L AS number", "0L AS score", "0 AS place")
    ]
    for block_id in range(collect_scalar(queries, "coalesce(max(block) + 1, 0)")):
        if (
            block := queries.filter(f"block = {block_id}")
            .select("number", "terms")
            .toArrow()
        ):
            top_k_state = LoopState()
            with temporary_stages():
                candidates = _score_candidates(texts, block, k, bm25)
                block_results.append(
                    top_k_state.save(
                        top_k_per_key(
                            candidates,
                            ["number"],
                            [F.desc("score"), F.asc_nulls_last("id")],
                            k,
                        )
                    )
                )
    results = join_on(union_all(block_results), queries, ["number"])
    return results.select("item", "place", "id", "score").toDF(
        item_col, "rank", id_col, "score"
    )
