import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablegap.llm.lexical_search import Bm25Params, search_documents
from tablegap.llm.query_sharing import build_sharing_graph
from tests.helpers import normalize_rows, create_df, parametrize_plans, settings
from tests.llm.corpora import (
    documents,
    nulls_last_key,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_bm25_ranking(docs, items, k=10, k1=8, b=90):
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text, _ in docs
        if (term_freqs := Counter(extract_terms(text)))
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def compute_score(query_terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    for item_id, text in items:
        query_terms = set(extract_terms(text))
        scored = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := compute_score(query_terms, term_freqs))
        ]
        scored.sort(key=lambda row: (-row[1], nulls_last_key(row[0])))
        yield from ((item_id, rank, *row) for rank, row in enumerate(scored[:k], 1))


def create_item_table(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "item_id long, text string"))


def random_queries(rng, num_queries, num_terms):
    density = 1 / (1 + np.arange(num_terms)) ** 0.7
    return [
        np.flatnonzero(rng.random(num_terms) < density).tolist()
        for _ in range(num_queries)
    ], density


@pytest.mark.parametrize("count", [1, 2, 30, 200])
def test_sharing_graph_sums_each_query_term_exactly_once(count):
    queries, density = random_queries(np.random.default_rng(count), count, 300)
    queries += [queries[0], queries[0][:3], []]
    # Document t contains only term t.
    ids = np.arange(300)
    totals = build_sharing_graph(queries, density).totals(ids, ids, ids + 1, 300)
    assert totals.tolist() == [
        [(term + 1) * (term in query) for term in range(300)] for query in queries
    ]


def test_shared_term_sets_are_summed_once_and_can_be_nested():
    queries, density = random_queries(np.random.default_rng(0), 200, 300)
    graph = build_sharing_graph(queries, density)
    unshared_cost = sum(density[query].sum() for query in queries)
    shared_cost = np.diff(graph.first_reader) @ density
    assert shared_cost < unshared_cost / 5 and len(graph.steps) < sum(
        (density[query] > 0.05).sum() for query in queries
    )
    assert any(target_node >= graph.queries for target_node, _ in graph.steps)

    graph = build_sharing_graph(
        [[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 2]], np.full(5, 0.5)
    )
    assert graph.readers.tolist() == [3, 3, 3, 0, 1] and sorted(graph.steps) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]


@pytest.mark.parametrize("block_terms", [100_000, 250])
@parametrize_plans("usual")
def test_ranking_matches_brute_force_on_edge_cases(spark, block_terms):
    rng = random.Random(1)
    docs = [
        (i, random_text(rng, rng.randint(1, 200)), "a") for i in range(120)
    ] + edge_case_documents()
    docs += [(900 - i, docs[0][1], "copies") for i in range(60)] + [
        (950, "a_b-C9,ÉÉ\x7fz`y{x@", "a")
    ]
    items = [(i, random_text(rng, rng.randint(1, 40))) for i in range(20)]
    items += [
        items[0],
        (0, "ba ba BA"),
        (30, docs[0][1]),
        (31, "A B c9 éé"),
        (32, "unheard"),
        (33, "?!"),
    ]
    items += [row[:2] for row in edge_case_documents()]
    conf = {
        "spark.tablegap.queryTerms": block_terms,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
    }
    with settings(spark, conf):
        result_df = search_documents(
            documents(spark, docs).repartition(2), create_item_table(spark, items)
        )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert normalize_rows(result_df) == normalize_rows(
        reference_bm25_ranking(docs, items)
    )


@parametrize_plans("usual")
def test_custom_bm25_params_and_zero_idf_terms(spark):
    docs = [(i, "all " * (1 + i % 3) + f"w{i % 50}", "a") for i in range(600)]
    items = [(1, "all"), (2, "all w7")]
    hits = search_documents(
        documents(spark, docs), create_item_table(spark, items), 3, Bm25Params(12, 75)
    ).collect()
    assert normalize_rows(hits) == normalize_rows(
        reference_bm25_ranking(docs, items, 3, 12, 75)
    ) and {row.item_id for row in hits} == {2}


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a", "s")], []), ([(1, "...", "s")], [(1, "a")])],
)
@parametrize_plans("usual")
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert (
        search_documents(
            documents(spark, docs), create_item_table(spark, items)
        ).collect()
        == []
    )
