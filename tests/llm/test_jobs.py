"""End-to-end tests for the built-in corpus jobs, run against the test tables."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from concurrent.futures import Future
from itertools import cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tablegap.llm import jobs, sql
from tablegap.llm.__main__ import main
from tablegap.llm.fingerprints import fingerprint_bytes
from tests.helpers import normalize_rows
from tests.llm.corpora import words_of
from tests.llm.test_byte_pairs import library_encoding
from tests.llm.test_licences import brute_force_licence_match
from tests.llm.test_near_dedup import expected_groups
from tests.llm.test_packing import check_sequences, expected_pieces
from tests.llm.test_vector_codes import brute_force_quantise


def parametrize_job(job):
    return pytest.mark.parametrize("corpus_job", [job], ids=[job.__name__])


@pytest.fixture(scope="module")
def started(request, spark, data_dir, threads) -> dict[object, Future]:
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_jobs = [
        spec.params["corpus_job"]
        for spec in callspecs
        if spec and "corpus_job" in spec.params
    ]
    return {
        job: threads.submit(lambda job=job: job(spark.newSession(), data_dir).collect())
        for job in selected_jobs
    }


@pytest.fixture
def result(corpus_job, started):
    return started[corpus_job].result()


@pytest.fixture(scope="module")
def docs(data_dir):
    table = pq.read_table(
        os.path.join(data_dir, "documents.parquet"),
        columns=["doc_id", "text", "source"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="module")
def query(data_dir):
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "labels",
            "pages",
            "conversations",
            "benchmark",
            "embeddings",
        ):
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        yield lambda statement: connection.sql(statement).fetchall()


@parametrize_job(jobs.document_licences)
def test_licences(result, docs):
    assert normalize_rows(result) == normalize_rows(
        (doc_id, *brute_force_licence_match(text or "", 0.75))
        for doc_id, text, _ in docs
    )
    ids_with_notice = {
        i
        for i, text, _ in docs
        if "icense" in (text or "") or "All rights reserved" in (text or "")
    }
    assert {row.doc_id for row in result if row.licence} == ids_with_notice


@parametrize_job(jobs.document_perplexity)
def test_perplexity(result, query):
    assert sorted(row[:6] for row in result) == list(
        map(pytest.approx, sorted(query(sql.UNIGRAM_SCORES)))
    )
    held_out = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@parametrize_job(jobs.document_toxicity)
def test_toxicity(result, docs, query):
    assert normalize_rows(row[:2] for row in result) == normalize_rows(
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i, _, _ in docs
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    labels = dict(query("SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"))
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in result if row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


@parametrize_job(jobs.exact_duplicates)
def test_exact_duplicates(result, query):
    assert normalize_rows(result) == normalize_rows(query(sql.EXACT_DUPLICATES))


@parametrize_job(jobs.packed_pieces)
def test_packing(result, docs):
    pieces = expected_pieces(docs, jobs.TOKENIZER, 1024)
    assert normalize_rows(row[:5] for row in result) == normalize_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    min_sequences = max(
        sum(row.length for row in result) / 1024,
        sum(row.length > 512 for row in result),
    )
    assert check_sequences(result, 1024) <= 1.03 * min_sequences


@parametrize_job(jobs.chat_windows)
def test_chat_windows(result, query):
    loss_texts = [
        (row.conv_id, row.text[start : start + length])
        for row in result
        for start, length in row.loss_spans
    ]
    assert normalize_rows(loss_texts) == normalize_rows(
        query(
            "SELECT conv_id, coalesce(text, '') FROM conversations WHERE role = 'assistant'"
        )
    )


def test_fingerprints_cli(spark, data_dir, tmp_path, docs):
    main(["document_fingerprints", data_dir, str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert normalize_rows(result_df) == normalize_rows(
        (doc_id, fingerprint_bytes((text or "").encode())) for doc_id, text, _ in docs
    )


@parametrize_job(jobs.near_duplicates)
def test_near_duplicates(result, docs):
    assert normalize_rows(result) == expected_groups(docs)


@parametrize_job(jobs.url_verdicts)
def test_urls(result, query):
    assert normalize_rows(
        (*row[:4], row.rule and row.verdict) for row in result
    ) == normalize_rows(query(sql.URL_RULE_VERDICTS))
    assert all(
        (row.verdict == "block") == (row.purity >= 0.8)
        for row in result
        if not row.rule
    )


@parametrize_job(jobs.source_mix)
def test_source_mix(result, docs):
    sizes = [(doc_id, len(words_of(text)), source) for doc_id, text, source in docs]
    assert normalize_rows(
        (row.doc_id, row.size, row.source) for row in result
    ) == normalize_rows(sizes)
    by_source = defaultdict(list)
    for row in sorted(result, key=lambda row: (row.source is None, row.source)):
        by_source[row.source, row.source_size, row.target].append(row)
    scale = max(
        target / weight for (_, _, target), weight in zip(by_source, cycle([5, 2, 1]))
    )
    for ((_, size, target), rows), weight in zip(by_source.items(), cycle([5, 2, 1])):
        assert size == sum(row.size for row in rows) and target == pytest.approx(
            min(scale * weight, 3 * size)
        )
        assert sum(row.taken for row in rows) == round(target) and all(
            row.taken <= 3 * row.size for row in rows
        )
    assert sum(target for _, _, target in by_source) == pytest.approx(
        sum(row.size for row in result)
    )


@parametrize_job(jobs.embedding_codes)
def test_embedding_codes(result, query):
    codebook, encoded = brute_force_quantise(
        query("SELECT vec_id, embedding, label FROM embeddings")
    )
    digest = hashlib.sha256(",".join(map(str, codebook.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for _, label, _, error in encoded:
        error_by_label[label] += error
    assert normalize_rows(result) == normalize_rows(
        (i, code.hex(), error, error_by_label[label], digest)
        for i, label, code, error in encoded
    )


@parametrize_job(jobs.benchmark_search)
def test_benchmark_search(result, query):
    assert result and normalize_rows(result) == normalize_rows(
        query(sql.BENCHMARK_SEARCH)
    )


@parametrize_job(jobs.token_round_trip)
def test_token_round_trip(result, docs):
    def summarise_encoding(text):
        token_ids = np.array(library_encoding(jobs.RANKS).encode_ordinary(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert normalize_rows(result) == normalize_rows(
        (doc_id, *summarise_encoding(text or "")) for doc_id, text, _ in docs
    )
