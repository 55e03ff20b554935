import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablegap.llm.mixing import (
    _mix_bits,
    capped_targets,
    draw_counts,
    mix_sources,
    permute,
)
from tablegap.llm.rows import row_key
from tests.helpers import normalize_rows, collect_by_key, parametrize_plans
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    check_and_drop_extra_columns,
    words_of,
)

WEIGHTS = {"big": 1, "mid": 2, "small": 5, None: 1}


def numbered_corpus():
    """Build a corpus in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = (
        ["big"] * 300
        + ["mid"] * 90
        + ["small"] * 10
        + [None] * 60
        + ["unweighted"] * 10
    )
    texts = (
        " ".join(f"{doc_id}.{position}" for position in range(rng.randint(0, 30)))
        for doc_id in range(len(sources))
    )
    return list(zip(range(len(sources)), texts, sources))


def test_redistributes_shortfall_from_capped_sources():
    assert capped_targets(
        np.array([2, 10, 88]), np.array([5.0, 2, 1]), 100, 3
    ).tolist() == [6, 30, 64]
    assert capped_targets(
        np.array([0, 10, 90]), np.array([5.0, 2, 0]), 100, 3
    ).tolist() == [0, 30, 0]


@settings(deadline=None)
@given(st.integers(1, 300), st.integers(0, 2**40))
def test_every_key_produces_a_valid_permutation(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key))
    ) == list(range(size))


def test_permutations_are_uncorrelated():
    first, second = (
        permute(np.arange(5000), np.full(5000, 5000), np.full(5000, key))
        for key in (1, 1000)
    )
    assert (
        np.abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.06
    )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([500_000, 250_000, 250_001, 0])
    counts = np.array([counts for _, counts in draw_counts(quotas, 1000, [1])])
    assert np.array_equal(counts.sum(axis=0), quotas) and set(
        counts[:-1].sum(axis=1)
    ) == {1000}
    assert counts[:900, 0].std() == pytest.approx((1000 * 0.5 * 0.5) ** 0.5, rel=0.1)


@parametrize_plans("usual", "split")
def test_blocks_meet_targets_and_sample_words_evenly(spark):
    rows = numbered_corpus()
    mixture = mix_sources(
        documents(spark, rows), WEIGHTS, block_words=8, shard_blocks=3
    )
    report = collect_by_key(mixture.report(), "source")
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)

    assert sorted(3 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert len(blocks) > 3 * 256
    assert sum(len(block.words) != 8 for block in blocks) <= 3 * len(WEIGHTS)
    assert sum(
        source_rows[0].target for source_rows in report.values()
    ) == pytest.approx(sum(len(row[1].split()) for row in rows))
    assert (
        report["small"][0].target == 3 * report["small"][0].source_size
        and report["unweighted"][0].target == 0
    )
    assert report["mid"][0].target == pytest.approx(2 * report["big"][0].target)
    for source_rows in report.values():
        epochs = source_rows[0].target / source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        for row in source_rows:
            counts = [word_counts[word] for word in rows[row.doc_id][1].split()]
            assert (row.size, row.taken) == (len(counts), sum(counts)) and all(
                abs(n - epochs) < 1 for n in counts
            )


def expected_three_epoch_order(words, source_index, block_words):
    """Return a source's words in sampling order: per epoch, reshuffled full blocks, then the remainder."""
    num_blocks, stream = len(words) // block_words, []
    for epoch in range(3):
        key = _mix_bits(
            _mix_bits(np.full(num_blocks, source_index, np.uint64)) + np.uint64(epoch)
        )
        for block in permute(
            np.arange(num_blocks), np.full(num_blocks, num_blocks), key
        ).tolist():
            stream += words[block * block_words : (block + 1) * block_words]
        stream += words[num_blocks * block_words :]
    return stream


@parametrize_plans("usual")
def test_sampled_word_counts_match_sequential_reference(spark):
    rows = numbered_corpus()
    docs_df = documents(spark, rows)
    report = (
        mix_sources(docs_df, WEIGHTS, block_words=8, shard_blocks=3).report().collect()
    )
    ordered_docs = docs_df.orderBy(
        F.xxhash64(row_key("doc_id", "text", "source"), F.lit(0))
    ).collect()
    targets = {row.source: row.target for row in report}
    expected_counts = Counter()
    for source_index, source in enumerate(
        sorted(targets, key=lambda name: (name is None, name))
    ):
        word_doc_ids = [
            doc.doc_id
            for doc in ordered_docs
            if doc.source == source
            for _ in doc.text.split()
        ]
        expected_counts.update(
            expected_three_epoch_order(word_doc_ids, source_index, 8)[
                : round(targets[source])
            ]
        )
    assert {row.doc_id: row.taken for row in report} == {
        doc_id: expected_counts[doc_id] for doc_id, *_ in rows
    }


@parametrize_plans("usual")
def test_document_sampling_approximates_targets_and_is_deterministic(spark):
    rows = numbered_corpus()
    mixture = mix_sources(documents(spark, rows), WEIGHTS, block_words=64)
    sampled = check_and_drop_extra_columns(mixture.documents())
    assert set(sampled) <= set(rows) and max(Counter(sampled).values()) == 3
    for source, [row, *_] in collect_by_key(mixture.report(), "source").items():
        assert sum(
            len(text.split()) for _, text, doc_source in sampled if doc_source == source
        ) == pytest.approx(row.target, rel=0.1)

    shuffled_df = documents(spark, rows[::-1]).repartition(7)
    assert normalize_rows(
        mix_sources(shuffled_df, WEIGHTS, block_words=64).report()
    ) == normalize_rows(mixture.report())
    assert normalize_rows(
        mix_sources(shuffled_df, WEIGHTS, block_words=64, seed=1).report()
    ) != normalize_rows(mixture.report())


@pytest.mark.parametrize(
    "rows",
    [edge_case_documents(), edge_case_documents()[:3], []],
    ids=["odd", "no_words", "empty"],
)
@parametrize_plans("usual")
def test_two_full_epochs_sample_every_row_twice(spark, rows):
    mixture = mix_sources(
        documents(spark, rows),
        lambda sources: [1] * len(sources),
        share=2,
        max_epochs=2,
    )
    sizes = [(doc_id, len(words_of(text))) for doc_id, text, _ in rows]
    assert normalize_rows(
        mixture.report().select("doc_id", "size", "taken")
    ) == normalize_rows((i, size, 2 * size) for i, size in sizes)
    assert normalize_rows(
        check_and_drop_extra_columns(mixture.documents())
    ) == normalize_rows(2 * [row for row in rows if words_of(row[1])])
    words = [
        word for row in rows for word in re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
    ]
    assert Counter(
        word for block in mixture.blocks().collect() for word in block.words
    ) == Counter(2 * words)
