import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tablegap.llm.class_model import suffix_buckets, fit_class_model, score_texts
from tablegap.llm.word_classes import (
    Sharding,
    cluster_units,
    count_contexts,
    log_likelihood,
    merge_contexts,
    move_gains,
)
from tests.helpers import parametrize_plans, settings
from tests.llm.corpora import documents, edge_case_documents, words_of

# Synthetic grammar: each sentence is an article, adjective, noun and verb, in that order.
WORD_CLASSES = [
    ["the", "a", "this"],
    ["red", "old", "big", "shy"],
    ["cat", "dog", "owl", "elk", "fox"],
    ["runs", "naps"],
]


def random_sentences(rng, n_sentences):
    return " ".join(
        rng.choice(class_words)
        for _ in range(n_sentences)
        for class_words in WORD_CLASSES
    )


def test_move_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    stream = np.r_[0, rng.integers(0, 9, 300), 0]
    unit_to_class = rng.integers(0, 4, 9)

    def count_class_bigrams(classes):
        matrix = np.zeros((4, 4))
        np.add.at(matrix, (classes[stream[:-1]], classes[stream[1:]]), 1)
        return matrix

    for unit in range(9):
        successor_counts = np.bincount(
            unit_to_class[stream[1:][stream[:-1] == unit]], minlength=4
        ).astype(float)
        predecessor_counts = np.bincount(
            unit_to_class[stream[:-1][stream[1:] == unit]], minlength=4
        ).astype(float)
        n_self_loops = np.sum((stream[:-1] == unit) & (stream[1:] == unit))
        move_log_likelihoods = [
            log_likelihood(
                count_class_bigrams(
                    np.where(np.arange(9) == unit, target, unit_to_class)
                )
            )
            for target in range(4)
        ]
        gains = move_gains(
            count_class_bigrams(unit_to_class),
            unit_to_class[unit],
            successor_counts,
            predecessor_counts,
            n_self_loops,
        )
        assert gains == pytest.approx(
            np.array(move_log_likelihoods)
            - log_likelihood(count_class_bigrams(unit_to_class)),
            abs=1e-8,
        )


@pytest.mark.parametrize("shards", [1, 5])
@parametrize_plans("usual")
def test_exchange_clustering_converges_to_local_optimum(spark, shards):
    stream = np.r_[0, np.cumsum(np.random.default_rng(1).integers(0, 4, 300)) % 11, 0]
    sharding = Sharding(12, shards)
    streams = [stream, stream, np.r_[0, 3, 3, 0]]
    batches = [
        batch
        for subset in (streams[:1], streams[1:])
        for batch in count_contexts(subset, sharding)
    ]
    contexts = merge_contexts(
        spark.createDataFrame(pa.Table.from_batches(batches)), sharding
    )
    assignments_df, bigrams = cluster_units(contexts, sharding, classes=4, tolerance=0)
    unit_to_class = np.array(
        [word_class for _, word_class in sorted(assignments_df.collect())]
    )

    def count_class_bigrams(classes):
        matrix = np.zeros((4, 4))
        for units in streams:
            np.add.at(matrix, (classes[units[:-1]], classes[units[1:]]), 1)
        return matrix

    assert np.array_equal(bigrams, count_class_bigrams(unit_to_class))
    assert log_likelihood(bigrams) > log_likelihood(
        count_class_bigrams(np.arange(12).clip(max=3))
    )
    candidate_assignments = [
        np.where(np.arange(12) == unit, target, unit_to_class)
        for unit in range(1, 12)
        for target in (1, 2, 3)
    ]
    assert max(
        log_likelihood(count_class_bigrams(classes))
        for classes in candidate_assignments
    ) == pytest.approx(log_likelihood(bigrams))


@parametrize_plans("usual")
def test_model_learns_parts_of_speech_and_generalizes_to_unseen_text(spark):
    rng = random.Random(3)
    train_df = documents(
        spark, [(doc_id, random_sentences(rng, 12), "a") for doc_id in range(60)]
    )
    # The five most frequent words (verbs and articles) each seed a class and stay in it, leaving two classes for the rest.
    model = fit_class_model(train_df, classes=8, endings=3)
    word_to_class = {row.word: row.word_class for row in model.vocabulary.collect()}
    classes = [
        {word_to_class[word] for word in class_words} for class_words in WORD_CLASSES
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))

    grammatical_text = random_sentences(rng, 12)
    shuffled_text = " ".join(rng.sample(grammatical_text.split(), 48))
    scores = sorted(
        score_texts(
            documents(spark, [(0, grammatical_text, "a"), (1, shuffled_text, "a")]),
            model,
        ).collect()
    )
    assert scores[0].perplexity < 4 and scores[1].perplexity > 50
    assert scores[1].score < scores[1].base_score == pytest.approx(scores[0].base_score)


@pytest.mark.parametrize("block_words", [8, 3_000_000])
@parametrize_plans("usual")
def test_scores_match_brute_force_reference(spark, block_words):
    train_rows = edge_case_documents()
    eval_rows = [*train_rows, (1, "never SEEN ba ke", "a")]
    with settings(
        spark,
        {
            "spark.tablegap.blockWords": block_words,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
        },
    ):
        model = fit_class_model(documents(spark, train_rows), classes=5, endings=7)
        actual = score_texts(documents(spark, eval_rows), model).collect()

    words = sorted({word for _, text, _ in eval_rows for word in words_of(text)})
    word_to_class = {
        None: 0,
        **dict(
            zip(
                words,
                model.class_of_ending[suffix_buckets(pa.array(words), 7)].tolist(),
            )
        ),
    }
    word_to_class |= {
        word: word_class
        for word, count, word_class in model.vocabulary.collect()
        if count >= 20
    }
    token_counts = Counter(
        token for _, text, _ in train_rows for token in [*words_of(text), None]
    )
    bigram_counts = Counter(
        (word_to_class[a], word_to_class[b])
        for _, text, _ in train_rows
        for a, b in pairwise([None, *words_of(text), None])
    )
    assert {
        index: count for index, count in np.ndenumerate(model.bigrams) if count
    } == bigram_counts
    emission_totals = model.emission_totals()
    transitions = model.transitions()
    expected_totals = [
        sum(
            count + 1
            for token, count in token_counts.items()
            if word_to_class[token] == c
        )
        + (c > 0)
        for c in range(5)
    ]
    assert emission_totals.tolist() == expected_totals and transitions.sum(
        axis=1
    ) == pytest.approx(1)

    def compute_expected_row(doc_id, text):
        tokens = [*words_of(text), None]
        base_score = sum(
            math.log10((token_counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(
                transitions[word_to_class[a], word_to_class[b]]
                * (token_counts[b] + 1)
                / emission_totals[word_to_class[b]]
            )
            for a, b in pairwise([None, *tokens])
        )
        return (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    smoothed_total = token_counts.total() + len(token_counts) + 1
    expected = sorted(
        (compute_expected_row(doc_id, text) for doc_id, text, _ in eval_rows),
        key=lambda row: repr(row[:2]),
    )
    assert model.train_tokens == token_counts.total()
    assert [
        tuple(row) for row in sorted(actual, key=lambda row: repr(row[:2]))
    ] == list(map(pytest.approx, expected))


@parametrize_plans("usual")
def test_clusters_all_frequent_words_by_context_in_large_vocabulary(spark):
    # The synthetic words share a suffix, so only context distinguishes the two groups.
    words_by_context = {
        context: [f"{i}{context}ing" for i in range(8_500)] for context in ("the", "is")
    }
    texts = [
        " ".join(f"{context} {word}" for word in words)
        for context, words in words_by_context.items()
    ]
    model = fit_class_model(
        documents(spark, [(1, text, "a") for text in texts * 20]), classes=8
    )
    word_to_class = {row.word: row.word_class for row in model.vocabulary.collect()}
    assert not {word_to_class[word] for word in words_by_context["the"]} & {
        word_to_class[word] for word in words_by_context["is"]
    }
    assert len(word_to_class) == 17_002


@parametrize_plans("usual")
def test_classes_and_scores_match_with_and_without_broadcast(spark):
    rng = random.Random(4)
    train_rows = [
        (doc_id, f"{random_sentences(rng, 6)} {'long' * 20} rare{doc_id} a", "a")
        for doc_id in range(40)
    ]
    eval_df = documents(
        spark,
        [*train_rows, (40, None, "a"), (41, "owl unseen fox elk", "a"), (42, "", "a")],
    )

    def fit_and_score(row_limit):
        limits = {
            f"spark.tablegap.{name}": row_limit
            for name in ("broadcastUnits", "narrowRows")
        }
        with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
            model = fit_class_model(
                documents(spark, train_rows), classes=8, tolerance=0.5, endings=3
            )
        assert model.vocabulary.filter("count >= 20").count() == 1 + sum(
            map(len, WORD_CLASSES)
        )
        assert model.train_tokens == sum(
            len(words_of(text)) + 1 for _, text, _ in train_rows
        )
        return (
            model,
            sorted(model.vocabulary.collect()),
            sorted(score_texts(eval_df, model).collect()),
        )

    (join_model, join_vocab, join_scores), (
        broadcast_model,
        broadcast_vocab,
        broadcast_scores,
    ) = fit_and_score(3), fit_and_score(1000)
    assert join_vocab == broadcast_vocab and np.array_equal(
        join_model.bigrams, broadcast_model.bigrams
    )
    assert np.array(join_scores) == pytest.approx(np.array(broadcast_scores))
    stats_by_word = {
        None: (len(train_rows), 0),
        **{word: (count, word_class) for word, count, word_class in broadcast_vocab},
    }
    transition_weights = (
        broadcast_model.transitions() / broadcast_model.emission_totals()
    )
    for row, (_, text, _) in zip(join_scores, train_rows):
        token_stats = [stats_by_word[token] for token in [None, *words_of(text), None]]
        assert row.score == pytest.approx(
            sum(
                math.log10(transition_weights[a, b] * (n + 1))
                for (_, a), (n, b) in pairwise(token_stats)
            )
        )


@parametrize_plans("usual")
def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_class_model(documents(spark, []))
    [row] = score_texts(documents(spark, [(1, "two words", "a")]), model).collect()
    assert (model.train_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    ) and row.score < 0
    assert score_texts(documents(spark, []), model).collect() == []
