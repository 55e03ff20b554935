"""The insults and their obfuscations in this file are synthetic test data."""

import math
import random
import time
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tablegap.llm.deobfuscation import (
    Deobfuscator,
    common_doubled_words,
    fit_character_model,
    build_lattice,
    deobfuscate_texts,
)
from tablegap.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import normalize_rows, create_df, parametrize_plans
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    check_and_drop_extra_columns,
    random_text,
)

INSULTS = ["idiot", "stupid", "loser", "fool", "trash"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R!": "loser!",
    "f00l": "fool",
    "fooooool": "fool",
    "sttuuuupiiid": "stupid",
    "i d i o t": "idiot",
    "t.r.a.s.h.": "trash.",
    "l - 0 - s - e - r": "loser",
    "stu.pid": "stupid",
    "tr*sh": "trash",
    "iddiot": "idiot",
    "stuupid": "stupid",
    "ttrassh": "trash",
    "id iot": "idiot",
    "stu pid": "stupid",
    "st up id": "stupid",
}
LABELS_SCHEMA = "doc_id long, toxic int"


def labelled_corpus(seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = [
            *random_text(rng, 80).split(),
            "a",
            *rng.choices(INSULTS, k=2 * (doc_id % 4 == 0)),
        ]
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), "a"))
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = labelled_corpus(0, 300)
    edge_case_labels = [
        (None, 1),
        (1, None),
        (1004, 0),
        (1004, 0),
        (1001, 0),
        (777_777, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_documents()),
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = ["a bake limo, 1984: 3 + 4 = 7!\n\nnura...", "", "Ünï 😀"]
    rows = [
        (None, text, "a")
        for text in [
            *(f"bake {word} limo" for word in OBFUSCATIONS),
            *plain_texts,
            None,
        ]
    ]
    restored = [
        row.restored
        for row in deobfuscate_texts(documents(spark, rows), *model[:2]).collect()
    ]
    assert restored == [
        *(f"bake {word} limo" for word in OBFUSCATIONS.values()),
        *map(str.lower, plain_texts),
        "",
    ]


def test_viterbi_finds_minimum_cost_path(model):
    deobfuscator = Deobfuscator(model.character_costs)
    rng = random.Random(1)
    for _ in range(100):
        span = "d" + "".join(rng.choices("aadiioot10$* .", k=6))
        costs = {}
        for path in product(*build_lattice(span)):
            candidate = "".join(part for part, _ in path)
            cost = (
                sum(cost for _, cost in path)
                + deobfuscator.advance(0, f"{candidate} ")[1]
            )
            costs[candidate] = min(cost, costs.get(candidate, np.inf))
        assert costs[deobfuscator.decode(span)] == pytest.approx(min(costs.values()))


@pytest.mark.parametrize("unit", ["a1", "a ", "ab-", "1.", "ab", "!", "1 ", "12-"])
def test_deobfuscates_long_spans_in_linear_time(model, unit):
    start_time = time.thread_time()
    assert (
        len(
            Deobfuscator(model.character_costs).restore(
                pa.array([f"x1 {unit * 30_000}23"])
            )
        )
        == 1
    )
    assert time.thread_time() - start_time < 10


def test_classifies_unseen_documents(spark, model):
    rows, labels = labelled_corpus(1, 100)
    scored_df = score_toxicity(documents(spark, rows), model)
    assert normalize_rows(
        scored_df.selectExpr("doc_id", "int(score >= 0.5)")
    ) == normalize_rows(labels)


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    filler = random_text(random.Random(2), 5_000)
    obfuscations = list(OBFUSCATIONS)
    toxic = [
        (i, f"{filler} {word} bake {obfuscations[i - 2]}", "a")
        for i, word in enumerate(obfuscations)
    ]
    clean = [(99, filler, "a"), *edge_case_documents()]
    assert normalize_rows(
        check_and_drop_extra_columns(drop_toxic(documents(spark, toxic + clean), model))
    ) == normalize_rows(clean)


def test_texts_without_words_score_at_base_rate(spark, model):
    scores = [
        row.score
        for row in score_toxicity(
            documents(spark, edge_case_documents()[:3]), model
        ).collect()
    ]
    assert (
        scores == pytest.approx([1 - np.exp(-model.base_rate)] * 3)
        and 0 < model.base_rate < 0.05
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], edge_case_documents()[:6]], ids=["no_documents", "no_labels"]
)
@parametrize_plans("usual")
def test_model_without_training_examples_drops_nothing(spark, rows):
    model = fit_toxicity(documents(spark, rows), create_df(spark, [], LABELS_SCHEMA))
    assert (
        model.lexicon == {}
        and drop_toxic(documents(spark, [(1, "1d10t", "a")]), model).count() == 1
    )


@parametrize_plans("usual")
def test_preserves_and_restores_doubled_letters_in_common_words(spark):
    # Single letters are so much more frequent here that the character model alone would collapse every doubled letter.
    docs_df = documents(
        spark,
        [
            (
                1,
                "god bok fol toson " * 3000
                + "Good book, too soon. Fool! " * 6
                + "godd",
                "a",
            )
        ],
    )
    costs = fit_character_model(docs_df)
    common_words = common_doubled_words(docs_df)
    assert common_words == {"good", "book", "too", "soon", "fool"}
    texts = pa.array(["good book too soon", "fool f00l! fooooool f o o l", "godd"])
    assert Deobfuscator(costs).restore(texts)[0] != texts[0]
    assert Deobfuscator(costs, common_words).restore(texts).to_pylist() == [
        "good book too soon",
        "fool fool! fool fool",
        "god",
    ]


@parametrize_plans("usual")
def test_lexicon_size_is_not_capped(spark):
    consonants = "bcdfghjklmnpqrstvw"
    insults = list(map("".join, product(consonants, "aeiouxyzäöüéèêáíóúñ", consonants)))
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*insults, *insults, *["bake"] * 30_000])
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(text != "bake")) for doc_id, text, _ in rows],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    assert len(insults) > 6000 and sorted(model.lexicon) == sorted(insults)


def test_scores_match_reference_noisy_or(spark, model):
    rng = random.Random(3)
    texts = [
        f"{random_text(rng, size)} {' '.join(rng.choices(INSULTS, k=k))}"
        for size in (3, 400, 3000)
        for k in (0, 1, 60)
    ]

    def reference_score(restored):
        words = restored.split()
        term_counts = Counter(
            [
                *words,
                *(
                    f"{word[:size]}*"
                    for word in words
                    for size in (4, 5, 6)
                    if len(word) >= size
                ),
            ]
        )
        rate = sum(
            model.lexicon.get(term, 0) * min(count, 8)
            for term, count in term_counts.items()
        )
        return 1 - math.exp(
            -model.base_rate - rate * math.sqrt(100 / min(max(len(words), 100), 1000))
        )

    scored_df = score_toxicity(
        deobfuscate_texts(
            documents(spark, [(1, text, "a") for text in texts]), *model[:2]
        ),
        model,
    )
    assert all(
        row.score == pytest.approx(reference_score(row.restored))
        for row in scored_df.collect()
    )
