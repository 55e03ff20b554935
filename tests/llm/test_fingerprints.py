import random
import string

import pytest

from tablegap.llm.fingerprints import (
    compare_with_next,
    fingerprint,
    fingerprint_bytes,
    fingerprint_similarity,
)
from tests.helpers import normalize_rows, create_df, parametrize_plans
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
)

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def reference_signature(data, block_size):
    window, chunk_hash, signature = 2**64 - 1, 0, ""
    for position, byte in enumerate(data, 1):
        window = window >> 8 | byte << 56 | 0xFF
        rolling_hash = (window ^ window >> 29) * 0x9E3779B97F4A7C15 % 2**64
        chunk_hash += rolling_hash ^ rolling_hash >> 32
        if rolling_hash < 2**64 // block_size or position == len(data):
            chunk_hash, signature = (
                0,
                signature
                + BASE64_ALPHABET[chunk_hash * 0xBF58476D1CE4E5B9 % 2**64 >> 58],
            )
    return signature


def compare(spark, pairs, of_texts=True):
    pairs_df = create_df(spark, pairs, "one string, other string")
    if of_texts:
        pairs_df = pairs_df.select(
            fingerprint("one").alias("one"), fingerprint("other").alias("other")
        )
    scores = pairs_df.select(
        fingerprint_similarity("one", "other"), fingerprint_similarity("other", "one")
    ).collect()
    assert all(forward == reverse for forward, reverse in scores)
    return [forward for forward, _ in scores]


@pytest.mark.parametrize("words", [1, 10, 100, 3000])
def test_signatures_match_reference(words):
    data = random_text(random.Random(words), words).encode()
    block_size, *signatures = fingerprint_bytes(data).split(":")
    assert signatures == [
        reference_signature(data, factor * int(block_size)) for factor in (1, 2)
    ]
    assert block_size == "3" or len(signatures[0]) >= 32


def test_periodic_texts_get_short_fingerprints():
    for period in range(1, 60):
        assert (
            len(
                fingerprint_bytes(
                    random_text(random.Random(period), period).encode() * 500
                )
            )
            <= 270
        )


@parametrize_plans("usual")
def test_similarity_is_robust_to_repeated_lines(spark):
    pairs = []
    for rng in map(random.Random, range(60)):
        prefix, line, body = (
            random_text(rng, 30),
            f"{random_text(rng, 5)}\n",
            random_text(rng, 900),
        )
        pairs += [
            (line * repeats + body, prefix + line * 181 + body) for repeats in (77, 150)
        ]
    assert min(compare(spark, pairs)) > 0.7


def test_reports_actual_block_size_for_text_with_too_many_distinct_chunks():
    lines = (f" {random_text(random.Random(seed), 4)} " for seed in range(500))
    line = next(
        line
        for line in lines
        if len(reference_signature(f"0{line}1{line}".encode() * 10, 192)) > 20
    )
    data = "".join(f"{i}{line}" for i in range(300)).encode()
    block_size, *signatures = fingerprint_bytes(data).split(":")
    assert signatures == [
        reference_signature(data, factor * int(block_size)) for factor in (1, 2)
    ]
    assert int(block_size) > 192 and len(signatures[0]) <= 128


@parametrize_plans("usual")
def test_similarity_decreases_as_texts_diverge(spark):
    rng = random.Random(0)
    text = random_text(rng, 2000)
    other = random_text(rng, 2000)
    half = len(text) // 2
    variants = [
        text,
        f"new start {text}",
        apply_random_edits(rng, text, 12),
        text[:half] + other[:half],
        other,
        text + 7 * other,
    ]
    identical, shifted, edited, half_replaced, unrelated, much_longer = compare(
        spark, [(text, variant) for variant in variants]
    )
    assert (
        identical == 1 > shifted > 0.9
        and shifted > edited > half_replaced > 0.25
        and unrelated == much_longer == 0
    )
    assert 0.3 < compare(spark, [(text, text + other)])[0] < 0.7


@parametrize_plans("usual")
def test_only_compares_signatures_with_same_block_size(spark):
    base_fingerprint = "6:ABCDEFGHIJKLMNOP:abcdefgh"
    cases = {
        "6:ABCDEFGHIJKL:zzzz": 0.75,
        "6:ZZZZ:abcdefgz": 0.875,
        "12:abcdzzzz:ABCDEFGHIJKLMNOP": 0.5,
        "3:abcdefgh:ABCDEFGHIJKLMNOz": 0.9375,
        "24:abcdefgh:abcdefgh": 0.0,
        "6:ABCzEFGzIJKzMNOz:z": 0.0,
        "3::": 0.0,
        None: None,
    }
    assert compare(
        spark, [(base_fingerprint, other) for other in cases], of_texts=False
    ) == list(cases.values())


@parametrize_plans("usual")
def test_fingerprint_column_matches_fingerprint_bytes(spark):
    rows = edge_case_documents()
    expected = [
        (doc_id, fingerprint_bytes((text or "").encode())) for doc_id, text, _ in rows
    ]
    assert normalize_rows(
        documents(spark, rows).select("doc_id", fingerprint("text"))
    ) == normalize_rows(expected)
    assert compare(spark, [(None, ""), ("", "a"), ("a", "b")]) == [1, 0, 0]
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def reference_similarity(left, right):
    def parse_signatures(fingerprint_str):
        block_size, fine, coarse = fingerprint_str.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    def score(first, second):
        min_overlap = max(1, min(4, -(-min(len(first), len(second)) // 4)))
        if not any(
            first[start : start + min_overlap] in second
            for start in range(len(first) - min_overlap + 1)
        ):
            return 0
        distances = list(range(len(second) + 1))
        for i, first_char in enumerate(first, 1):
            previous, distances = distances, [i]
            for j, second_char in enumerate(second):
                distances.append(
                    min(
                        distances[-1] + 1,
                        previous[j + 1] + 1,
                        previous[j] + (first_char != second_char),
                    )
                )
        return 1 - distances[-1] / max(len(first), len(second))

    left_sigs = parse_signatures(left)
    right_sigs = parse_signatures(right)
    return max(
        [
            float(left == right),
            *(
                score(left_sigs[size], right_sigs[size])
                for size in left_sigs.keys() & right_sigs.keys()
            ),
        ]
    )


@parametrize_plans("usual")
def test_similarity_matches_edit_distance_reference(spark):
    pairs = []
    for rng in map(random.Random, range(150)):
        text = random_text(rng, num_words := rng.choice([1, 4, 30, 400]))
        edited = f"{apply_random_edits(rng, text, rng.randint(0, num_words // 4))} {random_text(rng, rng.randint(0, num_words))}".strip()
        pairs.append(
            [fingerprint_bytes(variant.encode()) for variant in (text, edited)]
        )
    expected = [reference_similarity(*pair) for pair in pairs]
    assert len(set(expected)) > 30 and compare(
        spark, pairs, of_texts=False
    ) == pytest.approx(expected)


def make_revised_documents():
    rng = random.Random(6)
    texts = [random_text(rng, 400)]
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], rng.randrange(8)))
    ids = [-(2**63), *range(2**53, 2**53 + 59), 2**63 - 1]
    return rng.sample(
        [(doc_id, text, "a") for doc_id, text in zip(ids, texts)], len(texts)
    )


@pytest.mark.parametrize(
    "rows",
    [
        make_revised_documents() + edge_case_documents(),
        make_revised_documents()[:1],
        [],
    ],
    ids=["odd", "one", "empty"],
)
@parametrize_plans("split")
def test_compares_each_document_with_next_by_descending_id(spark, rows):
    fingerprinted = [
        (doc_id, len(text or ""), fingerprint_bytes((text or "").encode()))
        for doc_id, text, _ in rows
    ]
    fingerprinted.sort(
        key=lambda row: (row[0] is not None, row[0], row[2]), reverse=True
    )
    pairs = list(zip(fingerprinted, fingerprinted[1:] + fingerprinted[:1]))
    similarities = compare(
        spark, [(row[2], next_row[2]) for row, next_row in pairs], of_texts=False
    )
    expected = [
        (*row, next_row[0], similarity)
        for (row, next_row), similarity in zip(pairs, similarities)
    ]
    assert normalize_rows(compare_with_next(documents(spark, rows))) == normalize_rows(
        expected
    )
