import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablegap.llm.minhash import HammingIndex, OverlapIndex, shingle_sets
from tablegap.llm.near_dedup import (
    drop_near_duplicates,
    find_isolated_nodes,
    near_duplicate_groups,
)
from tests.helpers import normalize_rows, create_df, parametrize_plans, settings
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    nulls_last_key,
    edge_case_documents,
    check_and_drop_extra_columns,
    random_text,
    words_of,
)

TINY_LIMITS_CONF = {
    "spark.tablegap.tileNodes": 12,
    "spark.tablegap.meetingShingles": 1500,
    "spark.tablegap.wardShingles": 15_000,
    "spark.tablegap.narrowRows": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


def shingles(text):
    words = words_of(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_duplicate_components(rows):
    """Group rows into connected components by exact all-pairs Jaccard similarity, each sorted by ID."""
    sets, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and (overlap := len(sets[i] & sets[j])):
            if 100 * overlap >= 75 * (len(sets[i]) + len(sets[j]) - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    components = defaultdict(list)
    for label, row in sorted(
        zip(labels, rows), key=lambda pair: nulls_last_key(pair[1][0])
    ):
        components[label].append(row)
    return list(components.values())


def expected_groups(rows):
    return normalize_rows(
        (row[0], len(shingles(row[1])), component[0][0], row[0] == component[0][0])
        for component in find_duplicate_components(rows)
        for row in component
    )


def adversarial_corpus():
    rng = random.Random(4)
    base_text = random_text(rng, 150)
    boilerplate = random_text(rng, 70)
    edit_chain = [random_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"w{i}" for i in range(200)]
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(0, 7)) for _ in range(90)),
        *(f"{boilerplate} {random_text(rng, rng.randint(8, 40))}" for _ in range(40)),
        *(random_text(rng, rng.randint(1, 6)) for _ in range(30)),
        # Pairs with Jaccard similarity exactly at, and just below, the 0.75 threshold.
        *(" ".join(unique_words[:num_words]) for num_words in (44, 34)),
        *(" ".join(unique_words[50 : 50 + num_words]) for num_words in (105, 79)),
    ]
    return [
        (doc_id, text, "a") for doc_id, text in enumerate(rng.sample(texts, len(texts)))
    ] + edge_case_documents()


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(6, 4, 0), HammingIndex(5, 6, 2)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 2**16, index.symbols).astype(np.uint16)
    round_robin = np.argsort(
        np.arange(index.symbols) % index.chunk_symbols, kind="stable"
    )

    def probe_index(flip_positions):
        other = signature.copy()
        other[flip_positions] ^= 1
        shared_keys = np.intersect1d(*index.keys(np.stack([signature, other])))
        return index.is_close(signature, other[None])[0], len(shared_keys) > 0

    assert all(
        probe_index(rng.permutation(index.symbols)[: index.radius]) == (True, True)
        for _ in range(200)
    )
    assert probe_index(round_robin[: index.radius]) == (True, True) and probe_index(
        round_robin[: index.radius + 1]
    ) == (False, False)


def test_pairs_at_threshold_differ_in_a_quarter_of_signature_symbols():
    texts = [
        " ".join(f"{pair_id}w{i}" for i in range(num_words))
        for pair_id in range(1000)
        for num_words in (44, 34)
    ]
    signatures = HammingIndex().signatures(shingle_sets(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(
        30, abs=0.6
    ) and distances.std() == pytest.approx(4.74, abs=0.4)
    assert np.mean(distances <= HammingIndex().radius) >= 0.998


@pytest.mark.parametrize(
    "bounds", [{}, TINY_LIMITS_CONF], ids=["usual_bounds", "tiny_bounds"]
)
@parametrize_plans("usual")
def test_groups_match_brute_force(spark, bounds):
    rows = adversarial_corpus()
    with settings(spark, bounds):
        assert normalize_rows(
            near_duplicate_groups(documents(spark, rows))
        ) == expected_groups(rows)


def templated_pages(rng, num_pages, num_values):
    """Generate pages from a 200-word template, setting every 20th word to one of `num_values` values."""
    template = random_text(rng, 200).split()
    return [
        " ".join(
            f"slot{rng.randrange(num_values)}" if i % 20 == 10 else word
            for i, word in enumerate(template)
        )
        for _ in range(num_pages)
    ]


@pytest.mark.parametrize(
    "bounds", [{}, TINY_LIMITS_CONF], ids=["usual_bounds", "tiny_bounds"]
)
@parametrize_plans("usual")
def test_finds_all_sparse_matches_among_templated_pages(spark, bounds):
    rng = random.Random(8)
    texts = templated_pages(rng, 220, 14) + templated_pages(rng, 130, 12)
    # Pages with a unique suffix hit too few hot buckets to join the dense cluster, but still match one of its members.
    texts += [f"{text} {random_text(rng, 50)}" for text in texts[:20]]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    expected = expected_groups(rows)
    assert 250 < sum(is_kept for *_, is_kept in expected) < 340
    with settings(spark, bounds):
        assert normalize_rows(near_duplicate_groups(documents(spark, rows))) == expected


@pytest.mark.parametrize("pages", [1, 2, 40])
def test_overlap_index_counts_match_set_intersection(pages):
    rng = random.Random(pages)
    texts = [*templated_pages(rng, 45, 3), "short", random_text(rng, 300)]
    sets = shingle_sets(pa.array([*texts, texts[0][:400], texts[0]]), 5)
    for indexed_sets in (sets[:pages], sets[-pages:]):
        index = OverlapIndex(indexed_sets)
        for query in sets:
            assert index.shared_counts(query).tolist() == [
                len(set(query) & set(other)) for other in indexed_sets
            ]


@pytest.mark.parametrize(
    "rows",
    [adversarial_corpus()[-60:], [(1, "same row", "a")] * 3, []],
    ids=["odd", "repeats", "empty"],
)
@parametrize_plans("usual")
def test_keeps_one_row_per_duplicate_group(spark, rows):
    deduplicated = check_and_drop_extra_columns(
        drop_near_duplicates(documents(spark, rows))
    )
    assert normalize_rows(deduplicated) == normalize_rows(
        component[0] for component in find_duplicate_components(rows)
    )


@parametrize_plans("usual")
def test_node_is_isolated_when_over_a_quarter_of_shingles_are_unique_to_its_group(
    spark,
):
    shared_text = " ".join(f"shared{i}" for i in range(34))

    def make_text(word_prefix, num_extra_words):
        return " ".join(
            [shared_text, *(f"{word_prefix}{i}" for i in range(num_extra_words))]
        )

    rows = [
        (1, 1, make_text("a", 10)),
        (2, 2, make_text("b", 11)),
        (3, 3, make_text("c", 50)),
        (4, 3, make_text("c", 51)),
    ]
    rows += [(5, 5, make_text("d", 50)), (6, 6, make_text("d", 51))]
    isolated_df = find_isolated_nodes(
        create_df(spark, rows, "node long, group long, text string"), 5, Fraction(3, 4)
    )
    assert sorted(row.node for row in isolated_df.collect()) == [2, 3, 4]


def test_rejects_index_radius_too_small_for_similarity_threshold(spark):
    with pytest.raises(ValueError, match="radius"):
        near_duplicate_groups(documents(spark, []), similarity=0.5)
