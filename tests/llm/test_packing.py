import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablegap.llm.packing import (
    assemble_sequences,
    count_bins,
    pack_pieces,
    plan_bins,
    pack_bins_greedily,
)
from tablegap.llm.tokens import tokenize_and_split, get_tokenizer_path
from tests.helpers import normalize_rows, create_df, collect_by_key, parametrize_plans
from tests.llm.corpora import documents, edge_case_documents, random_text

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "'s",
    "'",
    "Word",
    "é",
    "7",
    ".",
    ",",
    "×",
    "😀",
]
FRAGMENTS += ["<|endoftext|>"]


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def check_sequences(packed_rows, capacity):
    """Assert that sequences have contiguous IDs and offsets and fit within capacity. Return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_greedy_packing_maximises_bin_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in pack_bins_greedily(Counter(lengths), 20):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            subset_sums = {
                longest + sum(subset)
                for size in range(remaining.total())
                for subset in combinations(others, size)
            }
            assert sum(Counter(combination).elements()) == max(
                total for total in subset_sums if total <= 20
            )
            assert Counter(combination) <= remaining
            remaining -= Counter(combination)
    assert not remaining


def test_slack_tolerance_reduces_bin_count_when_short_pieces_are_scarce():
    rng = random.Random(0)
    histograms = [
        Counter(min(int(rng.lognormvariate(5.9, 0.6)) + 1, 1024) for _ in range(300))
        for _ in range(5)
    ]
    plans = [plan_bins(histogram, 1024) for histogram in histograms]
    bins_saved = [
        count_bins(pack_bins_greedily(histogram, 1024)) - count_bins(plan)
        for histogram, plan in zip(histograms, plans)
    ]
    assert min(bins_saved) >= 0 and max(bins_saved) > 0
    for histogram, plan in zip(histograms, plans):
        assert (
            sum(
                (
                    Counter(combination)
                    for combination, num_bins in plan
                    for _ in range(num_bins)
                ),
                Counter(),
            )
            == histogram
        )
        assert all(
            sum(Counter(combination).elements()) <= 1024 for combination, _ in plan
        )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@parametrize_plans("usual")
def test_piece_token_ids_match_reference_tokenizer(spark, file):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 40)), "a")
        for doc_id in range(1500)
    ] + edge_case_documents()
    pieces_df = tokenize_and_split(
        documents(spark, rows), get_tokenizer_path(file), capacity=32, end_id=2
    )
    assert normalize_rows(pieces_df) == normalize_rows(expected_pieces(rows, file, 32))


@parametrize_plans("usual")
def test_minimises_slack_where_best_fit_decreasing_is_suboptimal(spark):
    rows = [(None, 0, length, "mine", -1) for length in [5, 4, 4, 3, 2, 2] * 30]
    pieces_df = create_df(
        spark, rows, "doc_id long, piece int, length int, row string, offset int"
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert check_sequences(packed_rows, 10) == 60 and {
        row.row for row in packed_rows
    } == {"mine"}


@parametrize_plans("usual", "split")
def test_packing_round_trips_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 150)), "a") for doc_id in range(200)
    ] + edge_case_documents()[:9]
    pieces_df = tokenize_and_split(
        documents(spark, rows),
        get_tokenizer_path("byte_bpe_50k.json"),
        128,
        end_id=2,
        id_bytes=2,
    )
    packed_df = pack_pieces(pieces_df, 128)
    expected = expected_pieces(rows, "byte_bpe_50k.json", 128)
    assert (
        check_sequences(packed_df.collect(), 128)
        <= 1.03 * sum(piece[3] for piece in expected) / 128
    )
    assert normalize_rows(packed_df) == normalize_rows(
        pack_pieces(pieces_df.repartition(5), 128)
    )

    unpacked = []
    for [row] in collect_by_key(assemble_sequences(packed_df), "sequence_id").values():
        token_ids = np.split(
            np.frombuffer(row.ids, "<u2").astype("<u4"), np.cumsum(row.lengths)[:-1]
        )
        unpacked += zip(row.doc_ids, row.pieces, (part.tobytes() for part in token_ids))
        assert row.n_tokens == len(row.ids) // 2
    assert normalize_rows(unpacked) == normalize_rows(
        (doc_id, piece_index, token_ids)
        for doc_id, piece_index, _, _, token_ids in expected
    )


@parametrize_plans("usual")
def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 8, end_id=2
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).collect() == []
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_pieces(
                create_df(
                    spark, [(1, 0, length)], "doc_id long, piece int, length int"
                ),
                8,
            )
