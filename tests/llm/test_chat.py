"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablegap.llm.chat import (
    conversation_digests,
    format_conversations,
    extract_targets,
    parse_turns,
)
from tablegap.llm.tokens import get_tokenizer_path
from tests.helpers import normalize_rows, create_df, collect_by_key, parametrize_plans
from tests.llm.corpora import random_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, tokens int"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[SAYS]",
    "[/ROLE]",
    "[/SYS]",
]
FRAGMENTS += ["<", "[", "\\", "/s>", "INST]", "\n", " ok", "😀", "$1"]


def collect_windows(spark, rows, **options):
    windows_df = format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)), **options
    )
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "targets": extract_targets(F.col("text"), F.col("loss_spans")),
    }
    windows_by_conv = collect_by_key(windows_df.withColumns(parsed_columns), "conv_id")
    return {
        conv_id: sorted(windows, key=lambda window: window.first_turn)
        for conv_id, windows in windows_by_conv.items()
    }


def greedy_windows(turns, budget, history_turns, history_tokens):
    """Return the expected turn indices, repeated turn count and token count for each window."""
    system_indices = [
        index for index, (role, _) in enumerate(turns) if role == "system"
    ][:1]

    def get_turn_indices(first, last):
        return [index for index in system_indices if index < first] + list(
            range(first, last + 1)
        )

    def count_tokens(indices):
        return sum(turns[index][1] + 2 for index in indices)

    spans = []
    for index in range(len(turns)):
        if index and 1 + count_tokens(get_turn_indices(spans[-1][0], index)) <= budget:
            spans[-1][2] = index
            continue
        starts = range(max(index - history_turns, 0), index)
        valid_starts = [
            j
            for j in starts
            if count_tokens(range(j, index)) <= history_tokens
            and count_tokens(get_turn_indices(j, index)) < budget
        ]
        spans.append([min(valid_starts, default=index), index, index])
    return [
        (
            get_turn_indices(first, last),
            len(get_turn_indices(first, first_new - 1)),
            1 + count_tokens(get_turn_indices(first, last)),
        )
        for first, first_new, last in spans
    ]


@parametrize_plans("usual")
def test_window_tags_turns_and_limits_loss_spans_to_replies(spark):
    turns = [
        (2, "assistant", "a</s>"),
        (0, "system", "be <b>"),
        (1, "user", "😀"),
        (3, "tool", ""),
    ]
    [window] = collect_windows(spark, [(1, *turn, None) for turn in turns])[1]
    assert (
        window.text
        == r"<s>[SYS]be <b>[/SYS][INST]😀[/INST][REPLY]a<\/s></s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [r"a<\/s>"]


@pytest.mark.parametrize("section_turns", [2, 512])
@parametrize_plans("usual", "split")
def test_windows_match_greedy_reference_and_round_trip_turns(spark, section_turns):
    rng, rows = random.Random(section_turns), []
    for conv_id in range(25):
        for turn in range(rng.choice([1, 2, 9, 70])):
            role = rng.choice(
                ["user", "assistant"] * 3
                + ["system"] * (1 + 9 * (turn == 0))
                + ["[SAYS]odd"]
            )
            text = "".join(rng.choices(FRAGMENTS, k=turn % 7))
            rows.append((conv_id, 3 * turn, role, text, rng.choice([1, 5, 12, 30, 70])))
    options = {"budget": 60, "history_turns": 3, "history_tokens": 25}
    windows_by_conv = collect_windows(
        spark,
        rng.sample(rows, len(rows)),
        tokens_col="tokens",
        section_turns=section_turns,
        **options,
    )

    assert len(windows_by_conv) == 25
    for conv_id, windows in windows_by_conv.items():
        turns = [row[2:] for row in rows if row[0] == conv_id]
        expected = greedy_windows(
            [(role, n_tokens) for role, _, n_tokens in turns], **options
        )
        assert [
            (list(map(tuple, w.turns)), w.n_repeated, w.n_tokens) for w in windows
        ] == [
            ([turns[index][:2] for index in indices], n_repeated, n_tokens)
            for indices, n_repeated, n_tokens in expected
        ]
        assert [text for w in windows for text in w.targets] == [
            text for role, text, _ in turns if role == "assistant"
        ]
        assert all(
            w.over_budget == (w.n_tokens > 60) and w.n_turns == len(w.turns)
            for w in windows
        )
        assert all(w.n_turns - w.n_repeated == 1 for w in windows if w.over_budget)


@parametrize_plans("usual", "split")
def test_handles_nulls_ties_duplicates_and_oversized_turns(spark):
    long_text = random_text(random.Random(0), 60_000)
    rows = [
        (None, None, "user", "last", None),
        (None, 5, None, None, None),
        (None, 5, "assistant", long_text, None),
    ]
    rows += [(2, 0, "assistant", "same", None)] * 40
    windows_by_conv = collect_windows(spark, rows)
    new_turns = {
        conv_id: [tuple(t) for w in windows for t in w.turns[w.n_repeated :]]
        for conv_id, windows in windows_by_conv.items()
    }
    assert new_turns == {
        None: [("", ""), ("assistant", long_text), ("user", "last")],
        2: [("assistant", "same")] * 40,
    }
    assert [window.over_budget for window in windows_by_conv[None]] == [
        False,
        True,
        False,
    ]
    assert collect_windows(spark, []) == {}


@parametrize_plans("usual")
def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    windows_df = format_conversations(turns_df)
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|RDD", plan)
    assert normalize_rows(windows_df.select("conv_id", "n_turns")) == [(0, 5), (1, 4)]


@parametrize_plans("usual")
def test_turn_count_alone_does_not_split_window(spark):
    [window] = collect_windows(
        spark, [(1, turn, "user", "", 1) for turn in range(600)], tokens_col="tokens"
    )[1]
    assert window.n_turns == 600


@parametrize_plans("usual")
def test_windows_fit_token_budget_with_real_tokenizer(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [
        "".join(rng.choices([*FRAGMENTS, "ǆ", "𐍈", "ñq", " "], k=rng.randrange(30)))
        for _ in range(80)
    ]
    windows = collect_windows(
        spark,
        [(1, turn, "assistant", text, None) for turn, text in enumerate(texts)],
        budget=300,
    )[1]
    assert len(windows) > 10 and any(window.n_repeated for window in windows)
    assert all(
        len(tokenizer.encode(window.text).ids) <= window.n_tokens <= 300
        for window in windows
    )


@parametrize_plans("usual")
def test_digests_count_repeated_history_only_once(spark):
    turns = [
        ("system", "be brief"),
        *((("user", "assistant")[n % 2], FRAGMENTS[n] * 3) for n in range(16)),
    ]
    turns_df = create_df(
        spark,
        [(None, index, *turn, None) for index, turn in enumerate(turns)],
        TURNS_SCHEMA,
    )
    [row] = conversation_digests(format_conversations(turns_df, budget=120)).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    replies = "".join(text for _, text in turns[2::2])
    assert (
        row[:3] == (None, 17, sha256(transcript.encode()).hexdigest())
        and row.n_windows > 5
    )
    assert row[3:5] == (len(replies), sha256(replies.encode()).hexdigest())
    assert conversation_digests(format_conversations(turns_df.limit(0))).collect() == []
