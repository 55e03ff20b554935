import random
import unicodedata
from functools import cache

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tablegap.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    encode_word,
    packed_ids,
    read_ranks,
)
from tablegap.llm.tokens import get_tokenizer_path
from tests.helpers import normalize_rows, create_df, parametrize_plans, settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

VOCABULARIES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def ranks_of(name):
    return read_ranks(get_tokenizer_path(name))


def build_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_encoding(name):
    return build_encoding(ranks_of(name))


def encode(text, ranks):
    return [
        token_id
        for word in regex.findall(SPLIT_PATTERN, text)
        for token_id in encode_word(word.encode(), ranks)
    ]


@examples(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, word):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert encode(word, ranks) == build_encoding(ranks).encode_ordinary(word)


def test_tokenization_matches_tiktoken_across_unicode_categories():
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(
        f"a{char}1{char}  {char}'s!{char}\n"
        for char in assigned_chars[:12_000] + assigned_chars[12_000::37]
    )
    assert encode(text, ranks_of(VOCABULARIES[0])) == library_encoding(
        VOCABULARIES[0]
    ).encode_ordinary(text)


@pytest.mark.parametrize(
    ("name", "block_words"), list(zip(VOCABULARIES, [50, 3_000_000]))
)
@parametrize_plans("usual")
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name, block_words):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 80)), "a") for doc_id in range(60)
    ] + edge_case_documents()
    rows += [
        (70, "I'll say it's  <|endoftext|>\r\n\n 3.14  ", "a"),
        (71, " " * 5000 + "the " * 5000, "a"),
    ]
    conf = {"spark.tablegap.blockWords": block_words, "spark.tablegap.bucketWords": 700}
    with settings(spark, {**conf, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        encoded_df = encode_texts(documents(spark, rows).repartition(3), ranks_of(name))
        result = decode_ids(encoded_df, ranks_of(name)).collect()
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    assert normalize_rows(result) == normalize_rows(
        (doc_id, library_encoding(name).encode_ordinary(text), text.encode())
        for doc_id, text in texts
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (None, "", "a")]])
@parametrize_plans("usual")
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    result_df = decode_ids(
        encode_texts(documents(spark, rows), BYTE_RANKS), BYTE_RANKS
    ).withColumn("packed", packed_ids("ids"))
    assert normalize_rows(result_df) == normalize_rows(
        (row[0], [], b"", b"") for row in rows
    )


@parametrize_plans("usual")
def test_decodes_unknown_ids_to_null_and_valid_ids_to_raw_bytes(spark):
    ids = [
        [97, 300],
        None,
        [],
        [97, None],
        [299],
        [-1, 97],
        [301],
        [2**31 - 1],
        [255, 0],
    ]
    ids_df = with_conflicting_columns(
        create_df(spark, enumerate(ids), "n int, ids array<int>")
    )
    decoded_df = decode_ids(ids_df, BYTE_RANKS | {b"bc\0": 300})
    assert decoded_df.columns == ["n", "ids", *CONFLICTING_COLUMNS, "decoded"]
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"abc\0",
        None,
        b"",
        *[None] * 5,
        b"\xff\0",
    ]


def test_rejects_incomplete_byte_vocabulary_and_capturing_groups(spark):
    for ranks, pattern in (({b"a": 0}, SPLIT_PATTERN), (BYTE_RANKS, r"(\w)+")):
        with pytest.raises(ValueError):
            encode_texts(documents(spark, []), ranks, pattern)
