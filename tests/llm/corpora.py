"""Small test corpora. All words and texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "doc",
    "number",
    "score",
    "size",
    "count",
    "locator",
    "copies",
    "length",
    "group",
    "node",
    "word",
    "matches",
    "host",
    "shape",
    "template",
    "place",
    "end",
    "col",
    "_metadata",
    "_hash",
    "odd name.with, signs",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "de", "an", "or"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, unusual characters, and duplicate rows and IDs."""
    rng = random.Random(5)
    typical_text = random_text(rng, 60)
    long_text = random_text(rng, 40_000)
    return [
        (1001, None, "a"),
        (1002, "", None),
        (1003, " \t\r\n\v\f", "a"),
        (1004, typical_text, "b"),
        (1004, typical_text, "b"),
        (1004, random_text(rng, 30), "b"),
        (None, typical_text, "a"),
        (None, random_text(rng, 20), None),
        (None, None, None),
        (-1005, typical_text.upper(), "a"),
        (1006, long_text, "c"),
        (1007, "x" * 100_000, "c"),
        (1008, "Ünï\u00a0cödé 😀 日本語\u2003end\x00 É\x1c \x85", "É"),
        (2**62, "one", "b"),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *[F.lit(index).alias(name) for index, name in enumerate(CONFLICTING_COLUMNS)],
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))


def check_and_drop_extra_columns(result_df: DataFrame) -> list[tuple]:
    """Assert that a filtered `documents` DataFrame preserves the extra columns, and return its rows without them."""
    rows = result_df.collect()
    assert result_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert all(row[3:] == tuple(range(len(CONFLICTING_COLUMNS))) for row in rows)
    return [row[:3] for row in rows]


def nulls_last_key(value) -> tuple:
    return value is None, value or 0
