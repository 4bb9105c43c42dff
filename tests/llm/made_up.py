"""Synthetic texts and vectors for tests, including many edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from faremill.session import create_small_df

SYLLABLES = {
    "north": ("th", "ing", "er", "an", "wh", "ly", "st", "ea", "nd", "ou"),
    "south": ("ción", "ado", "que", "ña", "os", "ll", "ez", "ía", "rr", "ga"),
    "east": ("ский", "ова", "при", "ть", "ом", "ен", "ду", "ла", "ще", "ю"),
}
# Column names that operators use internally, plus names that require quoting.
CLASHING_NAMES = (
    "id key row count label text.length `tick` version digest node bucket block position before "
    "cell turn score predicted lang_pred shard slot removed kept n_links n_tokens token_ids rank"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "12 345 !?",
    "a\x00b ▁ c\u00a0d\u2003 e\u0301 \ufffd 🧿 灯台 İß",
    "it's <s> </s> <unk> <0x41> <|endoftext|> we'll   see\n\n  'em \n",
    " " * 3000 + "ab" * 3000,
]
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"'sdt.,-_0123aeinTé▁\ufffd灯🧿\u0301#",
    "  ",
    " the",
    "'ll",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=12,
)


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, duplicate rows, and null, reused or extreme IDs."""
    rng = random.Random(5)
    duplicate_row = (100, generate_text(rng, 40))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "\n".join(generate_text(rng, 60) for _ in range(1000))),
        *[duplicate_row] * 3,
        (101, generate_text(rng, 30)),
        (101, generate_text(rng, 35)),
        (None, generate_text(rng, 20)),
        (None, None),
        (-(2**63), generate_text(rng, 10)),
        (2**63 - 1, generate_text(rng, 10)),
    ]


def with_clashing_columns(table: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit("mine") for name in CLASHING_NAMES if name not in table.columns
    }
    return table.withColumns(extra_cols | {"tags": create_map(lit("a"), lit(1))})
