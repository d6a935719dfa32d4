"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadledger.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "no\u00a0break \u00a0 and\u3000 wide\u2003 spaces\x85 \x1c here",
    "ÉCOLE école STRAßE İstanbul 😀 漢字 e\u0301 \x00 nul",
    "\n\nline\n\nline\n line\r\nline",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_TO_LOWER))


def generate_text(seed, word_count: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def edited(text: str, seed, edit_count: int) -> str:
    """Return ``text`` with ``edit_count`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), edit_count), reverse=True):
        new_word = f"x{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return create_small_dataframe(
        spark,
        [(doc_id, text, "web") for doc_id, text in zip(ids, texts, strict=True)],
        DOCUMENTS_SCHEMA,
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
