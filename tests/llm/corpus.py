"""Synthetic texts and reference implementations of word splitting and shingling for testing the operators."""

from __future__ import annotations

import hashlib
import random
import re
import string

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "document",
    "key",
    "text_key",
    "keep",
    "n_dropped",
    "hash",
    "digest",
    "score",
    "place",
    "n_hit",
    "a.b",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, records, num_partitions: int = 3):
    return create_dataframe(spark, DOCUMENTS_SCHEMA, records).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    missing_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in missing_columns])


def assert_columns_untouched(result_df, input_df) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_COLUMNS
    )


def generate_words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß語", k=rng.randint(4, 12)))
        for _ in range(count)
    ]


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    replacements = dict(
        zip(
            random.Random(str(seed)).sample(range(len(words)), num_edits),
            generate_words(("edit", seed), num_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lowercase_ascii(text))


def build_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles_of(text: str | None) -> set[tuple]:
    words = words_of(text)
    return set(build_ngrams(words, min(5, len(words)))) if words else set()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
