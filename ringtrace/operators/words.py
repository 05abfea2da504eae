"""Tokenization and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.text import ascii_words


def tokenize(
    texts: DataFrame, column: str = "text", separators: str | None = None
) -> DataFrame:
    """Split each text into lowercase words and return one ``(word, occurrences = 1)`` row per token.

    Words are runs of a-z, 0-9 and underscore, unless ``separators`` provides a regular expression to split on.
    """
    words = (
        ascii_words(column)
        if separators is None
        else F.split(F.lower(column), separators)
    )
    tokens = texts.select(F.explode(words).alias("word")).filter("word <> ''")
    return tokens.selectExpr("lower(word) AS word", "1L AS occurrences")


def sum_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(F.sum(value_col).alias(value_col))


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Return ``(word, occurrences)`` aggregated over all texts."""
    return sum_by_key(tokenize(texts, column), "word", "occurrences")
