"""Word analytics over lines of prose: tokens, (word, 1) pairs and word counts.

Counting explodes tokens and aggregates with map-side partial counts, so a
very common word costs one partial row per partition, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokenize


def tokenize_lines(lines: DataFrame, key: str = "line_id", text: str = "value") -> DataFrame:
    """``key`` and the whitespace tokens of each line."""
    return lines.select(key, tokenize(text).alias("tokens"))


def word_pairs(lines: DataFrame, text: str = "value") -> DataFrame:
    """One (word, 1) row per token occurrence."""
    return lines.select(F.explode(tokenize(text)).alias("word"), F.lit(1).alias("one"))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """word and n, its number of occurrences over all lines."""
    return (lines.select(F.explode(tokenize(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
