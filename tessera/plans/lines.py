"""Word jobs over the ``doc_lines`` table of a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import lines as ops
from tessera.operators import phrases as phrase_ops
from tessera.session import output_root
from tessera.sources.tables import publish, read_table

DISPATCH_PHRASES = ("suétre ñataézu", "ösrecorbo suétre", "suétre suétre suétre")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its whitespace tokens."""
    return ops.tokenize_lines(read_table(spark, tables_dir, "doc_lines"))


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence paired with the count one."""
    return ops.word_pairs(read_table(spark, tables_dir, "doc_lines"))


def line_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus frequency of every token."""
    return ops.word_counts(read_table(spark, tables_dir, "doc_lines"))


def line_phrase_search(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                       phrases: Sequence[str] = DISPATCH_PHRASES) -> DataFrame:
    """Publish an index of all words with their places, and answer ``phrases`` from it alone: phrase, line_id, position."""
    index = phrase_ops.word_places(read_table(spark, tables_dir, "doc_lines"))
    path = publish(index, out_root or output_root(spark, "line_phrase_search"), "word_places")
    return phrase_ops.find_phrases(spark.read.schema(index.schema).parquet(path), phrases)


# --- The same results in SQL, over views named after the input tables. -------
# Java's white-space property, spelled for RE2: ASCII tab to carriage return,
# U+0085, and the separator categories (which hold the space characters).
TOKENS_SQL = r"regexp_extract_all(value, '[^\t\n\x{0B}\f\r\x{85}\p{Z}]+')"

TOKENIZE_LINES_SQL = f"SELECT line_id, {TOKENS_SQL} AS tokens FROM doc_lines"

WORD_PAIRS_SQL = f"SELECT unnest({TOKENS_SQL}) AS word, 1 AS one FROM doc_lines"

LINE_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({WORD_PAIRS_SQL}) GROUP BY word"

_WORDS_SQL = r"list_transform(regexp_extract_all({}, '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x))"

# Reads every line, which the search itself does not.
LINE_PHRASE_SEARCH_SQL = f"""
SELECT phrase, line_id, CAST(i AS INT) AS position
FROM (SELECT line_id, {_WORDS_SQL.format("value")} AS w FROM doc_lines) l
CROSS JOIN (SELECT phrase, {_WORDS_SQL.format("phrase")} AS p
            FROM (SELECT unnest([{", ".join(f"'{p}'" for p in DISPATCH_PHRASES)}]) AS phrase)) q
CROSS JOIN LATERAL (SELECT unnest(range(1, len(w) - len(p) + 2)) AS i) s
WHERE w[i:i + len(p) - 1] = p"""
