"""Phrase search through an index of word places.

The index has one row per word occurrence, sorted by word over all files, so a search
for a few words reads the row groups that may hold them and skips the rest.  A word
that stands in a third of all lines spans many files.  Files and the tasks of a search
grow in number with the text, not in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
CHARACTERS_PER_FILE = 8_000_000  # text whose words one file of the index holds, about
PLACES_PER_TASK = 100_000  # places of searched words that a task compares, about


def words(text: str) -> Column:
    """Maximal runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD_PATTERN), 0), F.lower)


def word_places(lines: DataFrame, key: str = "line_id", text: str = "value") -> DataFrame:
    """The index: word, ``key`` and position (from 1) of every word, spread over files in word order."""
    places = lines.select(F.posexplode(words(text)).alias("place", "word"), key)
    files = 1 + (lines.agg(F.sum(F.length(text))).first()[0] or 0) // CHARACTERS_PER_FILE
    return (places.select("word", key, (F.col("place") + 1).alias("position"))
            .repartitionByRange(files, "word", key).sortWithinPartitions("word", key, "position"))


def find_phrases(index: DataFrame, phrases: Sequence[str], key: str = "line_id") -> DataFrame:
    """phrase, ``key`` and position of every place where a phrase's words directly follow one another.

    Only the index is read, and of it only the phrases' words.  A phrase without words has no hits.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    parts = asked.select("phrase", F.size(words("phrase")).alias("length"), F.posexplode(words("phrase")).alias("place", "word")).collect()
    if not parts:
        return index.select(F.lit("").alias("phrase"), key, "position").limit(0)
    wanted = F.broadcast(spark.createDataFrame(parts, "phrase string, length int, place int, word string"))  # the phrases' own words
    places = index.where(F.col("word").isin(sorted({r.word for r in parts})))
    found = places.repartition(1 + places.count() // PLACES_PER_TASK, key).join(wanted, "word")
    # Each word votes for the place where its phrase would begin; a hit has the votes of all its words.
    start = (F.col("position") - F.col("place")).alias("position")
    return (found.where("position > place").groupBy("phrase", "length", key, start).agg(F.count("*").alias("votes"))
            .where("votes = length").select("phrase", key, "position"))
