"""Language identification by character trigrams in bit-sliced Bloom filters.

Every language owns one bit of the cells of a shared Bloom filter, so one
lookup returns all languages that contain a trigram.  A text's language is the
one that contains the largest share of its trigrams, after the share that its
filter would accept by chance is taken off.

Trigrams are taken from lower-cased letters; everything else separates words,
and a word's edges count as one separator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_arrays import SLICE_BYTES, mix, slices
from tessera.sources.tables import read_table

UNKNOWN = "und"
FIT_TEXTS = 4_000  # labelled texts per language, about; more do not change the commonest trigrams
TRIGRAMS = 4_000  # commonest trigrams kept per language
TYPICAL = 0.3  # a language contains a trigram if its rate there is this share of the highest rate
CELL_BITS = 17


@dataclass
class LanguageFilters:
    """Bloom filters of all languages: cells x words of 64 language bits, and each one's chance rate."""

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all texts, and the number of codes before each text."""
    texts = [x.lower() for x in texts]
    chars = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(_letters()[chars], chars, 0).astype(np.uint64)
    middle = np.flatnonzero(chars)  # never the first or the last
    codes = chars[middle - 1] << np.uint64(42) | chars[middle] << np.uint64(21) | chars[middle + 1]
    edges = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
    return codes, np.searchsorted(middle, edges)


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(codes)
    return hashes >> np.uint64(64 - CELL_BITS), hashes & np.uint64((1 << CELL_BITS) - 1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            codes, edges = _trigrams(rows.column("text").to_pylist())
            names, language = np.unique(rows.column("lang").to_pylist(), return_inverse=True)
            language = np.repeat(language, np.diff(edges))
            for k, name in enumerate(names):
                found, n = np.unique(codes[language == k], return_counts=True)
                yield pa.record_batch({"lang": [str(name)] * len(found), "code": found.astype(np.int64), "n": n})


def fit_language_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         fit_texts: int = FIT_TEXTS, trigrams: int = TRIGRAMS) -> LanguageFilters:
    """Learn the languages of ``labelled``; rows without text or language teach nothing.

    About ``fit_texts`` whole texts per language are read, chosen by a hash of
    the text.  Each language keeps its ``trigrams`` commonest trigrams, less
    those that are much rarer in it than in another language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row per language
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, fit_texts / n))] or [F.lit(""), F.lit(0.0)])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = (chosen.mapInArrow(_count_trigrams, "lang string, code bigint, n bigint")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= trigrams).select("lang", "code", "n").toPandas()
    rate = best["n"] / best.groupby("lang")["n"].transform("sum")
    best = best[rate >= TYPICAL * rate.groupby(best["code"]).transform("max")]
    languages = sorted(best["lang"].unique())
    cells = np.zeros((1 << CELL_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    chance = np.zeros(len(languages))
    for k, name in enumerate(languages):
        bit = np.uint64(1 << k % 64)
        for place in _places(best.loc[best["lang"] == name, "code"].to_numpy(np.int64).view(np.uint64)):
            np.bitwise_or.at(cells[:, k // 64], place, bit)
        chance[k] = np.mean(cells[:, k // 64] & bit != 0) ** 2
    return LanguageFilters(languages, cells, chance)


def _decide(texts: list[str], model: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language, -1 if it has no letter, and its corrected share of trigrams."""
    codes, edges = _trigrams(texts)
    counts = np.diff(edges)
    first, second = _places(codes)
    shares = np.zeros((len(texts), max(1, len(model.languages))))
    for word in range(model.cells.shape[1]):
        found = model.cells[first, word] & model.cells[second, word]
        for k in range(64 * word, min(64 * word + 64, len(model.languages))):
            hits = np.concatenate([[0], np.cumsum(found >> np.uint64(k % 64) & np.uint64(1))])
            share = np.diff(hits[edges].astype(np.int64)) / np.maximum(counts, 1)
            shares[:, k] = (share - model.chance[k]) / (1 - model.chance[k])
    known = (counts > 0) & bool(model.languages)
    return np.where(known, shares.argmax(axis=1), -1), np.where(known, shares.max(axis=1).clip(0, 1), 0)


def language_of(model: LanguageFilters) -> Callable[[str | Column], Column]:
    """A column function from text to struct<lang string, score double>.

    A text that is null or has no letter is "und" with score 0; equal shares
    go to the language whose name sorts first.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    @F.arrow_udf("struct<lang string, score double>")
    def predict(column: pa.Array) -> pa.Array:
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for rows in slices(pa.record_batch({"text": column}), "text", SLICE_BYTES // 2):
            found = _decide(rows.column("text").fill_null("").to_pylist(), model)
            best.append(found[0])
            scores.append(found[1])
        best = np.concatenate(best)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(np.concatenate(scores))], ["lang", "score"])
    return predict


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = language_of(fit_language_filters(docs.where("not held_out")))
    return (docs.select("doc_id", "held_out", found("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
