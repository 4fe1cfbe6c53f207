"""Finding passages of benchmark items in documents.

A window of consecutive item words occurs in a document only if its rarest word
does, so that word alone is joined: of the words ordered by rarity it is the
necessary prefix.  Its place in the window tells where in the document the
window would have to lie; what falls outside the document is dropped, and the
rest is verified word by word through a digest of the whole window.

Windows are compared in blocks of bounded size, each broadcast to one pass over
the documents, which are never shuffled.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import materialize, read_table

WINDOW = 13
BLOCK_ROWS = 1_000_000  # rows of a few numbers and a digest each, below 100 MB
# Everything below U+0080 but letters and digits separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case, between two empty ones where marks open or end it."""
    # lower() is fast, but also changes letters beyond A-Z; texts that have such capitals take the slow way.
    other_capitals = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]")
    return F.split(F.when(other_capitals, F.translate(text, CAPITALS, SMALL)).otherwise(F.lower(text)), SEPARATOR)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SEPARATOR), "")), F.lit(0)).cast("bigint")


def _digest(words: Column) -> Column:
    return F.md5(F.array_join(words, " "))


def _blocks(table: DataFrame, key: str, rows: int) -> Iterator[DataFrame]:
    """``table`` in parts of about ``rows`` rows, to be broadcast one by one."""
    parts = -(-table.count() // rows)
    for part in range(parts):
        yield F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part))


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    whole = empty.limit(0)
    for part in parts:
        whole = part if len(parts) == 1 else whole.unionByName(part)
    return whole


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per item and window: item_id, words, digest; a shorter item is one window, an empty one none."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), F.array_remove(words_of(F.col(text_col)), "").alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (words.where(F.size("all") > 0).select("item_id", "all", F.explode(starts).alias("start"))
            .select("item_id", F.slice("all", F.col("start"), F.lit(window)).alias("words"))
            .withColumn("digest", _digest(F.col("words"))).distinct())


def _prefixes(texts: DataFrame, windows: DataFrame, block_rows: int) -> DataFrame:
    """Every window that can occur, with the hash and place of its rarest word in the documents."""
    places = (windows.select("digest", "words").dropDuplicates(["digest"])
              .select("digest", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
              .select("digest", "length", "place", F.xxhash64("word").alias("word")))
    vocabulary = materialize(places.select("word").distinct(), "item-words")
    # The outer form: for explode() Spark adds a filter that splits every text once more.
    found = texts.select(F.explode_outer("words").alias("word")).select(F.xxhash64("word").alias("word"))
    counts = _union([found.join(part, "word").groupBy("word").agg(F.count("*").alias("n"))
                     for part in _blocks(vocabulary, "word", block_rows)], vocabulary.withColumn("n", F.lit(0).cast("bigint")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest")
    return (places.join(counts, "word", "left").groupBy("digest", "length").agg(rarest)
            .where("rarest.n > 0").select("digest", "length", "rarest.word", "rarest.place"))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Documents that hold windows of ``items``: id, copy, n_hit, items.

    ``n_hit`` counts the document's words inside any occurrence of a window and
    ``items`` lists the ids of those items as strings, sorted.  ``copy`` is a
    hash of the text: rows that share id and text are found once.  A null text
    has no words, and an item without id marks words but is not listed.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"),
                        words_of(F.col(text_col)).alias("words"))
    windows = materialize(item_windows(items, item_id_col, item_text_col, window), "item-windows")
    prefixes = materialize(_prefixes(texts, windows, block_rows), "item-prefixes")
    spread = texts.select("*", F.posexplode_outer("words").alias("at", "token")).withColumn("word", F.xxhash64("token"))
    start = F.col("at") - F.col("place")
    hits = _union([
        spread.join(part, "word")
        .where((start >= 0) & (start + F.col("length") <= F.size("words")))
        .where(_digest(F.slice("words", start + 1, F.col("length"))) == F.col("digest"))
        .select("id", "copy", "digest", start.alias("start"), (start + F.col("length")).alias("end"))
        for part in _blocks(prefixes, "digest", block_rows)],
        texts.select("id", "copy", F.lit("").alias("digest"), F.lit(0).alias("start"), F.lit(0).alias("end")))
    hits = materialize(hits, "item-hits")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("till"), F.lit(0).alias("n")),
        lambda a, x: F.struct(F.greatest(a["till"], x["end"]).alias("till"),
                              (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["till"], x["start"]))).alias("n")),
        lambda a: a["n"])
    listed = (hits.select("id", "copy", "digest").distinct().join(windows.select("digest", "item_id"), "digest")
              .groupBy("id", "copy").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    listed = listed.select(F.col("id").alias("_id"), F.col("copy").alias("_copy"), "items")
    return (hits.groupBy("id", "copy").agg(covered.alias("n_hit"))
            .join(listed, F.col("id").eqNullSafe(F.col("_id")) & F.col("copy").eqNullSafe(F.col("_copy")))
            .select("id", "copy", "n_hit", "items"))


def with_contamination(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``contamination``: n_words, n_hit, items, contaminated.

    A document is contaminated if at least one word in twenty is hit.
    """
    hits = found.select(F.col("id").alias("_id"), F.col("copy").alias("_copy"), F.col("n_hit").alias("_hit"), F.col("items").alias("_items"))
    # Words are counted before the join, so that it need not carry texts that nobody selects.
    counted = docs.withColumns({"_text": F.xxhash64(text_col), "_words": word_count(docs[text_col])})
    joined = counted.join(hits, counted[id_col].eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_copy")), "left")
    n_hit = F.coalesce("_hit", F.lit(0)).cast("bigint")
    return joined.select(*docs.columns, F.struct(
        F.col("_words").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("_words"))).alias("contaminated")).alias("contamination"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages, and a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_contamination(docs, find_items(docs, read_table(spark, tables_dir, "benchmark")))
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size("contamination.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        "contamination.contaminated")
