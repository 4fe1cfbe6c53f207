"""From raw documents to a training mix of token ids, stage by stage.

Every stage takes the session, the documents that its predecessor kept, and the
folder of tables, and returns what it keeps.  Between stages the documents are
written to the shared folder and read back, so a lost executor or a restart
costs one stage at most.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_items, with_contamination
from tessera.llm.language_id import UNKNOWN, fit_language_filters, language_of
from tessera.llm.minhash_dedup import near_duplicates
from tessera.llm.source_mixing import mix_to_shares, word_count
from tessera.llm.token_encoder import default_tokenizer
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.session import output_root
from tessera.sources.tables import materialize, read_table

LEAST_LANGUAGE_SCORE = 0.3  # share of a text's trigrams that its language must contain


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED_COLUMNS = ("doc_id", "text", "source")


def beside_other_columns(stage: Stage) -> Stage:
    """Let ``stage`` see documents whose other columns cannot clash with its own, and give them their names back."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {c: f"_other{i}" for i, c in enumerate(docs.columns) if c not in USED_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(names), tables_dir)
        return kept.withColumnsRenamed({new: old for old, new in names.items()}).select(*docs.columns)

    return run_stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages."""
    found = language_of(fit_language_filters(docs))(docs["text"])
    judged = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    return judged.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


@beside_other_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group, that with the least id; of rows that repeat it, one."""
    groups = materialize(near_duplicates(docs), "near-duplicates")
    kept = groups.where("first").groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy")).agg(F.count("*").alias("_rows"))
    chosen = docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_id")) & F.xxhash64(docs["text"]).eqNullSafe(F.col("_copy")))
    single = chosen.where("_rows = 1").select(*docs.columns)
    if kept.where("_rows > 1").isEmpty():
        return single
    return single.unionByName(chosen.where("_rows > 1").dropDuplicates(["_id", "_copy"]).select(*docs.columns))


@beside_other_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    judged = with_contamination(docs, find_items(docs, read_table(spark, tables_dir, "benchmark")))
    return judged.where("not contamination.contaminated").select(*docs.columns)


@beside_other_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each repeat as a row."""
    key = F.struct("doc_id", F.xxhash64("text").alias("copy"))
    sized = docs.select(key.alias("doc_id"), F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    uses = mix_to_shares(materialize(sized, "document-sizes")).where("times > 0").groupBy("id").agg(F.max("times").alias("_times"))
    taken = docs.join(uses, docs["doc_id"].eqNullSafe(F.col("id.doc_id")) & (F.xxhash64(docs["text"]) == F.col("id.copy")))
    return taken.withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token files, read back."""
    return read_tokens(spark, write_tokens(docs, output_root(spark, "corpus"), default_tokenizer()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the training mix: doc_id, start, n_tokens, tokens."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
