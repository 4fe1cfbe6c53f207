"""Mail text preparation for the spam classifier.

Mails are cleaned and split into terms row by row; everything after that is
relational: per-mail term counts (one row per mail and distinct term), a
corpus term count, a vocabulary indexed in code-point order, and sparse
bag-of-words rows (mail, index, count).  No dictionary is shipped in a
closure and nothing is collected: the vocabulary is a table joined on term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import base_name, clean_text, letter_terms, parent_folder
from tessera.operators.loading import first_reason, with_status
from tessera.operators.ranking import global_position

TRAIN, VALIDATION = "train", "validation"


def mail_files(mails: DataFrame) -> DataFrame:
    """mail_path, folder, name and text (the body unchanged) of every mail."""
    return mails.select("mail_path", parent_folder("mail_path").alias("folder"),
                        base_name("mail_path").alias("name"), F.col("body").alias("text"))


def clean_mail_text(mails: DataFrame) -> DataFrame:
    """name and the body with line feeds and angle and square brackets deleted."""
    return mails.select(base_name("mail_path").alias("name"), clean_text("body").alias("text"))


def mail_terms(mails: DataFrame, key: str = "name") -> DataFrame:
    """``key`` and terms: lower-cased letter runs of 2-15 characters of the cleaned body.

    ``key`` is ``name`` (the file name) or ``mail_path``.
    """
    key_col = base_name("mail_path") if key == "name" else F.col("mail_path")
    return mails.select(key_col.alias(key), letter_terms(clean_text("body")).alias("terms"))


def check_label_lines(lines: DataFrame) -> DataFrame:
    """Label-file lines tagged with name, label and a rejection reason.

    A line is trimmed and split at runs of white space; it is well formed when
    it has exactly two fields and the first is 0 or 1.
    """
    fields = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    reason = first_reason([
        (F.trim(F.regexp_replace("line", r"\s", " ")) != "", "blank line"),
        (F.size(fields) == 2, "not two fields"),
        (fields.getItem(0).isin("0", "1"), "label not 0 or 1"),
    ])
    return with_status(lines.select("line", fields.alias("fields")), reason).select(
        "line", F.when(F.col("reason").isNull(), F.col("fields")[1]).alias("name"),
        F.when(F.col("reason").isNull(), F.col("fields")[0].cast("double")).alias("label"),
        "reason", "status")


def resolve_labels(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, quarantine) from checked label lines.

    labels has one row per name that carries a single label (repeated
    identical lines count once).  quarantine holds malformed lines and every
    line of a name seen with both labels.
    """
    good = checked.where(F.col("reason").isNull())
    per_name = good.groupBy("name").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    labels = per_name.where(F.col("lo") == F.col("hi")).select("name", F.col("lo").alias("label"))
    conflicting = (good.join(per_name.where(F.col("lo") != F.col("hi")).select("name"), "name", "left_semi")
                   .withColumn("reason", F.lit("conflicting labels")))
    quarantine = (checked.where(F.col("reason").isNotNull()).unionByName(conflicting)
                  .select("line", "reason"))
    return labels, quarantine


def join_mail_labels(labels: DataFrame, mails: DataFrame) -> DataFrame:
    """name, label and body of every labelled mail (inner join on name)."""
    named = mails.select(base_name("mail_path").alias("name"), "body")
    return labels.join(named, "name", "inner").select("name", "label", "body")


def split_by_name(labelled: DataFrame, cut: str = "TRAIN_8") -> DataFrame:
    """Adds split: train when the name sorts below ``cut`` by code point."""
    return labelled.withColumn(
        "split", F.when(F.col("name") < F.lit(cut), F.lit(TRAIN)).otherwise(F.lit(VALIDATION)))


def term_counts(keyed_terms: DataFrame, key: str = "name", lemmas: DataFrame | None = None,
                stopwords: DataFrame | None = None) -> DataFrame:
    """One row per mail and distinct term: ``key``, term, count (a double).

    Optional normalisation: ``lemmas`` (term, lemma) maps a term to its
    lemma, and terms listed in ``stopwords`` (term) are dropped; both are
    joins, which Spark broadcasts when the tables are small.  A mail's terms
    sit in one row, so the map-side partial aggregate already yields its final
    counts; the shuffle moves one row per distinct term of a mail.
    """
    terms = keyed_terms.select(key, F.explode("terms").alias("term"))
    if lemmas is not None:
        terms = (terms.join(lemmas.select("term", "lemma"), "term", "left")
                 .select(key, F.coalesce("lemma", "term").alias("term")))
    if stopwords is not None:
        terms = terms.join(stopwords.select("term"), "term", "left_anti")
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).cast("double").alias("count"))


def corpus_term_counts(counts: DataFrame) -> DataFrame:
    """term and n, its total occurrences over the given per-mail counts."""
    return counts.groupBy("term").agg(F.sum("count").cast("bigint").alias("n"))


def build_vocabulary(corpus_counts: DataFrame, min_count: int = 11) -> DataFrame:
    """Terms seen at least ``min_count`` times, indexed 0.. in code-point order."""
    kept = corpus_counts.where(F.col("n") >= min_count)
    ranked = global_position(kept, [F.col("term").asc()], rank_col="position")
    return ranked.select((F.col("position") - 1).cast("int").alias("idx"), "term", "n")


def bag_of_words(counts: DataFrame, vocabulary: DataFrame, key: str = "name") -> DataFrame:
    """Sparse rows (name, idx, count) of vocabulary terms; other terms drop out.

    Common terms are hot keys of this join; where Spark does not broadcast the
    vocabulary, it splits their partitions while it runs.
    """
    return counts.join(vocabulary.select("term", "idx"), "term").select(key, "idx", "count")


def indicator_terms(labelled_bow: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """rank, term, n_spam, n_other and weight of every vocabulary term, most spam-like first.

    ``labelled_bow`` has label (0 for spam), idx and count.  The weight is the
    difference of the smoothed log likelihoods of spam and other mail.
    """
    total = lambda label: F.sum(F.when(F.col("label") == label, F.col("count")).otherwise(0)).cast("bigint")
    counts = labelled_bow.groupBy("idx").agg(total(0).alias("n_spam"), total(1).alias("n_other"))
    terms = vocabulary.select("idx", "term").join(counts, "idx", "left").select(
        "term", F.coalesce("n_spam", F.lit(0)).alias("n_spam"), F.coalesce("n_other", F.lit(0)).alias("n_other"))
    sums = terms.agg(F.count(F.lit(1)).alias("d"), F.sum("n_spam").alias("s"), F.sum("n_other").alias("o")).first()
    ratio = (F.col("n_spam") + 1) / (F.col("n_other") + 1)
    shift = F.log(F.lit(float((sums.o or 0) + sums.d))) - F.log(F.lit(float((sums.s or 0) + sums.d)))
    ranked = global_position(terms.withColumn("ratio", ratio), [F.col("ratio").desc(), F.col("term").asc()])
    weight = F.log((F.col("n_spam") + 1).cast("double")) - F.log((F.col("n_other") + 1).cast("double")) + shift
    return ranked.select(F.col("rank").cast("int").alias("rank"), "term", "n_spam", "n_other", weight.alias("weight"))


def nonzero_counts(bow: DataFrame, min_nonzeros: int = 2, key: str = "name") -> DataFrame:
    """``key`` and nonzeros (distinct vocabulary terms) of mails with at least ``min_nonzeros``."""
    return (bow.groupBy(key).agg(F.count(F.lit(1)).alias("nonzeros"))
            .where(F.col("nonzeros") >= min_nonzeros))
