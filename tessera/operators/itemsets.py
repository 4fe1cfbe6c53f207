"""Basket mining: item lists and frequent itemsets with ``pyspark.ml`` FP-Growth.

FP-Growth (parallel FP-growth) counts single items in one aggregate, then
grows conditional FP-trees per item group in parallel; it never enumerates
all pairs of a basket, so long baskets and very common items stay cheap.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_position


def basket_items(baskets: DataFrame) -> DataFrame:
    """basket_id and items: distinct non-empty comma pieces, sorted by code point.

    Items are not trimmed and keep their case; an empty line gives an empty list.
    """
    pieces = F.filter(F.split("line", ",", -1), lambda x: x != F.lit(""))
    return baskets.select("basket_id", F.array_sort(F.array_distinct(pieces)).alias("items"))


def frequent_itemsets(items: DataFrame, min_support: float = 0.01,
                      partitions: int | None = None) -> DataFrame:
    """items (sorted), size and freq of every itemset in at least ceil(min_support * N) baskets.

    The conditional trees are grown in ``partitions`` groups, by default one
    per input partition (large inputs have many; on small ones extra groups
    only add task overhead).
    """
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if partitions:
        growth = growth.setNumPartitions(partitions)
    found = growth.fit(items.select("items")).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                        F.col("freq").cast("bigint").alias("freq"))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5) -> DataFrame:
    """antecedent, consequent, freq, confidence and lift of rules from items to one further item.

    ``itemsets`` are all frequent ones, so every part of a rule is among them.
    """
    whole = itemsets.where(F.col("size") >= 2).select("items", "freq", F.explode("items").alias("consequent"))
    rules = whole.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "freq")
    base = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("base"))
    single = itemsets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("freq") / F.col("base")
    return (rules.join(base, "antecedent").where(confidence >= min_confidence).join(single, "consequent")
            .select("antecedent", "consequent", "freq", confidence.alias("confidence"),
                    (confidence / (F.col("alone") / F.lit(n_baskets))).alias("lift")))


def rank_itemsets(itemsets: DataFrame, min_items: int = 2) -> DataFrame:
    """Itemsets of at least ``min_items`` items ranked by freq, then joined items."""
    kept = itemsets.where(F.col("size") >= min_items).withColumn("_key", F.array_join("items", ","))
    ranked = global_position(kept, [F.col("freq").desc(), F.col("_key").asc()])
    return ranked.select(F.col("rank").cast("int"), "items", "freq")


def itemset_lines(ranked: DataFrame) -> DataFrame:
    """One text line per ranked itemset: '<rank>\t<items joined by ,>\t<freq>'."""
    return ranked.orderBy("rank").select(
        F.concat_ws("\t", F.col("rank").cast("string"), F.array_join("items", ","),
                    F.col("freq").cast("string")).alias("value"))
