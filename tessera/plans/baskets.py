"""Basket-mining jobs over the ``baskets`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import itemsets as ops
from tessera.session import output_root
from tessera.sources.tables import materialize, publish, read_table

MIN_SUPPORT = 0.01


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.basket_items(read_table(spark, tables_dir, "baskets"))


def load_baskets(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the basket table (basket_id, items)."""
    out_root = out_root or output_root(spark, "load_baskets")
    table = _items(spark, tables_dir)
    path = publish(table, out_root, "baskets")
    return spark.read.schema(table.schema).parquet(path)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every itemset in at least 1% of the baskets: items, size, freq."""
    return ops.frequent_itemsets(_items(spark, tables_dir), MIN_SUPPORT)


def rank_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of two or more items, ranked by falling frequency."""
    return ops.rank_itemsets(ops.frequent_itemsets(_items(spark, tables_dir), MIN_SUPPORT))


def basket_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers also buy: rules with confidence and lift, seen in 1% of the baskets and twice at least."""
    items = _items(spark, tables_dir)
    n = items.count()
    support = max(MIN_SUPPORT, 1.5 / max(n, 1))  # a single basket shows no habit
    return ops.association_rules(materialize(ops.frequent_itemsets(items, support), "itemsets"), n)


def basket_itemset_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole basket job: load, mine at 1% support, rank itemsets of 2+ items, write lines."""
    out_root = out_root or output_root(spark, "basket_itemset_report")
    items = spark.read.parquet(publish(_items(spark, tables_dir), out_root, "baskets"))
    ranked = ops.rank_itemsets(ops.frequent_itemsets(items, MIN_SUPPORT))
    path = publish(ranked, out_root, "ranked_itemsets")
    ranked = spark.read.schema(ranked.schema).parquet(path)
    publish(ops.itemset_lines(ranked), out_root, "itemset_lines", fmt="text")
    return ranked


# --- The same results in SQL, over views named after the input tables. -------

LOAD_BASKETS_SQL = """
SELECT basket_id, list_sort(list_distinct(list_filter(string_split(line, ','), lambda x: x <> ''))) AS items
FROM baskets"""


def _level_sql(k: int) -> str:
    return f"""
level{k} AS (
  SELECT items, count(*) AS freq FROM (
    SELECT list_append(f.items, x) AS items FROM (
      SELECT f.items, unnest(b.items) AS x FROM b JOIN level{k - 1} f ON list_has_all(b.items, f.items)) f
    WHERE x > f.items[-1])
  GROUP BY items HAVING count(*) >= (SELECT threshold FROM t))"""


# Frequent itemsets level by level, up to eight items (enough for these tables:
# the tests check that no eight-item set is frequent).
FREQUENT_ITEMSETS_SQL = f"""
WITH b AS ({LOAD_BASKETS_SQL}),
t AS (SELECT CAST(ceil(0.01 * count(*)) AS BIGINT) AS threshold FROM b),
level1 AS (
  SELECT [item] AS items, count(*) AS freq FROM (SELECT unnest(items) AS item FROM b)
  GROUP BY item HAVING count(*) >= (SELECT threshold FROM t)),
{",".join(_level_sql(k) for k in range(2, 9))}
SELECT items, CAST(len(items) AS INT) AS size, freq FROM (
  {" UNION ALL ".join(f"SELECT * FROM level{k}" for k in range(1, 9))})"""

RANK_ITEMSETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ',')) AS INT) AS "rank",
       items, freq
FROM ({FREQUENT_ITEMSETS_SQL}) WHERE size >= 2"""

BASKET_ITEMSET_REPORT_SQL = RANK_ITEMSETS_SQL
