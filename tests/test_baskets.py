"""Basket mining against a level-wise SQL count, plus odd baskets."""

import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import itemsets as ops
from tessera.plans import baskets as plans

CASES = {
    "load_baskets": (plans.load_baskets, plans.LOAD_BASKETS_SQL),
    "frequent_itemsets": (plans.frequent_itemsets, plans.FREQUENT_ITEMSETS_SQL),
    "rank_itemsets": (plans.rank_itemsets, plans.RANK_ITEMSETS_SQL),
    "basket_itemset_report": (plans.basket_itemset_report, plans.BASKET_ITEMSET_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_sql_levels_cover_every_frequent_itemset(spark, tables_dir):
    assert plans.frequent_itemsets(spark, tables_dir).agg({"size": "max"}).collect()[0][0] < 8


def test_odd_baskets(spark):
    # Made-up basket lines: a repeated item, a leading space, an empty line, a trailing comma.
    raw = spark.createDataFrame([(1, "milk,bread,milk"), (2, " milk,eggs"), (3, ""), (4, "bread,"),
                                 (5, "milk,bread")], "basket_id bigint, line string")
    items = ops.basket_items(raw)
    assert rows_of(items) == [(1, ("bread", "milk")), (2, (" milk", "eggs")), (3, ()),
                              (4, ("bread",)), (5, ("bread", "milk"))]
    # N = 5 (the empty basket counts), support 0.4 needs 2 baskets.
    found = {tuple(r.items): r.freq for r in ops.frequent_itemsets(items, 0.4).collect()}
    assert found == {("bread",): 3, ("milk",): 2, ("bread", "milk"): 2}
    ranked = rows_of(ops.rank_itemsets(ops.frequent_itemsets(items, 0.4)))
    assert ranked == [(1, ("bread", "milk"), 2)]
