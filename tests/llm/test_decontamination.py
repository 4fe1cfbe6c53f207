"""Benchmark passages in documents against a plain search."""

import hashlib
import re

import pytest

from tessera.llm.decontamination import benchmark_contamination, find_items, with_contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, windows):
    """(n_words, n_hit, items); windows maps lengths to {window: item ids}."""
    found, hit, items = words(text), set(), set()
    for n, known in windows.items():
        for i in range(len(found) - n + 1):
            ids = known.get(tuple(found[i:i + n]))
            if ids is not None:
                hit.update(range(i, i + n))
                items |= ids
    return len(found), len(hit), sorted(items)


def windows_of(items, window):
    known = {}
    for item_id, text in items:
        found = words(text)
        n = min(window, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            known.setdefault(n, {}).setdefault(tuple(found[i:i + n]), set()).update([] if item_id is None else [str(item_id)])
    return known


ITEMS = [(1, "One two three four five"), (2, "two THREE four"), (10, "short"), (3, None), (4, "... !"), (5, "É é x"),
         (1, "One two three four five"), (None, "no id here")]
DOCS = [(1, "zero one, two-three FOUR five six"), (2, "Short"), (3, None), (4, ""), (5, "é é x É é x"), (6, "one two one two three four"),
        (7, "filler " * 60_000 + "one two three"), (8, "..one two three four.."), (None, "short no id here"), (6, "one two one two three four"),
        (9, "nothing to see"), (6, "short")]


@pytest.mark.parametrize("block_rows", [1_000, 2])
def test_small_rows(spark, block_rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in DOCS], "doc_id bigint, text string, id int, words string")
    items = spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id bigint, text string, digest string")
    got = with_contamination(docs, find_items(docs, items, window=3, block_rows=block_rows)).collect()
    known = windows_of(ITEMS, 3)
    want = [(i, t, *expected(t, known)) for i, t in DOCS]
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted([(r.doc_id, r.text, r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in got], key=key) == sorted(want, key=key)
    assert all(r.contamination.contaminated == (0 < r.contamination.n_hit >= r.contamination.n_words / 20) for r in got)


def test_no_rows(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert find_items(docs.limit(0), items).count() == 0
    assert with_contamination(docs, find_items(docs, items.limit(0))).where("contamination.n_hit > 0").count() == 0


def test_whole_table(spark, tables_dir):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()]
    known = windows_of(items, 13)
    want = {}
    for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect():
        n_words, n_hit, found = expected(r.text, known)
        want[r.doc_id] = (n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), 0 < n_hit and 20 * n_hit >= n_words)
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_contamination(spark, tables_dir).collect()}
    assert got == want
    assert any(r[4] for r in got.values())
