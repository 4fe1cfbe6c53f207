"""Shared-line removal against a plain count over all lines."""

import hashlib
import re
from collections import defaultdict

import pytest

from tessera.llm.line_dedup import apply_bitmaps, drop_shared_lines, keep_bitmaps

EDGE = "\x20\x09\x0a\x0b\x0c\x0d"


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(EDGE))


def expected(rows, min_docs, min_chars=1, keep_first=False):
    """{(id, text): (n_lines, n_dropped, kept text)}"""
    seen = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            seen[line_key(line)].add((doc_id, text))
    kept, met = {}, set()
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines, keep = (text or "").split("\n"), []
        for line in lines:
            key = line_key(line)
            shared = len(key) >= min_chars and len(seen[key]) >= min_docs
            if not shared or keep_first and key not in met:
                keep.append(line)
            met.add(key)
        kept[doc_id, text] = (len(lines), len(lines) - len(keep), "\n".join(keep))
    return kept


ROWS = [
    (1, "Common line\nown one\n\n  common LINE \t"), (2, "common line\nown two\n"), (3, "common line"),
    (4, None), (5, ""), (6, "\n\n\n"), (7, "É\né\nCOMMON line"), (8, " \t\nx\r\nx"), (9, "x\ny"), (10, "X \ny"),
    (None, "x\nnull id"), (11, "long " * 50_000 + "\ny\nx"),
]


@pytest.mark.parametrize("min_docs,min_chars,keep_first", [(2, 1, False), (3, 1, False), (4, 1, True), (2, 2, False), (1, 1, True)])
def test_small_rows(spark, min_docs, min_chars, keep_first):
    docs = spark.createDataFrame([(*r, "extra", 1) for r in ROWS], "doc_id bigint, text string, keep string, line int")
    got = apply_bitmaps(docs, keep_bitmaps(docs, min_docs=min_docs, min_chars=min_chars, keep_first=keep_first))
    want = expected(ROWS, min_docs, min_chars, keep_first)
    assert {r.id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == {k[0]: v for k, v in want.items()}


def test_repeated_rows_count_once_and_all_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (1, "a\nc")], "doc_id bigint, text string")
    got = apply_bitmaps(docs, keep_bitmaps(docs, min_docs=3))
    assert sorted(r.text for r in got.collect()) == ["a\nb", "a\nb", "a\nc"]
    got = apply_bitmaps(docs, keep_bitmaps(docs, min_docs=2))
    assert sorted(r.text for r in got.collect()) == ["b", "b", "c"]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert apply_bitmaps(docs, keep_bitmaps(docs)).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_a_hot_line_over_many_partitions(spark, keep_first):
    rows = [(i, f"hot\nonly {i}\nsome {i % 40}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = apply_bitmaps(docs, keep_bitmaps(docs, min_docs=10, keep_first=keep_first)).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = expected(rows, 10, keep_first=keep_first)
    assert {r.id: (r.n_lines, r.n_dropped, r.text) for r in got} == {k[0]: v for k, v in want.items()}


def test_whole_table(spark, tables_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    want = {k[0]: (v[0], v[1], hashlib.sha256(v[2].encode()).hexdigest()) for k, v in expected(rows, 10).items()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in drop_shared_lines(spark, tables_dir).collect()}
    assert got == want
    assert any(dropped for _, dropped, _ in got.values())
