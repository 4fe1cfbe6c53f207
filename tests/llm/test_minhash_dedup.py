"""Near-duplicate groups against a full comparison of shingle sets."""

import random

import pyarrow as pa
import pytest

from tessera.llm.minhash_dedup import VALUES, _candidates, document_groups, near_duplicates
from tessera.llm.shingles import shingle_hashes


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """{(id, text): (n_shingles, component)} with ids that are not null."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    places = {}
    for i, s in enumerate(sets):
        for x in s:
            places.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in places[x] if j < i and group[j] != group[i]}:
            common = len(s & sets[j])
            if group[i] != group[j] and 100 * common >= 75 * (len(s) + len(sets[j]) - common):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return {rows[i]: (len(sets[i]), names[group[i]]) for i in range(len(rows))}


def found(df):
    return sorted((str(r.id), r.n_shingles, str(r.component_id)) for r in df.collect())


def test_shingle_counts():
    texts = ["a b c d e f", "A  b\tc D e F", "a b", "A B ", "", None, "é É x y z", "a b c d e a b c d e"]
    hashes, edges = shingle_hashes(pa.array(texts))
    sets = [set(hashes[a:b].tolist()) for a, b in zip(edges, edges[1:], strict=False)]
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]
    assert sets[0] == sets[1] and sets[2] == sets[3] and not sets[2] & sets[0]


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, "one two three"), (3, "One  two THREE"), (4, None), (6, ""), (7, " \n"), (8, long), (9, long + " end"), (10, "one two"), (11, "one two three four")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, print string, node int")
    want = expected([r for r in rows if r[1] and r[1].strip()])
    assert found(near_duplicates(docs)) == sorted((str(i), *want.get((i, t), (0, i))[:1], str(want.get((i, t), (0, i))[1])) for i, t in rows)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (None, "a b c"), (None, "x y"), (2, "p q")], "doc_id bigint, text string")
    assert found(near_duplicates(docs)) == [("2", 1, "2")] * 3 + [("None", 1, "2"), ("None", 1, "None")]


@pytest.mark.parametrize("seed", [1, 2])
def test_one_large_group_of_edited_copies(spark, seed):
    draw = random.Random(seed)
    base = [f"word{i}" for i in range(200)]
    rows = [(0, " ".join(base)), *((i, " ".join(base)) for i in range(1, 6))]
    for i in range(6, 400):
        words = list(base)
        for k in draw.sample(range(200), draw.randint(1, 4)):
            words[k] = f"new{draw.random()}"
        rows.append((i, " ".join(words)))
    want = expected(rows)
    got = {r.id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(got[i] == want[i, t][1] for i, t in rows) >= 0.99 * len(rows)


def test_whole_table(spark, tables_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    want = {i: (n, c if n else i) for (i, _), (n, c) in expected(rows).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, tables_dir).collect()}
    assert got == want


def test_neighbours_are_read_by_many_tasks(spark):
    nodes = spark.createDataFrame([(i, bytes(2 * VALUES)) for i in range(10)], "node bigint, signature binary")
    plan = _candidates(nodes, 0.5)._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "Exchange SinglePartition" in plan
