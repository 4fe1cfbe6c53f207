"""Near-duplicate vectors against a full comparison."""

import numpy as np

from tessera.llm.vector_dedup import OVERLAP, _regions, embedding_groups, near_vectors


def expected(rows, cosine=0.93):
    """{id: (n_links, component)} for unique ids."""
    units = []
    for _, vector, label in rows:
        x = np.array([np.nan if v is None else v for v in vector or []], float)
        ok = label is not None and len(x) and np.isfinite(x).all() and x.any()
        units.append(x / np.linalg.norm(x) if ok else None)
    groups, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    spaces = {}
    for i, (_, _, label) in enumerate(rows):
        if units[i] is not None:
            spaces.setdefault((label, len(units[i])), []).append(i)
    edges = []
    for members in spaces.values():
        x = np.stack([units[i] for i in members])
        for a, b in np.argwhere(np.triu(x @ x.T >= cosine, 1)):
            a, b = rows[members[a]][0], rows[members[b]][0]
            links[a] += 1
            links[b] += 1
            edges.append((a, b))
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(groups[a], groups[b])
            changed |= groups[a] != low or groups[b] != low
            groups[a] = groups[b] = low
    return {i: (links[i], groups[i]) for i in groups}


def found(df):
    return {r.id: (r.n_links, r.component_id) for r in df.collect()}


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1), (7, [0.0, 0.0], 1),
            (8, [float("nan"), 1.0], 1), (9, [float("inf"), 1.0], 1), (10, [None, 1.0], 1), (11, [], 1), (12, [1.0, 0.0, 0.0], 1), (13, [1.0, 0.0], 1),
            (14, [1e-30, 0.0], 1), (15, [-1.0, 0.0], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, unit string")
    assert found(near_vectors(vectors)) == expected(rows)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_many_shards(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(500, 16))
    x = np.concatenate([base, base[:300] + draw.normal(scale=0.15, size=(300, 16)), base[0] + draw.normal(scale=0.1, size=(60, 16))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = found(near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), shard=100))
    want = expected(rows)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.98 * len(want)


def unit_directions(draw, n):
    x = draw.normal(size=(n, 64))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_tight_groups_far_apart(spark):
    draw = np.random.default_rng(7)
    x = np.repeat(unit_directions(draw, 3), 100, axis=0) + 0.2 * unit_directions(draw, 300)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    assert found(near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))) == expected(rows)


def test_rare_pairs_beside_many_copies(spark):
    draw = np.random.default_rng(11)
    base = unit_directions(draw, 2_000)
    aside = unit_directions(draw, 40)
    aside -= (aside * base[:40]).sum(axis=1, keepdims=True) * base[:40]
    pairs = 0.94 * base[:40] + np.sqrt(1 - 0.94 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.concatenate([base, pairs, np.repeat(base[100:200], 30, axis=0)])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert found(near_vectors(vectors, shard=100)) == expected(rows)


def test_vectors_are_dealt_to_few_regions(spark):
    """Labels a little larger than a region: dealing them once is enough, so no vector is copied more than that."""
    x = unit_directions(np.random.default_rng(13), 6_000)
    nodes = spark.createDataFrame([(str(i % 20), i, v.tobytes()) for i, v in enumerate(x)], "space string, node bigint, unit binary")
    placed = _regions(nodes, 0, 140).groupBy("node").count()
    assert {tuple(r) for r in placed.select("count").distinct().collect()} == {(OVERLAP,)}


def test_whole_table(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want = expected(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(spark, tables_dir).collect()}
    assert got == want
