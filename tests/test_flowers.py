"""k-means: fixed-point laws on the tables, recovery of separated blobs."""

import numpy as np

from conftest import assert_same_rows
from tessera.operators import clustering as ops
from tessera.plans import flowers as plans


def test_load_flowers_matches_sql(spark, tables_dir, duck):
    assert_same_rows(plans.load_flowers(spark, tables_dir), duck, plans.LOAD_FLOWERS_SQL)


def test_centers_are_a_fixed_point(spark, tables_dir, duck):
    centers = {r.cluster: (np.array(r.center), r.size)
               for r in plans.flower_kmeans_centers(spark, tables_dir).collect()}
    assert sorted(centers) == [0, 1, 2] and all(size > 0 for _, size in centers.values())
    rows = duck.execute(plans.LOAD_FLOWERS_SQL).fetchall()
    x = np.array([r[1] for r in rows])
    c = np.array([centers[i][0] for i in range(3)])
    nearest = np.argmin(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    for i in range(3):
        assert np.allclose(x[nearest == i].mean(axis=0), c[i], atol=1e-9)
        assert (nearest == i).sum() == centers[i][1]
    assigned = {r.sample_id: r.cluster for r in plans.flower_kmeans_assign(spark, tables_dir).collect()}
    assert assigned == {r[0]: int(n) for r, n in zip(rows, nearest)}
    report = plans.flower_kmeans_report(spark, tables_dir)
    assert report.count() == len(rows)


def test_separated_blobs_recovered(spark):
    # Made-up measurements: three tight, far-apart blobs with repeated points.
    rows = []
    for i, (cx, cls) in enumerate([(0.0, "a"), (10.0, "b"), (20.0, "c")]):
        for j in range(20):
            rows.append((i * 100 + j, [cx + (j % 3) * 0.1, cx, cx, cx], cls))
    pts = spark.createDataFrame(rows, "sample_id bigint, features array<double>, class string")
    cents = ops.lloyd_fixed_point(pts, ops.centers(ops.fit(pts, seed=7)))
    assigned = ops.assign(pts, cents).collect()
    by_class = {}
    for r in assigned:
        by_class.setdefault(r["class"], set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_class.values())
    assert len({next(iter(v)) for v in by_class.values()}) == 3
