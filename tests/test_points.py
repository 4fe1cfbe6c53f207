"""Labelled-point queries against SQL, logistic optimality and odd lines."""

import numpy as np
import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import points as ops
from tessera.plans import points as plans

CASES = {
    "load_points": (plans.load_points, plans.LOAD_POINTS_SQL),
    "sample_points": (plans.sample_points, plans.SAMPLE_POINTS_SQL),
    "class_feature_sample": (plans.class_feature_sample, plans.CLASS_FEATURE_SAMPLE_SQL),
    "points_row_count": (plans.points_row_count, plans.POINTS_ROW_COUNT_SQL),
    "points_column_stats": (plans.points_column_stats, plans.POINTS_COLUMN_STATS_SQL),
    "point_quarantine": (plans.point_quarantine, plans.POINT_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


def _newton(x, y, iters=50):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ w)))
        hessian = (x.T * (p * (1 - p))) @ x / len(y)
        w -= np.linalg.solve(hessian, x.T @ (p - y) / len(y))
    return w


def test_weights_error_and_roundtrip_match_exact_minimiser(spark, tables_dir, duck):
    rows = duck.execute(plans.VALID_POINTS_SQL).fetchall()
    x = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows])
    exact = _newton(x, y)
    got = np.array([r.weight for r in plans.points_logistic_weights(spark, tables_dir).orderBy("position").collect()])
    assert np.allclose(got, exact, rtol=1e-3, atol=1e-9)
    error = plans.points_training_error(spark, tables_dir).collect()[0]
    exact_error = np.mean(((x @ exact) > 0).astype(float) != y)
    assert error.n_rows == len(rows)
    assert abs(error.training_error - exact_error) <= 1e-3
    trip = plans.points_model_roundtrip(spark, tables_dir)
    assert trip.count() == len(rows)
    assert trip.where("prediction_before <> prediction_after").count() == 0
    study = plans.point_logistic_study(spark, tables_dir).collect()[0]
    assert study.n_rows == len(rows)
    assert np.allclose(study.weights, exact, rtol=1e-3)


def test_odd_lines(spark):
    # Made-up point lines: doubled and trailing spaces, empty, junk, a bad label.
    raw = spark.createDataFrame(
        [(1, "0 1.5  -2 3"), (2, "1 0.5 1 2 "), (3, ""), (4, "1 a 2"), (5, "2 1 2 3"), (6, "1 1"),
         (7, "1.0 .5 1e1")], "point_id bigint, line string")
    tagged = ops.check_points(raw)
    good = rows_of(tagged.where("status = 'valid'").select("point_id", "label", "features"))
    assert good == [(1, 0.0, (1.5, -2.0, 3.0)), (2, 1.0, (0.5, 1.0, 2.0)), (7, 1.0, (0.5, 10.0))]
    assert tagged.where("status = 'quarantined'").count() == 4


def test_hash_sample_is_stable(spark):
    pts = spark.createDataFrame([(i, 0.0, [0.0, 0.0]) for i in range(200)],
                                "point_id bigint, label double, features array<double>")
    first = {r.point_id for r in ops.sample_points(pts).collect()}
    again = {r.point_id for r in ops.sample_points(pts.repartition(7)).collect()}
    assert first == again and 10 < len(first) < 70
