"""Campaign queries against SQL, logistic optimality, and hand-made edge cases."""

import numpy as np
import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import campaign as ops
from tessera.operators import logistic
from tessera.plans import campaign as plans

CASES = {
    "load_campaign_calls": (plans.load_campaign_calls, plans.LOAD_CAMPAIGN_CALLS_SQL),
    "campaign_category_values": (plans.campaign_category_values, plans.CAMPAIGN_CATEGORY_VALUES_SQL),
    "campaign_category_cardinalities": (plans.campaign_category_cardinalities,
                                        plans.CAMPAIGN_CATEGORY_CARDINALITIES_SQL),
    "campaign_category_codes": (plans.campaign_category_codes, plans.CAMPAIGN_CATEGORY_CODES_SQL),
    "campaign_points": (plans.campaign_points, plans.CAMPAIGN_POINTS_SQL),
    "campaign_feature_minimums": (plans.campaign_feature_minimums, plans.CAMPAIGN_FEATURE_MINIMUMS_SQL),
    "campaign_shifted_points": (plans.campaign_shifted_points, plans.CAMPAIGN_SHIFTED_POINTS_SQL),
    "campaign_naive_bayes_predictions": (plans.campaign_naive_bayes_predictions,
                                         plans.CAMPAIGN_NAIVE_BAYES_PREDICTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_logistic_is_the_penalised_minimiser(spark, tables_dir):
    shifted = plans.campaign_shifted_points(spark, tables_dir)
    train = shifted.where("source_file = 'train'")
    w = np.array(logistic.weights(logistic.fit(train, reg=plans.LOGISTIC_REG)))
    rows = train.collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    p = 1 / (1 + np.exp(-(x @ w)))
    gradient = x.T @ (p - y) / len(y) + plans.LOGISTIC_REG * w
    assert np.max(np.abs(gradient)) < 1e-4


def test_logistic_predictions_match_exact_minimiser(spark, tables_dir):
    shifted = plans.campaign_shifted_points(spark, tables_dir)
    rows = shifted.where("source_file = 'train'").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    scale = np.maximum(np.abs(x).max(axis=0), 1.0)   # Newton in scaled coordinates, same minimiser
    xs, w = x / scale, np.zeros(x.shape[1])
    reg = plans.LOGISTIC_REG / scale ** 2        # the penalty on w = w_scaled / scale
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xs @ w)))
        grad = xs.T @ (p - y) / len(y) + reg * w
        hess = (xs.T * (p * (1 - p))) @ xs / len(y) + np.diag(reg)
        w -= np.linalg.solve(hess, grad)
    exact = w / scale
    test = {r.call_id: r.features for r in shifted.where("source_file = 'test'").collect()}
    got = {r.call_id: r.prediction for r in plans.campaign_logistic_predictions(spark, tables_dir).collect()}
    assert set(got) == set(test)
    differ = sum(1 for k, f in test.items() if got[k] != float(np.dot(exact, f) > 0))
    assert differ <= 0.005 * len(test)


def test_comparison_counts(spark, tables_dir, duck):
    got = {r.model: r for r in plans.campaign_classifier_comparison(spark, tables_dir).collect()}
    nb = duck.execute(plans.CAMPAIGN_NAIVE_BAYES_PREDICTIONS_SQL).fetchall()
    tp = sum(1 for _, label, pred in nb if label == 0 and pred == 0)
    assert got["naive_bayes"].tp == tp
    for model in ("naive_bayes", "logistic_l2"):
        r = got[model]
        assert r.tp + r.fn + r.fp + r.tn == len(nb)
        assert r.accuracy == pytest.approx((r.tp + r.tn) / len(nb))


def test_unseen_values_quotes_and_bad_numbers(spark):
    # Made-up calls: stray quotes, an unseen job, a null job, unparseable numbers, an odd label.
    fields = ops.CAMPAIGN_FIELDS
    base = {f: "1" for f in fields}
    rows = []
    for call_id, source, job, age, y in [(1, "train", '"admin."', "30", "no"),
                                        (2, "train", "blue", " 40", "yes"),
                                        (3, "test", "chef", "1,5", "no"),
                                        (4, "test", None, "n/a", "no"),
                                        (5, "train", "blue", "?", "maybe")]:
        row = dict(base, job=job, age=age, y=y)
        rows.append(tuple([call_id, source] + [row[f] for f in fields]))
    raw = spark.createDataFrame(rows, "call_id bigint, source_file string, "
                                + ", ".join(f"{f} string" for f in fields))
    calls = ops.check_calls(raw).where("status = 'valid'").drop("reason", "status")
    assert calls.count() == 4
    codes = ops.category_codes(ops.category_values(calls.where("source_file = 'train'")))
    job_codes = {r.value: r.code for r in codes.where("column = 'job'").collect()}
    assert job_codes == {"admin.": 0, "blue": 1}
    points = {r.call_id: r.features for r in ops.to_points(calls, codes).collect()}
    assert points[1][:2] == [30.0, 0.0]
    assert points[2][:2] == [40.0, 1.0]
    assert points[3][:2] == [0.0, 2.0]      # '1,5' does not parse; 'chef' is unseen
    assert points[4][:2] == [0.0, 2.0]      # null job became '', also unseen
    long = {r.call_id: r.code for r in ops.call_codes(calls, codes).where("column = 'job'").collect()}
    joined = {r.call_id: r.job for r in ops.encode_categories(calls, codes).collect()}
    assert long == joined == {1: 0, 2: 1, 3: 2, 4: 2}


def test_shift_keeps_negative_test_values(spark):
    pts = spark.createDataFrame([(1, "train", 0.0, [2.0, 5.0]), (2, "test", 1.0, [1.0, 7.0])],
                                "call_id bigint, source_file string, label double, features array<double>")
    mins = ops.feature_minimums(pts.where("source_file = 'train'"), dims=2)
    shifted = rows_of(ops.shift_features(pts, mins).select("call_id", "features"))
    assert shifted == [(1, (0.0, 0.0)), (2, (-1.0, 2.0))]
