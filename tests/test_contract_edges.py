"""Edge cases of loading, reporting and scoring, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import chats, clustering, points, ratings
from tessera.plans import chats as chat_plans
from tessera.plans import mail as mail_plans
from tessera.sources.tables import publish


def test_columns_come_from_the_files(spark, tmp_path):
    spark.createDataFrame([("1", "north")], "conversation_id string, region string").write.parquet(str(tmp_path / "chatlogs.parquet"))
    found = chat_plans.chatlog_columns(spark, str(tmp_path)).collect()
    assert [(r.position, r.name) for r in found] == [(1, "conversation_id"), (2, "region")]


def test_small_values_keep_their_statistics(spark):
    rows = spark.createDataFrame([(1, 0.0, [1e-10]), (2, 1.0, [3e-10])], "point_id bigint, label double, features array<double>")
    found = points.column_stats(rows).first()
    assert found.mean == pytest.approx(2e-10) and found.variance == pytest.approx(2e-20)


def test_an_id_with_a_final_newline_is_not_numeric(spark):
    rows = spark.createDataFrame([("123",), ("123\n",), ("",), (None,)], "conversation_id string")
    assert [r.status for r in chats.check_chatlogs(rows).collect()] == ["valid"] + ["quarantined"] * 3


def test_extreme_times_are_quarantined(spark):
    rows = [(1, 1, 5, t) for t in (-2**63, 2**63 - 1, 0, None)]
    tagged = ratings.check_ratings(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")).collect()
    assert [r.status for r in tagged] == ["quarantined", "quarantined", "valid", "quarantined"]


def test_totals_read_the_ratings_once(spark, tables_dir):
    tables = [spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("ratings", "movies")]
    plan = ratings.rating_totals(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rating#") and sum("Relation" in line and "user_id" in line or "Relation" in line and "rating#" in line for line in plan.split("\n")) == 1


def test_moving_centres_raise(spark):
    rows = spark.createDataFrame([(i, [float(i)], "x") for i in range(20)], "sample_id bigint, features array<double>, class string")
    with pytest.raises(RuntimeError):
        clustering.lloyd_fixed_point(rows, [[0.0], [1.0]], max_rounds=1)
    cents = clustering.lloyd_fixed_point(rows, [[0.0], [1.0]])
    assert cents == [[4.5], [14.5]]


def test_labelled_mails_need_no_terms(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(mail_plans.mail, "mail_terms", lambda *a, **k: pytest.fail("mails were tokenised"))
    assert mail_plans.join_mail_labels(spark, tables_dir).columns == ["name", "label", "body"]
    assert mail_plans.split_mails_by_name(spark, tables_dir).columns == ["name", "label", "split"]


def test_half_a_retrain_changes_no_class(spark, tmp_path):
    model = [(c, i, t, 0.0, w) for i, t, spam in ((0, "cheap", -1.0), (1, "meeting", -5.0)) for c, w in ((0.0, spam), (1.0, -6.0 - spam))]
    root = str(tmp_path / "model")
    publish(spark.createDataFrame(model, "label double, idx int, term string, log_prior double, log_likelihood double"), root, "model")
    mails = spark.createDataFrame([("TESTING/a", "Subject: cheap meeting cheap"), ("TESTING/b", "Subject: meeting cheap meeting")], "mail_path string, body string")
    score = lambda: sorted(map(tuple, mail_plans.score_mails(spark, mails, root, str(tmp_path / "out")).collect()))
    before = score()
    # A retrain that stopped after its vocabulary, with other term numbers.
    publish(spark.createDataFrame([(1, "cheap", 20), (0, "meeting", 20)], "idx int, term string, n bigint"), root, "vocabulary")
    assert len({name for _, name in before}) == 2 and score() == before


def test_spam_model_without_vocabulary(spark, tmp_path):
    """One made-up mail: no term is frequent enough for the vocabulary, so nothing is predicted."""
    spark.createDataFrame([("TRAINING/TRAIN_1.eml", "Subject: a\n\nhello"), ("TESTING/TEST_1.eml", "hello")], "mail_path string, body string").write.parquet(f"{tmp_path}/mails.parquet")
    spark.createDataFrame([("0 TRAIN_1.eml",)], "line string").write.parquet(f"{tmp_path}/mail_labels.parquet")
    tables = str(tmp_path)
    assert sorted(map(tuple, mail_plans.spam_accuracy(spark, tables).collect())) == [("train", 0, None), ("validation", 0, None)]
    assert [r.n for r in mail_plans.spam_confusion_matrix(spark, tables).collect()] == [0] * 8
    assert mail_plans.spam_predictions(spark, tables).count() == 0
    assert [r.n for r in mail_plans.spam_classifier(spark, tables).collect()] == [0] * 8
    assert mail_plans.spam_scoring(spark, tables).count() == 0


def test_lines_with_more_than_one_json_object(spark):
    good = '{"conversationId":"1"}'
    lines = [good, f"  {good}\t", f"{good} junk", f"{good}{good}", f"{good},{good}", f"{good}]", f"{good}]junk", f"{good}}}", f'{good},"end":0}}', f"[{good}]", "{}", "", None,
             '{"conversationId":"1","other":[{"a":"]}"}]}']
    found = chats.check_chatlog_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string"))
    assert sorted(r.line_id for r in found.where("status = 'valid'").collect()) == [0, 1, 13]


def test_cluster_without_rows_gets_a_new_centre(spark):
    points = spark.createDataFrame([(i, [float(x)] * 4, "a") for i, x in enumerate([0, 0, 1, 10, 11, 50])], "sample_id bigint, features array<double>, class string")
    cents = clustering.lloyd_fixed_point(points, [[0.0] * 4, [10.0] * 4, [900.0] * 4])
    assert sorted(r.size for r in clustering.center_table(points, cents).collect()) == [1, 2, 3]
    same = points.where("sample_id < 2")  # fewer different rows than centres: the rest stay empty
    assert len(clustering.lloyd_fixed_point(same, [[0.0] * 4, [5.0] * 4])) == 2
