"""Spam-classifier queries against SQL, plus hand-made edge cases."""

import math

import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import evaluation, mail, naive_bayes
from tessera.plans import mail as plans
from tessera.sources.text import read_whole_files

CASES = {
    "load_mails": (plans.load_mails, plans.LOAD_MAILS_SQL),
    "load_mail_labels": (plans.load_mail_labels, plans.LOAD_MAIL_LABELS_SQL),
    "clean_mail_text": (plans.clean_mail_text, plans.CLEAN_MAIL_TEXT_SQL),
    "normalize_mail_tokens": (plans.normalize_mail_tokens, plans.NORMALIZE_MAIL_TOKENS_SQL),
    "join_mail_labels": (plans.join_mail_labels, plans.JOIN_MAIL_LABELS_SQL),
    "split_mails_by_name": (plans.split_mails_by_name, plans.SPLIT_MAILS_BY_NAME_SQL),
    "mail_term_counts": (plans.mail_term_counts, plans.MAIL_TERM_COUNTS_SQL),
    "build_vocabulary": (plans.build_vocabulary, plans.BUILD_VOCABULARY_SQL),
    "bag_of_words": (plans.bag_of_words, plans.BAG_OF_WORDS_SQL),
    "drop_sparse_mails": (plans.drop_sparse_mails, plans.DROP_SPARSE_MAILS_SQL),
    "train_mail_naive_bayes": (plans.train_mail_naive_bayes, plans.TRAIN_MAIL_NAIVE_BAYES_SQL),
    "spam_predictions": (plans.spam_predictions, plans.SPAM_PREDICTIONS_SQL),
    "spam_confusion_matrix": (plans.spam_confusion_matrix, plans.SPAM_CONFUSION_MATRIX_SQL),
    "spam_normalized_confusion": (plans.spam_normalized_confusion, plans.SPAM_NORMALIZED_CONFUSION_SQL),
    "spam_accuracy": (plans.spam_accuracy, plans.SPAM_ACCURACY_SQL),
    "spam_classifier": (plans.spam_classifier, plans.SPAM_CLASSIFIER_SQL),
    "spam_scoring": (plans.spam_scoring, plans.SPAM_SCORING_SQL),
    "spam_scoring_preview": (plans.spam_scoring_preview, plans.SPAM_SCORING_PREVIEW_SQL),
    "mail_label_quarantine": (plans.mail_label_quarantine, plans.MAIL_LABEL_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_label_lines(spark):
    # Made-up label file lines: tabs, trailing spaces, repeats, a conflict and junk.
    lines = spark.createDataFrame(
        [("0 a.eml",), ("0\ta.eml  ",), ("1 b.eml",), ("0 c.eml",), ("1 c.eml",), ("",), ("   ",),
         ("2 d.eml",), ("1 e.eml extra",), ("x",)], "line string")
    labels, quarantine = mail.resolve_labels(mail.check_label_lines(lines))
    assert rows_of(labels) == [("a.eml", 0.0), ("b.eml", 1.0)]
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["blank line", "blank line", "conflicting labels", "conflicting labels",
                       "label not 0 or 1", "not two fields", "not two fields"]


def test_terms_clean_and_bounds(spark):
    # A made-up mail: a word split by a line feed, tags, accents, digits, a long run.
    mails = spark.createDataFrame(
        [("TRAINING/x.eml", "Hel\nlo <b>World</b> a ÉTÉ 42x abcdefghijklmnop [link]")],
        "mail_path string, body string")
    assert rows_of(mail.mail_terms(mails)) == [("x.eml", ("hello", "bworld", "été", "link"))]


def test_vocabulary_threshold_and_sparse_filter(spark):
    # Made-up term counts: one term seen 10 times, two seen 11 times (one in a single mail).
    counts = spark.createDataFrame(
        [("m1", "ten", 10.0), ("m1", "eleven", 11.0), ("m2", "once", 11.0), ("m3", "ten", 1.0)],
        "name string, term string, count double")
    vocab = mail.build_vocabulary(mail.corpus_term_counts(counts))
    assert rows_of(vocab) == [(0, "eleven", 11), (1, "once", 11), (2, "ten", 11)]
    bow = mail.bag_of_words(counts, vocab)
    assert rows_of(mail.nonzero_counts(bow)) == [("m1", 2)]


def test_naive_bayes_closed_form(spark):
    points = spark.createDataFrame([("p1", 0.0), ("p2", 1.0), ("p3", 1.0)], "name string, label double")
    bow = spark.createDataFrame([("p1", 0, 2.0), ("p2", 1, 3.0), ("p3", 0, 1.0)],
                                "name string, idx int, count double")
    vocab = spark.createDataFrame([(0,), (1,), (2,)], "idx int")
    model = {(r.label, r.idx): (r.log_prior, r.log_likelihood)
             for r in naive_bayes.train_sparse(points, bow, vocab).collect()}
    assert model[(0.0, 0)] == pytest.approx((math.log(2 / 5), math.log(3 / 5)))
    assert model[(1.0, 1)] == pytest.approx((math.log(3 / 5), math.log(4 / 7)))
    assert model[(1.0, 2)][1] == pytest.approx(math.log(1 / 7))
    preds = dict((r.name, r.prediction) for r in naive_bayes.predict_sparse(bow, naive_bayes.train_sparse(points, bow, vocab)).collect())
    # p3: ln(2/5) + ln(3/5) for class 0 beats ln(3/5) + ln(2/7) for class 1.
    assert preds == {"p1": 0.0, "p2": 1.0, "p3": 0.0}


def test_metrics_with_absent_class_and_empty_split(spark):
    preds = spark.createDataFrame([("train", 1.0, 1.0), ("train", 1.0, 0.0)],
                                  "split string, label double, prediction double")
    conf = evaluation.normalized_confusion(evaluation.confusion_matrix(preds, ["train", "validation"]))
    cells = {(r.split, r.label, r.prediction): (r.n, r.share) for r in conf.collect()}
    assert len(cells) == 8
    assert cells[("train", 1.0, 1.0)] == (1, 0.5)
    assert cells[("train", 0.0, 0.0)] == (0, None)
    acc = {r.split: (r.n, r.accuracy) for r in evaluation.accuracy_by_split(preds, ["train", "validation"]).collect()}
    assert acc == {"train": (2, 0.5), "validation": (0, None)}


def test_spam_job_from_raw_files(spark, tmp_path):
    # Made-up mails and label lines, written as files the way the job receives them.
    root = tmp_path / "mails"
    (root / "TRAINING").mkdir(parents=True)
    (root / "TESTING").mkdir()
    spam_words, ham_words = "win cash prize now " * 6, "meeting notes agenda team " * 6
    for i in range(6):
        (root / "TRAINING" / f"TRAIN_{i}.eml").write_text(f"Subject: x\n\n{spam_words if i % 2 else ham_words}")
    (root / "TRAINING" / "TRAIN_9.eml").write_text(f"Subject: y\n\n{spam_words}")
    (root / "TESTING" / "TEST_1.eml").write_text(f"Subject: z\n\n{spam_words}")
    labels = tmp_path / "labels.txt"
    labels.write_text("".join(f"{0 if i % 2 else 1} TRAIN_{i}.eml\n" for i in range(6)) + "0 TRAIN_9.eml\n\n")
    out = str(tmp_path / "out")
    report = plans.spam_classifier_from_files(spark, str(root), str(labels), out)
    cells = {(r.split, r.label, r.prediction): r.n for r in report.collect()}
    assert len(cells) == 8
    assert cells[("train", 0.0, 0.0)] == 3 and cells[("train", 1.0, 1.0)] == 3
    assert cells[("validation", 0.0, 0.0)] == 1
    scored = plans.score_mails(spark, read_whole_files(spark, str(root)), out, str(tmp_path / "scored"))
    assert [(r.mail_path, r.class_name) for r in scored.collect()] == [("TESTING/TEST_1.eml", "SPAM")]


def test_binary_counts_with_no_rows_and_absent_class(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = evaluation.binary_counts(empty).collect()[0]
    assert (row.tp, row.fn, row.fp, row.tn, row.accuracy) == (0, 0, 0, 0, None)
    only_ones = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    row = evaluation.binary_counts(only_ones, positive=0.0).collect()[0]
    assert (row.tp, row.fn, row.fp, row.tn, row.accuracy) == (0, 0, 1, 1, 0.5)
