"""Spam-classifier jobs over the ``mails`` and ``mail_labels`` tables of a folder.

The whole job: parse the label lines (quarantining bad and conflicting ones),
pair labels with mails by file name, split by name at a cut, turn every mail
into terms, keep terms seen more than ten times in the training mails as the
vocabulary, build sparse term counts, drop mails with fewer than two
vocabulary terms, train multinomial Naive Bayes on the training mails, and
evaluate on training and validation mails.  A second job scores the unlabelled
test mails with the saved vocabulary and model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.sampling import hash_keep
from tessera.functions.text import label_name
from tessera.operators import evaluation, mail, naive_bayes, topics
from tessera.operators.ranking import head_rows
from tessera.session import output_root
from tessera.sources.tables import materialize, publish, read_published, read_table, stage_scope
from tessera.sources.raw import read_label_file
from tessera.sources.text import read_whole_files

SPLITS = (mail.TRAIN, mail.VALIDATION)
TEST_PREFIX = "TESTING/"


class SpamData:
    """Stages of the spam job, each built when it is first read.

    ``lemmas`` (term, lemma) and ``stopwords`` (term) optionally normalise
    terms.  With ``write_stages`` only labelled mails are tokenised, and what
    training and prediction both read is written once to the shared folder.
    """

    def __init__(self, mails: DataFrame, label_lines: DataFrame, cut: str = "TRAIN_8",
                 min_count: int = 11, min_nonzeros: int = 2, write_stages: bool = False,
                 lemmas: DataFrame | None = None, stopwords: DataFrame | None = None):
        self.mails, self.cut, self.min_count, self.min_nonzeros = mails, cut, min_count, min_nonzeros
        self.write_stages, self.lemmas, self.stopwords = write_stages, lemmas, stopwords
        self.labels, self.label_quarantine = mail.resolve_labels(mail.check_label_lines(label_lines))

    def _written(self, stage: DataFrame, label: str) -> DataFrame:
        return materialize(stage, label) if self.write_stages else stage

    def _counts(self, mails: DataFrame) -> DataFrame:
        return mail.term_counts(mail.mail_terms(mails), lemmas=self.lemmas, stopwords=self.stopwords)

    @cached_property
    def labelled(self) -> DataFrame:
        """name, label, body, split"""
        return mail.split_by_name(mail.join_mail_labels(self.labels, self.mails), self.cut)

    def _labelled_mails(self) -> DataFrame:
        return self.labelled.select(F.col("name").alias("mail_path"), "body", "split")

    @cached_property
    def counts(self) -> DataFrame:
        """name, term, count of every mail, or of labelled ones when stages are written"""
        return self._written(self._counts(self._labelled_mails() if self.write_stages else self.mails), "term-counts")

    @cached_property
    def corpus(self) -> DataFrame:
        """term, n over the training mails"""
        if self.write_stages:
            train_names = self.labelled.where(F.col("split") == mail.TRAIN).select("name")
            return mail.corpus_term_counts(self.counts.join(train_names, "name", "left_semi"))
        return mail.corpus_term_counts(self._counts(self._labelled_mails().where(F.col("split") == mail.TRAIN)))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """idx, term, n"""
        return mail.build_vocabulary(self.corpus, self.min_count)

    @cached_property
    def bow(self) -> DataFrame:
        """name, idx, count"""
        return self._written(mail.bag_of_words(self.counts, self.vocabulary), "bag-of-words")

    @cached_property
    def kept(self) -> DataFrame:
        """name, nonzeros"""
        return mail.nonzero_counts(self.bow, self.min_nonzeros)

    @cached_property
    def points(self) -> DataFrame:
        """name, label, split of kept labelled mails"""
        found = self.labelled.join(self.kept.select("name"), "name", "left_semi").select("name", "label", "split")
        return self._written(found, "spam-points")


def train(data: SpamData) -> DataFrame:
    """Naive Bayes model rows, with their terms, from the kept training mails."""
    train_points = data.points.where(F.col("split") == mail.TRAIN)
    model = naive_bayes.train_sparse(train_points, data.bow, data.vocabulary)
    return model.join(data.vocabulary.select("idx", "term"), "idx").select("label", "idx", "term", "log_prior", "log_likelihood")


def predictions(data: SpamData, model: DataFrame) -> DataFrame:
    """Predicted class of every kept labelled mail beside its label and split."""
    kept_bow = data.bow.join(data.points.select("name"), "name", "left_semi")
    predicted = naive_bayes.predict_sparse(kept_bow, model)
    return data.points.join(predicted, "name").select("name", "split", "label", "prediction")


def _data(spark: SparkSession, tables_dir: str, write_stages: bool = False) -> SpamData:
    return SpamData(read_table(spark, tables_dir, "mails"), read_table(spark, tables_dir, "mail_labels"),
                    write_stages=write_stages)


# --- Queries over a folder of tables. ----------------------------------------

def load_mails(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One row per whole mail with folder and file name, published as a table."""
    out_root = out_root or output_root(spark, "load_mails")
    table = mail.mail_files(read_table(spark, tables_dir, "mails"))
    path = publish(table, out_root, "mails")
    return spark.read.schema(table.schema).parquet(path)


def load_mail_labels(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse label lines; publish one label per name and the quarantined lines."""
    out_root = out_root or output_root(spark, "load_mail_labels")
    labels, quarantine = mail.resolve_labels(mail.check_label_lines(read_table(spark, tables_dir, "mail_labels")))
    publish(quarantine, out_root, "label_quarantine")
    path = publish(labels, out_root, "labels")
    return spark.read.schema(labels.schema).parquet(path)


def mail_label_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lines that are blank, malformed, or name a mail with both labels: line, reason."""
    _, quarantine = mail.resolve_labels(mail.check_label_lines(read_table(spark, tables_dir, "mail_labels")))
    return quarantine


def spam_scoring_preview(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42,
                         n: int = 20) -> DataFrame:
    """A preview of scored test mails: the first ``n`` by path of a key-hash sample."""
    scored = spam_scoring(spark, tables_dir)
    return head_rows(scored.where(hash_keep("mail_path", fraction, seed)), n, [F.col("mail_path")])


def clean_mail_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail text with line feeds and angle and square brackets deleted."""
    return mail.clean_mail_text(read_table(spark, tables_dir, "mails"))


def normalize_mail_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mail's terms: lower-cased letter runs of 2 to 15 letters."""
    return mail.mail_terms(read_table(spark, tables_dir, "mails"))


def join_mail_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled mail with its label and body."""
    return _data(spark, tables_dir).labelled.select("name", "label", "body")


def split_mails_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled mails split into train and validation by file name."""
    return _data(spark, tables_dir).labelled.select("name", "label", "split")


def mail_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus frequency of every term over the training mails."""
    return _data(spark, tables_dir).corpus


def build_vocabulary(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The vocabulary, published for later scoring."""
    out_root = out_root or output_root(spark, "build_vocabulary")
    vocabulary = _data(spark, tables_dir).vocabulary
    path = publish(vocabulary, out_root, "vocabulary")
    return spark.read.schema(vocabulary.schema).parquet(path)


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary-term counts of every mail as sparse rows."""
    return _data(spark, tables_dir).bow


def drop_sparse_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mails with at least two distinct vocabulary terms."""
    return _data(spark, tables_dir).kept


def train_mail_naive_bayes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Naive Bayes parameters, published with their terms for later scoring."""
    out_root = out_root or output_root(spark, "train_mail_naive_bayes")
    model = train(_data(spark, tables_dir, write_stages=True))
    path = publish(model, out_root, "model")
    return spark.read.schema(model.schema).parquet(path).select("label", "idx", "log_prior", "log_likelihood")


def spam_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes class of every kept training and validation mail."""
    data = _data(spark, tables_dir, write_stages=True)
    return predictions(data, materialize(train(data), "spam-model"))


def spam_indicator_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary ranked by how strongly each term points to spam."""
    data = _data(spark, tables_dir, write_stages=True)
    train_points = data.points.where(F.col("split") == mail.TRAIN).select("name", "label")
    return mail.indicator_terms(data.bow.join(train_points, "name"), data.vocabulary)


def mail_topics(spark: SparkSession, tables_dir: str, out_root: str | None = None, k: int = 10) -> DataFrame:
    """What the mails are about: topic, term and weight of ``k`` topics learned from all kept mails, without labels.

    Saves the model, and publishes each mail's mix of topics.  Without kept mails there are no rows.
    """
    out_root = out_root or output_root(spark, "mail_topics")
    data = _data(spark, tables_dir)
    vocabulary = materialize(data.vocabulary, "vocabulary")
    counts = materialize(mail.bag_of_words(data.counts, vocabulary), "bag-of-words")
    kept = mail.nonzero_counts(counts, data.min_nonzeros).select("name")
    docs = materialize(topics.documents(counts.join(kept, "name", "left_semi")), "mail-terms")
    if docs.isEmpty():
        return spark.createDataFrame([], "topic int, term string, weight double")
    found = topics.fit_topics(docs, vocabulary.count(), k)
    weights = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(found)], "topic int, weights array<double>")
    model = spark.read.parquet(publish(weights, out_root, "model"))
    publish(topics.topic_mixes(docs, found), out_root, "mail_mixes")
    by_term = model.select("topic", F.posexplode("weights").alias("idx", "weight")).join(vocabulary.select("idx", "term"), "idx")
    return spark.read.parquet(publish(by_term.select("topic", "term", "weight"), out_root, "topics"))


def spam_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail counts by split, true class and predicted class, zeros included."""
    return evaluation.confusion_matrix(spam_predictions(spark, tables_dir), SPLITS)


def spam_normalized_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each confusion cell over its true-class total."""
    return evaluation.normalized_confusion(spam_confusion_matrix(spark, tables_dir))


def spam_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correctly classified mails per split."""
    return evaluation.accuracy_by_split(spam_predictions(spark, tables_dir), SPLITS)


def run_spam_job(spark: SparkSession, mails: DataFrame, label_lines: DataFrame, out_root: str,
                 cut: str = "TRAIN_8") -> DataFrame:
    """The whole spam job over mails (mail_path, body) and raw label lines (line).

    Publishes the label quarantine, vocabulary, model, confusion matrix (with
    shares) and accuracies under ``out_root``; returns the confusion cells
    with their split's accuracy.
    """
    with stage_scope(spark):
        data = SpamData(mails, label_lines, cut=cut, write_stages=True)
        publish(data.label_quarantine, out_root, "label_quarantine")
        publish(data.vocabulary, out_root, "vocabulary")
        model = spark.read.parquet(publish(train(data), out_root, "model"))
        preds = materialize(predictions(data, model), "predictions")
        confusion = evaluation.confusion_matrix(preds, SPLITS)
        accuracy = evaluation.accuracy_by_split(preds, SPLITS)
        report = confusion.join(accuracy.select("split", "accuracy"), "split").select(
            "split", "label", "prediction", "n", "accuracy")
        publish(evaluation.normalized_confusion(confusion), out_root, "confusion")
        publish(accuracy, out_root, "accuracy")
        path = publish(report, out_root, "report")
    return spark.read.schema(report.schema).parquet(path)


def spam_classifier(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole spam job over the mail tables; see ``run_spam_job``."""
    out_root = out_root or output_root(spark, "spam_classifier")
    return run_spam_job(spark, read_table(spark, tables_dir, "mails"),
                        read_table(spark, tables_dir, "mail_labels"), out_root)


def spam_classifier_from_files(spark: SparkSession, mail_root: str, label_file: str,
                               out_root: str) -> DataFrame:
    """The spam job over a folder of mail files and a text label file."""
    return run_spam_job(spark, read_whole_files(spark, mail_root), read_label_file(spark, label_file), out_root)


def score_mails(spark: SparkSession, mails: DataFrame, model_root: str, out_root: str,
                prefix: str = TEST_PREFIX, min_nonzeros: int = 2) -> DataFrame:
    """Name the class of every mail under ``prefix`` with a saved model.

    The model's rows carry their terms, so its weights always meet the
    vocabulary that they were trained on.  Mails with fewer than
    ``min_nonzeros`` vocabulary terms get no row.
    """
    model = read_published(spark, model_root, "model")
    vocabulary = model.select("idx", "term").distinct()
    test = mails.where(F.col("mail_path").startswith(prefix))
    counts = mail.term_counts(mail.mail_terms(test, key="mail_path"), key="mail_path")
    bow = mail.bag_of_words(counts, vocabulary, key="mail_path")
    kept = mail.nonzero_counts(bow, min_nonzeros, key="mail_path").select("mail_path")
    bow = bow.join(kept, "mail_path", "left_semi")
    scored = naive_bayes.predict_sparse(bow, model, key="mail_path").select(
        "mail_path", label_name("prediction").alias("class_name"))
    path = publish(scored, out_root, "scored_mails")
    return spark.read.schema(scored.schema).parquet(path)


def spam_scoring(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Train (saving vocabulary and model), then score the test mails from the saved copies."""
    out_root = out_root or output_root(spark, "spam_scoring")
    run_spam_job(spark, read_table(spark, tables_dir, "mails"),
                 read_table(spark, tables_dir, "mail_labels"), out_root)
    return score_mails(spark, read_table(spark, tables_dir, "mails"), out_root, out_root)


# --- The same results in SQL, over views named after the input tables. -------

_SPAM_STAGES_SQL = r"""
WITH parsed AS (
  SELECT line, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM mail_labels),
good AS (
  SELECT DISTINCT f[2] AS name, CAST(f[1] AS DOUBLE) AS label
  FROM parsed WHERE len(f) = 2 AND f[1] IN ('0', '1')),
labels AS (
  SELECT name, min(label) AS label FROM good GROUP BY name HAVING min(label) = max(label)),
named AS (
  SELECT mail_path, string_split(mail_path, '/')[-1] AS name, body FROM mails),
labelled AS (
  SELECT l.name, l.label, m.body,
         CASE WHEN l.name < 'TRAIN_8' THEN 'train' ELSE 'validation' END AS split
  FROM labels l JOIN named m USING (name)),
terms AS (
  SELECT mail_path, name,
         list_filter(list_transform(regexp_extract_all(translate(body, chr(10) || '<>[]', ''), '\p{L}+'),
                                    lambda x: lower(x)),
                     lambda t: length(t) BETWEEN 2 AND 15) AS terms
  FROM named),
counts AS (
  SELECT name, term, CAST(count(*) AS DOUBLE) AS count
  FROM (SELECT name, unnest(terms) AS term FROM terms) GROUP BY name, term),
corpus AS (
  SELECT term, CAST(sum(count) AS BIGINT) AS n FROM counts
  WHERE name IN (SELECT name FROM labelled WHERE split = 'train') GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS idx, term, n FROM corpus WHERE n >= 11),
bow AS (
  SELECT c.name, v.idx, c.count FROM counts c JOIN vocab v USING (term)),
kept AS (
  SELECT name, count(*) AS nonzeros FROM bow GROUP BY name HAVING count(*) >= 2),
points AS (
  SELECT name, label, split FROM labelled WHERE name IN (SELECT name FROM kept)),
classes AS (
  SELECT CAST(c AS DOUBLE) AS label FROM (VALUES (0), (1)) t(c)),
class_counts AS (
  SELECT k.label, count(p.name) AS n_c FROM classes k
  LEFT JOIN (SELECT * FROM points WHERE split = 'train') p USING (label) GROUP BY k.label),
term_sums AS (
  SELECT p.label, b.idx, sum(b.count) AS s FROM bow b
  JOIN (SELECT * FROM points WHERE split = 'train') p USING (name) GROUP BY p.label, b.idx),
class_sums AS (
  SELECT k.label, coalesce(sum(t.s), 0) AS s_c FROM classes k LEFT JOIN term_sums t USING (label)
  GROUP BY k.label),
model AS (
  SELECT k.label, v.idx,
         ln((cc.n_c + 1) / ((SELECT sum(n_c) FROM class_counts) + 2)) AS log_prior,
         ln((coalesce(t.s, 0) + 1) / (cs.s_c + (SELECT count(*) FROM vocab))) AS log_likelihood
  FROM classes k CROSS JOIN vocab v
  JOIN class_counts cc ON cc.label = k.label JOIN class_sums cs ON cs.label = k.label
  LEFT JOIN term_sums t ON t.label = k.label AND t.idx = v.idx),
scores AS (
  SELECT b.name,
         sum(b.count * m.log_likelihood) FILTER (WHERE m.label = 0) AS s0,
         sum(b.count * m.log_likelihood) FILTER (WHERE m.label = 1) AS s1
  FROM bow b JOIN model m USING (idx) GROUP BY b.name),
predicted AS (
  SELECT s.name,
         CASE WHEN (SELECT max(log_prior) FROM model WHERE label = 1) + s.s1
                 > (SELECT max(log_prior) FROM model WHERE label = 0) + s.s0 THEN 1.0 ELSE 0.0 END
           AS prediction
  FROM scores s),
preds AS (
  SELECT p.name, p.split, p.label, CAST(d.prediction AS DOUBLE) AS prediction
  FROM points p JOIN predicted d USING (name)),
grid AS (
  SELECT s.split, a.label, b.label AS prediction
  FROM (VALUES ('train'), ('validation')) s(split) CROSS JOIN classes a CROSS JOIN classes b),
confusion AS (
  SELECT g.split, g.label, g.prediction, count(p.name) AS n
  FROM grid g LEFT JOIN preds p USING (split, label, prediction)
  GROUP BY g.split, g.label, g.prediction),
accuracy AS (
  SELECT s.split, count(p.name) AS n, avg(CAST(p.label = p.prediction AS DOUBLE)) AS accuracy
  FROM (VALUES ('train'), ('validation')) s(split) LEFT JOIN preds p USING (split) GROUP BY s.split)
"""

LOAD_MAILS_SQL = r"""
SELECT mail_path, regexp_extract(mail_path, '^(.*)/[^/]*$', 1) AS folder,
       string_split(mail_path, '/')[-1] AS name, body AS text FROM mails"""

CLEAN_MAIL_TEXT_SQL = r"""
SELECT string_split(mail_path, '/')[-1] AS name, translate(body, chr(10) || '<>[]', '') AS text
FROM mails"""

NORMALIZE_MAIL_TOKENS_SQL = _SPAM_STAGES_SQL + "SELECT name, terms FROM terms"
LOAD_MAIL_LABELS_SQL = _SPAM_STAGES_SQL + "SELECT name, label FROM labels"
JOIN_MAIL_LABELS_SQL = _SPAM_STAGES_SQL + "SELECT name, label, body FROM labelled"
SPLIT_MAILS_BY_NAME_SQL = _SPAM_STAGES_SQL + "SELECT name, label, split FROM labelled"
MAIL_TERM_COUNTS_SQL = _SPAM_STAGES_SQL + "SELECT term, n FROM corpus"
BUILD_VOCABULARY_SQL = _SPAM_STAGES_SQL + "SELECT idx, term, n FROM vocab"
BAG_OF_WORDS_SQL = _SPAM_STAGES_SQL + "SELECT name, idx, count FROM bow"
DROP_SPARSE_MAILS_SQL = _SPAM_STAGES_SQL + "SELECT name, nonzeros FROM kept"
TRAIN_MAIL_NAIVE_BAYES_SQL = _SPAM_STAGES_SQL + """
SELECT label, idx, log_prior, log_likelihood FROM model"""
SPAM_PREDICTIONS_SQL = _SPAM_STAGES_SQL + "SELECT name, split, label, prediction FROM preds"
SPAM_CONFUSION_MATRIX_SQL = _SPAM_STAGES_SQL + "SELECT split, label, prediction, n FROM confusion"
SPAM_NORMALIZED_CONFUSION_SQL = _SPAM_STAGES_SQL + """
SELECT split, label, prediction, n,
       n / nullif(sum(n) OVER (PARTITION BY split, label), 0) AS share FROM confusion"""
SPAM_ACCURACY_SQL = _SPAM_STAGES_SQL + "SELECT split, n, accuracy FROM accuracy"
SPAM_CLASSIFIER_SQL = _SPAM_STAGES_SQL + """
SELECT c.split, c.label, c.prediction, c.n, a.accuracy FROM confusion c JOIN accuracy a USING (split)"""

SPAM_SCORING_SQL = _SPAM_STAGES_SQL.rstrip() + r""",
test_counts AS (
  SELECT mail_path, term, CAST(count(*) AS DOUBLE) AS count
  FROM (SELECT mail_path, unnest(terms) AS term FROM terms WHERE starts_with(mail_path, 'TESTING/'))
  GROUP BY mail_path, term),
test_bow AS (
  SELECT c.mail_path, v.idx, c.count FROM test_counts c JOIN vocab v USING (term)),
test_scores AS (
  SELECT b.mail_path,
         sum(b.count * m.log_likelihood) FILTER (WHERE m.label = 0) AS s0,
         sum(b.count * m.log_likelihood) FILTER (WHERE m.label = 1) AS s1
  FROM test_bow b JOIN model m USING (idx)
  WHERE b.mail_path IN (SELECT mail_path FROM test_bow GROUP BY mail_path HAVING count(*) >= 2)
  GROUP BY b.mail_path)
SELECT mail_path,
       CASE WHEN (SELECT max(log_prior) FROM model WHERE label = 1) + s1
               > (SELECT max(log_prior) FROM model WHERE label = 0) + s0 THEN 'NOT SPAM' ELSE 'SPAM' END
         AS class_name
FROM test_scores"""

MAIL_LABEL_QUARANTINE_SQL = r"""
WITH parsed AS (
  SELECT line, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM mail_labels),
tagged AS (
  SELECT line, f,
         CASE WHEN regexp_replace(line, '\s', '', 'g') = '' THEN 'blank line'
              WHEN len(f) <> 2 THEN 'not two fields'
              WHEN f[1] NOT IN ('0', '1') THEN 'label not 0 or 1' END AS reason
  FROM parsed),
conflicting AS (
  SELECT f[2] AS name FROM tagged WHERE reason IS NULL GROUP BY f[2] HAVING count(DISTINCT f[1]) > 1)
SELECT line, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT line, 'conflicting labels' FROM tagged WHERE reason IS NULL AND f[2] IN (SELECT name FROM conflicting)"""

SPAM_SCORING_PREVIEW_SQL = f"""
SELECT * FROM ({SPAM_SCORING_SQL})
WHERE CAST(('0x' || substr(md5('42:' || mail_path), 1, 8)) AS BIGINT) < 0.1 * 4294967296
ORDER BY mail_path LIMIT 20"""
