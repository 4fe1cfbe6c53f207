"""Bank-campaign jobs over the ``campaign_calls`` table of a folder.

The whole job cleans the raw text fields, learns category codes on the
training calls, turns every call into a twenty-value feature list, shifts it
by the training minimums, trains multinomial Naive Bayes and an L2-penalised
logistic regression, and compares their test predictions with class 0 (no)
as the positive class.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import campaign as ops
from tessera.operators import call_list, evaluation, loading, logistic, naive_bayes
from tessera.operators.ranking import global_position
from tessera.session import output_root
from tessera.sources.tables import materialize, publish, read_table

LOGISTIC_REG = 0.01


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned calls whose label is yes or no."""
    tagged = ops.check_calls(read_table(spark, tables_dir, "campaign_calls"))
    return tagged.where(F.col("status") == loading.VALID).drop("reason", "status")


def _train(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("source_file") == ops.TRAIN)


def _points_of(calls: DataFrame) -> DataFrame:
    codes = ops.category_codes(ops.category_values(_train(calls)))
    return ops.to_points(calls, codes)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _points_of(_calls(spark, tables_dir))


def _shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _points(spark, tables_dir)
    minimums = ops.feature_minimums(_train(points))
    return ops.shift_features(points, minimums)


def load_campaign_calls(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean calls; publish them by status and source file (train and test tables)."""
    out_root = out_root or output_root(spark, "load_campaign_calls")
    tagged = ops.check_calls(read_table(spark, tables_dir, "campaign_calls"))
    snapshot = publish(tagged, out_root, "calls", partition_by=["status", "source_file"])
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    good = loading.read_checked(spark, snapshot, schema)
    return good.select("call_id", "source_file", *ops.CAMPAIGN_FIELDS)


def campaign_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training values of each categorical field (and the label)."""
    return ops.category_values(_train(_calls(spark, tables_dir)))


def campaign_category_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct training values per categorical field."""
    return ops.category_cardinalities(ops.category_values(_train(_calls(spark, tables_dir))))


def campaign_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordinal code of every call's categorical values, learned on training calls."""
    calls = _calls(spark, tables_dir)
    codes = ops.category_codes(ops.category_values(_train(calls)))
    return ops.call_codes(calls, codes)


def campaign_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call as a label and twenty features in file order."""
    return _points(spark, tables_dir)


def campaign_feature_minimums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise minimum of the training feature lists, one row per position."""
    train = _train(_points(spark, tables_dir))
    mins = train.agg(*[F.min(F.col("features")[j]).alias(f"m{j}") for j in range(len(ops.FEATURES))])
    return mins.select(F.explode(F.array(*[
        F.struct(F.lit(j).alias("position"), F.lit(name).alias("name"), F.col(f"m{j}").alias("minimum"))
        for j, name in enumerate(ops.FEATURES)])).alias("m")).select("m.*")


def campaign_shifted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature lists minus the training minimums (test values may turn negative)."""
    return _shifted(spark, tables_dir)


def _naive_bayes_predictions(shifted: DataFrame, model: naive_bayes.DenseModel | None = None) -> DataFrame:
    model = model or naive_bayes.train_dense(_train(shifted), dims=len(ops.FEATURES))
    return (shifted.where(F.col("source_file") == ops.TEST)
            .select("call_id", "label", model.predict(F.col("features")).alias("prediction")))


def _logistic_predictions(shifted: DataFrame, w: list[float] | None = None) -> DataFrame:
    w = w or logistic.weights(logistic.fit(_train(shifted), reg=LOGISTIC_REG))
    return (shifted.where(F.col("source_file") == ops.TEST)
            .select("call_id", "label", logistic.predict(F.col("features"), w).alias("prediction")))


def campaign_call_list(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Test calls by falling probability of a yes, as known before the call: rank, call_id, probability.

    Saves the model, and publishes the mean log loss over training and test calls
    beside that of always answering with the training share of yes.  Without
    training calls every probability is one half, and with one outcome it is that outcome.
    """
    out_root = out_root or output_root(spark, "campaign_call_list")
    calls = _calls(spark, tables_dir)
    is_yes = calls.select("call_id", (F.col(ops.LABEL) == "yes").cast("double").alias("label"))
    points = materialize(_points_of(calls).drop("label").join(is_yes, "call_id"), "call-points")
    share = _train(points).agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):  # nothing to learn from
        scored = points.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        model = call_list.fit_calls(_train(points))
        model.save(f"{out_root}/model/{uuid.uuid4().hex}")
        scored = materialize(call_list.with_probability(points, model), "scored-calls")
        loss = lambda p: call_list.log_loss(p, F.col("label"))
        publish(scored.groupBy("source_file").agg(F.count("*").alias("n_calls"), loss(F.col("probability")).alias("log_loss"),
                                                  loss(F.lit(share)).alias("log_loss_of_share")), out_root, "errors")
    test = scored.where(F.col("source_file") == ops.TEST).select("call_id", "probability")
    ranked = global_position(test, [F.col("probability").desc(), F.col("call_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "call_id", "probability")


def campaign_naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes, trained on shifted training calls, predicting every test call."""
    return _naive_bayes_predictions(_shifted(spark, tables_dir))


def campaign_logistic_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (no intercept), trained on shifted training calls, predicting test calls."""
    return _logistic_predictions(_shifted(spark, tables_dir))


def compare_classifiers(calls: DataFrame, out_root: str) -> DataFrame:
    """The whole job over cleaned calls (see ``load_campaign_calls`` for their columns).

    Publishes the training minimums, both models and the per-model counts.
    """
    spark = calls.sparkSession
    points = materialize(_points_of(calls), "campaign-points")
    minimums = ops.feature_minimums(_train(points))
    publish(spark.createDataFrame(list(zip(range(len(minimums)), ops.FEATURES, minimums)),
                                  "position int, name string, minimum double"), out_root, "minimums")
    shifted = ops.shift_features(points, minimums)
    nb_model = naive_bayes.train_dense(_train(shifted), dims=len(ops.FEATURES))
    publish(spark.createDataFrame(nb_model.to_rows(),
                                  "label double, idx int, log_prior double, log_likelihood double"),
            out_root, "naive_bayes_model")
    w = logistic.weights(logistic.fit(_train(shifted), reg=LOGISTIC_REG))
    publish(spark.createDataFrame(list(enumerate(w)), "position int, weight double"),
            out_root, "logistic_weights")
    rows = None
    for name, preds in (("naive_bayes", _naive_bayes_predictions(shifted, nb_model)),
                        ("logistic_l2", _logistic_predictions(shifted, w))):
        counts = evaluation.binary_counts(preds, positive=0.0).select(F.lit(name).alias("model"), "*")
        rows = counts if rows is None else rows.unionByName(counts)
    return spark.read.schema(rows.schema).parquet(publish(rows, out_root, "comparison"))


def campaign_classifier_comparison(spark: SparkSession, tables_dir: str,
                                   out_root: str | None = None) -> DataFrame:
    """Test counts and accuracy of both classifiers over the campaign's calls."""
    return compare_classifiers(_calls(spark, tables_dir), out_root or output_root(spark, "campaign_classifier_comparison"))


def load_campaign_files(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Calls read from the lines of the original text files, published by status and source file."""
    out_root = out_root or output_root(spark, "load_campaign_files")
    tagged = ops.check_call_lines(read_table(spark, tables_dir, "campaign_lines"))
    snapshot = publish(tagged, out_root, "calls", partition_by=["status", "source_file"])
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    return loading.read_checked(spark, snapshot, schema).select("call_id", "source_file", *ops.CAMPAIGN_FIELDS)


def campaign_file_comparison(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Test counts and accuracy of both classifiers, from the original text files on."""
    out_root = out_root or output_root(spark, "campaign_file_comparison")
    return compare_classifiers(load_campaign_files(spark, tables_dir, out_root), out_root)


def campaign_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of called people who said yes, for every value of every categorical field."""
    return ops.conversion_rates(_calls(spark, tables_dir))


# --- The same results in SQL, over views named after the input tables. -------

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_NUMBER = (r"CASE WHEN regexp_full_match(" + _TRIM + r", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
           r" THEN CAST(" + _TRIM + r" AS DOUBLE) ELSE 0.0 END")


def _stages_sql() -> str:
    cleaned = ", ".join(f"""replace(coalesce("{c}", ''), '"', '') AS "{c}\"""" for c in ops.CAMPAIGN_FIELDS)
    values = " UNION ".join(f"""SELECT '{c}' AS "column", "{c}" AS value FROM train""" for c in ops.CATEGORICAL)
    long = " UNION ALL ".join(f"""SELECT call_id, '{c}' AS "column", "{c}" AS value FROM calls"""
                              for c in ops.CATEGORICAL)
    pivot = ", ".join(f"""max(code) FILTER (WHERE "column" = '{c}') AS "{c}\"""" for c in ops.CATEGORICAL)
    features = ", ".join(f'CAST(k."{c}" AS DOUBLE)' if c in ops.CATEGORICAL
                         else _NUMBER.format(x=f'c."{c}"') for c in ops.FEATURES)
    minimums = " UNION ALL ".join(
        f"SELECT {j} AS position, '{c}' AS name, min(features[{j + 1}]) AS minimum FROM points "
        f"WHERE source_file = 'train'" for j, c in enumerate(ops.FEATURES))
    class_sums = ", ".join(f"sum(features[{j + 1}]) AS s{j}" for j in range(len(ops.FEATURES)))
    s_total = " + ".join(f"s{j}" for j in range(len(ops.FEATURES)))
    likelihoods = ", ".join(f"ln((s{j} + 1) / ({s_total} + {len(ops.FEATURES)}))"
                            for j in range(len(ops.FEATURES)))
    return f"""
WITH cleaned AS (SELECT call_id, source_file, {cleaned} FROM campaign_calls),
calls AS (SELECT * FROM cleaned WHERE y IN ('yes', 'no')),
train AS (SELECT * FROM calls WHERE source_file = 'train'),
vals AS ({values}),
codes AS (SELECT "column", value,
                 CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INT) AS code FROM vals),
card AS (SELECT "column", count(*) AS n_values FROM vals GROUP BY "column"),
long AS ({long}),
call_codes AS (SELECT l.call_id, l."column", l.value, CAST(coalesce(c.code, k.n_values) AS INT) AS code
               FROM long l LEFT JOIN codes c USING ("column", value) JOIN card k USING ("column")),
coded AS (SELECT call_id, {pivot} FROM call_codes GROUP BY call_id),
points AS (SELECT c.call_id, c.source_file, CAST(k."y" AS DOUBLE) AS label, [{features}] AS features
           FROM calls c JOIN coded k USING (call_id)),
minimums AS ({minimums}),
minimum_list AS (SELECT list(minimum ORDER BY position) AS m FROM minimums),
shifted AS (SELECT p.call_id, p.source_file, p.label,
                   list_transform(range(1, len(p.features) + 1), lambda i: p.features[i] - q.m[i]) AS features
            FROM points p CROSS JOIN minimum_list q),
nb_classes AS (SELECT CAST(c AS DOUBLE) AS label FROM (VALUES (0), (1)) t(c)),
nb_sums AS (SELECT k.label, count(s.call_id) AS n_c, {class_sums}
            FROM nb_classes k LEFT JOIN (SELECT * FROM shifted WHERE source_file = 'train') s
            USING (label) GROUP BY k.label),
nb_model AS (SELECT label, ln((n_c + 1) / ((SELECT sum(n_c) FROM nb_sums) + 2)) AS log_prior,
                    [{likelihoods}] AS ll FROM nb_sums),
nb_lists AS (SELECT z.log_prior AS p0, z.ll AS l0, o.log_prior AS p1, o.ll AS l1
             FROM nb_model z JOIN nb_model o ON z.label = 0 AND o.label = 1),
nb_scores AS (SELECT s.call_id, s.label,
                q.p0 + list_sum(list_transform(range(1, len(s.features) + 1), lambda i: s.features[i] * q.l0[i])) AS s0,
                q.p1 + list_sum(list_transform(range(1, len(s.features) + 1), lambda i: s.features[i] * q.l1[i])) AS s1
              FROM shifted s CROSS JOIN nb_lists q WHERE s.source_file = 'test'),
nb_preds AS (SELECT call_id, label, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM nb_scores)
"""


_STAGES_SQL = _stages_sql()

LOAD_CAMPAIGN_CALLS_SQL = _STAGES_SQL + "SELECT * FROM calls"
CAMPAIGN_CATEGORY_VALUES_SQL = _STAGES_SQL + 'SELECT "column", value FROM vals'
CAMPAIGN_CATEGORY_CARDINALITIES_SQL = _STAGES_SQL + 'SELECT "column", n_values FROM card'
CAMPAIGN_CATEGORY_CODES_SQL = _STAGES_SQL + 'SELECT call_id, "column", value, code FROM call_codes'
CAMPAIGN_POINTS_SQL = _STAGES_SQL + "SELECT call_id, source_file, label, features FROM points"
CAMPAIGN_FEATURE_MINIMUMS_SQL = _STAGES_SQL + "SELECT position, name, minimum FROM minimums"
CAMPAIGN_SHIFTED_POINTS_SQL = _STAGES_SQL + "SELECT call_id, source_file, label, features FROM shifted"
CAMPAIGN_NAIVE_BAYES_PREDICTIONS_SQL = _STAGES_SQL + "SELECT call_id, label, prediction FROM nb_preds"
CAMPAIGN_CONVERSION_RATES_SQL = _STAGES_SQL + """
SELECT "column", value, count(*) AS n_calls, count(*) FILTER (WHERE y = 'yes') AS n_yes,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS yes_share
FROM long JOIN calls USING (call_id) WHERE "column" <> 'y' GROUP BY "column", value"""
LOAD_CAMPAIGN_FILES_SQL = f"""
SELECT line_id AS call_id, replace(string_split(file_name, '/')[-1], '.csv', '') AS source_file,
       {", ".join(f'f[{i + 1}] AS "{c}"' for i, c in enumerate(ops.CAMPAIGN_FIELDS))}
FROM (SELECT *, string_split(translate(value, chr(34) || chr(13) || chr(10), ''), ';') AS f FROM campaign_lines)
WHERE len(f) = 21 AND f[21] IN ('yes', 'no')"""
