"""Labelled-point jobs over the ``points`` table of a folder.

The whole job parses the lines (quarantining bad ones), writes the scatter
sample, fits an unpenalised logistic regression without intercept, reports
the training error, saves and reloads the model, and writes column statistics.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import evaluation, loading, logistic
from tessera.operators import points as ops
from tessera.session import output_root
from tessera.sources.tables import publish, read_table

def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = ops.check_points(read_table(spark, tables_dir, "points"))
    return tagged.where(F.col("status") == loading.VALID).select("point_id", "label", "features")


def _weights_frame(spark: SparkSession, w: list[float]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(w)), "position int, weight double")


def load_points(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse point lines; publish valid points and quarantined lines together."""
    out_root = out_root or output_root(spark, "load_points")
    tagged = ops.check_points(read_table(spark, tables_dir, "points"))
    snapshot = loading.publish_checked(tagged, out_root, "points")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    return loading.read_checked(spark, snapshot, schema).select("point_id", "label", "features")


def point_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lines that are empty or unparseable: point_id, line, reason."""
    tagged = ops.check_points(read_table(spark, tables_dir, "points"))
    return tagged.where(F.col("status") == loading.QUARANTINED).select("point_id", "line", "reason")


def sample_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 20% key-hash sample of the valid points."""
    return ops.sample_points(_points(spark, tables_dir))


def class_feature_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two coordinates of sampled points of classes 0 and 1."""
    return ops.class_feature_sample(ops.sample_points(_points(spark, tables_dir)))


def points_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid points."""
    return _points(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def points_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample variance and non-zero count of each feature."""
    return ops.column_stats(_points(spark, tables_dir)).select("position", "mean", "variance", "num_nonzeros")


def points_logistic_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of an unpenalised logistic regression without intercept."""
    return _weights_frame(spark, logistic.weights(logistic.fit(_points(spark, tables_dir))))


def points_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid points the fitted logistic model misclassifies."""
    points = _points(spark, tables_dir)
    w = logistic.weights(logistic.fit(points))
    return evaluation.error_rate(points.withColumn("prediction", logistic.predict(F.col("features"), w)))


def save_and_reload(model: LogisticRegressionModel, path: str) -> LogisticRegressionModel:
    """Save a logistic model to ``path`` and load it back from there."""
    model.write().save(path)
    return LogisticRegressionModel.load(path)


def points_model_roundtrip(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Predictions of the fitted model and of its saved-and-reloaded copy, side by side."""
    out_root = out_root or output_root(spark, "points_model_roundtrip")
    points = _points(spark, tables_dir)
    model = logistic.fit(points)
    reloaded = save_and_reload(model, f"{out_root}/model/{uuid.uuid4().hex}")
    vectors = points.select("point_id", logistic.to_vector("features").alias("features"))
    before = model.copy().setPredictionCol("prediction_before").setProbabilityCol("_p1").setRawPredictionCol("_r1")
    after = reloaded.copy().setPredictionCol("prediction_after").setProbabilityCol("_p2").setRawPredictionCol("_r2")
    return after.transform(before.transform(vectors)).select("point_id", "prediction_before", "prediction_after")


def point_logistic_study(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole labelled-point job; returns n_rows, weights and training_error."""
    out_root = out_root or output_root(spark, "point_logistic_study")
    tagged = ops.check_points(read_table(spark, tables_dir, "points"))
    snapshot = loading.publish_checked(tagged, out_root, "points")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    points = loading.read_checked(spark, snapshot, schema).select("point_id", "label", "features")
    publish(ops.class_feature_sample(ops.sample_points(points)), out_root, "class_feature_sample")
    model = logistic.fit(points)
    reloaded = save_and_reload(model, f"{out_root}/model/{uuid.uuid4().hex}")
    w = logistic.weights(reloaded)
    publish(ops.column_stats(points), out_root, "column_stats")
    error = evaluation.error_rate(points.withColumn("prediction", logistic.predict(F.col("features"), w)))
    result = error.select("n_rows", F.array(*[F.lit(x) for x in w]).alias("weights"), "training_error")
    path = publish(result, out_root, "study")
    return spark.read.schema(result.schema).parquet(path)


# --- The same results in SQL, over views named after the input tables. -------

VALID_POINTS_SQL = r"""
WITH parsed AS (
  SELECT point_id, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM points)
SELECT point_id, CAST(f[1] AS DOUBLE) AS label,
       list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS features
FROM parsed
WHERE len(f) >= 3
  AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
  AND TRY_CAST(f[1] AS DOUBLE) IN (0, 1)"""

LOAD_POINTS_SQL = VALID_POINTS_SQL

SAMPLE_POINTS_SQL = f"""
SELECT point_id, label, features FROM ({VALID_POINTS_SQL})
WHERE CAST(('0x' || substr(md5('42:' || CAST(point_id AS VARCHAR)), 1, 8)) AS BIGINT) < 0.2 * 4294967296"""

CLASS_FEATURE_SAMPLE_SQL = f"""
SELECT point_id, label, features[1] AS x0, features[2] AS x1 FROM ({SAMPLE_POINTS_SQL})
WHERE label IN (0, 1)"""

POINTS_ROW_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({VALID_POINTS_SQL})"

POINTS_COLUMN_STATS_SQL = f"""
SELECT CAST(position - 1 AS INT) AS position, avg(x) AS mean, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0) AS num_nonzeros
FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS position
      FROM ({VALID_POINTS_SQL}))
GROUP BY position"""

POINT_QUARANTINE_SQL = r"""
WITH parsed AS (
  SELECT point_id, line,
         regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f FROM points)
SELECT * FROM (
  SELECT point_id, line,
         CASE WHEN regexp_replace(line, '\s', '', 'g') = '' THEN 'empty line'
              WHEN len(f) < 3 THEN 'fewer than three fields'
              WHEN len(list_filter(f, lambda x: NOT regexp_full_match(
                     x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0 THEN 'field is not a number'
              WHEN TRY_CAST(f[1] AS DOUBLE) NOT IN (0, 1) THEN 'label not 0 or 1' END AS reason
  FROM parsed) WHERE reason IS NOT NULL"""
