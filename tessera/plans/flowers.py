"""Clustering jobs over the ``flowers`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import clustering as ops
from tessera.operators import loading
from tessera.session import output_root
from tessera.sources.tables import publish, read_table

K, MAX_ITER, SEED = 3, 100, 1


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = ops.check_flowers(read_table(spark, tables_dir, "flowers"))
    return tagged.where(F.col("status") == loading.VALID).select("sample_id", "features", "class")


def _fit_centers(points: DataFrame, out_root: str, seed: int = SEED) -> list[list[float]]:
    """Fit, save the centres as the published table ``model``, and return them as saved.

    Fitting and confirming a fixed point take ``MAX_ITER`` steps at most in all.
    """
    model = ops.fit(points, k=K, max_iter=MAX_ITER // 2, seed=seed)
    cents = ops.lloyd_fixed_point(points, ops.centers(model), max_rounds=MAX_ITER - MAX_ITER // 2)
    spark = points.sparkSession
    path = publish(spark.createDataFrame(list(enumerate(cents)), "cluster int, center array<double>"), out_root, "model")
    return [r.center for r in spark.read.parquet(path).orderBy("cluster").collect()]  # k rows


def load_flowers(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish complete rows as (sample_id, features, class); incomplete rows are quarantined."""
    out_root = out_root or output_root(spark, "load_flowers")
    tagged = ops.check_flowers(read_table(spark, tables_dir, "flowers"))
    snapshot = loading.publish_checked(tagged, out_root, "flowers")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    return loading.read_checked(spark, snapshot, schema).select("sample_id", "features", "class")


def flower_kmeans_centers(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          seed: int = SEED) -> DataFrame:
    """cluster, center and size; the fitted model is saved under the output root."""
    out_root = out_root or output_root(spark, "flower_kmeans_centers")
    points = _complete(spark, tables_dir)
    cents = _fit_centers(points, out_root, seed)
    return ops.center_table(points, cents)


def flower_kmeans_assign(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                         seed: int = SEED) -> DataFrame:
    """Nearest saved centre of every complete flower, beside its species."""
    points = _complete(spark, tables_dir)
    return ops.assign(points, _fit_centers(points, out_root or output_root(spark, "flower_kmeans_assign"), seed))


def flower_kmeans_report(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                         seed: int = SEED) -> DataFrame:
    """The whole clustering job: quarantine, fit, then write centres and per-row lines.

    Text outputs: one line per centre ('<cluster>: v1, v2, v3, v4') and one
    '<cluster> - <class>' line per flower.
    """
    out_root = out_root or output_root(spark, "flower_kmeans_report")
    tagged = ops.check_flowers(read_table(spark, tables_dir, "flowers"))
    snapshot = loading.publish_checked(tagged, out_root, "flowers")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    points = loading.read_checked(spark, snapshot, schema).select("sample_id", "features", "class")
    cents = _fit_centers(points, out_root, seed)
    table = ops.center_table(points, cents)
    publish(table.orderBy("cluster").select(F.concat(
        F.col("cluster").cast("string"), F.lit(": "),
        F.array_join(F.transform("center", lambda x: x.cast("string")), ", ")).alias("value")),
        out_root, "centers", fmt="text")
    assigned = ops.assign(points, cents)
    path = publish(assigned, out_root, "assignments")
    publish(assigned.select(F.concat_ws(" - ", F.col("cluster").cast("string"),
                                        F.coalesce("class", F.lit(""))).alias("value")),
            out_root, "assignment_lines", fmt="text")
    return spark.read.schema(assigned.schema).parquet(path)


# --- The same results in SQL, over views named after the input tables. -------

LOAD_FLOWERS_SQL = """
SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS features, species AS class
FROM flowers
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
  AND petal_width IS NOT NULL AND species IS NOT NULL"""
