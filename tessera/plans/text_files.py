"""Starting the rating, genre, flower, basket and point jobs from their original text files.

The files are read once into a new folder of tables, with the lines that do not fit kept
apart; every job then runs on that folder as on any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import points as point_ops
from tessera.operators.loading import QUARANTINED, VALID, first_reason, with_status
from tessera.plans import genres, ratings
from tessera.sources import raw, schemas
from tessera.sources.tables import materialize, stage_scope, table_path
from tessera.sources.text import read_lines

MEASURED = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def _fields(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """line_id, line and fields of every line; quotes, backslashes and white space are ordinary text."""
    lines = raw.with_line_ids(read_lines(spark, path))
    return lines.select("line_id", F.col("value").alias("line"), raw.split_fields("value", sep).alias("fields"))


def _typed(schema) -> list[Column]:
    """The fields in order as the schema's columns; a text stays as it is, and a number that does not parse is null."""
    return [F.get("fields", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def load_rating_files(spark: SparkSession, ratings_path: str, movies_path: str, tables_dir: str, sep: str = ";") -> None:
    """Write the tables ratings and movies from text files to the new folder ``tables_dir``.

    Lines are ``user;movie;rating;epoch seconds`` and ``movie;title;genres``.  All
    rating lines are kept: the jobs know what to do with missing values.
    """
    _fields(spark, ratings_path, sep).select(*_typed(schemas.RATINGS)).write.parquet(table_path(tables_dir, "ratings"))
    _fields(spark, movies_path, sep).select(*_typed(schemas.MOVIES)).write.parquet(table_path(tables_dir, "movies"))


def rating_file_report(spark: SparkSession, ratings_path: str, movies_path: str, out_root: str) -> DataFrame:
    """The rating report and the genre report from text files: section, rank, movie_id, name, value.

    The tables, and every section of both reports, are written under ``out_root``.
    """
    tables_dir = f"{out_root.rstrip('/')}/tables"
    load_rating_files(spark, ratings_path, movies_path, tables_dir)
    by_movie = ratings.rating_count_report(spark, tables_dir, f"{out_root}/ratings")
    by_name = genres.title_genre_report(spark, tables_dir, f"{out_root}/genres")
    columns = lambda movie, name: ["section", "rank", movie.cast("bigint").alias("movie_id"), F.col(name).alias("name"), F.col("value").cast("double").alias("value")]
    return by_movie.select(*columns(F.col("movie_id"), "title")).unionByName(by_name.select(*columns(F.lit(None), "name")))


def load_text_files(spark: SparkSession, flowers_path: str, baskets_path: str, points_path: str, tables_dir: str) -> DataFrame:
    """Write the tables flowers, baskets and points to the new folder ``tables_dir``, and account for every line.

    A flower line has four numbers and a species, none empty; any line is a basket; a
    point line has a label and numbers.  Other lines go to ``<table>_quarantine`` with a
    reason.  Returns file, n_lines, n_loaded and n_quarantined, one row per file.
    """
    flowers = _fields(spark, flowers_path, ",")
    numbers = {name: F.get("fields", F.lit(i)).try_cast("double") for i, name in enumerate(MEASURED)}
    flowers = with_status(flowers, first_reason([
        (F.size("fields") == 5, "not five fields"), (~F.array_contains("fields", ""), "empty field"),
        *[(number.isNotNull(), f"{name} not a number") for name, number in numbers.items()]]))
    flowers = flowers.select(F.col("line_id").alias("sample_id"), *[x.alias(n) for n, x in numbers.items()], F.get("fields", F.lit(4)).alias("species"), "line", "reason", "status")
    baskets = raw.read_basket_lines(spark, baskets_path).withColumns({"reason": F.lit(None).cast("string"), "status": F.lit(VALID)})
    points = point_ops.check_points(raw.read_point_lines(spark, points_path)).select("point_id", "line", "reason", "status")

    accounts = None
    with stage_scope(spark):
        for name, tagged, columns in (("flowers", flowers, schemas.FLOWERS.fieldNames()), ("baskets", baskets, schemas.BASKETS.fieldNames()),
                                      ("points", points, schemas.POINTS.fieldNames())):
            tagged = materialize(tagged, name)
            tagged.where(F.col("status") == VALID).select(*columns).write.parquet(table_path(tables_dir, name))
            tagged.where(F.col("status") == QUARANTINED).select("line", "reason").write.parquet(table_path(tables_dir, f"{name}_quarantine"))
            loaded = F.count_if(F.col("status") == VALID)
            account = tagged.agg(F.count("*").alias("n_lines"), loaded.alias("n_loaded")).select(
                F.lit(name).alias("file"), "n_lines", "n_loaded", (F.col("n_lines") - F.col("n_loaded")).alias("n_quarantined"))
            accounts = accounts.unionByName(account) if accounts else account
        accounts.write.parquet(table_path(tables_dir, "accounts"))
    return spark.read.parquet(table_path(tables_dir, "accounts"))
