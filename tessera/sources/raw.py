"""Readers for each dataset's original text format.

Each returns the columns of the matching Parquet table, so every job in
``tessera.plans`` can run on the original files as well.  Text files carry no
row ids; where a table has one, ``with_line_ids`` supplies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import schemas
from tessera.sources.text import read_delimited, read_json, read_lines


def split_fields(line, sep: str) -> Column:
    """Fields of a delimited line (the separator is taken literally)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, _regex_literal(sep), -1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-/" else ch for ch in text)


def filter_arity(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Keep rows whose ``fields`` list has exactly ``n`` entries."""
    return df.where(F.size(fields) == n)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Adds line_id, unique within the read: Spark's partition index and row position.

    The ids need no shuffle and are the same for every read of the same files
    with the same read settings, so key-hash samples over them repeat.
    """
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def read_ratings_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """``user;movie;rating;epoch`` lines, typed as the ratings table."""
    return read_delimited(spark, path, schemas.RATINGS, sep)


def read_movies_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """``movie;title;genres`` lines, typed as the movies table."""
    return read_delimited(spark, path, schemas.MOVIES, sep)


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``<label> <file name>`` lines as the mail_labels table (column ``line``)."""
    return read_lines(spark, path).withColumnRenamed("value", "line")


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated labelled points as the points table (point_id, line)."""
    return with_line_ids(read_lines(spark, path)).select(
        F.col("line_id").alias("point_id"), F.col("value").alias("line"))


def read_basket_lines(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated baskets as the baskets table (basket_id, line)."""
    return with_line_ids(read_lines(spark, path)).select(
        F.col("line_id").alias("basket_id"), F.col("value").alias("line"))


def read_flower_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Four measurements and a class per line, as the flowers table.

    Lines without exactly five fields (such as a trailing blank line) are
    dropped; a measurement that does not parse becomes null, so the loader
    quarantines the row.
    """
    lines = with_line_ids(read_lines(spark, path)).select(
        "line_id", split_fields("value", sep).alias("fields"))
    complete = filter_arity(lines, "fields", 5)
    return complete.select(
        F.col("line_id").alias("sample_id"),
        *[F.col("fields")[i].try_cast("double").alias(name) for i, name in enumerate(
            ["sepal_length", "sepal_width", "petal_length", "petal_width"])],
        F.col("fields")[4].alias("species"))


def split_features_class(fields: Column, n_features: int) -> tuple[Column, Column]:
    """(features, class) of a field list: leading numbers, then the class name."""
    features = F.transform(F.slice(fields, 1, n_features), lambda x: x.try_cast("double"))
    return features, F.element_at(fields, -1)


def read_header_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited text whose first line names the columns.

    Every line equal to the header is dropped (repeated headers included),
    double quotes are deleted before splitting, and lines whose field count
    differs from the header's are dropped.  All columns are text.
    """
    lines = read_lines(spark, path)
    header = lines.first()
    if header is None:
        return spark.createDataFrame([], "value string")
    names = [n.replace('"', "") for n in header.value.split(sep)]
    body = lines.where(F.col("value") != header.value).select(
        split_fields(F.translate("value", '"', ""), sep).alias("fields"))
    return filter_arity(body, "fields", len(names)).select(
        *[F.col("fields")[i].alias(name) for i, name in enumerate(names)])


def read_chatlogs_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines chat logs as the chatlogs table.

    The account number is read as text and converted leniently, so records
    that write it as a number or as a numeric string both load; anything else
    becomes null.  All other fields use the declared nested schema.
    """
    lenient = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "account_num" else f
                            for f in schemas.CHATLOGS.fields])
    records = read_json(spark, path, lenient)
    return records.withColumn("account_num", F.col("account_num").try_cast("bigint")).select(
        *schemas.CHATLOGS.fieldNames())
