"""Readers for the raw text formats the jobs accept besides Parquet tables.

Each reader returns the same columns as the matching Parquet table, so every
job runs unchanged on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: value."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Headerless delimited text with a declared schema; quotes are not special."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False, mode="PERMISSIVE")


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON-lines records; with ``schema`` no inference pass is made."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: mail_path (relative to root) and body.

    Files are read whole, in parallel, one row each; invalid UTF-8 becomes
    U+FFFD.  File scans skip zero-length files, so those are found in the
    folder listing (file names only) and added back with an empty body.
    """
    prefix = _uri_prefix(spark, root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    read = files.select(
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30).alias("mail_path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    empty = [(path[len(prefix):], "") for path in _empty_files(spark, root)]
    if not empty:
        return read
    return read.unionByName(spark.createDataFrame(empty, "mail_path string, body string"))


def _empty_files(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, listing = [], fs.listFiles(path, True)
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and not name.startswith((".", "_")):
            found.append(status.getPath().toString())
    return found


def _uri_prefix(spark: SparkSession, root: str) -> str:
    """Fully qualified form of ``root`` followed by a slash, as scans report paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/") + "/"
