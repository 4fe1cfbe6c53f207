"""Structured Streaming jobs over text lines landing as files.

``ingest_lines`` appends every line to a Parquet table through the file sink:
the sink's commit log and the query checkpoint together make each line land
exactly once, across stops and restarts.

``running_word_counts`` keeps per-word counts as streaming state (in the
checkpoint) and emits, per micro-batch, the full updated count of every word
the batch touched.  Batches are appended to a table; a replayed batch after a
crash only repeats rows it already wrote, and since a running count never
decreases the current count of a word is the largest emitted value, so
``read_word_counts`` is exact whatever was replayed.

Both run with ``trigger(availableNow=True)``: everything that has landed is
processed in increments of ``files_per_trigger`` files, then the query stops,
which suits scheduled runs.  For large state, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import tokenize
from tessera.sources.schemas import DOC_LINES

LINE_COLUMNS = ["line_id", "file_name", "line_no", "value"]


def add_batch(batch: DataFrame, table_dir: str) -> None:
    """Append the rows that a batch of a stateful stream emits to ``table_dir``, with a task per core.

    State has many partitions.  As tasks of their own, they would each write a small
    file, and each would report on all partitions of the state to the driver.
    """
    batch.coalesce(batch.sparkSession.sparkContext.defaultParallelism).write.mode("append").parquet(table_dir)


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """Lines landing under ``source_dir`` as a stream, ``files_per_trigger`` files at a time.

    Landed files carry the line columns (line_id, file_name, line_no, value,
    sent_at) in ``fmt``: Parquet by default, or JSON lines.  Plain text files
    (``fmt="text"``) give value and file_name, their path, and null elsewhere.
    """
    if fmt == "text":
        lines = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger)
                 .option("recursiveFileLookup", True).load(source_dir))
        given = {"value": F.col("value"), "file_name": F.col("_metadata.file_path")}
        return lines.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DOC_LINES.fields])
    return (spark.readStream.schema(DOC_LINES).format(fmt)
            .option("maxFilesPerTrigger", files_per_trigger).load(source_dir))


def ingest_lines(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_trigger: int = 1, fmt: str = "parquet") -> StreamingQuery:
    """Start appending every landed line (line_id, file_name, line_no, value) to ``table_dir``."""
    lines = line_stream(spark, source_dir, files_per_trigger, fmt).select(*LINE_COLUMNS)
    return (lines.writeStream.format("parquet").outputMode("append")
            .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_lines_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of an ingested line table (empty before the first batch)."""
    schema = "line_id bigint, file_name string, line_no int, value string"
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(*LINE_COLUMNS)


def running_word_counts(spark: SparkSession, source_dir: str, counts_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1, fmt: str = "parquet") -> StreamingQuery:
    """Start counting whitespace tokens of landed lines; updated counts go to ``counts_dir``."""
    words = (line_stream(spark, source_dir, files_per_trigger, fmt)
             .select(F.explode(tokenize("value")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.withColumn("batch_id", F.lit(batch_id)), counts_dir)

    return (words.writeStream.outputMode("update").foreachBatch(append_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def running_file_totals(spark: SparkSession, source_dir: str, totals_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1) -> StreamingQuery:
    """Start counting lines and words of plain text files as they arrive; updated totals go to ``totals_dir``."""
    totals = (line_stream(spark, source_dir, files_per_trigger, "text").groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.size(tokenize("value"))).cast("bigint").alias("n_words")))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, totals_dir)

    return (totals.writeStream.outputMode("update").foreachBatch(append_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_file_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """file_name, n_lines and n_words: the current totals of every file that has a line."""
    schema = "file_name string, n_lines bigint, n_words bigint"
    if not exists(spark, totals_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(totals_dir).groupBy("file_name").agg(
        F.max("n_lines").alias("n_lines"), F.max("n_words").alias("n_words"))


def read_word_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """word and n: the current count of every word (the largest count emitted for it)."""
    schema = "word string, n bigint, batch_id bigint"
    if not exists(spark, counts_dir):
        return spark.createDataFrame([], "word string, n bigint")
    emitted = spark.read.schema(schema).parquet(counts_dir)
    return emitted.groupBy("word").agg(F.max("n").alias("n"))
