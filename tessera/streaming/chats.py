"""Alerts for customer questions that no agent answers in time, while chats arrive.

State is kept for every conversation and stretch of ``limit`` seconds: the times of its
questions, and of the replies that could answer them, which fall into the same or the
next stretch.  A conversation of any length is thus spread over many small states.  An
increment reports the open questions of each stretch that it touched, so a timely reply
that arrives late withdraws its question's alert, and a record delivered twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.schemas import CHATLOGS
from tessera.streaming.lines import add_batch, exists

REPORTS = "conversation_id string, stretch bigint, open array<bigint>, batch_id bigint"


def open_questions(records: DataFrame, limit: int = 60) -> DataFrame:
    """conversation_id, stretch and the times (microseconds) of its questions without a reply within ``limit`` seconds."""
    micros = limit * 1_000_000
    said = records.select("conversation_id", F.explode("messages").alias("m")).select(
        "conversation_id", "m.sender", F.unix_micros("m.sent_at").alias("at")).where("sender in ('customer', 'agent') and at is not null")
    stretch = F.expr(f"(at - pmod(at, {micros})) div {micros}")
    # A reply may answer questions of its own stretch and of the one before.
    placed = said.withColumn("stretch", F.explode(F.when(F.col("sender") == "agent", F.array(stretch - 1, stretch)).otherwise(F.array(stretch))))
    times = lambda sender: F.collect_set(F.when(F.col("sender") == sender, F.col("at")))
    states = placed.groupBy("conversation_id", "stretch").agg(times("customer").alias("asked"), times("agent").alias("replied"))
    return states.select("conversation_id", "stretch", F.filter(
        "asked", lambda q: ~F.exists("replied", lambda r: r.between(q, q + micros))).alias("open"))


def watch_questions(spark: SparkSession, source_dir: str, reports_dir: str, checkpoint_dir: str, limit: int = 60,
                    files_per_trigger: int = 100) -> StreamingQuery:
    """Start watching chat records that land under ``source_dir``; reports of open questions go to ``reports_dir``."""
    records = spark.readStream.schema(CHATLOGS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def report(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch.withColumn("batch_id", F.lit(batch_id)), reports_dir)

    return (open_questions(records, limit).writeStream.outputMode("update").foreachBatch(report)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, reports_dir: str) -> DataFrame:
    """conversation_id and asked_at of every question that is unanswered by the latest reports."""
    if not exists(spark, reports_dir):
        return spark.createDataFrame([], "conversation_id string, asked_at timestamp")
    latest = (spark.read.schema(REPORTS).parquet(reports_dir).groupBy("conversation_id", "stretch")
              .agg(F.max_by("open", "batch_id").alias("open")))
    return latest.select("conversation_id", F.explode(F.transform("open", F.timestamp_micros)).alias("asked_at"))
