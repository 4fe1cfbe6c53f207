"""Validation of raw inputs with a quarantine.

Each loader tags every input row with a rejection reason (null when the row is
good) in one projection, and the job publishes good and rejected rows in a
single pass as one table partitioned by ``status``.  The input is scanned
once, and good plus quarantined rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from tessera.sources.tables import publish

VALID = "valid"
QUARANTINED = "quarantined"


def first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    """The message of the first failing check, or null when all pass.

    ``checks`` pairs a condition that must hold with the reason to record
    when it does not (a null condition counts as failing).
    """
    reason = F.lit(None).cast("string")
    for ok, message in reversed(checks):
        reason = F.when(F.coalesce(ok, F.lit(False)), reason).otherwise(F.lit(message))
    return reason


def with_status(df: DataFrame, reason: Column) -> DataFrame:
    """Adds ``reason`` and ``status`` (valid or quarantined) to every row."""
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit(VALID))
                        .otherwise(F.lit(QUARANTINED))))


def publish_checked(tagged: DataFrame, root: str, name: str) -> str:
    """Publish good and quarantined rows in one write; returns the snapshot folder."""
    return publish(tagged, root, name, partition_by=["status"])


def read_checked(spark: SparkSession, snapshot: str, schema: T.StructType,
                 status: str = VALID) -> DataFrame:
    """Rows of one status from a published checked table (partition-pruned)."""
    full = T.StructType(list(schema.fields) + [T.StructField("status", T.StringType())])
    rows = spark.read.schema(full).parquet(snapshot).where(F.col("status") == status)
    return rows.drop("status") if status == QUARANTINED else rows.drop("status", "reason")
