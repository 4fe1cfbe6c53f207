"""Every user's current rating of each movie, kept up while ratings arrive.

Each increment adds one row per user and movie that it touched: the latest rating among
its rows.  Whatever the order of arrival, the current rating is the latest of the rows
added so far, so a late row never replaces a newer one, a repeated increment changes
nothing, and neither old ratings nor a growing state are read to take in new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.loading import VALID
from tessera.operators.ratings import check_ratings
from tessera.sources.schemas import RATINGS
from tessera.streaming.lines import exists

COLUMNS = "user_id bigint, movie_id bigint, rating int, rated_at timestamp"


def _latest(ratings: DataFrame) -> DataFrame:
    """The latest rating of each user and movie; of equally late ones the highest."""
    last = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))
    return last.select("user_id", "movie_id", "last.rating", "last.rated_at")


def follow_ratings(spark: SparkSession, source_dir: str, updates_dir: str, checkpoint_dir: str, files_per_trigger: int = 100) -> StreamingQuery:
    """Start taking in raw rating files that land under ``source_dir``; invalid rows are passed over."""
    arriving = spark.readStream.schema(RATINGS).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        _latest(batch).write.mode("append").parquet(updates_dir)

    return (check_ratings(arriving).where(F.col("status") == VALID).writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_current_ratings(spark: SparkSession, updates_dir: str) -> DataFrame:
    """user_id, movie_id, rating and rated_at of every current rating."""
    if not exists(spark, updates_dir):
        return spark.createDataFrame([], COLUMNS)
    return _latest(spark.read.schema(COLUMNS).parquet(updates_dir))


def compact_updates(spark: SparkSession, updates_dir: str, compacted_dir: str) -> DataFrame:
    """Write the current ratings alone to the new folder ``compacted_dir``, where the next run may go on adding."""
    read_current_ratings(spark, updates_dir).write.mode("errorifexists").parquet(compacted_dir)
    return read_current_ratings(spark, compacted_dir)
