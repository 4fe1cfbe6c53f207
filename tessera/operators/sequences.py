"""Movies that many users rate one after another.

A user's history holds every movie once, so a run of movies occurs at most once in it, and
users are counted by counting rows.  Runs grow by one movie at a time: two frequent runs that
overlap in all but their ends are joined, since no longer run can be frequent otherwise.
Only places where a frequent run begins are kept from one length to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialize


def viewing_histories(ratings: DataFrame) -> DataFrame:
    """user_id, place and movie_id: each user's movies by first rating time, equal times by movie."""
    first = ratings.groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("first_at"))
    order = Window.partitionBy("user_id").orderBy("first_at", "movie_id")
    return first.select("user_id", F.row_number().over(order).alias("place"), "movie_id")


def frequent_runs(histories: DataFrame, min_users: int = 5) -> DataFrame:
    """movies and n_users of every run of two or more movies that ``min_users`` users have in their histories."""
    # A run is named by the first place where it stands, which no other run of its length shares.
    name = F.min(F.struct("user_id", "place")).alias("run")
    count = F.count("*").alias("n_users")
    histories = materialize(histories, "histories")
    single = histories.groupBy("movie_id").agg(count, name).where(F.col("n_users") >= min_users)
    frequent = materialize(single.select("run", "movie_id", F.array("movie_id").alias("movies")), "runs")
    begins = histories.join(frequent.select("movie_id", "run"), "movie_id").select("user_id", "place", "run", F.col("movie_id").alias("last"))
    found = None
    while True:
        begins = materialize(begins, "run-places")
        after = begins.select("user_id", (F.col("place") - 1).alias("place"), F.col("run").alias("next"), F.col("last").alias("_last"))
        pairs = begins.drop("last").join(after, ["user_id", "place"]).withColumnsRenamed({"run": "head", "_last": "last"})
        longer = materialize(pairs.groupBy("head", "next").agg(count, name, F.any_value("last").alias("last")).where(F.col("n_users") >= min_users), "longer-runs")
        if found is not None and longer.isEmpty():
            return found
        heads = frequent.select(F.col("run").alias("head"), "movies")
        frequent = materialize(longer.join(heads, "head").select("run", F.concat("movies", F.array("last")).alias("movies"), "n_users"), "runs")
        rows = frequent.select("movies", "n_users")
        found = found.unionByName(rows) if found is not None else rows
        begins = pairs.join(longer.select("head", "next", "run"), ["head", "next"]).select("user_id", "place", "run", "last")
