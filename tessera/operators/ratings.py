"""Rating analytics: per-movie counts, sums and means, thresholds and rankings.

A valid rating is a row whose rating is an integer from 1 to 5; null and
out-of-range ratings are ignored, and repeated rows count every time.  Every
per-movie metric is a single hash aggregate with map-side partial aggregation,
so a movie holding a third of all ratings collapses to one partial row per
input partition before the shuffle.  Titles are attached after aggregation,
joining one row per movie instead of one row per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.loading import first_reason, with_status
from tessera.operators.ranking import global_position, top_k
from tessera.sources.tables import materialize


def valid_rating():
    """True for a rating from 1 to 5 (null and other values are not valid)."""
    return F.col("rating").between(1, 5)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is from 1 to 5."""
    return ratings.where(valid_rating())


def movie_stats(ratings: DataFrame) -> DataFrame:
    """movie_id, n (valid ratings) and total (their sum) for every rated movie."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("total")))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """movie_id and n, its number of valid ratings."""
    return movie_stats(ratings).select("movie_id", "n")


def rating_sums(ratings: DataFrame) -> DataFrame:
    """movie_id and total, the sum of its valid ratings."""
    return movie_stats(ratings).select("movie_id", "total")


def with_mean(stats: DataFrame) -> DataFrame:
    """Adds mean_rating = total / n (a true division)."""
    return stats.withColumn("mean_rating", F.col("total").cast("double") / F.col("n"))


def rating_averages(ratings: DataFrame) -> DataFrame:
    """movie_id, n and mean_rating."""
    return with_mean(movie_stats(ratings)).select("movie_id", "n", "mean_rating")


def attach_titles(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of a per-movie table with the movie titles (unknown ids drop)."""
    return per_movie.join(movies.select("movie_id", "title"), "movie_id", "inner")


def titled_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie n and total for movies that have a title."""
    return attach_titles(movie_stats(ratings), movies)


def movies_with_min_count(ratings: DataFrame, movies: DataFrame, min_count: int = 100) -> DataFrame:
    """Titled movies with n >= ``min_count``."""
    return (titled_stats(ratings, movies).where(F.col("n") >= min_count)
            .select("movie_id", "title", "n"))


def movies_with_min_sum(ratings: DataFrame, min_sum: int = 100) -> DataFrame:
    """Rated movies with total >= ``min_sum``, titled or not."""
    return movie_stats(ratings).where(F.col("total") >= min_sum).select("movie_id", "total")


def movie_row_stats(ratings: DataFrame) -> DataFrame:
    """movie_id, n_rows (all its rows), n and total (of its valid ratings), for every movie_id with a row."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(valid_rating()).alias("n"),
        F.sum(F.when(valid_rating(), F.col("rating"))).cast("bigint").alias("total"))


def rating_totals(ratings: DataFrame, movies: DataFrame,
                  min_count: int = 100, min_sum: int = 100, row_stats: DataFrame | None = None) -> DataFrame:
    """One row: all rating rows, valid ratings, movies, and threshold passers.

    The ratings are read once: everything follows from one row per movie,
    precomputed as ``row_stats`` (see :func:`movie_row_stats`) or made here.
    """
    zero = F.lit(0).cast("bigint")
    stats = movie_row_stats(ratings) if row_stats is None else row_stats
    from_ratings = (stats.join(movies.select("movie_id", F.lit(True).alias("titled")), "movie_id", "left")
                    .agg(F.sum("n_rows").alias("n_rows"), F.sum("n").alias("n_ratings"), zero.alias("n_movies"),
                         F.count_if(F.col("titled").isNotNull() & (F.col("n") >= min_count)).alias("n_min_count"),
                         F.count_if(F.col("total") >= min_sum).alias("n_min_sum")))
    from_movies = movies.agg(F.count(F.lit(1)).alias("n_movies")).select(
        zero.alias("n_rows"), zero.alias("n_ratings"), "n_movies",
        zero.alias("n_min_count"), zero.alias("n_min_sum"))
    names = ("n_rows", "n_ratings", "n_movies", "n_min_count", "n_min_sum")
    return from_ratings.unionByName(from_movies).agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


def top_by_count(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Most rated movies: k ids cut by (n desc, id), then titled."""
    return top_count_of(movie_stats(ratings), movies, k)


def top_count_of(stats: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Most rated movie ids of per-movie ``stats``, cut to k before titles are attached.

    An id without a title keeps its rank slot, so fewer than k rows may come
    back.  The k survivors are broadcast: their size is bounded by k.
    """
    ranked = top_k(stats.select("movie_id", "n"), [F.col("n").desc(), F.col("movie_id").asc()], k)
    return (movies.select("movie_id", "title").join(F.broadcast(ranked), "movie_id")
            .select("rank", "movie_id", "title", "n"))


def top_count_cut(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k most rated movie ids with rank and n, written once so that later answers only add titles."""
    return materialize(top_k(rating_counts(ratings), [F.col("n").desc(), F.col("movie_id").asc()], k), "top-movies")


def title_cut(cut: DataFrame, movies: DataFrame) -> DataFrame:
    """rank, movie_id, title and n of a cut; k rows at most are broadcast."""
    return (movies.select("movie_id", "title").join(F.broadcast(cut), "movie_id")
            .select("rank", "movie_id", "title", "n"))


def bottom_by_count(ratings: DataFrame, movies: DataFrame,
                    min_count: int = 100, k: int = 10) -> DataFrame:
    """Least rated titled movies among those with n >= ``min_count``."""
    return bottom_count_of(movie_stats(ratings), movies, min_count, k)


def bottom_count_of(stats: DataFrame, movies: DataFrame,
                    min_count: int = 100, k: int = 10) -> DataFrame:
    """``bottom_by_count`` over precomputed per-movie ``stats``."""
    passing = attach_titles(stats, movies).where(F.col("n") >= min_count)
    order = [F.col("n").asc(), F.col("title").asc(), F.col("movie_id").asc()]
    return top_k(passing, order, k).select("rank", "movie_id", "title", "n")


def top_by_sum(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Titled movies with the highest total (ties: title, then id, descending)."""
    return top_sum_of(movie_stats(ratings), movies, k)


def top_sum_of(stats: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """``top_by_sum`` over precomputed per-movie ``stats``."""
    order = [F.col("total").desc(), F.col("title").desc(), F.col("movie_id").desc()]
    return top_k(attach_titles(stats, movies), order, k).select("rank", "movie_id", "title", "total")


def bottom_by_sum(ratings: DataFrame, movies: DataFrame,
                  min_sum: int = 100, k: int = 10) -> DataFrame:
    """Titled movies with the lowest total among those with total >= ``min_sum``."""
    return bottom_sum_of(movie_stats(ratings), movies, min_sum, k)


def bottom_sum_of(stats: DataFrame, movies: DataFrame,
                  min_sum: int = 100, k: int = 10) -> DataFrame:
    """``bottom_by_sum`` over precomputed per-movie ``stats``."""
    passing = attach_titles(stats, movies).where(F.col("total") >= min_sum)
    order = [F.col("total").asc(), F.col("title").asc(), F.col("movie_id").asc()]
    return top_k(passing, order, k).select("rank", "movie_id", "title", "total")


def top_by_average(ratings: DataFrame, movies: DataFrame,
                   min_count: int = 100, k: int = 20) -> DataFrame:
    """Titled movies with the highest mean among those with n >= ``min_count``."""
    passing = with_mean(titled_stats(ratings, movies)).where(F.col("n") >= min_count)
    order = [F.col("mean_rating").desc(), F.col("title").desc(), F.col("movie_id").desc()]
    return top_k(passing, order, k).select("rank", "movie_id", "title", "n", "mean_rating")


def bottom_by_average(ratings: DataFrame, movies: DataFrame,
                      min_count: int = 100, k: int = 10) -> DataFrame:
    """Titled movies with the lowest mean among those with n >= ``min_count``."""
    passing = with_mean(titled_stats(ratings, movies)).where(F.col("n") >= min_count)
    order = [F.col("mean_rating").asc(), F.col("title").asc(), F.col("movie_id").asc()]
    return top_k(passing, order, k).select("rank", "movie_id", "title", "n", "mean_rating")


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Fact-to-dimension join: every valid rating of a known movie with its title.

    This is the one join that keeps rating granularity.  It is a plain
    equi-join: Spark broadcasts the movies when they are small in bytes, and
    otherwise splits the partitions of hot movies while it runs.
    """
    return (valid_ratings(ratings).join(movies.select("movie_id", "title"), "movie_id")
            .select("user_id", "movie_id", "title", "rating", "rated_at"))


def top_titles_by_count(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Titles with the most valid ratings; movies sharing a title merge.

    Ratings are first counted per movie, so the join and the per-title
    aggregate see one row per movie.
    """
    per_title = (attach_titles(rating_counts(ratings), movies)
                 .groupBy("title").agg(F.sum("n").cast("bigint").alias("n")))
    return top_k(per_title, [F.col("n").desc(), F.col("title").asc()], k).select("rank", "title", "n")


def movie_count_ranking(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every titled, rated movie with its position by (n, title, movie_id) descending."""
    order = [F.col("n").desc(), F.col("title").desc(), F.col("movie_id").desc()]
    ranked = global_position(titled_stats(ratings, movies).select("movie_id", "title", "n"), order)
    return ranked.select("rank", "movie_id", "title", "n")


# Epoch seconds Spark can hold as a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def check_ratings(raw: DataFrame) -> DataFrame:
    """Raw ratings tagged for loading: typed columns plus ``reason`` and ``status``.

    A row is good when both ids are present, the rating is 1..5 and rated_at
    is present (and representable as a timestamp); otherwise the reason names
    the first failed check.  Repeated rows are kept: every line counts.
    """
    representable = F.col("rated_at").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    reason = first_reason([
        (F.col("user_id").isNotNull(), "missing user_id"),
        (F.col("movie_id").isNotNull(), "missing movie_id"),
        (F.col("rating").isNotNull(), "missing rating"),
        (valid_rating(), "rating out of range"),
        (F.col("rated_at").isNotNull(), "missing rated_at"),
        (representable, "rated_at out of range"),
    ])
    safe_seconds = F.when(representable, F.col("rated_at"))
    return with_status(raw, reason).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds(safe_seconds).alias("rated_at"),
        F.col("rated_at").alias("rated_at_epoch"), "reason", "status")
