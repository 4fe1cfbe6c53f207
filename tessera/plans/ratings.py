"""Rating jobs over the ``ratings`` and ``movies`` tables of a folder.

Each function takes the session and the folder holding the input tables and
returns the result as a DataFrame.  Jobs that publish tables also take an
output root; by default it lies under the session's shared folder.  The SQL
constants state the same results for an independent engine over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import audience, loading
from tessera.operators import genres as genre_ops
from tessera.operators import ratings as ops
from tessera.operators import sequences
from tessera.session import output_root
from tessera.sources.tables import materialize, publish, read_table, stage_scope


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies")


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating rows that loading keeps."""
    return ops.check_ratings(read_table(spark, tables_dir, "ratings")).where(F.col("status") == loading.VALID)


def load_ratings(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate raw ratings; publish good rows and quarantined rows (with a reason).

    Returns the published good rows.  A rerun publishes a new snapshot, so the
    table is replaced, never appended to.
    """
    out_root = out_root or output_root(spark, "load_ratings")
    tagged = ops.check_ratings(read_table(spark, tables_dir, "ratings"))
    snapshot = loading.publish_checked(tagged, out_root, "ratings")
    schema = T.StructType([f for f in tagged.schema.fields if f.name != "status"])
    return loading.read_checked(spark, snapshot, schema).select(
        "user_id", "movie_id", "rating", "rated_at")


def rating_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows that fail validation, with the raw values and the first failed check."""
    tagged = ops.check_ratings(read_table(spark, tables_dir, "ratings"))
    return tagged.where(F.col("status") == loading.QUARANTINED).select(
        "user_id", "movie_id", "rating", F.col("rated_at_epoch").alias("rated_at"), "reason")


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid ratings per rated movie."""
    return ops.rating_counts(read_table(spark, tables_dir, "ratings"))


def rating_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of valid ratings per rated movie."""
    return ops.rating_sums(read_table(spark, tables_dir, "ratings"))


def rating_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid rating per rated movie."""
    return ops.rating_averages(read_table(spark, tables_dir, "ratings"))


def movies_with_min_count(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Titled movies with at least ``min_count`` valid ratings."""
    return ops.movies_with_min_count(*_inputs(spark, tables_dir), min_count=min_count)


def movies_with_min_sum(spark: SparkSession, tables_dir: str, min_sum: int = 100) -> DataFrame:
    """Rated movies whose valid ratings sum to at least ``min_sum``."""
    return ops.movies_with_min_sum(read_table(spark, tables_dir, "ratings"), min_sum=min_sum)


def rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of totals: rows, valid ratings, movies and threshold passers."""
    return ops.rating_totals(*_inputs(spark, tables_dir))


def top_movies_by_count(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most rated movies, cut before titles are attached."""
    return ops.top_by_count(*_inputs(spark, tables_dir), k=k)


def top_movies_by_count_cached(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ranking answered a second time from its kept k-row cut; the second answer's time is logged."""
    ratings, movies = _inputs(spark, tables_dir)
    cut = ops.top_count_cut(ratings, k)
    ops.title_cut(cut, movies).collect()
    start = time.perf_counter()
    second = ops.title_cut(cut, movies)
    rows = second.collect()  # k rows
    logging.getLogger(__name__).info("second answer took %.3f s", time.perf_counter() - start)
    return spark.createDataFrame(rows, second.schema)


def bottom_movies_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten least rated movies among those with at least 100 ratings."""
    return ops.bottom_by_count(*_inputs(spark, tables_dir))


def top_movies_by_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty titled movies with the highest rating sum."""
    return ops.top_by_sum(*_inputs(spark, tables_dir))


def bottom_movies_by_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten titled movies with the lowest rating sum of at least 100."""
    return ops.bottom_by_sum(*_inputs(spark, tables_dir))


def top_movies_by_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-rated titled movies with at least 100 ratings."""
    return ops.top_by_average(*_inputs(spark, tables_dir))


def bottom_movies_by_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten worst-rated titled movies with at least 100 ratings."""
    return ops.bottom_by_average(*_inputs(spark, tables_dir))


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating of a known movie with its title."""
    return ops.ratings_with_titles(*_inputs(spark, tables_dir))


def top_titles_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty titles with the most valid ratings (movies sharing a title merged)."""
    return ops.top_titles_by_count(*_inputs(spark, tables_dir))


def movie_count_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled, rated movie with its global position by rating count."""
    return ops.movie_count_ranking(*_inputs(spark, tables_dir))


def movie_viewing_sequences(spark: SparkSession, tables_dir: str, min_users: int = 5) -> DataFrame:
    """Every run of two or more movies that at least ``min_users`` users rated one directly after another."""
    return sequences.frequent_runs(sequences.viewing_histories(_checked(spark, tables_dir)), min_users)


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and distinct users by genre, year and rating value, with every subtotal."""
    movies = read_table(spark, tables_dir, "movies")
    return audience.rating_cube(_checked(spark, tables_dir), movies, genre_ops.explode_genres(movies))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's new users, and the share of them that rates again in every later month."""
    return audience.user_retention(_checked(spark, tables_dir))


def rating_count_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole rating job: four ranked sections plus the totals row, published.

    Sections: most and least rated movies, highest and lowest rating sums.
    The per-movie statistics are computed once and written to the shared
    folder, so the four rankings and the totals reuse them.
    """
    out_root = out_root or output_root(spark, "rating_count_report")
    ratings, movies = _inputs(spark, tables_dir)
    with stage_scope(spark):
        row_stats = materialize(ops.movie_row_stats(ratings), "movie-stats")
        stats = row_stats.where(F.col("n") > 0).select("movie_id", "n", "total")
        sections = []
        for name, ranked, value in (
                ("top_count", ops.top_count_of(stats, movies), "n"),
                ("bottom_count", ops.bottom_count_of(stats, movies), "n"),
                ("top_sum", ops.top_sum_of(stats, movies), "total"),
                ("bottom_sum", ops.bottom_sum_of(stats, movies), "total")):
            sections.append(ranked.select(F.lit(name).alias("section"), "rank", "movie_id", "title",
                                          F.col(value).cast("bigint").alias("value")))
        report = sections[0]
        for section in sections[1:]:
            report = report.unionByName(section)
        path = publish(report, out_root, "sections", partition_by=["section"])
        publish(ops.rating_totals(ratings, movies, row_stats=row_stats), out_root, "totals")
    return spark.read.schema(report.schema).parquet(path).select(
        "section", "rank", "movie_id", "title", "value")


# --- The same results in SQL, over views named after the input tables. -------

VALID_RATINGS_SQL = "SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5"

MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS n, CAST(sum(rating) AS BIGINT) AS total
FROM ({VALID_RATINGS_SQL}) GROUP BY movie_id"""

RATING_COUNTS_SQL = f"SELECT movie_id, n FROM ({MOVIE_STATS_SQL})"

RATING_SUMS_SQL = f"SELECT movie_id, total FROM ({MOVIE_STATS_SQL})"

RATING_AVERAGES_SQL = f"SELECT movie_id, n, total / n AS mean_rating FROM ({MOVIE_STATS_SQL})"

TITLED_STATS_SQL = f"""
SELECT s.movie_id, m.title, s.n, s.total, s.total / s.n AS mean_rating
FROM ({MOVIE_STATS_SQL}) s JOIN movies m USING (movie_id)"""

MOVIES_WITH_MIN_COUNT_SQL = f"SELECT movie_id, title, n FROM ({TITLED_STATS_SQL}) WHERE n >= 100"

MOVIES_WITH_MIN_SUM_SQL = f"SELECT movie_id, total FROM ({MOVIE_STATS_SQL}) WHERE total >= 100"

RATING_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ({VALID_RATINGS_SQL})) AS n_ratings,
       (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM ({MOVIES_WITH_MIN_COUNT_SQL})) AS n_min_count,
       (SELECT count(*) FROM ({MOVIES_WITH_MIN_SUM_SQL})) AS n_min_sum"""

TOP_MOVIES_BY_COUNT_SQL = f"""
SELECT t."rank", t.movie_id, m.title, t.n
FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INT) AS "rank", movie_id, n
      FROM ({MOVIE_STATS_SQL}) ORDER BY n DESC, movie_id LIMIT 20) t
JOIN movies m USING (movie_id)"""

BOTTOM_MOVIES_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n, title, movie_id) AS INT) AS "rank", movie_id, title, n
FROM ({MOVIES_WITH_MIN_COUNT_SQL}) ORDER BY n, title, movie_id LIMIT 10"""

TOP_MOVIES_BY_SUM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, title DESC, movie_id DESC) AS INT) AS "rank",
       movie_id, title, total
FROM ({TITLED_STATS_SQL}) ORDER BY total DESC, title DESC, movie_id DESC LIMIT 20"""

BOTTOM_MOVIES_BY_SUM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total, title, movie_id) AS INT) AS "rank",
       movie_id, title, total
FROM ({TITLED_STATS_SQL}) WHERE total >= 100 ORDER BY total, title, movie_id LIMIT 10"""

TOP_MOVIES_BY_AVERAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, title DESC, movie_id DESC) AS INT) AS "rank",
       movie_id, title, n, mean_rating
FROM ({TITLED_STATS_SQL}) WHERE n >= 100
ORDER BY mean_rating DESC, title DESC, movie_id DESC LIMIT 20"""

BOTTOM_MOVIES_BY_AVERAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_rating, title, movie_id) AS INT) AS "rank",
       movie_id, title, n, mean_rating
FROM ({TITLED_STATS_SQL}) WHERE n >= 100 ORDER BY mean_rating, title, movie_id LIMIT 10"""

RATINGS_WITH_TITLES_SQL = f"""
SELECT r.user_id, r.movie_id, m.title, r.rating, r.rated_at
FROM ({VALID_RATINGS_SQL}) r JOIN movies m USING (movie_id)"""

TOP_TITLES_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, title) AS INT) AS "rank", title, n
FROM (SELECT title, CAST(sum(n) AS BIGINT) AS n FROM ({TITLED_STATS_SQL}) GROUP BY title)
ORDER BY n DESC, title LIMIT 20"""

MOVIE_COUNT_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, title DESC, movie_id DESC) AS "rank", movie_id, title, n
FROM ({TITLED_STATS_SQL})"""

LOAD_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) AS rated_at FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
  AND rated_at BETWEEN -9223372036854 AND 9223372036854"""

RATING_CUBE_SQL = f"""
WITH known AS (SELECT r.*, year(rated_at) AS year FROM ({LOAD_RATINGS_SQL}) r SEMI JOIN movies USING (movie_id)),
genres AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> '')
SELECT NULL AS genre, CAST(year AS INT) AS year, rating, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM known GROUP BY CUBE (year, rating) HAVING count(*) > 0
UNION ALL SELECT genre, CAST(year AS INT), rating, count(*), count(DISTINCT user_id) FROM known JOIN genres USING (movie_id)
GROUP BY GROUPING SETS ((genre), (genre, year), (genre, rating), (genre, year, rating))"""

USER_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ({LOAD_RATINGS_SQL})),
firsts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_after, count(*) AS n_users,
       count(*) / (SELECT count(*) FROM firsts f WHERE f.cohort = a.cohort) AS share
FROM (SELECT * FROM active JOIN firsts USING (user_id)) a GROUP BY cohort, months_after, month"""

RATING_COUNT_REPORT_SQL = f"""
SELECT 'top_count' AS section, "rank", movie_id, title, n AS value FROM ({TOP_MOVIES_BY_COUNT_SQL})
UNION ALL SELECT 'bottom_count', "rank", movie_id, title, n FROM ({BOTTOM_MOVIES_BY_COUNT_SQL})
UNION ALL SELECT 'top_sum', "rank", movie_id, title, total FROM ({TOP_MOVIES_BY_SUM_SQL})
UNION ALL SELECT 'bottom_sum', "rank", movie_id, title, total FROM ({BOTTOM_MOVIES_BY_SUM_SQL})"""

RATING_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at,
         CASE WHEN user_id IS NULL THEN 'missing user_id'
              WHEN movie_id IS NULL THEN 'missing movie_id'
              WHEN rating IS NULL THEN 'missing rating'
              WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating out of range'
              WHEN rated_at IS NULL THEN 'missing rated_at'
              WHEN rated_at NOT BETWEEN -9223372036854 AND 9223372036854 THEN 'rated_at out of range' END AS reason
  FROM ratings) WHERE reason IS NOT NULL"""
