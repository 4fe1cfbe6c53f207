"""Genre jobs over the ``movies`` (and ``ratings``) tables of a folder.

The genre table is registered as the SQL view ``genre_table`` and the
movie-only rankings are answered in SQL against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import genres as ops
from tessera.operators import ratings as rating_ops
from tessera.operators.ranking import global_position, top_k
from tessera.plans.ratings import TOP_TITLES_BY_COUNT_SQL
from tessera.session import output_root
from tessera.sources.tables import materialize, publish, read_table, stage_scope


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def load_movies(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Read movies with their declared schema, split genres into a list, publish."""
    out_root = out_root or output_root(spark, "load_movies")
    table = ops.split_genres(_movies(spark, tables_dir))
    path = publish(table, out_root, "movies")
    return spark.read.schema(table.schema).parquet(path)


def genre_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie and distinct genre, registered as the view genre_table."""
    return ops.register_genre_table(_movies(spark, tables_dir))


def movies_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Comedy") -> DataFrame:
    """Movies of one genre (exact match) from the genre view."""
    ops.register_genre_table(_movies(spark, tables_dir))
    return ops.movies_in_genre(spark, genre)


def distinct_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct genre across all movies."""
    return ops.distinct_genres(_movies(spark, tables_dir))


def top_genres_by_movie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genres with the most movies."""
    ops.register_genre_table(_movies(spark, tables_dir))
    return ops.top_genres_by_movie_count(spark)


def top_genres_by_mean_movie_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genres with the highest mean movie id."""
    ops.register_genre_table(_movies(spark, tables_dir))
    return ops.top_genres_by_mean_movie_id(spark)


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre with its number of valid ratings and their mean."""
    stats = ops.genre_rating_stats(read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir))
    return stats.select("genre", "n_ratings",
                        (F.col("total").cast("double") / F.col("n_ratings")).alias("mean_rating"))


def top_genres_by_rating_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genres whose movies received the most valid ratings."""
    return ops.top_genres_by_rating_count(read_table(spark, tables_dir, "ratings"),
                                          _movies(spark, tables_dir))


def top_genres_by_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genres with the best mean valid rating over their movies' ratings."""
    return ops.top_genres_by_mean_rating(read_table(spark, tables_dir, "ratings"),
                                         _movies(spark, tables_dir))


def title_genre_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole SQL job: top titles, top genres two ways, and all genres, published.

    Every section is numbered by rank; the distinct genres are numbered in
    ascending code-point order with the distributed global ranking.
    """
    out_root = out_root or output_root(spark, "title_genre_report")
    ratings, movies = read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir)
    ops.register_genre_table(movies)

    def section(name, df, label, value):
        return df.select(F.lit(name).alias("section"), F.col("rank").cast("int").alias("rank"),
                         F.col(label).alias("name"), value.cast("double").alias("value"))

    with stage_scope(spark):
        # One aggregate, written with its ranks, serves all genre sections.
        per_genre = spark.table(ops.GENRE_VIEW).groupBy("genre").agg(
            F.count(F.lit(1)).alias("n_movies"), F.avg("movie_id").alias("mean_movie_id"))
        genres = materialize(global_position(per_genre, [F.col("genre").asc()]), "genres")
        top = lambda value: top_k(genres.drop("rank"), [F.col(value).desc(), F.col("genre").asc()], 5)
        report = (section("top_titles", rating_ops.top_titles_by_count(ratings, movies), "title", F.col("n"))
                  .unionByName(section("genres_by_movies", top("n_movies"), "genre", F.col("n_movies")))
                  .unionByName(section("genres_by_mean_id", top("mean_movie_id"), "genre", F.col("mean_movie_id")))
                  .unionByName(section("distinct_genres", genres, "genre", F.lit(None))))
        path = publish(report, out_root, "sections", partition_by=["section"])
    return spark.read.schema(report.schema).parquet(path).select("section", "rank", "name", "value")


# --- The same results in SQL, over views named after the input tables. -------

GENRE_TABLE_SQL = r"""
SELECT DISTINCT movie_id, title, genre
FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> ''"""

LOAD_MOVIES_SQL = r"""
SELECT movie_id, title, list_filter(string_split(genres, '|'), lambda g: g <> '') AS genres FROM movies"""

MOVIES_IN_GENRE_SQL = f"SELECT movie_id, title, genre FROM ({GENRE_TABLE_SQL}) WHERE genre = 'Comedy'"

DISTINCT_GENRES_SQL = f"SELECT DISTINCT genre FROM ({GENRE_TABLE_SQL})"

TOP_GENRES_BY_MOVIE_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, genre) AS INT) AS "rank", genre, n_movies
FROM (SELECT genre, count(*) AS n_movies FROM ({GENRE_TABLE_SQL}) GROUP BY genre)
ORDER BY n_movies DESC, genre LIMIT 5"""

TOP_GENRES_BY_MEAN_MOVIE_ID_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_movie_id DESC, genre) AS INT) AS "rank", genre, mean_movie_id
FROM (SELECT genre, avg(movie_id) AS mean_movie_id FROM ({GENRE_TABLE_SQL}) GROUP BY genre)
ORDER BY mean_movie_id DESC, genre LIMIT 5"""

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, count(*) AS n_ratings, sum(r.rating) AS total
FROM ratings r JOIN ({GENRE_TABLE_SQL}) g USING (movie_id)
WHERE r.rating BETWEEN 1 AND 5 GROUP BY g.genre"""

TOP_GENRES_BY_RATING_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, genre) AS INT) AS "rank", genre, n_ratings
FROM ({GENRE_RATING_STATS_SQL}) ORDER BY n_ratings DESC, genre LIMIT 5"""

TOP_GENRES_BY_MEAN_RATING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total / n_ratings DESC, genre) AS INT) AS "rank", genre,
       n_ratings, CAST(total AS DOUBLE) / n_ratings AS mean_rating
FROM ({GENRE_RATING_STATS_SQL}) ORDER BY total / n_ratings DESC, genre LIMIT 5"""

TITLE_GENRE_REPORT_SQL = f"""
SELECT 'top_titles' AS section, "rank", title AS name, CAST(n AS DOUBLE) AS value
FROM ({TOP_TITLES_BY_COUNT_SQL})
UNION ALL SELECT 'genres_by_movies', "rank", genre, n_movies FROM ({TOP_GENRES_BY_MOVIE_COUNT_SQL})
UNION ALL SELECT 'genres_by_mean_id', "rank", genre, mean_movie_id FROM ({TOP_GENRES_BY_MEAN_MOVIE_ID_SQL})
UNION ALL SELECT 'distinct_genres', CAST(row_number() OVER (ORDER BY genre) AS INT), genre, NULL
FROM ({DISTINCT_GENRES_SQL})"""

GENRE_RATING_STATS_REPORT_SQL = f"""
SELECT genre, n_ratings, CAST(total AS DOUBLE) / n_ratings AS mean_rating FROM ({GENRE_RATING_STATS_SQL})"""
