"""Genre analytics over the pipe-joined genre lists of the movie dimension.

The genre table (one row per movie and distinct non-empty genre piece) is
registered as a SQL view and the genre rankings are written in SQL against
it, as an analyst would query it.  Rankings that involve ratings first reduce
ratings to one row per movie, so the genre join fans out movies, not ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k
from tessera.operators.ratings import movie_stats

GENRE_VIEW = "genre_table"


def genre_pieces(genres):
    """Distinct non-empty pieces of a pipe-joined genre text, in first-seen order."""
    return F.array_distinct(F.filter(F.split(genres, r"\|", -1), lambda g: g != F.lit("")))


def split_genres(movies: DataFrame) -> DataFrame:
    """movie_id, title and genres as a list (empty pieces dropped, order kept)."""
    return movies.select("movie_id", "title",
                         F.filter(F.split("genres", r"\|", -1), lambda g: g != F.lit("")).alias("genres"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct genre piece: movie_id, title, genre."""
    return movies.select("movie_id", "title", F.explode(genre_pieces(F.col("genres"))).alias("genre"))


def register_genre_table(movies: DataFrame, view: str = GENRE_VIEW) -> DataFrame:
    """Build the genre table and register it as a temporary SQL view."""
    table = explode_genres(movies)
    table.createOrReplaceTempView(view)
    return table


def distinct_genres(movies: DataFrame) -> DataFrame:
    """Every distinct genre piece."""
    return explode_genres(movies).select("genre").distinct()


def movies_in_genre(spark: SparkSession, genre: str = "Comedy", view: str = GENRE_VIEW) -> DataFrame:
    """Rows of the registered genre view for one genre (exact, case-sensitive)."""
    return spark.sql(f"SELECT movie_id, title, genre FROM {view} WHERE genre = :genre",
                     args={"genre": genre})


def top_genres_by_movie_count(spark: SparkSession, k: int = 5, view: str = GENRE_VIEW) -> DataFrame:
    """Genres with the most rows in the genre view (movies per genre)."""
    return spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, genre) AS INT) AS rank,
               genre, n_movies
        FROM (SELECT genre, count(*) AS n_movies FROM {view}
              GROUP BY genre ORDER BY n_movies DESC, genre LIMIT :k)
    """, args={"k": k})


def top_genres_by_mean_movie_id(spark: SparkSession, k: int = 5, view: str = GENRE_VIEW) -> DataFrame:
    """Genres by the mean movie_id of their rows in the genre view."""
    return spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY mean_movie_id DESC, genre) AS INT) AS rank,
               genre, mean_movie_id
        FROM (SELECT genre, avg(movie_id) AS mean_movie_id FROM {view}
              GROUP BY genre ORDER BY mean_movie_id DESC, genre LIMIT :k)
    """, args={"k": k})


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, n_ratings and total over the valid ratings of each genre's movies."""
    per_movie = movie_stats(ratings)
    return (per_movie.join(explode_genres(movies).select("movie_id", "genre"), "movie_id")
            .groupBy("genre")
            .agg(F.sum("n").cast("bigint").alias("n_ratings"),
                 F.sum("total").cast("bigint").alias("total")))


def top_genres_by_rating_count(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Genres whose movies received the most valid ratings."""
    stats = genre_rating_stats(ratings, movies)
    return top_k(stats, [F.col("n_ratings").desc(), F.col("genre").asc()], k).select(
        "rank", "genre", "n_ratings")


def top_genres_by_mean_rating(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Genres with the best mean over all valid ratings of their movies."""
    stats = genre_rating_stats(ratings, movies).withColumn(
        "mean_rating", F.col("total").cast("double") / F.col("n_ratings"))
    return top_k(stats, [F.col("mean_rating").desc(), F.col("genre").asc()], k).select(
        "rank", "genre", "n_ratings", "mean_rating")
