"""Who rates what and when: rating counts with every subtotal, and how many users come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import materialize

RATINGS = range(1, 6)  # values of checked ratings
RATINGS_PER_TASK = 250_000  # ratings whose users a task tells apart, about

def rating_cube(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings and distinct users by genre, year and rating, with all subtotals: null means all values.

    ``ratings`` are checked ratings, and ``genres`` has one row per movie and genre.  A rating
    counts in each genre of its movie, and once where genre is null.  Ratings are dealt by
    user once.  Each user's ratings of a genre and year become one row with a number per rating
    value, which tells the ratings and whether the user counts for every subset of the dimensions.
    """
    genre_lists = genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    known = movies.select("movie_id").distinct().join(genre_lists, "movie_id", "left")
    rated = (ratings.select("user_id", "movie_id", F.year("rated_at").alias("year"), "rating").join(known, "movie_id")
             .select("user_id", "year", "rating", "genres")
             .repartition(1 + ratings.count() // RATINGS_PER_TASK, "user_id"))
    every = lambda array, kind: F.explode(F.array_append(F.coalesce(array, F.array().cast(f"array<{kind}>")), F.lit(None).cast(kind)))
    of_users = (rated.select("user_id", "year", "rating", every(F.col("genres"), "string").alias("genre"))
                .groupBy("user_id", "genre", "year").agg(*[F.count_if(F.col("rating") == v).alias(f"n{v}") for v in RATINGS]))
    of_users = (of_users.select("user_id", "genre", every(F.array("year"), "int").alias("year"), *[f"n{v}" for v in RATINGS])
                .groupBy("user_id", "genre", "year").agg(*[F.sum(f"n{v}").alias(f"n{v}") for v in RATINGS]))
    total = sum((F.col(f"n{v}") for v in RATINGS), F.lit(0))
    counts = of_users.groupBy("genre", "year").agg(
        F.sum(total).alias("n"), F.count("*").alias("users"),
        *[x for v in RATINGS for x in (F.sum(f"n{v}").alias(f"n{v}"), F.count_if(F.col(f"n{v}") > 0).alias(f"users{v}"))])
    cell = lambda rating, n, users: F.struct(F.lit(rating).cast("int").alias("rating"), F.col(n).alias("n_ratings"), F.col(users).alias("n_users"))
    cells = F.array(cell(None, "n", "users"), *[cell(v, f"n{v}", f"users{v}") for v in RATINGS])
    return counts.select("genre", "year", F.inline(cells)).where("n_ratings > 0")


def user_retention(ratings: DataFrame) -> DataFrame:
    """cohort, months_after, n_users and share: users of each first month who rate again in a later one."""
    month = F.trunc("rated_at", "month").alias("month")
    active = materialize(ratings.select("user_id", month).distinct(), "active-months")
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("size"))
    after = F.round(F.months_between("month", "cohort")).cast("int").alias("months_after")
    counts = active.join(first, "user_id").groupBy("cohort", after).agg(F.count("*").alias("n_users"))
    return counts.join(sizes, "cohort").select("cohort", "months_after", "n_users", (F.col("n_users") / F.col("size")).alias("share"))
