"""Rating queries against SQL over the same tables, plus hand-made edge cases."""

import pytest
from pyspark.sql import Row

from conftest import assert_same_rows, rows_of
from tessera.operators import audience
from tessera.operators import ratings as ops
from tessera.plans import ratings as plans

CASES = {
    "rating_counts": (plans.rating_counts, plans.RATING_COUNTS_SQL),
    "rating_sums": (plans.rating_sums, plans.RATING_SUMS_SQL),
    "rating_averages": (plans.rating_averages, plans.RATING_AVERAGES_SQL),
    "movies_with_min_count": (plans.movies_with_min_count, plans.MOVIES_WITH_MIN_COUNT_SQL),
    "movies_with_min_sum": (plans.movies_with_min_sum, plans.MOVIES_WITH_MIN_SUM_SQL),
    "rating_totals": (plans.rating_totals, plans.RATING_TOTALS_SQL),
    "top_movies_by_count": (plans.top_movies_by_count, plans.TOP_MOVIES_BY_COUNT_SQL),
    "bottom_movies_by_count": (plans.bottom_movies_by_count, plans.BOTTOM_MOVIES_BY_COUNT_SQL),
    "top_movies_by_sum": (plans.top_movies_by_sum, plans.TOP_MOVIES_BY_SUM_SQL),
    "bottom_movies_by_sum": (plans.bottom_movies_by_sum, plans.BOTTOM_MOVIES_BY_SUM_SQL),
    "top_movies_by_average": (plans.top_movies_by_average, plans.TOP_MOVIES_BY_AVERAGE_SQL),
    "bottom_movies_by_average": (plans.bottom_movies_by_average, plans.BOTTOM_MOVIES_BY_AVERAGE_SQL),
    "ratings_with_titles": (plans.ratings_with_titles, plans.RATINGS_WITH_TITLES_SQL),
    "top_titles_by_count": (plans.top_titles_by_count, plans.TOP_TITLES_BY_COUNT_SQL),
    "movie_count_ranking": (plans.movie_count_ranking, plans.MOVIE_COUNT_RANKING_SQL),
    "load_ratings": (plans.load_ratings, plans.LOAD_RATINGS_SQL),
    "rating_count_report": (plans.rating_count_report, plans.RATING_COUNT_REPORT_SQL),
    "rating_cube": (plans.rating_cube, plans.RATING_CUBE_SQL),
    "user_retention": (plans.user_retention, plans.USER_RETENTION_SQL),
    "rating_quarantine": (plans.rating_quarantine, plans.RATING_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


@pytest.fixture()
def tiny(spark):
    # Made-up ratings: a tie at the cut, an id with no movie, two movies sharing a
    # title, counts of 99 and 100, and invalid ratings that must be ignored.
    rows = []
    rows += [(1, 10, 5, 1)] * 100          # movie 10: 100 ratings, sum 500
    rows += [(2, 11, 1, 2)] * 99           # movie 11: 99 ratings, sum 99
    rows += [(3, 12, 4, 3)] * 3            # movie 12: tie with 13 at n=3
    rows += [(4, 13, 2, 4)] * 3
    rows += [(5, 99, 3, 5)] * 150          # id 99 has no movie
    rows += [(6, 12, None, 6), (6, 12, 0, 6), (6, 12, 6, 6), (6, 13, 3, None)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    movies = spark.createDataFrame(
        [(10, "Same", "A"), (11, "Other", "B"), (12, "Same", "A|B|"), (13, "Z", "a")],
        "movie_id bigint, title string, genres string")
    return ratings, movies


def test_invalid_ratings_ignored(tiny):
    ratings, _ = tiny
    got = {r.movie_id: (r.n, r.total) for r in ops.movie_stats(ratings).collect()}
    assert got == {10: (100, 500), 11: (99, 99), 12: (3, 12), 13: (4, 9), 99: (150, 450)}


def test_top_count_keeps_rank_of_untitled_id(tiny):
    ratings, movies = tiny
    got = rows_of(ops.top_by_count(ratings, movies, k=3))
    # id 99 takes rank 1 but has no title, so only ranks 2 and 3 remain.
    assert got == [(2, 10, "Same", 100), (3, 11, "Other", 99)]


def test_thresholds_count_and_sum(tiny):
    ratings, movies = tiny
    assert rows_of(ops.movies_with_min_count(ratings, movies, 100)) == [(10, "Same", 100)]
    assert sorted(r.movie_id for r in ops.movies_with_min_sum(ratings, 100).collect()) == [10, 99]
    totals = ops.rating_totals(ratings, movies).collect()[0]
    assert totals == Row(n_rows=359, n_ratings=356, n_movies=4, n_min_count=1, n_min_sum=2)


def test_titles_merge(tiny):
    ratings, movies = tiny
    got = rows_of(ops.top_titles_by_count(ratings, movies, k=5))
    assert got == [(1, "Same", 103), (2, "Other", 99), (3, "Z", 4)]


def test_global_position_is_dense(tiny, spark):
    ratings, movies = tiny
    ranked = ops.movie_count_ranking(ratings, movies).orderBy("rank").collect()
    assert [r.rank for r in ranked] == [1, 2, 3, 4]
    assert [r.movie_id for r in ranked] == [10, 11, 13, 12]


def test_load_ratings_quarantine(tiny, spark, tmp_path):
    ratings, _ = tiny
    tagged = ops.check_ratings(ratings)
    counts = {r.status: r.n for r in tagged.groupBy("status").agg({"*": "count"})
              .withColumnRenamed("count(1)", "n").collect()}
    assert counts == {"valid": 355, "quarantined": 4}


def test_cached_variant_gives_the_same_rows(tiny):
    ratings, movies = tiny
    cached = ops.title_cut(ops.top_count_cut(ratings, k=3), movies)
    assert rows_of(cached) == rows_of(ops.top_by_count(ratings, movies, k=3)) == rows_of(cached)


def test_cut_inside_a_tie_breaks_on_movie_id(spark):
    # Made-up ratings: four movies tied at two ratings each, cut at k=2.
    ratings = spark.createDataFrame([(u, m, 4, 0) for m in (40, 10, 30, 20) for u in (1, 2)],
                                    "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    movies = spark.createDataFrame([(m, f"t{m}", "A") for m in (10, 20, 30, 40)],
                                   "movie_id bigint, title string, genres string")
    assert rows_of(ops.top_by_count(ratings, movies, k=2)) == [(1, 10, "t10", 2), (2, 20, "t20", 2)]
    # Titled rankings break ties on title, then id, in the ranking's direction.
    assert [r.movie_id for r in ops.top_by_sum(ratings, movies, k=2).orderBy("rank").collect()] == [40, 30]


def test_cube_and_retention_of_nothing(spark):
    none = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating int, rated_at timestamp")
    movies = spark.createDataFrame([(1, "a")], "movie_id bigint, genre string")
    assert audience.rating_cube(none, movies, movies).count() == 0
    assert audience.user_retention(none).count() == 0


def test_cube_deals_ratings_by_user_once(spark):
    """Made-up ratings: all subsets of the dimensions come from one row per user, genre and year."""
    rows = [(1, 1, 5, "2020"), (1, 1, 5, "2020"), (1, 2, 4, "2021"), (2, 2, 4, "2021"), (2, 3, 1, "2021"), (2, 9, 1, "2021")]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, y string").selectExpr("user_id", "movie_id", "rating", "timestamp(y) AS rated_at")
    movies = spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint")
    genres = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "movie_id bigint, genre string")
    cube = audience.rating_cube(ratings, movies, genres)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in cube.collect()}
    assert found[None, None, None] == (5, 2) and found["a", None, None] == (4, 2) and found["a", None, 4] == (2, 2)
    assert found["a", 2020, None] == found["a", 2020, 5] == (2, 1) and found[None, None, 1] == (1, 1) and ("b", 2020, None) not in found
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("hashpartitioning(user_id") <= 2  # the plan may be listed twice
