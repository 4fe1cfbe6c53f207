"""Genre queries against SQL over the same tables, plus hand-made edge cases."""

import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import genres as ops
from tessera.plans import genres as plans

CASES = {
    "genre_table": (plans.genre_table, plans.GENRE_TABLE_SQL),
    "load_movies": (plans.load_movies, plans.LOAD_MOVIES_SQL),
    "movies_in_genre": (plans.movies_in_genre, plans.MOVIES_IN_GENRE_SQL),
    "distinct_genres": (plans.distinct_genres, plans.DISTINCT_GENRES_SQL),
    "top_genres_by_movie_count": (plans.top_genres_by_movie_count, plans.TOP_GENRES_BY_MOVIE_COUNT_SQL),
    "top_genres_by_mean_movie_id": (plans.top_genres_by_mean_movie_id,
                                    plans.TOP_GENRES_BY_MEAN_MOVIE_ID_SQL),
    "top_genres_by_rating_count": (plans.top_genres_by_rating_count,
                                   plans.TOP_GENRES_BY_RATING_COUNT_SQL),
    "top_genres_by_mean_rating": (plans.top_genres_by_mean_rating, plans.TOP_GENRES_BY_MEAN_RATING_SQL),
    "title_genre_report": (plans.title_genre_report, plans.TITLE_GENRE_REPORT_SQL),
    "genre_rating_stats": (plans.genre_rating_stats, plans.GENRE_RATING_STATS_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_pieces_exact_and_distinct(spark):
    # Made-up movies: case variants, a repeated piece, a trailing and a leading pipe.
    movies = spark.createDataFrame(
        [(1, "A", "Comedy|comedy|Comedy|"), (2, "B", "(no genres listed)"), (3, "C", "|Drama")],
        "movie_id bigint, title string, genres string")
    assert rows_of(ops.explode_genres(movies)) == sorted(
        [(1, "A", "Comedy"), (1, "A", "comedy"), (2, "B", "(no genres listed)"), (3, "C", "Drama")],
        key=repr)
    assert rows_of(ops.split_genres(movies)) == sorted(
        [(1, "A", ("Comedy", "comedy", "Comedy")), (2, "B", ("(no genres listed)",)),
         (3, "C", ("Drama",))], key=repr)
    ops.register_genre_table(movies, "genre_case_view")
    assert rows_of(ops.movies_in_genre(spark, "Comedy", view="genre_case_view")) == [(1, "A", "Comedy")]
