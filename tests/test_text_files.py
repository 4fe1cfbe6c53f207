"""Whole jobs that start from plain text files.  All lines are made up for the case that they test."""

from tessera.plans import baskets, flowers, genres, points, ratings, text_files
from tessera.sources.tables import table_path


def _write(path, lines):
    path.write_text("".join(f"{x}\n" for x in lines))
    return str(path)


def test_rating_and_genre_jobs(spark, tmp_path):
    # Quotes, backslashes, outer spaces and an empty title stay; one rating is missing, one out of range.
    movies = _write(tmp_path / "movies", ['1;"A" \\;Drama|Comedy', "2; b ;Drama", "3;;", "4;d;Comedy|"])
    lines = [f"{u};1;5;{u}" for u in range(120)] + [f"{u};2;1;{u}" for u in range(110)] + ["7;3;4;1"] * 2 + ["7;3;;1", "7;3;9;1"]
    report = text_files.rating_file_report(spark, _write(tmp_path / "ratings", lines), movies, str(tmp_path / "out"))
    rows = {(r.section, r.rank): (r.movie_id, r.name, r.value) for r in report.collect()}
    assert rows["top_count", 1] == (1, '"A" \\', 120.0) and rows["top_count", 2] == (2, " b ", 110.0) and rows["top_count", 3] == (3, "", 2.0)
    assert rows["bottom_count", 1] == (2, " b ", 110.0) and rows["top_sum", 1] == (1, '"A" \\', 600.0)
    assert rows["top_titles", 1] == (None, '"A" \\', 120.0) and rows["genres_by_movies", 1] == (None, "Comedy", 2.0)
    assert [rows["distinct_genres", i][1:] for i in (1, 2)] == [("Comedy", None), ("Drama", None)]
    tables = str(tmp_path / "out/tables")
    assert {r.movie_id: r.n for r in ratings.rating_counts(spark, tables).collect()} == {1: 120, 2: 110, 3: 2}
    assert genres.movies_in_genre(spark, tables).count() == 2


def test_flower_basket_and_point_jobs(spark, tmp_path):
    grown = [f"{x},{x},{x},{x},kind {x}" for x in (1, 1, 5, 5.5, 9, 9)]
    odd = ["1,1,1,1", "1,,1,1,a", "1,1,1,1,", "1,x,1,1,a", "", "1,1,1,1,a,b"]
    sold = ["milk,bread"] * 3 + ["", " milk,egg", "milk,"]
    marked = ["0 1 2 3", "1 4 5 6", "0 1 2 3", "1 2 0 1", "2 1 1 1", "", "0 a b c"]
    tables = str(tmp_path / "tables")
    accounts = text_files.load_text_files(spark, _write(tmp_path / "f", grown + odd), _write(tmp_path / "b", sold), _write(tmp_path / "p", marked), tables)
    assert {r.file: tuple(r)[1:] for r in accounts.collect()} == {"flowers": (12, 6, 6), "baskets": (6, 6, 0), "points": (7, 4, 3)}
    assert spark.read.parquet(table_path(tables, "flowers_quarantine")).count() == 6
    assert sorted(r.size for r in flowers.flower_kmeans_centers(spark, tables).collect()) == [2, 2, 2]
    assert baskets.rank_itemsets(spark, tables).first().freq == 3
    assert points.points_row_count(spark, tables).first()[0] == 4
