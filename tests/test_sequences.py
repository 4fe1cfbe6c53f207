"""Runs of movies against a brute-force count over all histories."""

import random
from collections import Counter, defaultdict

from tessera.operators.ratings import check_ratings
from tessera.operators.sequences import frequent_runs, viewing_histories


def brute_force(rows, min_users):
    first = {}
    for user, movie, at in rows:
        first[user, movie] = min(at, first.get((user, movie), at))
    histories = defaultdict(list)
    for (user, movie), at in sorted(first.items(), key=lambda x: (x[1], x[0][1])):
        histories[user].append(movie)
    counts = Counter()
    for h in histories.values():
        counts.update({tuple(h[i:j]) for i in range(len(h)) for j in range(i + 2, len(h) + 1)})
    return {run: n for run, n in counts.items() if n >= min_users}


def found(spark, rows, min_users):
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rated_at bigint")
    return {tuple(r.movies): r.n_users for r in frequent_runs(viewing_histories(ratings), min_users).collect()}


def test_random_histories(spark):
    rng = random.Random(4)
    rows = [(u, rng.randint(1, 9), rng.randint(0, 30)) for u in range(120) for _ in range(rng.randint(1, 12))]
    rows += [(500 + u, m, m) for u in range(7) for m in range(20, 32)] + rows[:50]  # a shared run of twelve, and repeated rows
    assert found(spark, rows, 5) == brute_force(rows, 5)


def test_no_shared_runs(spark):
    assert found(spark, [(1, 1, 0), (1, 2, 1), (2, 1, 0)], 2) == {}
    assert found(spark, [], 2) == {}


def test_whole_table(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    valid = check_ratings(rows).where("status = 'valid'").select("user_id", "movie_id", "rated_at_epoch").collect()
    got = frequent_runs(viewing_histories(check_ratings(rows).where("status = 'valid'")), 5).collect()
    assert {tuple(r.movies): r.n_users for r in got} == brute_force(map(tuple, valid), 5)
