"""Current ratings and chat alerts: order of arrival, repeats and restarts change nothing."""

import datetime as dt
import itertools

import pytest

from tessera.sources.schemas import CHATLOGS, RATINGS
from tessera.streaming import chats, ratings


def _land(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


RATING_FILES = [[(1, 10, 5, 100), (1, 10, 2, 300), (2, 10, 4, 50)], [(1, 10, 4, 300), (1, 10, 3, 200), (1, 10, 9, 900)], [(2, 10, None, 999), (2, 10, 1, None), (3, 99, 1, 1)]]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_latest_rating_in_any_order(spark, tmp_path, order):
    args = (spark, str(tmp_path / "landing"), str(tmp_path / "updates"), str(tmp_path / "checkpoint"))
    for i in [*order, order[0]]:  # the first file comes again
        _land(spark, args[1], RATING_FILES[i], RATINGS)
        ratings.follow_ratings(*args, files_per_trigger=1).awaitTermination()
    want = [(1, 10, 4, dt.datetime(1970, 1, 1, 0, 5)), (2, 10, 4, dt.datetime(1970, 1, 1, 0, 0, 50)), (3, 99, 1, dt.datetime(1970, 1, 1, 0, 0, 1))]
    assert sorted(map(tuple, ratings.read_current_ratings(spark, args[2]).collect())) == want


def test_updates_go_on_after_compaction(spark, tmp_path):
    land, ck = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    _land(spark, land, RATING_FILES[0], RATINGS)
    ratings.follow_ratings(spark, land, str(tmp_path / "a"), ck).awaitTermination()
    assert ratings.compact_updates(spark, str(tmp_path / "a"), str(tmp_path / "b")).count() == 2
    _land(spark, land, RATING_FILES[1], RATINGS)
    ratings.follow_ratings(spark, land, str(tmp_path / "b"), ck).awaitTermination()
    found = {r.user_id: r.rating for r in ratings.read_current_ratings(spark, str(tmp_path / "b")).collect()}
    assert found == {1: 4, 2: 4}
    assert ratings.read_current_ratings(spark, str(tmp_path / "none")).count() == 0


# Made-up chats: (conversation, messages as sender and second).
CHATS = [[("1", [("customer", 0), ("customer", 59), ("agent", 61)]), ("2", [("customer", 30), ("customer", 30), ("customer", 200)])],
         [("1", [("customer", 400)]), ("3", None), ("3", []), ("3", [("customer", None), ("agent", 5), ("Agent", 70), ("customer", 60)])],
         [("2", [("agent", 90)]), ("2", [("agent", 199)]), ("1", [("customer", 0), ("customer", 59), ("agent", 61)])]]
OPEN = {("1", 0), ("1", 400), ("2", 200), ("3", 60)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_alerts_in_any_order(spark, tmp_path, order):
    start = dt.datetime(2020, 1, 1)
    at = lambda s: None if s is None else start + dt.timedelta(seconds=s)
    args = (spark, str(tmp_path / "landing"), str(tmp_path / "reports"), str(tmp_path / "checkpoint"))
    alerts = lambda: [(r.conversation_id, (r.asked_at - start).total_seconds()) for r in chats.read_alerts(spark, args[2]).collect()]
    assert alerts() == []
    for i in order:
        rows = [(c, 1, "a", None, None, start, None if said is None else [(k, who, at(s), "x") for k, (who, s) in enumerate(said)]) for c, said in CHATS[i]]
        _land(spark, args[1], rows, CHATLOGS)
        chats.watch_questions(*args, files_per_trigger=1).awaitTermination()
        if i == order[0] == 0:
            assert ("2", 30) in alerts()  # withdrawn when the reply arrives
    found = alerts()
    assert set(found) == OPEN and len(found) == len(OPEN)
