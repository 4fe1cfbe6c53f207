"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from tessera.plans import chats, genres, mail, ratings


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_prunes_pushes_and_cuts_before_broadcast(spark, tables_dir):
    plan = plan_of(ratings.top_movies_by_count(spark, tables_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    assert "GreaterThanOrEqual(rating,1)" in plan and "LessThanOrEqual(rating,5)" in plan
    assert "partial_count" in plan                       # map-side partial aggregation
    assert "TakeOrderedAndProject" in plan               # bounded top-k, no global sort
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan


def test_genre_ranking_aggregates_ratings_before_the_genre_join(spark, tables_dir):
    plan = plan_of(genres.top_genres_by_mean_rating(spark, tables_dir))
    tree = plan.split("\n\n")[0]                     # the operator tree, parents first
    below_join = tree[tree.index("Join Inner"):]
    assert "HashAggregate" in below_join                # ratings reduced per movie under the join
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan


def test_chat_filters_reach_the_scan(spark, tables_dir):
    plan = plan_of(chats.device_conversation_join(spark, tables_dir))
    assert "EqualTo(category,Device)" in plan and "LessThan(account_num,1000)" in plan


def test_text_pipeline_has_no_python_udf(spark, tables_dir):
    plan = plan_of(mail.bag_of_words(spark, tables_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
