"""Loaders and aggregates on the odd tables: nulls, repeated rows, repeated and conflicting keys."""

import os

import pytest

from conftest import assert_same_rows, data_dir, duck_over
from tessera.plans import baskets, campaign, chats, genres, lines, mail, points, ratings

ODD = data_dir("odd")

CASES = {
    "load_ratings": (ratings.load_ratings, ratings.LOAD_RATINGS_SQL),
    "rating_quarantine": (ratings.rating_quarantine, ratings.RATING_QUARANTINE_SQL),
    "rating_totals": (ratings.rating_totals, ratings.RATING_TOTALS_SQL),
    "top_movies_by_count": (ratings.top_movies_by_count, ratings.TOP_MOVIES_BY_COUNT_SQL),
    "movie_count_ranking": (ratings.movie_count_ranking, ratings.MOVIE_COUNT_RANKING_SQL),
    "ratings_with_titles": (ratings.ratings_with_titles, ratings.RATINGS_WITH_TITLES_SQL),
    "genre_table": (genres.genre_table, genres.GENRE_TABLE_SQL),
    "top_genres_by_mean_rating": (genres.top_genres_by_mean_rating, genres.TOP_GENRES_BY_MEAN_RATING_SQL),
    "load_chatlogs": (chats.load_chatlogs, chats.LOAD_CHATLOGS_SQL),
    "device_conversation_join": (chats.device_conversation_join, chats.DEVICE_CONVERSATION_JOIN_SQL),
    "line_word_counts": (lines.line_word_counts, lines.LINE_WORD_COUNTS_SQL),
    "load_mail_labels": (mail.load_mail_labels, mail.LOAD_MAIL_LABELS_SQL),
    "mail_label_quarantine": (mail.mail_label_quarantine, mail.MAIL_LABEL_QUARANTINE_SQL),
    "spam_classifier": (mail.spam_classifier, mail.SPAM_CLASSIFIER_SQL),
    "load_campaign_calls": (campaign.load_campaign_calls, campaign.LOAD_CAMPAIGN_CALLS_SQL),
    "campaign_points": (campaign.campaign_points, campaign.CAMPAIGN_POINTS_SQL),
    "campaign_naive_bayes_predictions": (campaign.campaign_naive_bayes_predictions,
                                         campaign.CAMPAIGN_NAIVE_BAYES_PREDICTIONS_SQL),
    "load_points": (points.load_points, points.LOAD_POINTS_SQL),
    "point_quarantine": (points.point_quarantine, points.POINT_QUARANTINE_SQL),
    "load_baskets": (baskets.load_baskets, baskets.LOAD_BASKETS_SQL),
    "rank_itemsets": (baskets.rank_itemsets, baskets.RANK_ITEMSETS_SQL),
}


@pytest.fixture(scope="module")
def odd_duck():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables next to the scale folders")
    return duck_over(ODD)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_matches_sql(name, spark, odd_duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, ODD), odd_duck, sql)
