"""Topic sentiment and refitted trials on hand-made rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from quillmark.plans.topic_sentiment import topic_sentiment

LINES = [("f", i, str(i), label, text) for i, (label, text) in enumerate([
    ("positive", "great lovely"), ("positive", "lovely day"), ("negative", "awful bad"), ("negative", "bad day")])]
LINE_SCHEMA = "file_name string, line_no long, id string, sentiment string, text string"


def test_topics_count_their_labelled_tweets(spark):
    topics = spark.createDataFrame([
        (1, 0, "Fox", "%23Fox"), (2, 3, "FOX", "fox+FOX"), (1, 1, "owl", "owl"), (1, 2, "", ""), (1, 3, "none", None), (1, 4, "fox den", "den%20fox")],
        "woeid long, position int, name string, query string")
    # Made-up tweets: two copies of one, one in French, one without any known word.
    rows = [(1, "en", "lovely fox"), (1, "en", "lovely fox"), (2, "en", "bad fox den"), (3, "en", "FOX zzz"), (4, "fr", "bad fox"), (5, "en", "great day"), (6, "en", "#fox great lovely")]
    tweets = spark.createDataFrame([(i, datetime(2026, 1, i), lang, text) for i, lang, text in rows], "tweet_id long, created_at timestamp, lang string, text string")
    got = {(r["woeid"], r["position"]): tuple(r)[3:] for r in topic_sentiment(topics, tweets, spark.createDataFrame(LINES, LINE_SCHEMA)).collect()}
    fox = (4, 2, 1, pytest.approx(2 / 3))
    assert got == {(1, 0): fox, (2, 3): fox, (1, 1): (0, 0, 0, None), (1, 2): (0, 0, 0, None), (1, 3): (0, 0, 0, None), (1, 4): (1, 0, 1, 0.0)}
