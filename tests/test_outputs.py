"""Trend matching on hand-made rows, and the files that jobs write beside their result."""

from __future__ import annotations

from datetime import datetime

from quillmark.plans import recipes, sentiment, trends


def test_trends_meet_the_newest_tweets_with_all_their_words(spark):
    topics = spark.createDataFrame([
        (1, "a", "the+Fox"), (1, "b", "%23Owl"), (2, "c", "the%20bear"), (2, "d", ""), (3, "e", "the")], "woeid long, name string, query string")
    texts = {1: "The fox ran", 2: "the dog", 3: "fox only", 4: "#owl at the gate", 5: "THE FOX again", **{i: "the end" for i in range(10, 25)}}
    rows = [(i, datetime(2026, 1, 1 + i), "en", text) for i, text in texts.items()]
    rows += [rows[0], (99, datetime(2026, 6, 1), "fr", "the fox")]
    tweets = spark.createDataFrame(rows, "tweet_id long, created_at timestamp, lang string, text string")
    got = {}
    for r in trends.trend_tweets(topics, tweets).collect():
        got.setdefault(r["name"], []).append(r["tweet_id"])
    assert {k: sorted(v) for k, v in got.items()} == {"a": [1, 5], "b": [4], "e": list(range(15, 25))}


def test_news_snapshot_is_written_as_csv(spark, sf0001, tmp_path):
    rows = trends.trend_news_snapshot(spark, sf0001, str(tmp_path)).collect()
    (path,) = tmp_path.glob("news_????????_??????.csv")
    written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(str(path))
    assert sorted(r["url"] or "" for r in written.collect()) == sorted(r["url"] or "" for r in rows)


def test_model_weights_and_predictions_are_written(spark, sf0001, tmp_path):
    sentiment.sentiment_complement_nb(spark, sf0001, str(tmp_path / "weights"))
    assert spark.read.parquet(str(tmp_path / "weights")).count() > 0
    rows = sentiment.sentiment_train_and_score(spark, sf0001, str(tmp_path / "scored")).collect()
    name = rows[0]["file_name"]
    expected = sorted((r["id"], r["prediction"]) for r in rows if r["file_name"] == name and r["model"] == "logreg")
    path = sentiment.prediction_file_path(str(tmp_path / "scored"), name, "logreg")
    assert sorted(tuple(r) for r in spark.read.option("sep", "\t").csv(path).collect()) == expected


def test_submission_file_passes_its_check(spark, tmp_path):
    path = str(tmp_path / "submission.csv")
    recipes.write_submission(spark.createDataFrame([(1, "x"), (2, "y")], "recipe_id long, cuisine string"), path)
    assert recipes.check_submission(spark, path, 2)["ok"] and not recipes.check_submission(spark, path, 3)["ok"]
