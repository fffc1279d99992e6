"""How people feel about trending topics: the tweets of each topic, labelled by
the Complement naive Bayes sentiment model.

Topics with the same words share one search, and a tweet is labelled once,
however many topics it matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.text import clean_social_text
from quillmark.operators import naive_bayes as NB
from quillmark.operators.terms import doc_term_presence
from quillmark.plans.sentiment import COMPLEMENT_ALPHA, KEYS, _presence, corpus
from quillmark.plans.trends import english_tweets, latest_trends, matching_tweets, query_terms
from quillmark.session import saved
from quillmark.sources.tables import read_table


def label_tweets(tweets: DataFrame, labelled: DataFrame) -> DataFrame:
    """(tweet_id, prediction) of the tweets that hold a word of the ``labelled`` lines."""
    counts = NB.count_terms(_presence(labelled, None), labelled.select(*KEYS, "sentiment"), KEYS, "sentiment")
    cleaned = tweets.select("tweet_id", clean_social_text(F.col("text")).alias("text"))
    known = saved(doc_term_presence(cleaned, ["tweet_id"], "text").join(counts.vocab.select("term"), "term", "left_semi"))
    found = NB.predict_grid(counts, known.select("tweet_id").distinct(), known, ["tweet_id"], "complement", [COMPLEMENT_ALPHA])
    return found.select("tweet_id", "prediction")


def topic_sentiment(topics: DataFrame, tweets: DataFrame, labelled: DataFrame) -> DataFrame:
    """Matching, positive and negative tweets of each topic (woeid, position, name, query), also of those without any."""
    topics = topics.select("woeid", "position", "name", query_terms(F.col("query")).alias("terms"))
    matches = saved(matching_tweets(topics, tweets).select("terms", "tweet_id"))
    texts = english_tweets(tweets).join(matches.select("tweet_id").distinct(), "tweet_id", "left_semi")
    counts = matches.join(label_tweets(texts, labelled), "tweet_id", "left").groupBy("terms").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.count_if(F.col("prediction") == "positive").alias("n_positive"),
        F.count_if(F.col("prediction") == "negative").alias("n_negative"))
    found = topics.join(counts, "terms", "left").fillna(0, ["n_tweets", "n_positive", "n_negative"])
    share = F.try_divide(F.col("n_positive").cast("double"), F.col("n_positive") + F.col("n_negative"))
    return found.select("woeid", "position", "name", "n_tweets", "n_positive", "n_negative", share.alias("positive_share"))


def trend_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of all English tweets about each topic of every location's latest trends."""
    return topic_sentiment(latest_trends(read_table(spark, folder, "trends")), read_table(spark, folder, "tweets"), corpus(spark, folder))
