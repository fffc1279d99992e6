"""Trend-to-news workload over stored tables: nearest trend location of a
place, its latest trends, hashtags of matching English tweets, and news
articles that mention those tags.

Matching is equi-joins on lower-cased words: a trend meets only the tweets
that hold its rarest word, and its other words are checked there, so a common
word in a trend never pairs it with every tweet.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillmark.functions.text import words_lower
from quillmark.operators.nearest import nearest_location
from quillmark.session import new_output
from quillmark.sources.tables import read_table

# Newest matching tweets kept per trend.
TWEETS_PER_TREND = 10
# Articles on the first page of results per tag.
ARTICLES_PER_PAGE = 20


def latest_trends(trends: DataFrame) -> DataFrame:
    """One row per topic of each location's latest snapshot (position 0-based)."""
    latest = trends.groupBy("woeid").agg(F.max("as_of").alias("as_of"),
                                         F.max_by("trends", "as_of").alias("trends"))
    return latest.select("woeid", "as_of", F.posexplode("trends").alias("position", "t")).select(
        "woeid", "as_of", F.col("position").cast("int"), F.col("t.name").alias("name"),
        F.col("t.query").alias("query"), F.col("t.tweet_volume").alias("tweet_volume"))


def query_terms(query: Column) -> Column:
    """The distinct words of a URL-encoded query, in order."""
    decoded = F.coalesce(F.try_url_decode(F.regexp_replace(query, r"\+", " ")), query)
    return F.array_sort(F.array_distinct(words_lower(decoded)))


def trend_terms(trends: DataFrame) -> DataFrame:
    """(woeid, name, terms): distinct words of each decoded query; trends without any are left out."""
    return trends.select("woeid", "name", query_terms(F.col("query")).alias("terms")).where(F.size("terms") > 0)


def english_tweets(tweets: DataFrame) -> DataFrame:
    """Distinct English tweets (repeated rows of an id are copies)."""
    return tweets.where(F.col("lang") == "en").dropDuplicates(["tweet_id"])


def matching_tweets(terms: DataFrame, tweets: DataFrame) -> DataFrame:
    """(terms, tweet_id, created_at): every English tweet that holds all of ``terms``, for each distinct array."""
    posts = english_tweets(tweets).select("tweet_id", "created_at", F.array_distinct(words_lower(F.col("text"))).alias("words"))
    words = posts.select("tweet_id", F.explode("words").alias("term"))
    spread = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"))
    rarest = (terms.select("terms", F.explode("terms").alias("term")).distinct().join(spread, "term")
              .groupBy("terms").agg(F.min_by("term", F.struct("n_posts", "term")).alias("term")))
    return (rarest.join(words, "term").join(posts, "tweet_id").where(F.size(F.array_except("terms", "words")) == 0)
            .select("terms", "tweet_id", "created_at"))


def trend_tweets(trends: DataFrame, tweets: DataFrame, k: int = TWEETS_PER_TREND) -> DataFrame:
    """(woeid, name, tweet_id, created_at): the k newest English tweets holding
    every term of a trend, per (woeid, trend name)."""
    terms = trend_terms(trends)
    newest = Window.partitionBy("terms").orderBy(F.desc("created_at"), F.desc("tweet_id"))
    found = matching_tweets(terms, tweets).withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= k).drop("_r")
    # Topics of one name may differ in their terms, so their tweets are ranked together once more.
    hits = terms.join(found, "terms").select("woeid", "name", "tweet_id", "created_at").distinct()
    w = Window.partitionBy("woeid", "name").orderBy(F.desc("created_at"), F.desc("tweet_id"))
    return hits.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def tweet_tags(tweets: DataFrame) -> DataFrame:
    """(tweet_id, tag): distinct lower-cased non-empty hashtags of each tweet."""
    tags = tweets.select("tweet_id", F.explode(F.col("entities.hashtags")).alias("h"))
    return (tags.select("tweet_id", F.lower(F.col("h.text")).alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct())


def trend_hashtags(trends: DataFrame, tweets: DataFrame) -> DataFrame:
    """(woeid, tag): hashtags of the tweets that match each location's trends."""
    tt = trend_tweets(trends, tweets)
    tags = tweet_tags(english_tweets(tweets))
    return tt.join(tags, "tweet_id").select("woeid", "tag").distinct()


def flatten_articles(pages: DataFrame) -> DataFrame:
    """One row per article entry of every page, with its 0-based position."""
    a = pages.select("page_id", F.posexplode("articles").alias("position", "a"))
    return a.select("page_id", F.col("position").cast("int"), F.col("a.publishedAt").alias("date"),
                    F.col("a.source.name").alias("source"), F.col("a.author").alias("author"),
                    F.col("a.title").alias("title"), F.col("a.description").alias("description"),
                    F.col("a.url").alias("url"))


def article_words(articles: DataFrame) -> DataFrame:
    """(page_id, position, word): distinct lower-cased words of title and description."""
    words = F.array_distinct(F.concat(words_lower(F.col("title")), words_lower(F.col("description"))))
    return articles.select("page_id", "position", F.explode(words).alias("word"))


def match_tags(tags: DataFrame, articles: DataFrame) -> DataFrame:
    """(tag, page_id, position, url) where the tag is a word of the entry's title or description."""
    w = article_words(articles)
    m = w.join(tags.select(F.col("tag").alias("word")).distinct(), "word")
    return m.select(F.col("word").alias("tag"), "page_id", "position").join(
        articles.select("page_id", "position", "url"), ["page_id", "position"])


def drop_repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs exactly once (nulls count as equal). The
    counts are a partially aggregated groupBy, so a hot key is counted from
    per-partition partial counts rather than in a single window task."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return df.join(counts, df[key].eqNullSafe(counts[key]), "left_semi")


def rank_articles(matches: DataFrame, articles: DataFrame, k: int = ARTICLES_PER_PAGE) -> DataFrame:
    """First page of articles per tag, ordered by how often the tag occurs in
    the title (counted twice) and description, then newest first, then url."""
    a = articles.select("page_id", "position", "title", "description", "date", "url")
    j = matches.select("tag", "page_id", "position").join(a, ["page_id", "position"])
    occ_t = F.size(F.filter(words_lower(F.col("title")), lambda x: x == F.col("tag")))
    occ_d = F.size(F.filter(words_lower(F.col("description")), lambda x: x == F.col("tag")))
    scored = j.withColumn("relevance", (2 * occ_t + occ_d).cast("double"))
    w = Window.partitionBy("tag").orderBy(F.desc("relevance"), F.desc_nulls_last("date"), "url", "page_id", "position")
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tag", F.col("rank").cast("int"), "page_id", "position", "url", "title", "relevance"))


# Jobs over the tables.

def nearest_trend_location(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_location(read_table(spark, folder, "places"), read_table(spark, folder, "trend_locations"))


def latest_location_trends(spark: SparkSession, folder: str) -> DataFrame:
    return latest_trends(read_table(spark, folder, "trends"))


def trend_tweet_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return trend_hashtags(latest_trends(read_table(spark, folder, "trends")), read_table(spark, folder, "tweets"))


def flatten_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_articles(read_table(spark, folder, "news_pages"))


def tag_articles(spark: SparkSession, folder: str) -> DataFrame:
    tags = trend_tweet_hashtags(spark, folder).select("tag").distinct()
    return match_tags(tags, flatten_news_articles(spark, folder))


def drop_repeated_urls(spark: SparkSession, folder: str) -> DataFrame:
    return drop_repeated(flatten_news_articles(spark, folder), "url")


def rank_tag_articles(spark: SparkSession, folder: str) -> DataFrame:
    articles = flatten_news_articles(spark, folder)
    tags = trend_tweet_hashtags(spark, folder).select("tag").distinct()
    return rank_articles(match_tags(tags, articles), articles)


def distinct_tweet_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-cased hashtags of English tweets with their tweet counts."""
    tags = tweet_tags(english_tweets(read_table(spark, folder, "tweets")))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_tweets"))


def news_snapshot(spark: SparkSession, folder: str, place_id: int | None = None) -> DataFrame:
    """Articles mentioning the trend tags nearest a place, unrepeated URLs only."""
    places = read_table(spark, folder, "places")
    if place_id is None:
        # Default: the first place whose nearest location has trends.
        with_trends = read_table(spark, folder, "trends").select("woeid").distinct()
        first = (nearest_location(places, read_table(spark, folder, "trend_locations"))
                 .join(with_trends, "woeid", "left_semi").agg(F.min("place_id")).first()[0])
        place_id = first if first is not None else -1
    near = nearest_location(places.where(F.col("place_id") == place_id),
                            read_table(spark, folder, "trend_locations")).select("woeid")
    trends = latest_trends(read_table(spark, folder, "trends")).join(near, "woeid", "left_semi")
    tags = trend_hashtags(trends, read_table(spark, folder, "tweets")).select("tag").distinct()
    articles = flatten_news_articles(spark, folder)
    cands = match_tags(tags, articles).join(articles.drop("url"), ["page_id", "position"])
    kept = drop_repeated(cands, "url")
    return kept.select("date", "source", "author", "title", "description", "url")


def trend_news_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The snapshot, also written as a dated CSV into ``out_dir`` (a new shared folder by default)."""
    snapshot = news_snapshot(spark, folder).persist()
    write_snapshot_csv(snapshot, out_dir or new_output(spark, "news"))
    return snapshot


def write_snapshot_csv(df: DataFrame, out_dir: str, run_time: datetime | None = None) -> str:
    """Write the snapshot as CSV with a header under news_<yyyyMMdd_HHmmss>.csv."""
    ts = (run_time or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")
    path = os.path.join(out_dir, f"news_{ts}.csv")
    df.write.option("header", True).option("escape", '"').csv(path)
    return path


# Reference SQL (DuckDB, tables as views by name).
FLATTEN_NEWS_ARTICLES_SQL = """
WITH e AS (SELECT page_id, generate_subscripts(articles, 1) AS i, unnest(articles) AS a FROM news_pages)
SELECT page_id, CAST(i - 1 AS INTEGER) AS position, a.publishedAt AS date, a.source.name AS source,
       a.author AS author, a.title AS title, a.description AS description, a.url AS url
FROM e
"""

DROP_REPEATED_URLS_SQL = """
WITH f AS (""" + FLATTEN_NEWS_ARTICLES_SQL + """)
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY url) AS n FROM f) WHERE n = 1
"""

LATEST_LOCATION_TRENDS_SQL = """
WITH l AS (SELECT DISTINCT ON (woeid) woeid, as_of, trends FROM trends ORDER BY woeid, as_of DESC),
e AS (SELECT woeid, as_of, generate_subscripts(trends, 1) AS i, unnest(trends) AS t FROM l)
SELECT woeid, as_of, CAST(i - 1 AS INTEGER) AS position, t.name AS name, t.query AS query,
       t.tweet_volume AS tweet_volume
FROM e
"""

DISTINCT_TWEET_HASHTAGS_SQL = """
WITH t AS (SELECT DISTINCT ON (tweet_id) tweet_id, entities FROM tweets WHERE lang = 'en'),
h AS (SELECT DISTINCT tweet_id, lower(x.text) AS tag FROM t, unnest(t.entities.hashtags) AS u(x))
SELECT tag, count(*) AS n_tweets FROM h WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

NEAREST_TREND_LOCATION_SQL = """
WITH d AS (
  SELECT p.place_id, l.woeid, l.name,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(l.latitude) - radians(p.latitude)) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(l.latitude))
             * pow(sin((radians(l.longitude) - radians(p.longitude)) / 2), 2)))) AS distance_km
  FROM places p, trend_locations l
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
SELECT place_id, woeid, name, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_km, woeid) = 1
"""
