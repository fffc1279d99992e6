"""Jobs over the comments table: per-comment markers and author profiles.

Each job takes a session and the folder holding the input tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillmark.functions.text import POST_COUNTS
from quillmark.operators import profiles as P
from quillmark.sources.tables import read_table


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comments")


def comment_post_features(spark: SparkSession, folder: str) -> DataFrame:
    """Marker counts of every distinct (comment_id, collection)."""
    df = P.comment_features(_comments(spark, folder))
    return df.select("comment_id", "collection", "author", *POST_COUNTS[:9], "emoticon_count",
                     "dots_count", "n_action", "n_caps", "n_caps_char", "n_word", "n_char",
                     "raw_char", "raw_word")


def author_style_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Style profile per author over all their distinct comments."""
    return P.author_style_profile(_comments(spark, folder))


def author_web_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The nine web-marker rates per author."""
    return P.author_web_profile(_comments(spark, folder))


def capped_listing_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's first 99 comments per collection."""
    return P.capped_comments(_comments(spark, folder))


def author_listing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles per author and listing over capped comments, plus 'overall'."""
    capped = P.capped_comments(_comments(spark, folder), collections=P.LISTINGS)
    return P.listing_rollup(capped)


def concat_author_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's posts in posting order as one text."""
    return P.concat_posts(_comments(spark, folder))


def running_author_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals and rates after each post of each author."""
    return P.running_rates(_comments(spark, folder))


def post_file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Style profile of each one-post-per-line file."""
    return P.post_file_profiles(read_table(spark, folder, "text_lines"))


def approx_author_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median post lengths per author."""
    return P.approx_medians(_comments(spark, folder))


# Reference SQL (DuckDB, tables as views by name).
CAPPED_LISTING_COMMENTS_SQL = """
SELECT comment_id, collection, author, text_body, created_at, seq FROM (
  SELECT DISTINCT comment_id, collection, author, text_body, created_at,
         dense_rank() OVER (PARTITION BY author, collection ORDER BY created_at, comment_id) AS seq
  FROM comments WHERE author IS NOT NULL)
WHERE seq <= 99
"""

CONCAT_AUTHOR_POSTS_SQL = """
WITH p AS (SELECT DISTINCT author, comment_id, created_at, coalesce(text_body, '') AS t
           FROM comments WHERE author IS NOT NULL)
SELECT author, count(*) AS n_posts, string_agg(t, ' ' ORDER BY created_at, comment_id) AS text
FROM p GROUP BY author
"""
