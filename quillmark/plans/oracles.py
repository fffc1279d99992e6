"""Reference SQL of the queries that SQL can state, by query name.

Each statement is DuckDB SQL over the input tables registered as views
under their table names; tests compare it with the DataFrame job.
"""

from __future__ import annotations

from quillmark.plans import authors, profiles, recipes, sentiment, trends

ORACLE_SQL = {
    "pending_authors": authors.PENDING_AUTHORS_SQL,
    "flair_axis_labels": authors.FLAIR_AXIS_LABELS_SQL,
    "axis_majority_baseline": authors.AXIS_MAJORITY_BASELINE_SQL,
    "author_type_distribution": authors.AUTHOR_TYPE_DISTRIBUTION_SQL,
    "recipe_min_ingredients": recipes.RECIPE_MIN_INGREDIENTS_SQL,
    "cuisine_label_codes": recipes.CUISINE_LABEL_CODES_SQL,
    "cuisine_class_weights": recipes.CUISINE_CLASS_WEIGHTS_SQL,
    "flatten_news_articles": trends.FLATTEN_NEWS_ARTICLES_SQL,
    "drop_repeated_urls": trends.DROP_REPEATED_URLS_SQL,
    "latest_location_trends": trends.LATEST_LOCATION_TRENDS_SQL,
    "distinct_tweet_hashtags": trends.DISTINCT_TWEET_HASHTAGS_SQL,
    "nearest_trend_location": trends.NEAREST_TREND_LOCATION_SQL,
    "capped_listing_comments": profiles.CAPPED_LISTING_COMMENTS_SQL,
    "concat_author_posts": profiles.CONCAT_AUTHOR_POSTS_SQL,
    "parse_scoring_lines": sentiment.PARSE_SCORING_LINES_SQL,
    "parse_sentiment_corpus": sentiment.PARSE_SENTIMENT_CORPUS_SQL,
    "sentiment_holdout_split": sentiment.SENTIMENT_HOLDOUT_SPLIT_SQL,
}
