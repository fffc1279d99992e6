"""Author-record jobs: pending work, random batches, authors without
comments, flair labels, baselines, and the per-axis training splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.operators import authors as A
from quillmark.operators.profiles import STYLE_COLUMNS, author_style_profile
from quillmark.operators.scaling import chi2_ranking, minmax_scale, standard_scale, unpivot
from quillmark.operators.sampling import stratified_split, undersample
from quillmark.sources.tables import read_table

BATCH_SEED = 42
SPLIT_SEED = 42
UNDERSAMPLE_SEED = 4343
TEST_SIZE = 0.2


def pending_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors with no earlier result whose comments are indexed."""
    return A.pending_authors(read_table(spark, folder, "authors"))


def random_author_batch(spark: SparkSession, folder: str, collection: str = "users",
                        n: int | None = None, seed: int = BATCH_SEED) -> DataFrame:
    """A seeded random batch of pending authors of one collection."""
    size = n if n is not None else A.BATCH_SIZE[collection]
    return A.random_batch(read_table(spark, folder, "authors"), collection, size, seed)


def authors_without_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Pending authors with no comment in their collections."""
    return A.without_comments(pending_authors(spark, folder), read_table(spark, folder, "comments"))


def flair_axis_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Type code and four 0/1 axis labels from each author's latest flair."""
    return A.flair_labels(read_table(spark, folder, "author_flairs"))


def axis_majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Majority-class accuracy in percent per axis."""
    return A.majority_baseline(flair_axis_labels(spark, folder))


def axis_split(labels: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """(axis, author, label, split): a stratified holdout per axis."""
    long = A.axis_labels_long(labels)
    return stratified_split(long, ["axis"], "label", ["author"], test_size, seed).select(
        "axis", "author", "label", "split")


def profile_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified 20% holdout of labelled authors for each axis."""
    return axis_split(flair_axis_labels(spark, folder))


def balanced_training(split: DataFrame, seed: int = UNDERSAMPLE_SEED) -> DataFrame:
    """Training authors per axis with the larger class shrunk to the smaller."""
    train = split.where(F.col("split") == "train").select("axis", "author", "label")
    return undersample(train, ["axis"], "label", ["author"], seed).select("axis", "author", "label")


def profile_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced training authors per axis."""
    return balanced_training(profile_stratified_split(spark, folder))


def _profile_long(spark: SparkSession, folder: str) -> DataFrame:
    prof = author_style_profile(read_table(spark, folder, "comments"))
    return unpivot(prof, "author", STYLE_COLUMNS)


def profile_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each style-profile feature scaled to mean 0 and population std 1 across authors."""
    return standard_scale(_profile_long(spark, folder), "author")


def profile_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each style-profile feature scaled to [0, 1] across authors."""
    return minmax_scale(_profile_long(spark, folder), "author")


def profile_chi2_ranking(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The best k profile features per axis by chi-squared score."""
    scaled = profile_minmax_scale(spark, folder)
    labels = A.axis_labels_long(flair_axis_labels(spark, folder))
    return chi2_ranking(scaled, labels.join(scaled.select("author").distinct(), "author", "left_semi"), "author", k)


def author_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and declared personality types of users and sampled followers."""
    return A.type_distribution(read_table(spark, folder, "authors"), flair_axis_labels(spark, folder))


# Reference SQL (DuckDB, tables as views by name).
PENDING_AUTHORS_SQL = """
SELECT author_id, name, collection FROM authors
WHERE bm IS NULL AND comments_indexed
"""

FLAIR_AXIS_LABELS_SQL = """
WITH t AS (SELECT author, seen_at, coalesce(flair_text, chr(0)) AS ft FROM author_flairs),
last AS (SELECT author, max(seen_at) AS seen_at FROM t GROUP BY author),
latest AS (SELECT t.author, min(ft) AS lo, max(ft) AS hi FROM t JOIN last USING (author, seen_at) GROUP BY t.author),
codes AS (
  SELECT author, lo, hi,
         list_distinct(list_transform(
           list_filter(regexp_extract_all(lo, '[A-Za-z]+'), lambda w: regexp_full_match(upper(w), '[EI][NS][TF][JP]')),
           lambda w: upper(w))) AS codes
  FROM latest)
SELECT author, codes[1] AS type_code,
       CAST(substr(codes[1], 1, 1) = 'E' AS INTEGER) AS ei, CAST(substr(codes[1], 2, 1) = 'S' AS INTEGER) AS sn,
       CAST(substr(codes[1], 3, 1) = 'T' AS INTEGER) AS tf, CAST(substr(codes[1], 4, 1) = 'J' AS INTEGER) AS jp
FROM codes WHERE lo = hi AND lo <> chr(0) AND len(codes) = 1
"""

AXIS_MAJORITY_BASELINE_SQL = """
WITH l AS (""" + FLAIR_AXIS_LABELS_SQL + """),
long AS (
  SELECT 'EI' AS axis, ei AS label FROM l UNION ALL SELECT 'SN', sn FROM l
  UNION ALL SELECT 'TF', tf FROM l UNION ALL SELECT 'JP', jp FROM l)
SELECT axis, count(*) AS n_authors, sum(label) AS n_class1,
       100.0 * greatest(sum(label), count(*) - sum(label)) / count(*) AS baseline_pct
FROM long GROUP BY axis
"""

AUTHOR_TYPE_DISTRIBUTION_SQL = """
WITH l AS (""" + FLAIR_AXIS_LABELS_SQL + """),
a AS (
  SELECT collection, type_code AS declared,
         CASE WHEN json_valid(bm) AND json_type(bm, '$.overall.type') = 'VARCHAR' THEN json_extract_string(bm, '$.overall.type') END AS predicted
  FROM authors LEFT JOIN l ON l.author = authors.name),
c AS (
  SELECT collection, type_code, sum(p)::BIGINT AS n_predicted, sum(d)::BIGINT AS n_declared, sum(b)::BIGINT AS n_agree FROM (
    SELECT collection, predicted AS type_code, 1 AS p, 0 AS d, coalesce(predicted = declared, false)::INT AS b FROM a
    UNION ALL SELECT collection, declared, 0, 1, 0 FROM a)
  WHERE type_code IS NOT NULL GROUP BY collection, type_code)
SELECT *, n_predicted / nullif(sum(n_predicted) OVER (PARTITION BY collection), 0) AS predicted_share,
       n_declared / nullif(sum(n_declared) OVER (PARTITION BY collection), 0) AS declared_share
FROM c
"""
