"""Sentiment workload: parse labelled and unlabelled line files, clean text,
encode word presence, fit naive Bayes and logistic models, tune, predict.

Rows are keyed by (file_name, line_no) throughout, so predictions travel
with their ids and never depend on row position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.text import clean_social_text
from quillmark.operators import naive_bayes as NB
from quillmark.operators.logistic import LogisticSetting, fit_logistic, presence_features, term_places
from quillmark.operators.margins import margin_data, margins
from quillmark.operators.sampling import holdout_split, sample_exact
from quillmark.operators.terms import doc_term_presence, english_stop_words
from quillmark.session import new_output
from quillmark.sources.lines import parse_delimited_corpus, parse_id_text
from quillmark.sources.tables import read_table

KEYS = ["file_name", "line_no"]
# Final model settings.
LOGREG_C = 100.0
BERNOULLI_ALPHA = 6.0
COMPLEMENT_ALPHA = 8.6
# Seeds: the sample and the split use different seeds so that they are independent.
SAMPLE_SEED = 42
SPLIT_SEED = 4242
# Smoothing grid of the naive Bayes searches: 0.1, 0.6, ..., 9.6.
NB_ALPHAS = [round(0.1 + 0.5 * i, 1) for i in range(20)]


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return parse_delimited_corpus(read_table(spark, folder, "text_lines"))[0]


def scoring(spark: SparkSession, folder: str) -> DataFrame:
    return parse_id_text(read_table(spark, folder, "text_lines"))[0]


def parse_sentiment_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """id, label and text of every well-formed labelled line."""
    return corpus(spark, folder)


def parse_scoring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """id and text of every unlabelled line holding a tab."""
    return scoring(spark, folder)


def sentiment_corpus_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the labelled files that are not id, label and text."""
    return parse_delimited_corpus(read_table(spark, folder, "text_lines"))[1]


def scoring_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the unlabelled files that hold no tab."""
    return parse_id_text(read_table(spark, folder, "text_lines"))[1]


def clean_sentiment_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of labelled and unlabelled rows."""
    rows = corpus(spark, folder).select(*KEYS, "id", "text").unionByName(
        scoring(spark, folder).select(*KEYS, "id", "text"))
    return rows.select(*KEYS, "id", clean_social_text(F.col("text")).alias("text_clean"))


def _presence(rows: DataFrame, stop_words, max_n: int = 1) -> DataFrame:
    cleaned = rows.select(*KEYS, clean_social_text(F.col("text")).alias("tc"))
    return doc_term_presence(cleaned, KEYS, "tc", stop_words, max_n)


def binary_terms(train: DataFrame, others: DataFrame | None, stop_words=None, max_n: int = 1) -> DataFrame:
    """Distinct (file_name, line_no, term) of training and other rows, over
    the vocabulary of the training rows."""
    tr = _presence(train, stop_words, max_n)
    if others is None:
        return tr
    vocab = tr.select("term").distinct()
    ot = _presence(others, stop_words, max_n).join(vocab, "term", "left_semi")
    return tr.unionByName(ot.select(*KEYS, "term"))


def sentiment_binary_terms(spark: SparkSession, folder: str, stop_words=None) -> DataFrame:
    """Word presence of labelled and unlabelled rows over the labelled vocabulary."""
    return binary_terms(corpus(spark, folder), scoring(spark, folder), stop_words)


def sample_corpus_fraction(spark: SparkSession, folder: str, frac: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly round(frac * N) labelled rows, drawn by seeded hash."""
    return sample_exact(corpus(spark, folder), KEYS, frac, seed)


def sentiment_holdout_split(spark: SparkSession, folder: str, train_size: float = 0.9,
                            seed: int = SPLIT_SEED) -> DataFrame:
    """'train' or 'test' for each labelled row; floor(train_size * N) are 'train'."""
    return holdout_split(corpus(spark, folder).select(*KEYS), KEYS, train_size, seed).select(*KEYS, "split")


def _nb_predict(train: DataFrame, score_rows: DataFrame, kind: str, alpha: float, fit_prior: bool,
                stop_words=None, max_n: int = 1, model_path: str | None = None) -> DataFrame:
    train_terms = _presence(train, stop_words, max_n)
    counts = NB.count_terms(train_terms, train.select(*KEYS, "sentiment"), KEYS, "sentiment")
    if model_path:
        NB.model_table(counts, kind, alpha).write.parquet(model_path)
    score_terms = _presence(score_rows, stop_words, max_n)
    preds = NB.predict_grid(counts, score_rows.select(*KEYS), score_terms, KEYS, kind, [alpha], [fit_prior])
    return score_rows.select(*KEYS, "id").join(preds.select(*KEYS, "prediction"), KEYS)


def sentiment_bernoulli_nb(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Bernoulli NB (alpha 6.0, uniform prior) fitted on all labelled rows; its
    term weights are saved to ``model_path`` (a new shared folder by default)."""
    return _nb_predict(corpus(spark, folder), scoring(spark, folder), "bernoulli", BERNOULLI_ALPHA, False,
                       model_path=model_path or new_output(spark, "bernoulli_nb"))


def sentiment_complement_nb(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Complement NB (alpha 8.6, no normalisation) fitted on all labelled rows; its
    term weights are saved to ``model_path`` (a new shared folder by default)."""
    return _nb_predict(corpus(spark, folder), scoring(spark, folder), "complement", COMPLEMENT_ALPHA, True,
                       model_path=model_path or new_output(spark, "complement_nb"))


def predict_logistic(train: DataFrame, rows: DataFrame, settings: list[LogisticSetting], stop_words=None) -> tuple[DataFrame, list[str]]:
    """(file_name, line_no, margins) of ``rows``: the log-odds of the alphabetically last
    label under each setting, fitted on ``train``; and the labels in order."""
    labels = sorted(r[0] for r in train.select("sentiment").distinct().collect())
    terms = _presence(train, stop_words)
    places, size = term_places(terms)
    side = (F.col("sentiment") == labels[-1]).cast("int").alias("class")
    data = margin_data(presence_features(train.select(*KEYS, side), terms, KEYS, places), size, [1.0, 1.0])
    models = fit_logistic(data, settings)
    data.release()
    found = presence_features(rows.select(*KEYS), _presence(rows, stop_words), KEYS, places)
    return found.select(*KEYS, margins(rows.sparkSession, F.col("at"), F.col("value"), models).alias("margins")), labels


def _logistic_labels(train: DataFrame, rows: DataFrame, setting: LogisticSetting, stop_words=None) -> DataFrame:
    """(file_name, line_no, probability, prediction) of ``rows`` under one setting."""
    found, labels = predict_logistic(train, rows, [setting], stop_words)
    likely = found.select(*KEYS, (1 / (1 + F.exp(-F.col("margins")[0]))).alias("probability"))
    return likely.withColumn("prediction", F.when(F.col("probability") >= 0.5, labels[-1]).otherwise(labels[0]))


def sentiment_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 100) on binary presence; probability of the
    alphabetically last label and the predicted label per unlabelled line."""
    rows = scoring(spark, folder)
    found = _logistic_labels(corpus(spark, folder), rows, LogisticSetting(LOGREG_C))
    return rows.select(*KEYS, "id").join(found, KEYS)


MODELS = ["logreg", "bernoulli_nb", "complement_nb"]


def _predict_all(train: DataFrame, rows: DataFrame, stop_words) -> DataFrame:
    """Predictions of the three final models for ``rows``."""
    p_lr = _logistic_labels(train, rows, LogisticSetting(LOGREG_C), stop_words).select(
        *KEYS, F.lit("logreg").alias("model"), "prediction")
    p_b = _nb_predict(train, rows, "bernoulli", BERNOULLI_ALPHA, False, stop_words).select(
        *KEYS, F.lit("bernoulli_nb").alias("model"), "prediction")
    p_c = _nb_predict(train, rows, "complement", COMPLEMENT_ALPHA, True, stop_words).select(
        *KEYS, F.lit("complement_nb").alias("model"), "prediction")
    return p_lr.unionByName(p_b).unionByName(p_c)


def sentiment_holdout_report(spark: SparkSession, folder: str, train_size: float = 0.9,
                             seed: int = SPLIT_SEED) -> DataFrame:
    """Holdout accuracy of each final model next to the holdout's majority share."""
    rows = corpus(spark, folder)
    split = holdout_split(rows, KEYS, train_size, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    preds = _predict_all(train, test, english_stop_words())
    scored = preds.join(test.select(*KEYS, "sentiment"), KEYS)
    acc = scored.groupBy("model").agg(F.avg((F.col("prediction") == F.col("sentiment")).cast("double"))
                                      .alias("accuracy"), F.count(F.lit(1)).alias("n_test"))
    major = test.groupBy("sentiment").count().agg(F.max("count").alias("m"), F.sum("count").alias("n")).first()
    share = float(major["m"]) / float(major["n"]) if major["n"] else 0.0
    return acc.select("model", F.lit(train.count()).cast("bigint").alias("n_train"), "n_test", "accuracy",
                      F.lit(share).alias("majority_share"))


def sentiment_train_and_score(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the three models, fitted on all labelled rows with English
    stop words removed, for every line of both unlabelled files; also written as
    tab-separated files into ``out_dir`` (a new shared folder by default)."""
    rows = scoring(spark, folder)
    preds = _predict_all(corpus(spark, folder), rows, english_stop_words())
    scored = rows.select(*KEYS, "id").join(preds, KEYS).select("file_name", "model", "line_no", "id", "prediction").persist()
    write_prediction_files(scored, out_dir or new_output(spark, "predictions"))
    return scored


def write_prediction_files(predictions: DataFrame, out_dir: str) -> None:
    """One tab-separated file per (input file, model), in line order: id and prediction, no
    header. One task streams a file's rows to disk and never holds them all."""
    (predictions.repartition("file_name", "model").sortWithinPartitions("file_name", "model", "line_no")
     .select("file_name", "model", "id", "prediction").write.partitionBy("file_name", "model")
     .option("sep", "\t").option("header", False).option("quote", "\u0000").csv(out_dir))


def prediction_file_path(out_dir: str, file_name: str, model: str) -> str:
    return os.path.join(out_dir, f"file_name={file_name}", f"model={model}")


# Reference SQL (DuckDB, tables as views by name).
PARSE_SCORING_LINES_SQL = """
SELECT file_name, line_no, substr(line, 1, strpos(line, chr(9)) - 1) AS id,
       substr(line, strpos(line, chr(9)) + 1) AS text
FROM text_lines WHERE starts_with(file_name, 'unlabelled_') AND strpos(line, chr(9)) > 0
"""

PARSE_SENTIMENT_CORPUS_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM text_lines
           WHERE starts_with(file_name, 'labelled_')),
p AS (SELECT *, strpos(line, '&&&') AS p1 FROM l WHERE NOT regexp_full_match(line, '\\s*')),
q AS (SELECT *, substr(line, p1 + 3) AS rest FROM p WHERE p1 > 0),
r AS (SELECT *, strpos(rest, '&&&') AS p2 FROM q)
SELECT file_name, line_no, substr(line, 1, p1 - 1) AS id, substr(rest, 1, p2 - 1) AS sentiment,
       substr(rest, p2 + 3) AS text
FROM r WHERE p2 > 0
"""

SENTIMENT_HOLDOUT_SPLIT_SQL = """
WITH c AS (""" + PARSE_SENTIMENT_CORPUS_SQL + """),
h AS (SELECT file_name, line_no,
             ('0x' || substr(md5('4242:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT AS h
      FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY h, file_name, line_no) AS rk, count(*) OVER () AS n FROM h)
SELECT file_name, line_no, CASE WHEN rk <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""
