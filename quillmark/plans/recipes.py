"""Recipe cuisine workload: normalise ingredients, weight them by TF-IDF,
encode cuisines, and fit one-vs-rest (RBF, approximated) and one-vs-one
(linear) margin classifiers.
"""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.text import TERM_RE
from quillmark.operators import recipes as R
from quillmark.operators.margins import MarginData, fit_margins, margin_data, margins, vote
from quillmark.operators.metrics import classification_report, validate_submission
from quillmark.operators.sampling import folds, stratified_split
from quillmark.operators.terms import tfidf_weights
from quillmark.session import new_output, saved
from quillmark.sources.tables import read_table

KEY = "recipe_id"
# One-vs-rest RBF model settings.
RBF_C = 80.0
RBF_GAMMA = 1.7
N_LANDMARKS = 256
LANDMARK_SEED = 7
# One-vs-one linear model settings, as logged: degree-1 polynomial kernel.
OVO_C = 6.0
OVO_GAMMA = 1.68
OVO_TOL = 0.01
FOLD_SEED = 42
RBF_TOL = 0.001


def _recipes(spark, folder):
    return read_table(spark, folder, "recipes")


def recipe_min_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled recipes with at least two ingredient entries."""
    r = _recipes(spark, folder).select(KEY, "cuisine", F.coalesce(F.size("ingredients"), F.lit(0))
                                       .cast("int").alias("num_ingredients"))
    return r.where(F.col("cuisine").isNotNull() & (F.col("num_ingredients") >= 2))


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    ing = _recipes(spark, folder).select(KEY, F.when(F.col("ingredients").isNull(), F.array().cast("array<string>"))
                                         .otherwise(F.col("ingredients")).alias("ingredients"))
    return R.normalize_ingredients(ing, read_table(spark, folder, "lexicon"))


def normalize_recipe_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised, lemmatised word string per recipe."""
    return normalized(spark, folder)


def term_counts(texts: DataFrame) -> DataFrame:
    """(recipe_id, term, count) of runs of two or more word characters."""
    t = texts.select(KEY, F.explode(F.regexp_extract_all("text", F.lit(TERM_RE), 0)).alias("term"))
    return t.groupBy(KEY, "term").agg(F.count(F.lit(1)).alias("count"))


def fit_tfidf(counts: DataFrame, fit_keys: DataFrame, sublinear: bool, smooth: bool, norm: str,
              max_df: float = 1.0) -> DataFrame:
    """TF-IDF of every recipe, with document frequencies and the ``max_df``
    cut fitted on ``fit_keys`` recipes only."""
    n = fit_keys.count()
    df = (counts.join(fit_keys.select(KEY), KEY, "left_semi").groupBy("term")
          .agg(F.count(F.lit(1)).alias("df")))
    vocab = df.where(F.col("df") <= max_df * n)
    return tfidf_weights(counts, KEY, vocab, n, sublinear=sublinear, smooth=smooth, norm=norm)


def recipe_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Sublinear, unsmoothed, L1 TF-IDF with terms in over 65% of labelled recipes dropped."""
    counts = term_counts(normalized(spark, folder))
    labelled = _recipes(spark, folder).where(F.col("cuisine").isNotNull()).select(KEY)
    return fit_tfidf(counts, labelled, sublinear=True, smooth=False, norm="l1", max_df=0.65)


def cuisine_label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """0-based code of each cuisine in sorted order, with its recipe count."""
    counts = _recipes(spark, folder).where(F.col("cuisine").isNotNull()).groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("n_recipes")).collect()
    rows = [(c["cuisine"], i, c["n_recipes"]) for i, c in
            enumerate(sorted(counts, key=lambda r: r["cuisine"].encode("utf-8")))]
    return spark.createDataFrame(rows, "cuisine string, code int, n_recipes bigint")


def class_weights(rows: DataFrame, label: str = "cuisine") -> DataFrame:
    """Balanced weights n / (k * n_c) per class."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_recipes"))
    tot = counts.agg(F.sum("n_recipes").alias("n"), F.count(F.lit(1)).alias("k")).first()
    return counts.select(label, F.col("n_recipes").cast("bigint"),
                         (F.lit(float(tot["n"])) / (float(tot["k"]) * F.col("n_recipes"))).alias("weight"))


def cuisine_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over the training recipes."""
    return class_weights(recipe_min_ingredients(spark, folder))


def _features(weights: DataFrame, keys: DataFrame, train_keys: DataFrame, kernel: str, gamma: float) -> tuple[DataFrame, int]:
    """``keys`` with ``at`` and ``value``, and the length of the feature vectors."""
    if kernel == "rbf":
        return R.nystroem_features(weights, keys, KEY, R.pick_landmarks(train_keys, KEY, N_LANDMARKS, LANDMARK_SEED), gamma)
    return R.term_features(weights, keys, KEY, gamma ** 0.5)


def _argmax_label(scores: list[tuple[str, Column]]) -> Column:
    """Label of the highest score; ties go to the earlier label in the list."""
    best = F.greatest(*[sc for _, sc in scores]) if len(scores) > 1 else scores[0][1]
    out = None
    for label, sc in scores:
        out = F.when(sc == best, F.lit(label)) if out is None else out.when(sc == best, F.lit(label))
    return out


def _margin_inputs(labelled: DataFrame, to_score: DataFrame, weights: DataFrame, gamma: float, kernel: str, balanced: bool) -> tuple[list[str], MarginData, DataFrame]:
    """The cuisines in order, the labelled recipes ready to fit on, and the features of those to score.

    Rows bring their class along, as feature vectors are too long to be shuffled for it.
    """
    sizes = {r["cuisine"]: r["weight"] for r in class_weights(labelled).collect()}
    classes = sorted(sizes)
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("cuisine")) - 1 if classes else F.lit(0)
    known = labelled.select(KEY, number.cast("int").alias("class"))
    keys = known.union(to_score.select(KEY).distinct().withColumn("class", F.lit(None).cast("int")))
    found, size = _features(weights, keys, labelled, kernel, gamma)
    found = saved(found)
    data = margin_data(found.where(F.col("class").isNotNull()), size, [sizes[c] if balanced else 1.0 for c in classes])
    return classes, data, found.where(F.col("class").isNull())


def fit_predict_ovr(labelled: DataFrame, to_score: DataFrame, weights: DataFrame,
                    C: float = RBF_C, gamma: float = RBF_GAMMA, tol: float = RBF_TOL) -> DataFrame:
    """One-vs-rest RBF margin models; (recipe_id, prediction), the class of the
    highest margin (ties to the alphabetically first)."""
    classes, data, scored = _margin_inputs(labelled, to_score, weights, gamma, "rbf", balanced=False)
    (models, _), = fit_margins(data, 2 * np.eye(len(classes)) - 1, [(C, tol)])
    data.release()
    scored = scored.select(KEY, margins(scored.sparkSession, F.col("at"), F.col("value"), models).alias("m"))
    return scored.select(KEY, _argmax_label([(c, F.col("m")[i]) for i, c in enumerate(classes)]).alias("prediction"))


def pair_signs(classes: list[str]) -> np.ndarray:
    """A model for every two classes: -1 for the first, 1 for the second, 0 for all others."""
    signs = np.zeros((len(classes) * (len(classes) - 1) // 2, len(classes)))
    for row, (a, b) in zip(signs, combinations(range(len(classes)), 2), strict=True):
        row[[a, b]] = -1, 1
    return signs


def predict_pairwise(labelled: DataFrame, to_score: DataFrame, weights: DataFrame, gamma: float, kernel: str,
                     settings: list[tuple[float, float]]) -> tuple[DataFrame, list[bool]]:
    """(recipe_id, predictions): the cuisine that wins most pairwise models with
    balanced class weights (ties to the alphabetically first), for each setting
    (C, tol); and whether each setting's fits settled."""
    classes, data, scored = _margin_inputs(labelled, to_score, weights, gamma, kernel, balanced=True)
    if len(classes) < 2:
        return scored.select(KEY, F.array_repeat(F.lit(classes[0] if classes else None), len(settings)).alias("predictions")), [True] * len(settings)
    signs = pair_signs(classes)
    fitted = fit_margins(data, signs, settings)
    data.release()
    names = F.array(*map(F.lit, classes))
    votes = vote(scored, KEY, [models for models, _ in fitted], signs)
    return votes.select(KEY, F.transform("votes", lambda i: names[i]).alias("predictions")), [settled for _, settled in fitted]


def fit_predict_ovo(labelled: DataFrame, to_score: DataFrame, weights: DataFrame,
                    C: float = OVO_C, gamma: float = OVO_GAMMA, tol: float = OVO_TOL,
                    kernel: str = "linear") -> DataFrame:
    """Pairwise models of one setting with balanced class weights; (recipe_id, prediction)."""
    predicted, _ = predict_pairwise(labelled, to_score, weights, gamma, kernel, [(C, tol)])
    return predicted.select(KEY, F.col("predictions")[0].alias("prediction"))


def _classification_inputs(spark, folder):
    counts = saved(term_counts(normalized(spark, folder)))
    labelled = recipe_min_ingredients(spark, folder).select(KEY, "cuisine")
    return counts, labelled


def recipe_cuisine_classification(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Predicted cuisine of every unlabelled recipe (one-vs-rest, RBF approximation),
    also written and checked as submission.csv in ``out_dir`` (a new shared folder by default)."""
    counts, labelled = _classification_inputs(spark, folder)
    weights = saved(fit_tfidf(counts, labelled, sublinear=True, smooth=True, norm="l2"))
    unlabelled = _recipes(spark, folder).where(F.col("cuisine").isNull()).select(KEY)
    preds = fit_predict_ovr(labelled, unlabelled, weights)
    out = unlabelled.join(preds, KEY, "left").select(KEY, F.col("prediction").alias("cuisine")).persist()
    if rows := out.count():
        path = os.path.join(out_dir or new_output(spark, "submission"), "submission.csv")
        write_submission(out, path)
        found = check_submission(spark, path, rows)
        if not found["ok"]:
            raise ValueError(f"{path}: {found['reason']}")
    return out


def cuisine_cross_validation(spark: SparkSession, folder: str, k: int = 3, with_predictions: bool = False):
    """Stratified k-fold accuracy; vocabulary and weights fitted per fold."""
    counts, labelled = _classification_inputs(spark, folder)
    f = folds(labelled, "cuisine", [KEY], k, FOLD_SEED).persist()
    rows, preds = [], None
    for i in range(1, k + 1):
        tr = f.where(F.col("fold") != i).select(KEY, "cuisine")
        te = f.where(F.col("fold") == i).select(KEY, "cuisine")
        weights = saved(fit_tfidf(counts, tr, sublinear=True, smooth=True, norm="l2"))
        p = fit_predict_ovr(tr, te, weights).join(te, KEY, "right").persist()
        acc = p.agg(F.avg((F.col("prediction") == F.col("cuisine")).cast("double"))).first()[0]
        rows.append((i, tr.count(), te.count(), float(acc or 0.0)))
        preds = p if preds is None else preds.unionByName(p)
    out = spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, accuracy double")
    return (out, preds) if with_predictions else out


def cuisine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cuisine precision, recall, F1 and support over cross-validated predictions."""
    _, preds = cuisine_cross_validation(spark, folder, with_predictions=True)
    return classification_report(preds, "cuisine", "prediction")


def cuisine_svm_one_vs_one(spark: SparkSession, folder: str) -> DataFrame:
    """Cuisine per unlabelled recipe from pairwise linear models on recipe_tfidf weights."""
    weights = recipe_tfidf(spark, folder)
    labelled = _recipes(spark, folder).where(F.col("cuisine").isNotNull()).select(KEY, "cuisine")
    unlabelled = _recipes(spark, folder).where(F.col("cuisine").isNull()).select(KEY)
    preds = fit_predict_ovo(labelled, unlabelled, weights)
    return unlabelled.join(preds, KEY, "left").select(KEY, F.col("prediction").alias("cuisine"))


def ovo_holdout_accuracy(spark: SparkSession, folder: str, test_size: float = 0.2) -> tuple[float, float]:
    """Accuracy of the one-vs-one model on a stratified holdout, and the largest class share."""
    weights = recipe_tfidf(spark, folder)
    labelled = _recipes(spark, folder).where(F.col("cuisine").isNotNull()).select(KEY, "cuisine")
    split = stratified_split(labelled, [], "cuisine", [KEY], test_size, FOLD_SEED).persist()
    tr = split.where(F.col("split") == "train").select(KEY, "cuisine")
    te = split.where(F.col("split") == "test").select(KEY, "cuisine")
    p = fit_predict_ovo(tr, te.select(KEY), weights).join(te, KEY)
    acc = p.agg(F.avg((F.col("prediction") == F.col("cuisine")).cast("double"))).first()[0]
    share = te.groupBy("cuisine").count().agg(F.max("count") / F.sum("count")).first()[0]
    return float(acc), float(share)


def write_submission(predictions: DataFrame, path: str) -> None:
    """CSV files with header ``id,cuisine`` under ``path`` (a folder named *.csv)."""
    (predictions.select(F.col(KEY).alias("id"), "cuisine").write
     .option("header", True).csv(path))


def check_submission(spark: SparkSession, path: str, min_rows: int) -> dict:
    return validate_submission(spark, path, ["id", "cuisine"], min_rows)


# Reference SQL (DuckDB, tables as views by name).
RECIPE_MIN_INGREDIENTS_SQL = """
SELECT recipe_id, cuisine, CAST(coalesce(len(ingredients), 0) AS INTEGER) AS num_ingredients
FROM recipes WHERE cuisine IS NOT NULL AND coalesce(len(ingredients), 0) >= 2
"""

CUISINE_LABEL_CODES_SQL = """
SELECT cuisine, CAST(row_number() OVER (ORDER BY cuisine) - 1 AS INTEGER) AS code, count(*) AS n_recipes
FROM recipes WHERE cuisine IS NOT NULL GROUP BY cuisine
"""

CUISINE_CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT cuisine FROM recipes WHERE cuisine IS NOT NULL AND coalesce(len(ingredients), 0) >= 2),
c AS (SELECT cuisine, count(*) AS n FROM t GROUP BY cuisine)
SELECT cuisine, n AS n_recipes, (SELECT count(*) FROM t)::DOUBLE / ((SELECT count(*) FROM c) * n) AS weight FROM c
"""
