"""Recipe ingredients: normalisation, lemmatisation and kernel features.

Kernel models are approximated with landmarks (Nystroem's method): a bounded
set of training recipes, picked by seeded hash, whose term weights every task
holds (their number is fixed), so a recipe's dot products with all of them need its own terms only. A recipe's kernel values with the landmarks, times the inverse square
root of the landmarks' own kernel matrix, are features whose inner products
approximate the kernel. The linear kernel needs no landmarks: its features are
the sparse term weights themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quillmark.functions.text import TOKEN_RE
from quillmark.operators.fitting import BLOCK_ROWS
from quillmark.operators.sampling import top_by_hash
from quillmark.operators.terms import numbered_terms

# Directions of the landmarks' kernel matrix below this share of the largest are rounding noise.
RANK_SHARE = 1e-10
# Right single quotation mark: words holding it are dropped.
APOSTROPHE = "’"


def ingredient_words(items: Column) -> Column:
    """Joined, lower-cased, hyphen-free words of an ingredient list, with words
    holding a digit or an apostrophe, or of at most 2 characters, dropped."""
    joined = F.lower(F.array_join(F.coalesce(items, F.array().cast("array<string>")), " "))
    words = F.regexp_extract_all(F.translate(joined, "-", " "), F.lit(TOKEN_RE), 0)
    return F.filter(words, lambda w: ~w.rlike("[0-9]") & (F.length(w) > 2) & ~w.contains(APOSTROPHE))


def normalize_ingredients(recipes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(recipe_id, text): words with plural forms (tag NNS) replaced by their lemma."""
    plurals = lexicon.where(F.col("tag") == "NNS").select("form", "lemma")
    words = recipes.select("recipe_id", ingredient_words(F.col("ingredients")).alias("w"))
    exploded = words.select("recipe_id", F.posexplode("w").alias("pos", "form"))
    joined = exploded.join(plurals, "form", "left").select(
        "recipe_id", "pos", F.coalesce("lemma", "form").alias("word"))
    regrouped = joined.groupBy("recipe_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("ws"))
    return (words.select("recipe_id").join(regrouped, "recipe_id", "left")
            .select("recipe_id", F.coalesce(F.array_join(F.transform("ws", lambda s: s["word"]), " "), F.lit(""))
                    .alias("text")))


def landmark_features(weights: DataFrame, keys: DataFrame, key: str, landmark_keys: DataFrame,
                      gamma: float, n_landmarks: int, turn: np.ndarray | None = None) -> DataFrame:
    """``keys`` with ``at`` and ``value``: one RBF kernel value per landmark, for rows
    without any term too. With ``turn``, the values are multiplied by this matrix.

    ``weights``: key, term, weight (sparse rows). ``landmark_keys``: the
    landmark rows' keys with an index ``lm`` in 0..n_landmarks-1. Only a row's own terms
    are shuffled; its kernel values arise where they are together.
    """
    spark = weights.sparkSession
    own = weights.join(F.broadcast(landmark_keys.select(key, "lm")), key).select("lm", "term", "weight").collect()  # landmarks only
    places = {term: i for i, term in enumerate(sorted({r["term"] for r in own}))}
    landmarks = np.zeros((len(places), n_landmarks))
    for r in own:
        landmarks[places[r["term"]], r["lm"]] += r["weight"]
    known = spark.createDataFrame(list(places.items()), "term string, place int")
    entry = F.when(F.col("place").isNotNull(), F.struct("place", F.col("weight").cast("double").alias("weight")))
    rows = weights.join(F.broadcast(known), "term", "left").groupBy(key).agg(
        F.sum(F.col("weight") * F.col("weight")).cast("double").alias("_square"), F.collect_list(entry).alias("_held"))
    shared = spark.sparkContext.broadcast((landmarks, (landmarks ** 2).sum(axis=0), turn))

    @F.pandas_udf("array<double>")
    def kernels(squares: pd.Series, places: pd.Series, weights: pd.Series) -> pd.Series:
        landmarks, lengths, turn = shared.value
        found = []
        for start in range(0, len(squares), BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            products = np.array([w @ landmarks[p] if p is not None and len(p) else np.zeros(len(lengths)) for p, w in zip(places[part], weights[part], strict=True)])
            values = np.exp(-gamma * (squares[part].to_numpy()[:, None] + lengths - 2 * products))
            found += list(values if turn is None else values @ turn)
        return pd.Series(found, dtype=object)

    width = n_landmarks if turn is None else turn.shape[1]
    at = F.sequence(F.lit(0), F.lit(width - 1)) if width else F.array().cast("array<int>")
    value = kernels(F.coalesce("_square", F.lit(0.0)), F.col("_held.place"), F.col("_held.weight"))
    return keys.join(rows, key, "left").select(*keys.columns, at.alias("at"), value.alias("value"))


def nystroem_features(weights: DataFrame, keys: DataFrame, key: str, landmark_keys: DataFrame, gamma: float) -> tuple[DataFrame, int]:
    """``keys`` with ``at`` and ``value``, and the number of features. The
    features' inner products approximate exp(-gamma * |x - y|^2); between landmarks they equal it."""
    count = landmark_keys.count()
    own = landmark_features(weights, landmark_keys, key, landmark_keys, gamma, count)
    matrix = np.array([r["value"] for r in own.select("lm", "value").orderBy("lm").collect()]).reshape(count, count)  # landmarks only
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    kept = values > RANK_SHARE * values.max(initial=0)  # equal landmarks add nothing
    turn = vectors[:, kept] / np.sqrt(values[kept])
    return landmark_features(weights, keys, key, landmark_keys, gamma, count, turn), int(kept.sum())


def term_features(weights: DataFrame, keys: DataFrame, key: str, scale: float) -> tuple[DataFrame, int]:
    """``keys`` with ``at`` and ``value``, the scaled weight of each of a row's terms,
    and the number of terms. Terms are numbered in their order."""
    places = numbered_terms(weights)
    entries = F.array_sort(F.collect_list(F.struct("at", (F.col("weight") * scale).alias("value"))))
    per = weights.join(places, "term").groupBy(key).agg(entries.alias("e"))
    return keys.join(per, key, "left").select(
        *keys.columns, F.coalesce("e.at", F.array().cast("array<int>")).alias("at"),
        F.coalesce("e.value", F.array().cast("array<double>")).alias("value")), places.count()


def pick_landmarks(train_keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Up to n training rows by seeded hash, indexed 0..n-1 (bounded by n)."""
    picked = top_by_hash(train_keys.select(key), [key], n, seed).collect()
    rows = [(r[key], i) for i, r in enumerate(sorted(picked, key=lambda r: r[key]))]
    schema = train_keys.select(key).schema.add("lm", IntegerType())
    return train_keys.sparkSession.createDataFrame(rows, schema)
