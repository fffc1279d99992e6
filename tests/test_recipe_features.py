"""Kernel and term features of recipes, and margins over them, against numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quillmark.operators.fitting import feature_blocks
from quillmark.operators.margins import fit_margins, margin_data, margins, vote
from quillmark.operators.recipes import landmark_features, nystroem_features, term_features
from quillmark.plans import recipes

WEIGHTS = [(1, "oil", 0.6), (1, "rice", 0.8), (2, "rice", 1.0), (3, "salt", 1.0)]


def _tables(spark):
    return spark.createDataFrame(WEIGHTS, "recipe_id long, term string, weight double"), spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "recipe_id long")


def test_kernel_values_include_recipes_without_terms(spark):
    weights, keys = _tables(spark)
    landmarks = spark.createDataFrame([(1, 0), (3, 1), (4, 2)], "recipe_id long, lm int")
    got = {r["recipe_id"]: r["value"] for r in landmark_features(weights, keys, "recipe_id", landmarks, 1.7, 3).collect()}
    dense = np.zeros((5, 3))
    for key, term, weight in WEIGHTS:
        dense[key, ["oil", "rice", "salt"].index(term)] = weight
    for key in (1, 2, 3, 4):
        assert np.allclose(got[key], [np.exp(-1.7 * np.sum((dense[key] - dense[other]) ** 2)) for other in (1, 3, 4)])


def test_term_features_and_margins(spark):
    weights, keys = _tables(spark)
    features, size = term_features(weights, keys, "recipe_id", 2.0)
    assert size == 3
    models = np.array([[1.0, 2.0, 3.0, 0.5], [0.0, -1.0, 0.0, 0.0]])
    got = {r["recipe_id"]: r["m"] for r in features.select("recipe_id", margins(spark, F.col("at"), F.col("value"), models).alias("m")).collect()}
    assert np.allclose(got[1], [0.5 + 1.2 + 3.2, -1.6])
    assert np.allclose(got[4], [0.5, 0.0])
    assert [tuple(r) for r in features.where("recipe_id = 3").select("at", "value").collect()] == [([2], [2.0])]


def test_nystroem_products_are_the_kernel_between_landmarks(spark):
    weights, keys = _tables(spark)
    landmarks = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 3)], "recipe_id long, lm int")
    found, size = nystroem_features(weights, keys, "recipe_id", landmarks, 1.7)
    rows = {r["recipe_id"]: r for r in found.collect()}
    vectors, dense = np.array([rows[i]["value"] for i in (1, 2, 3, 4)]), np.array([[0.6, 0.8, 0], [0, 1.0, 0], [0, 0, 1.0], [0, 0, 0]])
    assert vectors.shape == (4, size) and rows[1]["at"] == list(range(size))
    assert np.allclose(vectors @ vectors.T, np.exp(-1.7 * ((dense[:, None] - dense) ** 2).sum(axis=2)))


def test_kernel_values_are_not_shuffled(spark):
    weights, keys = _tables(spark)
    landmarks = spark.createDataFrame([(i, i - 1) for i in (1, 2, 3, 4)], "recipe_id long, lm int")
    found = landmark_features(weights, keys.withColumn("class", F.lit(7)), "recipe_id", landmarks, 1.7, 4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.columns == ["recipe_id", "class", "at", "value"]
    # Above the kernel values there is no grouping and no join: each recipe's values arise in one place.
    assert "ArrowEvalPython" in plan and not {"Aggregate", "Join"} & set(plan.split("ArrowEvalPython")[0].replace("[", " ").split())


def test_blocks_of_full_rows_keep_values_only(spark):
    _, values, rows = _random_classes(spark)
    some = spark.createDataFrame([(3, [0, 2], [1.0, 2.0]), (3, [1, 2], [3.0, 4.0])], "class int, at array<int>, value array<double>").coalesce(1)
    full, (sparse,) = feature_blocks(rows.coalesce(1)).collect(), feature_blocks(some).collect()
    assert all(block.entry_places is None for block in full) and sparse.entry_places is not None
    vectors = np.arange(12.0).reshape(6, 2)
    for block in full:
        own = values[block.group::3]
        assert np.allclose(block.times(vectors), own @ vectors) and np.allclose(block.turned_times(own[:, :2]), own.T @ own[:, :2])
        assert np.array_equal(own[block.row, block.column], block.values)
    assert sparse.times(np.eye(3)).tolist() == [[1.0, 0.0, 2.0], [0.0, 3.0, 4.0]]


def _random_classes(spark):
    rng = np.random.default_rng(5)
    labels, values = np.arange(240) % 3, rng.normal(0, 1, (240, 6)).round(3)
    values[np.arange(240), labels] += 1.2
    rows = [(i, int(c), list(range(6)), v.tolist()) for i, (c, v) in enumerate(zip(labels, values, strict=True))]
    return labels, values, spark.createDataFrame(rows, "key long, class int, at array<int>, value array<double>")


def test_margins_fitted_together_equal_separate_fits(spark):
    labels, values, rows = _random_classes(spark)
    data, signs = margin_data(rows, 6, [1.0, 1.0, 2.0]), recipes.pair_signs(["a", "b", "c"])
    settings = [(0.5, 1e-5), (6.0, 0.01), (6.0, 1e-5)]
    together = fit_margins(data, signs, settings)
    assert all(settled for _, settled in together)
    for i, j in ((0, 0), (1, 1), (2, 2)):
        (alone, _), = fit_margins(data, signs[j:j + 1], [settings[i]])
        assert np.allclose(together[i][0][j], alone[0], atol=1e-6)
    # Spark's own solver minimises the hinge loss without the rounded corner.
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    total = 80 * 1.0 + 80 * 2.0
    train = rows.where("class in (1, 2)").select(array_to_vector("value").alias("features"), (F.col("class") == 2).cast("double").alias("label"), F.col("class").cast("double").alias("w"))
    library = LinearSVC(regParam=1 / (6.0 * total), maxIter=500, tol=1e-9, standardization=False, weightCol="w").fit(train)

    def cost(w: np.ndarray, b: float) -> float:
        side, counted = np.where(labels == 2, 1, -1)[labels > 0], np.where(labels == 2, 2, 1)[labels > 0]
        return w @ w / 2 / (6 * total) + (counted * np.maximum(0, 1 - side * (values[labels > 0] @ w + b))).sum() / total

    own = together[2][0][2]
    assert cost(own[:-1], own[-1]) <= 1.01 * cost(library.coefficients.toArray(), library.intercept)


def test_votes_pick_the_class_that_wins_most_pairs(spark):
    rows = spark.createDataFrame([(1, [0], [1.0]), (2, [1], [1.0]), (3, [], [])], "key long, at array<int>, value array<double>")
    signs = recipes.pair_signs(["a", "b", "c"])
    one = np.array([[1.0, -1.0, 0.0], [-1.0, 1.0, 0.0], [-1.0, 1.0, 0.0]])
    two = np.array([[-1.0, 1.0, 0.1], [1.0, -1.0, 0.1], [1.0, 1.0, 0.1]])
    got = {r["key"]: r["votes"] for r in vote(rows, "key", [one, two], signs).collect()}
    assert got == {1: [1, 2], 2: [2, 0], 3: [0, 2]}  # the second row has one vote for each class
