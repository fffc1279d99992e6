"""Reports, stored results and saved models on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quillmark.operators import authors
from quillmark.sources import json_records


def test_type_shares_ignore_results_without_a_type(spark):
    results = ['{"overall": {"type": "INTJ"}}', '{"overall": {"type": "INTJ"}, "x": 1}', '{"overall": {"type": 5}}', '{"overall": {"type": "ENFP"}} trailing', '{"empty": true}', None, "{}"]
    rows = [(f"n{i}", "users", r) for i, r in enumerate(results)] + [("other", "followers_sample", None)]
    labels = spark.createDataFrame([("n0", "INTJ"), ("n1", "ENFP"), ("n5", "ENFP"), ("N2", "ISTP")], "author string, type_code string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in authors.type_distribution(spark.createDataFrame(rows, "name string, collection string, bm string"), labels).collect()}
    assert got == {("users", "INTJ"): (2, 1, 1, 1.0, pytest.approx(1 / 3)), ("users", "ENFP"): (0, 2, 0, 0.0, pytest.approx(2 / 3))}


def test_recipe_documents_survive_a_round_trip(spark, tmp_path):
    odd = ['say "hi"', "back\\slash", "two\nlines\r", " padded ", "crème’s", "", None, "salt", "salt", " "]
    rows = [(9_007_199_254_740_993, "x", odd), (2, "y", []), (3, "z", None), (4, "w", [None])]
    recipes = spark.createDataFrame(rows, "recipe_id long, cuisine string, ingredients array<string>")
    json_records.write_recipe_documents(recipes, str(tmp_path / "train"))
    json_records.write_recipe_documents(recipes.drop("cuisine"), str(tmp_path / "test"))
    got = json_records.recipe_files(spark, str(tmp_path / "train"), str(tmp_path / "test")).collect()
    assert sorted(map(str, got)) == sorted(map(str, recipes.select(F.lit("train").alias("file"), "*").collect() + recipes.select(F.lit("test").alias("file"), "recipe_id", F.lit(None).cast("string").alias("cuisine"), "ingredients").collect()))


def test_broken_recipe_documents_are_set_aside(spark, tmp_path):
    # Deliberately broken lines: no JSON, a cut-off document, a list where text belongs.
    lines = ['{"id": 1, "cuisine": "x", "ingredients": ["salt"]}', "oops", '{"id": 2, "ingredients": ["sal', '{"id": 3, "ingredients": "salt"}']
    (tmp_path / "recipes.json").write_text("\n".join(lines))
    path = str(tmp_path / "recipes.json")
    assert [r["recipe_id"] for r in json_records.read_recipe_documents(spark, path).collect()] == [1]
    assert sorted(r["line"] for r in json_records.broken_recipe_documents(spark, path).collect()) == sorted(lines[1:])
