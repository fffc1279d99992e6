"""Exact-count sampling and splits: sizes, determinism and class quotas."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quillmark.operators.sampling import (folds, holdout_split, rank_within, sample_exact, stratified_quota,
                                          stratified_split, undersample)


def _rows(spark, n, classes=2):
    return spark.createDataFrame([(f"k{i}", i % classes if i % 7 else 0) for i in range(n)], "key string, label int")


def test_rank_is_a_permutation(spark):
    from quillmark.functions.hashing import seeded_hash
    df = _rows(spark, 500).withColumn("h", seeded_hash(1, "key"))
    ranks = sorted(r["rank"] for r in rank_within(df, [], "h", ["key"]).collect())
    assert ranks == list(range(1, 501))


def test_sample_exact_size_and_seed(spark):
    df = _rows(spark, 333)
    a = {r["key"] for r in sample_exact(df, ["key"], 0.1, 42).collect()}
    b = {r["key"] for r in sample_exact(df, ["key"], 0.1, 42).collect()}
    c = {r["key"] for r in sample_exact(df, ["key"], 0.1, 7).collect()}
    assert len(a) == round(0.1 * 333) and a == b and a != c


def test_holdout_counts(spark):
    df = _rows(spark, 101)
    s = holdout_split(df, ["key"], 0.9, 3)
    assert s.where(F.col("split") == "train").count() == math.floor(0.9 * 101)
    assert s.count() == 101


def test_stratified_quota():
    q = stratified_quota({0: 13, 1: 8}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 21)
    assert all(abs(q[c] - 0.2 * m) < 1 for c, m in {0: 13, 1: 8}.items())


def test_stratified_split_and_undersample(spark):
    df = _rows(spark, 200).withColumn("axis", F.lit("EI"))
    s = stratified_split(df, ["axis"], "label", ["key"], 0.2, 42)
    tests = s.where(F.col("split") == "test").groupBy("label").count().collect()
    assert sum(r["count"] for r in tests) == 40
    train = s.where(F.col("split") == "train")
    bal = undersample(train, ["axis"], "label", ["key"], 5).groupBy("label").count().collect()
    sizes = train.groupBy("label").count().collect()
    assert {r["count"] for r in bal} == {min(r["count"] for r in sizes)}


def test_folds_balanced_per_class(spark):
    df = _rows(spark, 100, classes=3)
    f = folds(df, "label", ["key"], 3, 1).groupBy("label", "fold").count().collect()
    by = {}
    for r in f:
        by.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by.values())
