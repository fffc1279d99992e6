"""Logistic fits against plain Newton steps in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmark.operators import logistic
from quillmark.operators.fitting import feature_blocks
from quillmark.operators.logistic import LogisticSetting, fit_logistic, presence_features, term_places
from quillmark.operators.margins import margin_data


def _newton(features, side, c, scaling):
    x = np.column_stack([features, np.full(len(features), 1.0 if scaling is None else scaling)])
    penalty = np.ones(x.shape[1])
    penalty[-1] = scaling is not None
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        bend = c * (x.T * (p * (1 - p))) @ x + np.diag(penalty)
        w -= np.linalg.pinv(bend) @ (c * x.T @ (p - side) + penalty * w)
    w[-1] *= 1.0 if scaling is None else scaling
    return w


def test_settings_fitted_together_equal_newton_steps(spark):
    rng = np.random.default_rng(5)
    held = rng.random((80, 6)) < [0.9, 0.5, 0.4, 0.2, 0.1, 0.1]
    held[3] = False
    side = (rng.random(80) < 0.3 + 0.4 * held[:, 1]).astype(int)
    rows = spark.createDataFrame([(i, int(s)) for i, s in enumerate(side)], "id long, class int")
    terms = spark.createDataFrame([(i, f"t{j}") for i, j in zip(*map(lambda a: a.tolist(), np.nonzero(held)))], "id long, term string")
    places, size = term_places(terms)
    data = margin_data(presence_features(rows, terms, ["id"], places), size, [1.0, 1.0])
    settings = [LogisticSetting(c, s) for c in (0.5, 20.0) for s in (None, 0.0, 0.25, 10.0)]
    fitted = fit_logistic(data, settings)
    data.release()
    for setting, got in zip(settings, fitted, strict=True):
        assert got == pytest.approx(_newton(held.astype(float), side, setting.C, setting.scaling), abs=2e-3)


def test_terms_that_occur_together_take_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    topic = rng.random((600, 1)) < 0.5
    held = rng.random((600, 30)) < np.where(topic, 0.97, 0.03)
    side = (rng.random(600) < 0.2 + 0.6 * held[:, 0]).astype(int)
    rows = spark.createDataFrame([(int(s), np.flatnonzero(h).tolist(), [1.0] * int(h.sum())) for s, h in zip(side, held, strict=True)], "class int, at array<int>, value array<double>")
    passes, sums = [], logistic.loss_sums
    monkeypatch.setattr(logistic, "loss_sums", lambda *given: passes.append(1) or sums(*given))
    data = margin_data(rows, 30, [1.0, 1.0])
    (fitted,) = fit_logistic(data, [LogisticSetting(100.0)])
    data.release()
    assert fitted == pytest.approx(_newton(held.astype(float), side, 100.0, None), abs=1e-3)
    assert len(passes) < 20


def test_unknown_terms_and_rows_without_terms(spark):
    places = spark.createDataFrame([("a", 0), ("b", 1)], "term string, at int")
    rows = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    terms = spark.createDataFrame([(1, "b"), (1, "a"), (2, "new")], "id long, term string")
    got = {r["id"]: (r["at"], r["value"]) for r in presence_features(rows, terms, ["id"], places).collect()}
    assert got == {1: ([0, 1], [1.0, 1.0]), 2: ([], []), 3: ([], [])}


def test_blocks_keep_only_the_features_of_each_row(spark):
    rows = spark.range(512, numPartitions=1).select((F.col("id") % 2).cast("int").alias("class"), F.array(F.col("id"), F.lit(9999)).alias("at"), F.array(F.lit(2.0), F.lit(3.0)).alias("value"))
    blocks = feature_blocks(rows).collect()
    assert sum(b.count for b in blocks) == 512 and {b.group for b in blocks} == {0, 1}
    assert sum(x.nbytes for b in blocks for x in (b.places, b.row, b.column, b.values)) < 50 * 512
    for b in blocks:
        for width in (2, 40):  # fewer and more vectors than a filled block is made for
            assert np.allclose(b.times(np.ones((len(b.places), width))), 5.0)
            assert np.allclose(b.turned_times(np.ones((b.count, width))).sum(axis=0), 5.0 * b.count)
