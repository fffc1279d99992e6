"""Nearest locations by map cells against a comparison with every location."""

from __future__ import annotations

import numpy as np

from quillmark.operators.nearest import nearest_location


def _kilometres(a, b):
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    half = np.sin((b[..., 0] - a[..., 0]) / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b[..., 1] - a[..., 1]) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(half)))


def _check(spark, places, locations):
    rows = [(i, *map(float, p)) for i, p in enumerate(places)] + [(-1, None, 5.0), (-2, 5.0, None)]
    known = [(i, f"n{i}", *map(float, p)) for i, p in enumerate(locations)]
    got = {r["place_id"]: r for r in nearest_location(
        spark.createDataFrame(rows, "place_id long, latitude double, longitude double"),
        spark.createDataFrame(known, "woeid long, name string, latitude double, longitude double")).collect()}
    assert set(got) == set(range(len(places)))
    exact = _kilometres(places, locations)
    for i, row in got.items():
        assert abs(row["distance_km"] - exact[i].min()) < 1e-3
        assert row["woeid"] == exact[i].argmin() and row["name"] == f"n{row['woeid']}"


def test_everywhere_on_the_globe(spark):
    rng = np.random.default_rng(3)
    spread = np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, 300))), rng.uniform(-180, 180, 300)])
    crowded = rng.normal([52, 5], 0.01, (200, 2))
    places = np.concatenate([spread[:100], crowded[:50] + 0.001, [[90, 0], [-90, 77], [0, 179.99], [10, -179.99], [-52, -175]]])
    _check(spark, places, np.concatenate([spread[100:], crowded]))


def test_one_distant_location_and_none(spark):
    _check(spark, np.array([[52.0, 5.0], [-52.0, -175.0]]), np.array([[52.0, 5.0]]))
    nothing = spark.createDataFrame([], "woeid long, name string, latitude double, longitude double")
    places = spark.createDataFrame([(1, 2.0, 3.0)], "place_id long, latitude double, longitude double")
    assert nearest_location(places, nothing).collect() == []


def test_ties_go_to_the_smaller_id(spark):
    _check(spark, np.array([[0.0, 0.0]]), np.array([[0.0, 10.0], [0.0, 10.0], [0.0, 50.0]]))
