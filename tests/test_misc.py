"""Recipes, trial logs and trends on rows built here."""

from __future__ import annotations

from quillmark.operators.recipes import normalize_ingredients
from quillmark.operators.nearest import nearest_location
from quillmark.plans.trends import drop_repeated
from quillmark.sources.lines import parse_trial_lines


def test_normalize_ingredients(spark):
    recipes = spark.createDataFrame(
        [(1, ["Eggs"]), (2, ["all-purpose flour"]), (3, ["purée"]), (4, ["1% low-fat milk"]),
         (5, ["half & half"]), (6, ["safetida (powder)"]), (7, None), (8, ["cook’s rice", "ab"])],
        "recipe_id long, ingredients array<string>")
    lexicon = spark.createDataFrame([("eggs", "egg", "NNS"), ("flour", "flour", "NN")], "form string, lemma string, tag string")
    got = {r["recipe_id"]: r["text"] for r in normalize_ingredients(recipes, lexicon).collect()}
    assert got == {1: "egg", 2: "all purpose flour", 3: "purée", 4: "low fat milk", 5: "half half",
                   6: "safetida (powder)", 7: "", 8: "rice"}


def test_trial_lines(spark):
    lines = spark.createDataFrame([
        ("svm_1.out", 1, "{'C': 6, 'kernel': None, 'shrinking': True, 'score': 0.75}"),
        ("bnb_1.out", 1, "{'alpha': 8.4, 'fit_prior': False, 'score': '0.74'}"),
        ("logreg_1.out", 1, "{'C': 1, 'score': 'np.float64(0.70)'}"),
        ("logreg_1.out", 2, "{'C': 1, 'score': 'n/a'}"),
        ("logreg_1.out", 3, "{'C': 1, 'sco"),
        ("logreg_1.out", 4, "Warning: did not converge"),
    ], "log_name string, line_no long, line string")
    good, bad = parse_trial_lines(lines)
    g = {(r["log_name"], r["line_no"]): r for r in good.collect()}
    assert g[("svm_1.out", 1)]["params"] == {"C": "6", "kernel": None, "shrinking": "true"}
    assert g[("svm_1.out", 1)]["kind"] == "svm" and g[("svm_1.out", 1)]["score"] == 0.75
    assert g[("bnb_1.out", 1)]["score"] == 0.74 and g[("logreg_1.out", 1)]["score"] == 0.70
    assert g[("logreg_1.out", 2)]["score"] is None
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 4]


def test_drop_repeated_keeps_only_single_urls(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "id long, url string")
    assert [r["id"] for r in drop_repeated(df, "url").collect()] == [3]


def test_nearest_location_brute(spark):
    import math
    places = spark.createDataFrame([(1, 52.0, 4.0), (2, None, None), (3, -33.9, 151.2)],
                                   "place_id long, latitude double, longitude double")
    locs = [(10, "A", 51.5, -0.1), (11, "B", 48.9, 2.35), (12, "C", -37.8, 144.9), (13, "D", 52.0, 4.0)]
    ldf = spark.createDataFrame(locs, "woeid long, name string, latitude double, longitude double")
    got = {r["place_id"]: r["woeid"] for r in nearest_location(places, ldf).collect()}

    def d(a, b, c, e):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(e - b) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))
    exp = {pid: min(locs, key=lambda l: (d(la, lo, l[2], l[3]), l[0]))[0] for pid, la, lo in [(1, 52.0, 4.0), (3, -33.9, 151.2)]}
    assert got == exp


def _brute_tag(token, lex):
    import re as _re
    if token in lex:
        return lex[token]
    if token.lower() in lex:
        return lex[token.lower()]
    if _re.fullmatch(r"\d+", token):
        return "CD"
    if not _re.search(r"\w", token):
        return "SYM"
    return "NN"
