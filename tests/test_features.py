"""Per-post markers and author profiles against a plain-Python computation,
on rows built here (including empty, null, whitespace-only and odd text)."""

from __future__ import annotations

import math
from datetime import datetime

import brute
import pytest
from quillmark.functions.text import POST_COUNTS, with_post_features
from quillmark.operators.profiles import author_style_profile, capped_comments, running_rates
from quillmark.operators.terms import top_vocabulary

TEXTS = [
    "see (http://a.com/x.png) now",
    "https://img.youtube.com/a",
    "a@b.c @x@y #a#b # intj 4w5 [a] [b c]",
    ":) :smile: 12:30:45 so...... *hugs* *big hug*",
    "HELLO INTJ MBTI OK",
    "WOW ok",
    "a b c d",
    "",
    "   \t  ",
    None,
    "multi\nline\ttabs  café 😀 “quotes” ENFP-T",
]


def test_post_features_match_brute(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r["id"]: r.asDict() for r in with_post_features(df, "text", ["id"]).collect()}
    for i, t in rows:
        exp = brute.post_features(t)
        for k in POST_COUNTS:
            assert got[i][k] == exp[k], (t, k, got[i][k], exp[k])


def test_edge_cases_by_hand(spark):
    df = spark.createDataFrame([(0, TEXTS[1]), (1, TEXTS[2]), (2, TEXTS[3]), (3, TEXTS[4])], "id long, text string")
    g = {r["id"]: r for r in with_post_features(df, "text", ["id"]).collect()}
    assert (g[0]["n_links"], g[0]["n_image"], g[0]["n_video"], g[0]["n_otherlink"]) == (1, 1, 1, -1)
    assert (g[1]["mention_count"], g[1]["hashtag_count"], g[1]["mbti_ref_count"], g[1]["ennea_count"],
            g[1]["bracket_count"]) == (2, 1, 1, 1, 1)
    assert (g[2]["emoticon_count"], g[2]["dots_count"], g[2]["n_action"]) == (2, 1, 1)
    assert (g[3]["n_caps"], g[3]["n_caps_char"]) == (2, 8)


def _comments(spark, rows):
    return spark.createDataFrame(
        rows, "comment_id long, collection string, author string, text_body string, created_at timestamp")


def test_profile_rates_and_medians(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, "hot", "ann", "WOW ok", t0), (2, "new", "ann", "a b c d", t0),
            (2, "top", "ann", "a b c d", t0),            # same comment in a second listing counts once
            (3, "hot", "bob", "http://a.b", t0), (4, "hot", None, "ignored", t0)]
    prof = {r["author"]: r for r in author_style_profile(_comments(spark, rows)).collect()}
    assert set(prof) == {"ann", "bob"}
    a = prof["ann"]
    assert a["n_posts"] == 2 and a["n_word"] == 150 and a["n_char"] == 325 and a["n_caps"] == 25
    assert math.isclose(a["word_cap_ratio"], 1 / 6) and math.isclose(a["char_cap_ratio"], 3 / 13)
    assert a["med_char"] == 6.5 and a["med_word"] == 3.0
    b = prof["bob"]
    assert b["word_cap_ratio"] == 0 and b["med_char"] == 0 and b["med_word"] == 0 and b["word_char_ratio"] == 0


def test_cap_keeps_first_n(spark):
    import datetime as dt
    rows = []
    for author, k in [("a", 3), ("b", 5)]:
        for i in range(k):
            rows.append((i if author == "a" else 100 + i, "hot", author, "x", dt.datetime(2026, 1, 1, 0, i)))
    rows.append(rows[0])                                      # an exact repeat
    capped = capped_comments(_comments(spark, rows), n=4).collect()
    per = {}
    for r in capped:
        per.setdefault(r["author"], []).append(r["seq"])
    assert sorted(per["a"]) == [1, 2, 3] and sorted(per["b"]) == [1, 2, 3, 4]


def test_running_rates_are_cumulative(spark):
    import datetime as dt
    rows = [(i, "hot", "ann", "ABC def" if i % 2 else "ghi", dt.datetime(2026, 1, 1 + i // 3, i % 24))
            for i in range(9)]
    out = sorted(running_rates(_comments(spark, rows)).collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in out] == list(range(1, 10))
    words = caps = 0
    for i, r in enumerate(out):
        text = rows[i][3]
        words += len(text.split())
        caps += 1 if "ABC" in text else 0
        assert r["total_words"] == words and r["total_caps"] == caps
        assert math.isclose(r["caps_rate"], caps * 50 / (i + 1))


def test_profiles_match_brute_on_tables(spark, sf0001):
    import duckdb
    by = {}
    for a, _, t in duckdb.sql(f"select author, comment_id, any_value(text_body) from "
                              f"'{sf0001}/comments.parquet' where author is not null group by 1, 2").fetchall():
        by.setdefault(a, []).append(t)
    df = spark.read.parquet(f"{sf0001}/comments.parquet")
    got = {r["author"]: r.asDict() for r in author_style_profile(df).collect()}
    assert set(got) == set(by)
    for a, texts in by.items():
        exp = brute.style_profile(texts)
        for k, v in exp.items():
            assert math.isclose(got[a][k], v, rel_tol=1e-9, abs_tol=1e-9), (a, k)


def test_vocabulary_shuffles_all_terms_only_once(spark):
    counts = spark.createDataFrame([("a", 1, "red", 2)], "author string, n int, term string, count long")
    plan = top_vocabulary(counts, "author", 10_000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by term, and then the best terms by n
