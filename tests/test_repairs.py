"""Results on hand-made rows that earlier went wrong."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from quillmark.operators.terms import top_vocabulary
from quillmark.plans import sentiment
from quillmark.session import checkpoint_dir
from quillmark.sources.lines import parse_trial_lines


def test_repeated_key_in_a_trial_line_has_its_last_value(spark):
    lines = spark.createDataFrame([("svm_a", 1, "{'C': 1, 'tol': 0.1, 'C': 2, 'score': 0.5, 'score': 0.75}")], "log_name string, line_no long, line string")
    row = parse_trial_lines(lines)[0].first()
    assert row["score"] == 0.75 and row["params"] == {"C": "2", "tol": "0.1"}


def test_vocabulary_keeps_the_most_frequent_terms(spark):
    counts = [("a", 1 + i % 2, f"t{i:03}", i % 37 + 1) for i in range(300)] + [("b", 1, "t000", 50)]
    got = top_vocabulary(spark.createDataFrame(counts, "author string, n int, term string, count long"), "author", 20).collect()
    total = {}
    for _, n, term, count in counts:
        total[n, term] = total.get((n, term), 0) + count
    for n in (1, 2):
        best = sorted((-c, t) for (m, t), c in total.items() if m == n)[:20]
        assert [(-r["total_count"], r["term"]) for r in sorted((r for r in got if r["n"] == n), key=lambda r: r["rank"])] == best


def test_saved_state_lies_in_the_configured_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: "/shared/one-session", master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: "/shared"))
    assert checkpoint_dir(session) == "/shared"


def test_holdout_report_counts_add_up(spark, sf0001):
    rows = sentiment.sentiment_holdout_report(spark, sf0001).collect()
    total = sentiment.corpus(spark, sf0001).count()
    assert {r["model"] for r in rows} == {"logreg", "bernoulli_nb", "complement_nb"}
    for r in rows:
        assert r["n_train"] == int(0.9 * total) and r["n_train"] + r["n_test"] == total
        assert r["accuracy"] * r["n_test"] == pytest.approx(round(r["accuracy"] * r["n_test"]))


def test_line_quarantines_hold_the_other_lines(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "text_lines.parquet"))
    labelled = lines.where("file_name like 'labelled%'").count()
    assert sentiment.corpus(spark, sf0001).count() + sentiment.sentiment_corpus_quarantine(spark, sf0001).count() == labelled
