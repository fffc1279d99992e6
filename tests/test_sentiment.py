"""Line parsing, text cleaning and naive Bayes against plain Python."""

from __future__ import annotations

import math
import re

from quillmark.functions.text import clean_social_text
from quillmark.plans import sentiment as S
from quillmark.sources.lines import parse_delimited_corpus, parse_id_text


def test_parsers_split_and_quarantine(spark):
    lines = spark.createDataFrame([
        ("labelled_1.txt", 1, "1&&&positive&&&great &&& more\r"),
        ("labelled_1.txt", 2, "2&&&negative"),
        ("labelled_1.txt", 3, "   "),
        ("unlabelled_a.txt", 1, "7\ta\tb"),
        ("unlabelled_a.txt", 2, "no tab here"),
    ], "file_name string, line_no long, line string")
    good, bad = parse_delimited_corpus(lines)
    g = good.collect()
    assert [(r["id"], r["sentiment"], r["text"]) for r in g] == [("1", "positive", "great &&& more")]
    assert [r["line_no"] for r in bad.collect()] == [2]
    good2, bad2 = parse_id_text(lines)
    assert [(r["id"], r["text"]) for r in good2.collect()] == [("7", "a\tb")]
    assert [r["line_no"] for r in bad2.collect()] == [2]


def test_clean_social_text(spark):
    df = spark.createDataFrame([("@bob I don't like http://t.co/x café!",), ("@a_b #Win",)], "t string")
    out = [r[0] for r in df.select(clean_social_text(df["t"])).collect()]
    assert out == ["I don t like caf", "b Win"]


def _terms(t):
    return set(re.findall(r"\w{2,}", t.lower()))


def test_naive_bayes_matches_brute(spark, sf0001):
    corp = {(r["file_name"], r["line_no"]): r for r in S.corpus(spark, sf0001).collect()}
    clean = {(r["file_name"], r["line_no"]): r["text_clean"] for r in S.clean_sentiment_text(spark, sf0001).collect()}
    train = [(_terms(clean[k]), r["sentiment"]) for k, r in corp.items()]
    vocab = set().union(*[t for t, _ in train])
    classes = sorted({lab for _, lab in train})
    nc = {c: sum(1 for _, lab in train if lab == c) for c in classes}
    ct = {c: {} for c in classes}
    for t, lab in train:
        for w in t:
            ct[lab][w] = ct[lab].get(w, 0) + 1
    df = {w: sum(ct[c].get(w, 0) for c in classes) for w in vocab}

    def bern(ts, a=6.0):
        best = None
        for c in classes:
            s = 0.0
            for w in vocab:
                p = (ct[c].get(w, 0) + a) / (nc[c] + 2 * a)
                s += math.log(p) if w in ts else math.log(1 - p)
            s = round(s, 9)
            if best is None or s > best[0]:
                best = (s, c)
        return best[1]

    def comp(ts, a=8.6):
        best = None
        for c in classes:
            q = {w: a + df[w] - ct[c].get(w, 0) for w in vocab}
            tot = sum(q.values())
            s = round(sum(-math.log(q[w] / tot) for w in ts if w in vocab), 9)
            if best is None or s > best[0]:
                best = (s, c)
        return best[1]

    gb = {(r["file_name"], r["line_no"]): r["prediction"] for r in S.sentiment_bernoulli_nb(spark, sf0001).collect()}
    gc = {(r["file_name"], r["line_no"]): r["prediction"] for r in S.sentiment_complement_nb(spark, sf0001).collect()}
    assert gb and set(gb) == set(gc)
    for k in gb:
        assert gb[k] == bern(_terms(clean[k]))
        assert gc[k] == comp(_terms(clean[k]))
