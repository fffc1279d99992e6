"""Ranked keyword search against a brute-force version on made-up texts."""

from __future__ import annotations

import math
import random
import re

from quillmark.llm import ball_search


def brute_ranking(documents: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, terms(t)) for i, t in documents if i is not None]
    count, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    asked: dict[int, set[str]] = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = dict.fromkeys(range(len(held)), 0)
        for term in wanted:
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in t for _, t in held) + 1)))
            for i, (_, own) in enumerate(held):
                often = own.count(term)
                scores[i] += weight * (1000000000 * often // (1000 * often + 20 * (50 + 50 * len(own) * count // length)))
        best = sorted((-s, held[i][0]) for i, s in scores.items() if s > 0)[:top]
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found)


def test_ranking_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ball_search, "LEAF_ROWS", 4)
    monkeypatch.setattr(ball_search, "TREE_ENTRIES", 400)
    monkeypatch.setattr(ball_search, "PIECE", 50)
    rng = random.Random(1)
    stems = "a Bee see De é 日本 x1 the the the of".split()

    def text(n: int) -> str:
        return "".join("".join(rng.choices(stems, k=rng.randint(1, 2))) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))

    documents = [(i, text(rng.choice([1, 5, 40, 90]))) for i in range(300)]
    documents += [(400 + i, documents[3][1]) for i in range(30)] + [documents[5], (500, None), (501, ""), (502, "?! ."), (None, text(9)), (503, "long" * 500), (504, text(3000))]
    queries = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(3, "bee"), (20, None), (21, ""), (22, "nowhere"), (None, "bee"), (23, "long" * 500)]
    table = spark.createDataFrame([(None, i, t) for i, t in documents], "score string, doc_id long, text string")
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = sorted(map(tuple, ball_search.rank_documents(table.repartition(3), asked, top=8).collect()))
    assert got == brute_ranking(documents, queries, 8)
    assert ball_search.rank_documents(table.limit(0), asked).count() == ball_search.rank_documents(table, asked.limit(0)).count() == 0


def test_far_subtrees_are_not_scored():
    import numpy as np

    rng = np.random.default_rng(2)
    rows = [np.unique(rng.integers(0, 40, 12)) + 40 * (i % 50) for i in range(5000)]
    weights = np.full(2000, 1000)
    tree = ball_search.BallTree(np.arange(5000), np.array([len(r) for r in rows]), np.concatenate(rows), np.full(sum(map(len, rows)), 300_000), weights)
    query, scored = np.zeros(2000, np.int64), []
    query[rows[7]] = 1000
    tree.strengths = type("Counted", (), {"__getitem__": lambda self, at, held=tree.strengths: scored.append(at) or held[at]})()
    ids, _ = tree.search(query, (np.zeros(0, np.int64), np.zeros(0, np.int64)), 5)
    assert ids[0] == 7 and len(scored) < 64  # of 128 leaves
