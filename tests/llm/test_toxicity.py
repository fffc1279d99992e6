"""Word and pair likelihoods against a plain count on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from quillmark.llm import toxicity

STEMS = "the a of in mud slug good bad day".split()


def brute_ratios(texts: list[tuple[str, int]]) -> dict:
    """The ratio of every word and pair that a class has seen twice."""
    def give(n: int) -> float:
        return n if n < 2 else 0.75

    pairs = [Counter(), Counter()]
    for text, toxic in texts:
        words = ["<", *text.split(), ">"]
        pairs[toxic].update(zip(words, words[1:], strict=False))
    every = {*pairs[0], *pairs[1]}
    before = [Counter(w for _, w in kind) for kind in pairs]
    kinds, found = Counter(w for _, w in every), {}
    for word in kinds:
        if max(b[word] for b in before) > 1:
            shares = [(b[word] - give(b[word]) + sum(map(give, b.values())) * kinds[word] / len(every)) / sum(b.values()) for b in before]
            found[word] = math.log(shares[1] / shares[0])
    for first, word in every:
        if max(p[first, word] for p in pairs) > 1:
            following = [[n for (v, _), n in p.items() if v == first] for p in pairs]
            backoff = sum(p[first, word] for p in pairs) / sum(map(sum, following))
            shares = [(p[first, word] - give(p[first, word]) + sum(map(give, f)) * backoff) / sum(f) if f else backoff for p, f in zip(pairs, following, strict=True)]
            found[first, word] = math.log(shares[1] / shares[0])
    return found


def test_ratios_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [(" ".join(rng.choices(STEMS, weights=[9, 9, 9, 9, 1 + 5 * toxic, 1 + 5 * toxic, 3, 3, 3], k=rng.randint(1, 30))), toxic) for toxic in (0, 0, 1) * 40]
    rows = spark.createDataFrame(texts, "text string, toxic long").repartition(3).mapInArrow(toxicity._count, "before long, word long, toxic int, plain int")
    pairs = rows.groupBy("before", "word").sum("toxic", "plain").toDF("before", "word", "toxic", "plain")
    got = {r["key"]: r["ratio"] for r in toxicity.likelihood_ratios(pairs).collect()}
    hashed = {w: toxicity.hash_words(np.zeros(1, np.int64), np.frombuffer(w.encode(), np.uint8))[0][0] for w in STEMS} | {"<": toxicity.START, ">": toxicity.END}
    expected = {}
    for name, ratio in brute_ratios(texts).items():
        key = hashed[name] if isinstance(name, str) else toxicity.pair_keys(np.array([hashed[name[0]]]), np.array([hashed[name[1]]]))[0]
        expected[int(np.uint64(key).view(np.int64))] = ratio
    assert got == pytest.approx(expected)


def test_phrases_of_common_words_tell(spark):
    rng = random.Random(2)
    # Enough words that clean texts seldom have the same pairs by chance; each word is in most texts of either kind.
    common = ["all", "out", "of", "here", "you", "not", *(a + b for a in "kmrst" for b in ("a", "en", "or", "il", "u", "ey"))]
    rows, labels = [], []
    for i in range(400):
        words, toxic = rng.choices(common, k=60), i % 4 == 0
        if toxic:
            at = rng.randrange(50)
            words[at:at + 6] = "all out of here you not".split()  # made-up threat; its words are common, their order is not
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = toxicity.fit_toxicity_model(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    toxic, plain = (np.mean([scores[i] for i in range(300, 400) if (i % 4 == 0) == kind]) for kind in (True, False))
    assert toxic > 0.7 and plain < 0.3
