"""Byte-pair encoding against the tokenizers library on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmark.llm import byte_pairs


@pytest.fixture(scope="module")
def definition() -> str:
    return byte_pairs.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts(rng: random.Random, count: int) -> list[str]:
    alphabet = [*"abcdethni'sS 12.,!-\n\t ", "  ", "the", " the", "é", "日本", "🙂", "'ll", " ", "　", "\x1c", "\x85", "<|endoftext|>", "<|endof", "՘", "\U0001d173", "ß", "½", "Ⅷ", "٣", "_", "\u0301"]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(definition, library):
    encoder = byte_pairs.ByteEncoder(definition)
    texts = odd_texts(random.Random(1), 4000)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = encoder.encode(encoder.words(text))
        assert ids.tolist() == expected.ids, repr(text)
        assert encoder.decode(ids) == library.decode(expected.ids, skip_special_tokens=False) == text
    broken = [[random.Random(i).randrange(50257) for _ in range(6)] for i in range(300)]
    assert [encoder.decode(np.array(ids)) for ids in broken] == [library.decode(ids, skip_special_tokens=False) for ids in broken]


def test_joined_halves_equal_the_whole(definition):
    encoder, rng = byte_pairs.ByteEncoder(definition), random.Random(2)
    for _ in range(1500):
        word = "".join(rng.choices(rng.choice(["a", "ab", "the", "thens", "zéß", "-=", "0123456789"]), k=rng.randint(2, 300))).encode()
        cuts = sorted({0, len(word), *(rng.randrange(len(word)) for _ in range(rng.randint(1, 5)))})
        parts = [np.array(encoder._tokens(word[a:b]), np.int32) for a, b in zip(cuts, cuts[1:], strict=False)]
        assert encoder.join_all(parts).tolist() == encoder._tokens(word).tolist(), word


def test_long_texts_are_shared_out(spark, definition, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 60)
    rng = random.Random(3)
    texts = ["".join(odd_texts(rng, 8)) for _ in range(60)] + ["the" * 200, "x y " + "ab" * 500 + "  \n" + "-" * 300 + " z", " " * 400 + "a", "", "a"]
    docs = spark.createDataFrame([*((i % 50, t, i) for i, t in enumerate(texts)), (None, None, -1)], "doc_id long, text string, n_ids int").withColumn("row", F.lit("own")).withColumn("key", F.lit(1.5))
    got = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, definition), definition).collect()
    assert all(r["row"] == "own" and r["key"] == 1.5 and r["n_ids"] == len(r["ids"] or []) for r in got)
    expected = [(t, e.ids, t) for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True)] + [(None, None, None)]
    assert sorted(map(str, expected)) == sorted(str((r["text"], r["ids"], r["decoded"])) for r in got)
    assert byte_pairs.encode_bytes(docs.limit(0), definition).count() == 0
