"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, a naive
Bayes log-ratio over hashed byte trigrams, says which side of the split a text
is on, and the codeword with the least total loss names the language. A wrong
bit is outvoted by the others; a small gap to the second-best codeword marks
the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.arrays import gram_ends, lower_letters, text_blocks
from quillmark.llm.storage import free_name

SLOTS = 1 << 15
_MIX = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` is languages x bits of -1/+1; ``weights`` is trigram slots x bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A -1/+1 code matrix: every distinct split of up to five classes, else
    the best-separated of 200 random codes of 10 * log2(classes) bits."""
    if classes == 1:
        return np.ones((1, 1), np.int8)
    if classes <= 5:
        splits = np.arange(1, 1 << (classes - 1))
        return np.vstack([-np.ones(len(splits)), *(np.where(splits >> i & 1, 1, -1) for i in range(classes - 1))]).astype(np.int8)
    rng, best, width = np.random.default_rng(seed), None, int(np.ceil(10 * np.log2(classes)))
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (classes, width))
        code = code[:, np.abs(code.sum(axis=0, dtype=int)) < classes]
        apart = (code.shape[1] - (code.astype(int) @ code.T.astype(int))) // 2 + np.eye(classes, dtype=int) * width
        if best is None or apart.min() > best[0]:
            best = apart.min(), code
    return best[1]


def _trigram_slots(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the trigram that starts at each byte, and a mask of the real ones (inside one text, with a letter in the middle)."""
    low = lower_letters(data)
    wide = np.zeros(len(low) + 2, np.uint32)
    wide[:-2] = low
    slots = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * _MIX) >> np.uint32(17)
    return slots, gram_ends(starts, len(low), 3) & (wide[1:-1] != 32)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def rows():
        for lang, c in counts.items():
            at = np.flatnonzero(c)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(c[at])], ["lang", "slot", "n"])

    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for rows_in, starts, data in text_blocks(batch.column("text"), overlap=2):
            slots, real = _trigram_slots(starts, data)
            names = langs[rows_in]
            for lang in set(names):
                mine = np.repeat(names == lang, np.diff(np.append(starts, len(data)))) & real
                counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                counts[lang] += np.bincount(slots[mine], minlength=SLOTS)
        if len(counts) > 100:
            yield from rows()
            counts.clear()
    yield from rows()


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of (text, lang); rows with a null in either teach nothing.

    Trigram counts per language are summed on Spark; the table that reaches the
    driver has at most languages x ``SLOTS`` rows. With no usable row the model
    knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    table = (rows.mapInArrow(_count_trigrams, "lang string, slot int, n long")
             .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 1), np.int8), np.zeros((SLOTS, 1), np.float32))
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, table["lang"]), table["slot"]] = table["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [(codes == s).astype(float) for s in (1, -1)]
    ratio = [np.log(np.maximum(side.T @ shares, 1e-12) / np.maximum(side.sum(axis=0), 1)[:, None]) for side in sides]
    weights = np.ones((SLOTS, 1)) if len(languages) == 1 else (ratio[0] - ratio[1]).T
    return LanguageModel(list(languages), codes, np.ascontiguousarray(weights, np.float32))


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss-weighted decoding: index of the nearest codeword, its share of the
    likelihood over all codewords, and the loss gap to the second-best."""
    loss = np.logaddexp(0, -margins[:, None, :] * codes[None, :, :]).sum(axis=2)
    best = loss.argmin(axis=1)
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    ranked = np.sort(loss, axis=1)
    gap = ranked[:, 1] - ranked[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
    return best, 1 / share.sum(axis=1), gap


def identify_language(documents: DataFrame, model: LanguageModel, ambiguous_gap: float = 0.5) -> DataFrame:
    """``documents`` with lang_pred, score (0 to 1) and ambiguous.

    The whole text counts. A text that is null, has no letter, or meets a model
    without languages gives ``und``, score 0 and ambiguous = true. Existing
    columns with those names are replaced.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("text", "lang_pred", "score", "ambiguous")]
    letters = free_name(documents.columns, "has_letter")
    rows = documents.select(*kept, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(letters))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema), "lang_pred string, score double, ambiguous boolean"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            sums, grams = np.zeros((batch.num_rows, m.weights.shape[1])), np.zeros(batch.num_rows)
            for at, starts, data in text_blocks(batch.column("text"), overlap=2):
                slots, real = _trigram_slots(starts, data)
                sums[at] += np.add.reduceat(m.weights[slots] * real[:, None], starts, axis=0)
                grams[at] += np.add.reduceat(real, starts, dtype=np.int64)
            usable = np.asarray(batch.column(letters)) & bool(m.languages)
            names, scores, gap = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if usable.any():
                # A short text is weak evidence: its margins grow with the root of its length.
                margins = sums[usable] / np.sqrt(np.maximum(grams[usable], 1))[:, None]
                best, scores[usable], gap[usable] = decode(margins, m.codes)
                names[usable] = np.asarray(m.languages, object)[best]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores), pa.array(gap < ambiguous_gap)], [*kept, "lang_pred", "score", "ambiguous"])

    return rows.mapInArrow(predict, schema)
