"""Toxicity by comparing two Kneser-Ney language models.

One model is counted on toxic and one on ordinary texts, and every occurrence
counts. Each has two parts: how likely a word is, by how many different words
come before it, and how likely it is after the word before it. Both discount
their counts and give the freed share to a distribution that the two models
share, counted over all texts. So an expression that is rare in both says little,
and one that only toxic texts use says much, even if its words are common.

The log-likelihood ratio of a text is a sum over its words and word pairs. Those
too small to tell toxicity from a difference of topic between the two sets of
texts count as none, so only telling words and pairs are kept, in a table that
grows with the corpus and is joined to the documents. The mean over the words,
turned into a probability, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quillmark.llm.arrays import lower_letters, text_blocks
from quillmark.llm.labels import bounded_sample
from quillmark.llm.storage import saved

#: The mask that spares most joins has 2 to this power bits; a bit set by chance costs a row in the join, not a wrong result.
MASK_BITS = 27
DISCOUNT = 0.75
#: Sizes up to which a ratio may count as none.
NEUTRAL = [x / 4 for x in range(4, 25)]
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Hashed ids that the first, coarse selection of labelled documents tells apart; bounds what it broadcasts.
ID_SLOTS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of telling words and pairs (key, ratio), a mask of their keys, the size
    up to which a ratio counts as none, and the calibration from mean ratio to probability."""

    ratios: DataFrame
    mask: np.ndarray
    neutral: float
    slope: float
    offset: float


def hash_words(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word of a block, and the index of its text."""
    low = lower_letters(data)
    inside = low != 32
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    fresh[starts] = inside[starts]
    at = np.flatnonzero(fresh)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(low)) - np.repeat(at, np.diff(np.append(at, len(low)))) if at[0] == 0 else np.arange(len(low)) - np.repeat(np.append(0, at), np.diff(np.concatenate([[0], at, [len(low)]])))
    parts = np.where(inside, (low.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 255], np.uint64(0))
    sums = np.add.reduceat(parts, at)
    return (sums ^ (sums >> np.uint64(29))) * _MIX, np.searchsorted(starts, at, "right") - 1


def word_pairs(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of a block after the word before it, with the index of its text; START and END stand around each text."""
    words, owner = hash_words(starts, data)
    if not len(words):
        return words, words, owner
    first = np.diff(owner, prepend=-1) != 0
    last = np.append(first[1:], True)
    before = np.where(first, START, np.roll(words, 1))
    return np.append(before, words[last]), np.append(words, np.full(last.sum(), END)), np.append(owner, owner[last])


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for two; :func:`_pair_key` is the same for columns."""
    return before ^ (words << np.uint64(17) | words >> np.uint64(47))


def _pair_key(before: str, word: str) -> Column:
    return F.col(before).bitwiseXOR(F.shiftleft(word, 17).bitwiseOR(F.shiftrightunsigned(word, 47)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(before, word, toxic, plain): how often each pair occurs in toxic and ordinary texts."""
    held: list[tuple[np.ndarray, ...]] = []

    def rows() -> Iterator[pa.RecordBatch]:
        if held:
            before, words, toxic = map(np.concatenate, zip(*held, strict=True))
            keys = pair_keys(before, words)
            order = np.argsort(keys)
            first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
            bad, total = np.add.reduceat(toxic[order], first), np.diff(np.append(first, len(order)))
            columns = before[order[first]].view(np.int64), words[order[first]].view(np.int64), bad.astype(np.int32), (total - bad).astype(np.int32)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["before", "word", "toxic", "plain"])
            held.clear()

    for batch in batches:
        labels = np.asarray(batch.column("toxic"))
        for at, starts, data in text_blocks(batch.column("text")):
            before, words, owner = word_pairs(starts, data)
            if len(words):
                held.append((before, words, labels[at][owner]))
            if sum(len(x[0]) for x in held) > 4_000_000:
                yield from rows()
    yield from rows()


def _given_up(count: Column) -> Column:
    """What a count gives to the backoff: an expression seen once is none yet and gives all."""
    return F.when(count < 2, count).otherwise(DISCOUNT)


def _share(count: str, total: str | float, freed: str | float, backoff: Column) -> Column:
    """The discounted share of a count, plus what the freed share gives by ``backoff``; a class without counts has only that."""
    total, freed = (F.col(x) if isinstance(x, str) else F.lit(x) for x in (total, freed))
    return F.when(total > 0, (F.col(count) - _given_up(F.col(count)) + freed * backoff) / total).otherwise(backoff)


def likelihood_ratios(pairs: DataFrame) -> DataFrame:
    """(key, ratio) of words and pairs from (before, word, toxic, plain), one row per pair.

    Words are judged by how many different words came before them in each
    class, pairs by how often they occur. Expressions that neither class has
    seen twice are left out, as they say nothing.
    """
    classes = ("toxic", "plain")
    words = pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in classes), F.count("*").alias("kinds"))
    t = words.agg(*(F.sum(c).alias(c) for c in (*classes, "kinds")), *(F.sum(_given_up(F.col(c))).alias(f"{c}_freed") for c in classes)).first()
    if not t["toxic"] or not t["plain"]:
        return pairs.select(F.col("word").alias("key"), F.lit(0.0).alias("ratio")).limit(0)

    def ratio(table: DataFrame, key: Column, totals: dict, freed: dict, backoff: Column) -> DataFrame:
        toxic, plain = (_share(c, totals[c], freed[c], backoff) for c in classes)
        return table.where("toxic > 1 or plain > 1").select(key.alias("key"), F.log(toxic / plain).alias("ratio"))

    freed = {c: f"{c}_freed" for c in classes}
    contexts = pairs.groupBy("before").agg(*(F.sum(c).alias(f"{c}_total") for c in classes), *(F.sum(_given_up(F.col(c))).alias(freed[c]) for c in classes))
    often = pairs.where("toxic > 1 or plain > 1").join(contexts, "before")
    return (ratio(words, F.col("word"), {c: float(t[c]) for c in classes}, {c: float(t[freed[c]]) for c in classes}, F.col("kinds") / t["kinds"])
            .union(ratio(often, _pair_key("before", "word"), {c: f"{c}_total" for c in classes}, freed, (F.col("toxic") + F.col("plain")) / (F.col("toxic_total") + F.col("plain_total")))))


def _mask(ratios: DataFrame) -> np.ndarray:
    """A bit for each group of keys that has a ratio, as 64-bit words."""
    place = F.shiftrightunsigned("key", 64 - MASK_BITS)
    rows = ratios.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MASK_BITS}) & 63 as int))")).alias("bits")).toArrow()
    mask = np.zeros(1 << MASK_BITS - 6, np.uint64)
    mask[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return mask


def _mean_ratios(documents: DataFrame, ratios: DataFrame, mask: np.ndarray, neutral: list[float], column: str) -> DataFrame:
    """``documents`` without the text, with an array in ``column``: for each size
    in ``neutral``, the mean ratio after every word's and pair's is drawn towards zero by it."""
    shared = documents.sparkSession.sparkContext.broadcast(mask)
    row = F.struct(*(c for c in documents.columns if c not in ("text", column))).alias("row")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = np.zeros(batch.num_rows, np.int64), []
            for at, starts, data in text_blocks(batch.column("text")):
                before, words, owner = word_pairs(starts, data)
                sizes += np.bincount(at[owner], words != END, batch.num_rows).astype(np.int64)
                keys, rows = np.append(words, pair_keys(before, words)), np.tile(at[owner], 2)
                place = keys >> np.uint64(64 - MASK_BITS)
                telling = (shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                found.append((rows[telling], keys[telling]))
            rows, keys = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
            order = np.lexsort((keys, rows))
            rows, keys = rows[order], keys[order]
            first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[:len(rows)])
            counts = np.diff(np.append(first, len(rows))).astype(np.int32)  # of an expression in its text
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(rows[first], minlength=batch.num_rows))).astype(np.int32))
            found = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (keys[first].view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes), *found], ["row", "size", "key", "count"])

    told = documents.select(row, "text").mapInArrow(tell, StructType([*documents.select(row).schema, StructField("size", LongType()), StructField("key", ArrayType(LongType())), StructField("count", ArrayType(IntegerType()))]))
    told = saved(told.withColumn("place", F.monotonically_increasing_id()))
    sums = (told.select("place", F.inline(F.arrays_zip("key", "count"))).join(ratios, "key")
            .groupBy("place").agg(*(F.sum(F.col("count") * F.signum("ratio") * F.greatest(F.abs("ratio") - size, F.lit(0.0))).alias(f"sum{i}") for i, size in enumerate(neutral))))
    means = F.array(*(F.coalesce(F.col(f"sum{i}") / F.greatest("size", F.lit(1)), F.lit(0.0)) for i in range(len(neutral))))
    return told.join(sums, "place", "left").select("row.*", means.alias(column))


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` joined with their labels. Documents whose hashed id no label has
    are left out before the join, so that mostly labelled texts are shuffled."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).cast("int").alias("slot")
    wanted = F.broadcast(labels.select(slot).distinct())  # ID_SLOTS integers at most
    return texts.withColumn("slot", slot).join(wanted, "slot", "left_semi").drop("slot").join(labels, "doc_id")


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, calibration: int = 5000) -> ToxicityModel:
    """Count both models on four fifths of the labelled documents. On the rest,
    of which at most ``calibration`` are used, choose the size up to which a
    ratio counts as none and fit the curve from mean ratio to probability.

    ``labels`` has (doc_id, toxic); null ids, null labels and null texts teach
    nothing. Without any label every text scores 0.5.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    texts, apart = documents.where("text is not null").select("doc_id", "text"), F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    counts = _labelled(texts.where(~apart), usable.where(~apart)).select("text", "toxic").mapInArrow(_count, "before long, word long, toxic int, plain int")
    pairs = saved(counts.groupBy("before", "word").agg(*(F.sum(c).alias(c) for c in ("toxic", "plain"))))
    ratios = saved(likelihood_ratios(pairs).where(F.abs("ratio") > NEUTRAL[0]).groupBy("key").agg(F.sum("ratio").alias("ratio")))
    mask = _mask(ratios)
    judged = _mean_ratios(texts.join(F.broadcast(bounded_sample(usable.where(apart), "doc_id", calibration)), "doc_id"), ratios, mask, NEUTRAL, "ratio").toPandas()
    fits = [calibrate(np.array([r[i] for r in judged["ratio"]]), judged["toxic"].to_numpy()) for i in range(len(NEUTRAL))]
    best = min(range(len(NEUTRAL)), key=lambda i: fits[i][2])
    return ToxicityModel(ratios, mask, NEUTRAL[best], *fits[best][:2])


def calibrate(ratio: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """The logistic curve from mean ratio to probability (ridge-regularised Newton steps): slope, offset and log loss."""
    if len(ratio) == 0:
        return 1.0, 0.0, 0.0
    unit = ratio.std() or 1.0
    x, w = np.column_stack([ratio / unit, np.ones(len(ratio))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - toxic) + 0.01 * w)
    odds = np.where(toxic > 0, 1, -1) * (x @ w)
    return float(w[0] / unit), float(w[1]), float(np.logaddexp(0, -odds).mean())


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``documents`` without the text, with each whole text's toxicity from 0 to 1 in ``column`` (replaced if it exists).

    A text without a word has a ratio of 0.
    """
    odds = F.col(column)[0] * model.slope + model.offset
    return _mean_ratios(documents, model.ratios, model.mask, [model.neutral], column).withColumn(column, 1 / (1 + F.exp(-odds)))
