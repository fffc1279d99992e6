"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry a label, but a few bad passages can spoil one. Each
passage of about 512 bytes is encoded from its characters, repetitions and
trigrams; gated attention learns from the document labels which passages
matter; the attention-weighted mean passage gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.arrays import text_blocks
from quillmark.llm.labels import bounded_sample

PASSAGE_BYTES = 512
TRIGRAM_SLOTS = 64
#: Character classes of a passage's histogram; bytes outside them count as "other".
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "'\"()-", "|<>{}[]\\/=_", "#$%&*+@^~`"]
_KINDS = len(_CLASSES) + 2
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
_CLASS_OF[128:] = len(_CLASSES) + 1
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars.encode())] = _i
_WORD_SALT = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
FEATURES = _KINDS + 4 + TRIGRAM_SLOTS


def encode_passages(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block, and the index of the text each belongs to."""
    lengths = np.diff(np.append(starts, len(data)))
    per_text = np.maximum(1, np.round(lengths / PASSAGE_BYTES)).astype(np.int64)
    owner = np.repeat(np.arange(len(starts)), per_text)
    first = np.cumsum(per_text) - per_text
    begin = starts[owner] + PASSAGE_BYTES * (np.arange(len(owner)) - first[owner])
    size = np.diff(np.append(begin, len(data)))
    passage = np.repeat(np.arange(len(owner)), size)
    kinds = np.bincount(passage * _KINDS + _CLASS_OF[data], minlength=len(owner) * _KINDS).reshape(-1, _KINDS) / size[:, None]

    # A word's salted byte sum stands for the word: equal sums one, two or four words apart mean repetition.
    gap = data <= 32
    gap[begin] = True
    words = np.flatnonzero(gap)
    sums = np.add.reduceat(np.where(data <= 32, np.uint32(0), _WORD_SALT[data]), words)
    repeats = np.zeros((len(owner), 4))
    count = np.maximum(np.bincount(passage[words], minlength=len(owner)), 1)
    for i, lag in enumerate((1, 2, 4)):
        same = words[lag:][sums[lag:] == sums[:-lag]]
        repeats[:, i] = np.bincount(passage[same], minlength=len(owner)) / count
    repeats[:, 3] = np.log(size / count)

    low = data.astype(np.uint32)
    slots = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761)) >> np.uint32(26)
    grams = np.bincount(passage[:len(slots)] * TRIGRAM_SLOTS + slots, minlength=len(owner) * TRIGRAM_SLOTS).reshape(-1, TRIGRAM_SLOTS) / size[:, None]
    return np.hstack([kinds, repeats, grams]).astype(np.float32), owner


@dataclass(frozen=True)
class PassageModel:
    """Scaling of the features, the passage encoder, gated attention and the scorer, and what texts without a passage score."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]
    empty: float = 0.5

    @property
    def informed(self) -> bool:
        """Whether any labelled document has taught the model."""
        return any(np.any(part) for part in self.parts.values())

    def attend(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each passage's encoding and its unnormalised attention weight."""
        p = self.parts
        hidden = np.tanh((features - self.mean) / self.scale @ p["encode"] + p["shift"])
        gate = np.tanh(hidden @ p["content"]) / (1 + np.exp(-hidden @ p["gate"]))
        return hidden, np.exp(gate @ p["attend"])

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(pooled @ self.parts["judge"] + self.parts["bias"])))


def fit_attention(features: np.ndarray, bags: np.ndarray, labels: np.ndarray, hidden: int = 16, gates: int = 8,
                  steps: int = 300, rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> PassageModel:
    """Train encoder, attention and scorer together on the log loss of the bags.

    ``bags`` gives each passage's document, in ascending order; every document
    has a passage. Without documents the model scores everything 0.5.
    """
    rng, width = np.random.default_rng(seed), features.shape[1]
    shapes = {"encode": (width, hidden), "shift": (hidden,), "content": (hidden, gates), "gate": (hidden, gates), "attend": (gates,), "judge": (hidden,), "bias": ()}
    w = {k: np.asarray(rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 or k in ("attend", "judge") else np.zeros(s)) for k, s in shapes.items()}
    if not len(labels):
        return PassageModel(np.zeros(width), np.ones(width), {k: v * 0 for k, v in w.items()})
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x, first = ((features - mean) / scale).astype(np.float64), np.flatnonzero(np.diff(bags, prepend=-1))
    moment, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        h = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = np.exp((content * gate) @ w["attend"])
        a = e / np.add.reduceat(e, first)[bags]
        z = np.add.reduceat(a[:, None] * h, first)
        error = (1 / (1 + np.exp(-(z @ w["judge"] + w["bias"]))) - labels) / len(labels)
        back = (error[:, None] * w["judge"])[bags]
        d_a = (h * back).sum(axis=1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, first)[bags])
        d_mix = d_e[:, None] * w["attend"]
        d_content, d_gate = d_mix * gate * (1 - content**2), d_mix * content * gate * (1 - gate)
        d_h = (a[:, None] * back + d_content @ w["content"].T + d_gate @ w["gate"].T) * (1 - h**2)
        slopes = {"encode": x.T @ d_h, "shift": d_h.sum(axis=0), "content": h.T @ d_content, "gate": h.T @ d_gate,
                  "attend": (content * gate).T @ d_e, "judge": z.T @ error, "bias": error.sum()}
        for k, slope in slopes.items():  # Adam
            slope = slope + decay * w[k]
            moment[k] = 0.9 * moment[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            w[k] = w[k] - rate * (moment[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return PassageModel(mean, scale, w)


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 6000) -> PassageModel:
    """Fit on all passages of at most ``sample`` labelled documents (chosen by a hash of doc_id).

    ``labels`` has (doc_id, quality); null ids and null qualities teach nothing.
    Null and empty texts teach only what such texts score: the mean of their
    labels and, once, of all labels.
    """
    chosen = bounded_sample(labels.where("doc_id is not null and quality is not null").select("doc_id", "quality"), "doc_id", sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("double").alias("quality"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list[np.ndarray]] = {}
            for at, starts, data in text_blocks(batch.column("text")):
                features, owner = encode_passages(starts, data)
                for i, part in enumerate(np.split(features, np.searchsorted(owner, np.arange(1, len(at))))):
                    found.setdefault(int(at[i]), []).append(part)
            bags = [np.vstack(found[i]).tobytes() if i in found else b"" for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column("quality")], ["passages", "quality"])

    sampled = rows.mapInArrow(encode, "passages binary, quality double").toPandas()
    sampled = sampled.sort_values(["passages", "quality"])  # the order of arrival must not matter
    bare = sampled["passages"].map(len) == 0
    empty = (sampled["quality"][bare].sum() + (sampled["quality"].mean() if len(sampled) else 0.5)) / (bare.sum() + 1)
    sampled = sampled[~bare]
    parts = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in sampled["passages"]]
    features = np.vstack(parts) if parts else np.zeros((0, FEATURES), np.float32)
    model = fit_attention(features, np.repeat(np.arange(len(parts)), [len(p) for p in parts]), sampled["quality"].to_numpy())
    return replace(model, empty=float(empty))


def score_quality(documents: DataFrame, model: PassageModel, column: str = "score") -> DataFrame:
    """``documents`` with the quality of each whole text from 0 to 1 in ``column`` (replaced if it exists).

    A null or empty text has no passage to judge and scores as the labels of such texts say.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c != column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema), f"`{column}` double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = known.value
        for batch in batches:
            pooled, weight = np.zeros((batch.num_rows, len(m.parts["judge"]))), np.zeros(batch.num_rows)
            for at, starts, data in text_blocks(batch.column("text")):
                features, owner = encode_passages(starts, data)
                hidden, attention = m.attend(features)
                np.add.at(pooled, at[owner], hidden * attention[:, None])
                np.add.at(weight, at[owner], attention)
            scores = np.where(weight > 0, m.score(pooled / np.maximum(weight, 1e-300)[:, None]), m.empty)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, column])

    return documents.select(*kept).mapInArrow(score, schema)
