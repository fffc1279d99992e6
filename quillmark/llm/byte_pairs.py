"""Encoding texts to the ids of a byte-level BPE tokenizer, and back.

Texts are cut into words as the tokenizer's pattern says, and most words come
up again and again, so their ids are remembered. A long text is encoded in
parts by many tasks. A word longer than a part, such as a run of letters
without any space, is cut too, and its parts' ids are joined like a tree: the
ids around each join are encoded anew, in growing windows, until the first and
the last id of the window stay as they were. A sequence of ids is an encoding
exactly if every two neighbours are the encoding of their joint text, so the
ids further out stay right.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quillmark.llm.pieces import Remembered
from quillmark.llm.storage import saved

#: Characters that one task encodes at a time; longer texts are shared out.
PART = 1 << 16
PARTS = pa.schema([("key", pa.int64()), ("part", pa.int32()), ("joins", pa.bool_()), ("words", pa.list_(pa.string()))])
IDS = StructField("ids", ArrayType(IntegerType()))

# How byte-level tokenizers split a text: contractions, letters, numbers and signs with a space before them, white space.
# The separators U+001C to U+001F are white space to Python, but signs to the tokenizer.
WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|[_\x1c-\x1f])+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")


def byte_letters() -> str:
    """The character that stands for each byte in the vocabulary: itself if it is visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class ByteEncoder:
    """Encodes and decodes with a tokenizer given as JSON; remembers the ids of words."""

    def __init__(self, definition: str, remembered: int = 600_000):
        from tokenizers import Tokenizer

        told = json.loads(definition)
        if told["normalizer"] or told["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level tokenizers without a normaliser or an added space are supported")
        tokenizer = Tokenizer.from_str(definition)
        self.model, self.splitter = tokenizer.model, tokenizer.pre_tokenizer
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        value = {letter: b for b, letter in enumerate(self.letters)}
        self.decoded = {i: bytes(value[c] for c in token) for token, i in told["model"]["vocab"].items()} | {i: t.encode() for t, i in self.special.items()}
        self.known = Remembered(self._ids, remembered)

    def _tokens(self, data: bytes) -> array:
        """The ids of bytes that the pattern leaves in one piece."""
        return array("i", [t.id for t in self.model.tokenize(data.decode("latin-1").translate(self.letters))])

    def _ids(self, word: str) -> bytes:
        if word in self.special:
            return array("i", [self.special[word]]).tobytes()
        return self._tokens(word.encode()).tobytes()

    def words(self, text: str) -> list[str]:
        """The text cut where no id reaches across; special tokens stand alone."""
        if self.marks and len(parts := self.marks.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]
        if not text.isascii() and any(c > "\x7f" and (c.isnumeric() or unicodedata.category(c) == "Cn") for c in set(text)):
            # The pattern above takes fractions and the like for letters, and Unicode versions differ on newer characters.
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def encode(self, words: list[str]) -> np.ndarray:
        """The ids of a text's words."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of a word from those of its two halves."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            new = np.array(self._tokens(b"".join(map(self.decoded.__getitem__, [*a.tolist(), *b.tolist()]))), np.int32)
            if (new[0] == a[0] or width >= len(left)) and (new[-1] == b[-1] or width >= len(right)):
                return np.concatenate([left[:-width], new, right[width:]])
            width *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a word from those of its parts in order, joined two by two."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> ByteEncoder:
    """One encoder for all tasks of a worker, so that what it remembers outlives a task."""
    return ByteEncoder(definition)


def load_tokenizer(path: str | None = None) -> str:
    """A byte-level tokenizer's JSON; ``path`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def word_parts(words: list[str]) -> Iterator[tuple[list[str], bool]]:
    """Words in parts of about PART characters. A longer word is cut into parts
    of its own; True marks those that go on with the word of the part before."""
    part, size = [], 0
    for word in words:
        if part and size + len(word) > PART:
            yield part, False
            part, size = [], 0
        if len(word) > PART:
            yield from (([word[i:i + PART]], i > 0) for i in range(0, len(word), PART))
        else:
            part.append(word)
            size += len(word)
    if part:
        yield part, False


def _ids_array(ids: list[np.ndarray | None]) -> pa.Array:
    sizes = [0 if x is None else len(x) for x in ids]
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append([x is None for x in ids], False))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)])))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256))


def encode_bytes(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ids (array of int) and n_ids of their text (both replaced if they exist).

    ``tokenizer`` is the JSON that :func:`load_tokenizer` reads. Special tokens
    that a text spells out become their ids; none are added. A null text gives
    null ids and n_ids 0, an empty one no ids.
    """
    known = documents.sparkSession.sparkContext.broadcast(tokenizer)  # as large as the tokenizer file
    rows = documents.select(F.struct("*").alias("row"), "text")
    long = F.coalesce(F.length("text") > PART, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(known.value)
        for some in _slices(batches):
            ids = [encoder.encode(encoder.words(t.as_py())) if t.is_valid else None for t in some["text"]]
            yield pa.RecordBatch.from_arrays([some["row"], _ids_array(ids)], ["row", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(known.value)
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                for part, (words, joins) in enumerate(word_parts(encoder.words(text.as_py()))):
                    yield pa.RecordBatch.from_pylist([{"key": key, "part": part, "joins": joins, "words": words}], PARTS)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(known.value)
        for batch in batches:
            ids = [encoder.encode(words.as_py()) for words in batch["words"]]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["part"], batch["joins"], _ids_array(ids)], ["key", "part", "joins", "ids"])

    def put_together(parts: pa.Table) -> pa.Table:
        parts, words = parts.sort_by("part"), []
        for ids, joins in zip(parts["ids"], parts["joins"].to_pylist(), strict=True):
            if not joins:
                words.append([])
            words[-1].append(np.asarray(ids.values))
        ids = np.concatenate([shared_encoder(known.value).join_all(word) for word in words])
        return pa.table({"key": parts["key"][:1], "ids": _ids_array([ids])})

    short = rows.where(~long).mapInArrow(whole, StructType([*rows.select("row").schema, IDS]))
    kept = saved(rows.where(long).select(F.monotonically_increasing_id().alias("key"), "row"))
    parts = kept.select("key", "row.text").mapInArrow(cut, "key long, part int, joins boolean, words array<string>").repartition("key", "part")
    joined = parts.mapInArrow(encode_parts, "key long, part int, joins boolean, ids array<int>").groupBy("key").applyInArrow(put_together, "key long, ids array<int>")
    encoded = short.union(kept.join(joined, "key").select("row", "ids"))
    return encoded.select(*(F.col("row")[c].alias(c) for c in documents.columns if c not in ("ids", "n_ids")), "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"))


def decode_bytes(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with decoded, the text that their ids stand for (replaced if it exists); null ids give null."""
    known = documents.sparkSession.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.struct(*(c for c in documents.columns if c != "decoded")).alias("row"), "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(known.value)
        for some in _slices(batches):
            texts = [encoder.decode(np.asarray(ids.values)) if ids.is_valid else None for ids in some["ids"]]
            yield pa.RecordBatch.from_arrays([some["row"], pa.array(texts, pa.string())], ["row", "decoded"])

    return rows.mapInArrow(run, StructType([*rows.select("row").schema, StructField("decoded", StringType())])).select("row.*", "decoded")
