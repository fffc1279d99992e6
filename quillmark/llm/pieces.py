"""Encoding texts to SentencePiece ids and back, with a streaming Viterbi search.

A text is a lattice of vocabulary pieces. A path through it is the encoding of
a byte-pair model exactly if every two neighbouring pieces are what the model
makes of their joint text, so each boundary has at most one surviving path. The
search keeps only the boundaries within the longest piece's reach, and writes
ids out as soon as all survivors lead back to one boundary.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Judged pairs of pieces that an encoder remembers.
PAIRS = 1 << 19


@dataclass(frozen=True)
class PieceVocabulary:
    """Ids and merge scores of the pieces, the ids of the 256 bytes, and each id's bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    decoded: list[bytes]

    @cached_property
    def encoder(self) -> PieceEncoder:
        """One encoder for all tasks of a worker, so that what it remembers outlives a task."""
        return PieceEncoder(self)


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Read a byte-pair model with byte fallback; ``path`` defaults to
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [i for i in range(len(names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    decoded = [b""] * len(names)
    for i in plain:
        decoded[i] = names[i].replace(SPACE, " ").encode()
    for b, i in enumerate(byte_ids):
        decoded[i] = bytes([b])
    return PieceVocabulary({names[i]: i for i in plain}, {names[i]: model.get_score(i) for i in plain}, byte_ids, decoded)


def closed_stretches(pieces: list[str]) -> str:
    """A pattern that cuts text where no piece reaches across, so that all paths
    meet there: around a line end, before the spaces of a word, and after its
    last letter. Letters that some piece joins to a following sign don't count
    as letters here.
    """
    if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
        return r"(?s).+"
    pairs, signs, letter = {x for p in pieces for x in zip(p, p[1:], strict=False)}, set(), re.compile(r"[^\W\d_]")
    while more := {a for a, b in pairs if letter.match(a) and a not in signs and (b in signs or not letter.match(b))}:
        signs |= more
    own = re.escape("".join(sorted(signs)))
    letters, others = rf"[^\W\d_{own}]", rf"(?:(?![\n{SPACE}])[\W\d_{own}])"
    return f"{SPACE}*+(?:{letters}++|{others}++{letters}*+)|{SPACE}+|\n"


class Remembered(dict):
    """Ids by stretch of text, worked out when first asked for. Long stretches are not kept. A full
    store becomes the older one, from which stretches still in use come back."""

    def __init__(self, work: Callable[[str], bytes], most: int):
        super().__init__()
        self.work, self.most, self.older = work, most // 2, {}

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            ids = self.work(stretch)
        if len(stretch) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[stretch] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes texts with a vocabulary; remembers the ids of short, closed stretches of text."""

    def __init__(self, vocabulary: PieceVocabulary, remembered: int = 600_000):
        self.vocabulary, self.longest = vocabulary, max(map(len, vocabulary.ids))
        self.tree: dict = {}  # by character; the key "" holds a piece that ends there
        for piece in vocabulary.ids:
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece
        self.stretches = re.compile(closed_stretches([p for p in vocabulary.ids if len(p) > 1]))
        self.after: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # does a piece fit behind this one?
        self.judged = 0
        self.known = Remembered(self._ids, remembered)

    def _judge(self, left: str, right: str) -> bool:
        if self.judged >= PAIRS:
            self.after.clear()
            self.judged = 0
        self.judged += 1
        fits = self.after[left][right] = self._fits(left, right)
        return fits

    def _fits(self, left: str, right: str) -> bool:
        """Does the model split the joint text into exactly these two pieces?"""
        parts = [*left, *right]
        while True:
            scores = [self.vocabulary.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts == [x for x in (left, right) if x]
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def segment(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text (characters without a piece stand alone), in runs that come as soon as they are settled."""
        back: dict[int, tuple[int, str]] = {0: (-1, "")}
        own, longest, settled, size = self.vocabulary.ids, self.longest, 0, len(text)
        for at in range(size):
            if size in back:  # a boundary has one path at most, so nothing can change the last one's
                break
            if at - settled >= 4 * longest:
                ends = {e for e in back if e >= at}
                while len(ends) > 1:
                    last = max(ends)
                    ends = ends - {last} | {back[last][0]}
                yield self._path(back, settled, end := ends.pop())
                settled, back = max(settled, end), {e: x for e, x in back.items() if e >= end}
            if at not in back:
                continue
            left, node = back[at][1], self.tree
            after = self.after[left]
            if text[at] not in own and at + 1 not in back and self._judge(left, text[at]):
                back[at + 1] = at, text[at]
            for end, char in enumerate(text[at:at + longest], at + 1):
                if (node := node.get(char)) is None:
                    break
                if "" in node and end not in back:
                    piece = node[""]
                    if (fits := after.get(piece)) is None:
                        fits = self._judge(left, piece)
                    if fits:
                        back[end] = at, piece
        yield self._path(back, settled, size)

    @staticmethod
    def _path(back: dict[int, tuple[int, str]], start: int, end: int) -> list[str]:
        path = []
        while end > start:
            end, piece = back[end]
            path.append(piece)
        path.reverse()
        return path

    def _ids(self, text: str) -> bytes:
        own, ids = self.vocabulary.ids, array("i")
        for pieces in self.segment(text):
            for piece in pieces:
                if piece in own:
                    ids.append(own[piece])
                else:
                    ids.extend(self.vocabulary.byte_ids[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a leading space is added first, as the model was built with."""
        if not text:
            return np.zeros(0, np.int32)
        stretches = self.stretches.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the added space."""
        text = b"".join(map(self.vocabulary.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def encode_documents(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``documents`` with ids (array of int) and n_ids (both replaced if they exist). A null text gives null ids and n_ids 0."""
    return _map_texts(documents, vocabulary, ["ids", "n_ids"], "ids array<int>, n_ids int", "text", _encode_batch)


def decode_documents(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``documents`` with decoded, the text that their ids stand for (replaced if it exists); null ids give null."""
    return _map_texts(documents, vocabulary, ["decoded"], "decoded string", "ids", _decode_batch)


def _encode_batch(encoder: PieceEncoder, texts: pa.Array) -> list[pa.Array]:
    ids = [encoder.encode(t.as_py()) if t.is_valid else None for t in texts]
    sizes = np.array([0 if x is None else len(x) for x in ids], np.int32)
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append([x is None for x in ids], False))
    flat = np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)])
    return [pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(sizes)]


def _decode_batch(encoder: PieceEncoder, ids: pa.Array) -> list[pa.Array]:
    return [pa.array([encoder.decode(np.asarray(x.values)) if x.is_valid else None for x in ids], pa.string())]


def _map_texts(documents: DataFrame, vocabulary: PieceVocabulary, new: list[str], schema: str, source: str, work) -> DataFrame:
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the tokenizer file
    kept = [c for c in documents.columns if c not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = known.value.encoder
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *work(encoder, part.column(source))], [*kept, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema]
    return documents.select(*kept, *([source] if source not in kept else [])).mapInArrow(run, ", ".join([*fields, schema]))
