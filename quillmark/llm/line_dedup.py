"""Removal of line runs that an earlier document, or an earlier part of the same one, already has.

Every stretch of lines that holds at least ``min_words`` words is a window. A
window's fingerprint is the smallest of its line hashes (winnowing), so two
equal runs of that many words always share a fingerprint, however the text
around them differs. Windows that agree in fingerprint and content are copies. Windows reach forward from each line and back from each line;
together those that match cover a repeated run to both its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.storage import free_name, saved

_BASE = 0x9E3779B97F4A7C15


def line_windows(texts: list[str | None], min_words: int) -> tuple[np.ndarray, ...]:
    """All windows of some texts as arrays: text, first line, last line, fingerprint, content hash.

    Lines count from 0; blank lines are skipped but keep their number. A text of
    fewer words than ``min_words`` has no window.
    """
    owner, line_no, hashes, words = [], [], [], []
    for i, text in enumerate(texts):
        for j, line in enumerate((text or "").split("\n")):
            if n := len(line.split()):
                owner.append(i)
                line_no.append(j)
                hashes.append(xxhash.xxh64_intdigest(line.strip()))
                words.append(n)
    owner, line_no, h, total = np.array(owner, np.int64), np.array(line_no, np.int64), np.array(hashes, np.uint64), np.append(0, np.cumsum(words, dtype=np.int64))
    n, at = len(h), np.arange(len(h))
    last = np.searchsorted(total, total[:-1] + min_words) - 1  # of the window that reaches forward from each line
    first = np.searchsorted(total, total[1:] - min_words, "right") - 1  # of the one that reaches back
    ahead, behind = last < n, first >= 0
    spans = np.concatenate([np.column_stack([at, last])[ahead], np.column_stack([first, at])[behind]])
    spans = np.unique(spans[owner[spans[:, 0]] == owner[spans[:, 1]]], axis=0) if len(spans) else np.zeros((0, 2), np.int64)
    a, b = spans.T
    if not len(a):
        return a, a, a, a.astype(np.uint64), a.astype(np.uint64)
    least = np.minimum.reduceat(np.append(h, np.uint64(0)), np.column_stack([a, b + 1]).ravel())[::2]
    powers = np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)))
    prefix = np.append(np.uint64(0), np.cumsum(h * powers[:n], dtype=np.uint64))
    return owner[a], line_no[a], line_no[b], least, (prefix[b + 1] - prefix[a]) * inverse[a]


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text_hash, runs): the line ranges of each document that repeat an earlier run.

    Documents are ordered by doc_id, null last. Rows equal in doc_id and text
    count as one document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owner, first, last, least, content = line_windows(part.column("text").to_pylist(), min_words)
                ids = part.select(["doc_id", "text_hash"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*ids.columns, *(pa.array(x.astype(np.int32)) for x in (first, last)), *(pa.array(x.view(np.int64)) for x in (least, content))], ["doc_id", "text_hash", "first", "last", "print", "content"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    windows = saved(texts.mapInArrow(find, f"doc_id {kind}, text_hash long, first int, last int, print long, content long"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "first", "last")
    # First and last copies are found where the windows are and then merged, so a very common line is no burden for one task.
    earliest = saved(windows.groupBy("print", "content").agg(F.min(place).alias("origin"), F.max(place).alias("final")).where("origin <> final").drop("final"))
    same = F.col("origin.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("origin.text_hash") == F.col("text_hash"))
    later = windows.join(earliest, ["print", "content"]).where(~same | (F.col("first") > F.col("origin.last")))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` without the lines of repeated runs, and removed_lines (replaced if it exists).

    The first copy of every run stays. Null texts stay null; a text that only
    repeats others becomes empty.
    """
    kept = [c for c in documents.columns if c != "removed_lines"]
    own, mark, found = (free_name(documents.columns, name) for name in ("own_id", "text_hash", "runs"))
    runs = repeated_runs(documents.select("doc_id", "text"), min_words).withColumnsRenamed({"doc_id": own, "text_hash": mark, "runs": found})
    rows = documents.select(*kept).join(runs, F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64("text") == F.col(mark)), "left").select(*kept, found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column("text"), np.zeros(batch.num_rows, np.int32)
            changed = np.flatnonzero(np.asarray(batch.column(found).is_valid()))
            if len(changed):
                new = texts.to_pylist()
                for i in changed:
                    lines = new[i].split("\n")
                    gone = np.zeros(len(lines) + 1, np.int64)
                    for run in batch.column(found)[i].as_py():
                        gone[run["first"]] += 1
                        gone[run["last"] + 1] -= 1
                    keep = np.cumsum(gone)[:-1] == 0
                    new[i], removed[i] = "\n".join(x for x, k in zip(lines, keep, strict=True) if k), (~keep).sum()
                texts = pa.array(new, texts.type)
            yield pa.RecordBatch.from_arrays([*(texts if c == "text" else batch.column(c) for c in kept), pa.array(removed)], [*kept, "removed_lines"])

    return rows.mapInArrow(cut, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema), "removed_lines int"]))
