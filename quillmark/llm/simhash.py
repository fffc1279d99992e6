"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints that differ in r bits have bit counts that differ by at most r
in total, over the whole and over any split into parts. Fingerprints are tiled
by the bit counts of their four 16-bit parts, and only pairs of tiles within
the radius are compared, every fingerprint with every other, with numpy.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.llm.components import connected_components
from quillmark.llm.storage import free_name, saved

TILE_ROWS = 4096
_PIECE = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is in over half the XXH64 hashes of its word shingles.

    A-Z count as lower case. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    ones, total, carried, at = np.zeros(64, np.int64), 0, [], 0
    text = text or b""
    while at < len(text):
        cut = _BLANK.search(text, min(at + _PIECE, len(text)))
        end = cut.start() if cut else len(text)
        words = carried + text[at:end].lower().split()
        at = end
        if at < len(text) and len(words) < shingle:
            carried = words
            continue
        if not words or (total and len(words) < shingle):
            break
        line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
        begins = np.append(0, ends[:-1])[:max(len(words) - shingle + 1, 1)].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], seed) for a, b in zip(begins, ends[min(shingle, len(words)) - 1:].tolist(), strict=True)], np.uint64)
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - shingle + 1:] if shingle > 1 else []
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_documents(documents: DataFrame, shingle: int = 3, seed: int = 42, column: str = "print") -> DataFrame:
    """``documents`` with the SimHash of each whole text as a signed 64-bit integer in ``column`` (replaced if it exists)."""
    kept = [c for c in documents.columns if c != column]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((simhash(t.as_py(), shingle, seed) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(prints.view(np.int64))], [*kept, column])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema), f"`{column}` long"])
    return documents.select(*kept).mapInArrow(add, schema)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes the same, smallest label, in place."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (up := labels[labels] != labels).any():
            labels[up] = labels[labels[up]]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare every fingerprint of one tile with every one of another.

    Returns links that connect exactly the fingerprints that chains of pairs
    within the radius connect, one per fingerprint at most, so that a tight
    group does not turn into all of its pairs.
    """
    both, n = np.concatenate([left, right]), len(left)
    labels = np.arange(len(both))
    for at in range(0, n, 256):
        a, b = np.nonzero(np.bitwise_count(left[at:at + 256, None] ^ right[None, :]) <= radius)
        _merge(labels, a + at, b + n)
    linked = np.flatnonzero(labels != np.arange(len(both)))
    return both[linked], both[labels[linked]]


def _cell(prints: Column, radius: int) -> Column:
    """The bit counts of the four 16-bit parts, each in a byte of its own with room for the radius on both sides."""
    parts = [F.bit_count(F.shiftrightunsigned(prints, 16 * i).bitwiseAND(0xFFFF)).cast("long") + radius for i in range(4)]
    return sum((F.shiftleft(p, 8 * i) for i, p in enumerate(parts[1:], 1)), parts[0])


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (print) as all pairs within ``radius`` bits would."""
    cells = saved(prints.select("print").distinct().withColumn("cell", _cell(F.col("print"), radius)))
    largest = cells.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    slots = largest // TILE_ROWS + 1
    tiles = (cells.groupBy("cell", F.pmod(F.xxhash64("print"), F.lit(slots)).alias("slot"))
             .agg(F.collect_list("print").alias("prints")))  # about TILE_ROWS at most
    # Half of the neighbouring cells, so that each pair of tiles meets once.
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s[::-1] >= (0, 0, 0, 0)]
    near = F.explode(F.array(*(F.lit(sum(d << 8 * i for i, d in enumerate(s))).cast("long") for s in steps)))
    left = tiles.select(F.col("cell").alias("own"), F.col("slot").alias("own_slot"), F.col("prints").alias("left"), near.alias("step")).withColumn("cell", F.col("own") + F.col("step"))
    pairs = left.join(tiles, "cell").where("step <> 0 or own_slot <= slot").select("left", F.col("prints").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(np.asarray(c.offsets), np.asarray(c.values).view(np.uint64)) for c in batch.columns]
            for i in range(batch.num_rows):
                a, b = tile_links(*(values[at[i]:at[i + 1]] for at, values in sides), radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").where("a <> b")


def near_duplicate_classes(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(print, component_id) for every distinct fingerprint of ``prints`` (doc_id, print).

    Fingerprints link at ``radius`` or fewer differing bits; component_id is the
    smallest doc_id reachable over links, null if all ids there are null.
    """
    own = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    parts = saved(connected_components(fingerprint_links(prints, radius)))
    grouped = own.join(parts, own["print"] == parts["node"], "left").select("print", "first_id", F.coalesce("component", "print").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return grouped.join(least, "component").select("print", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the
    smallest doc_id (null last), and only the first of rows repeated under it."""
    row, column = free_name(documents.columns, "row"), free_name(documents.columns, "print")
    rows = saved(fingerprint_documents(documents.withColumn(row, F.monotonically_increasing_id()), shingle, column=column))
    narrow = rows.select("doc_id", F.col(row).alias("row"), F.col(column).alias("print"))
    parts = saved(connected_components(fingerprint_links(narrow, radius)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    own = narrow.groupBy("print").agg(first)
    kept = (own.join(parts, own["print"] == parts["node"], "left").groupBy(F.coalesce("component", "print").alias("part"))
            .agg(F.min("first").alias("first")).select(F.col("first.row").alias(row)))
    return rows.join(kept, row, "left_semi").select(documents.columns)
