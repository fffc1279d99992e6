"""Ranked keyword search over all documents, exact, with ball trees over sparse vectors.

A document's score for a query is an inner product: the weight of each query
term times how strongly the document holds it. A task keeps the vectors of some
thousand documents in a ball tree. No document in a ball scores more than its
centre does plus its radius times the length of the query's part there, so whole subtrees drop out
once the best scores found are higher. What is left is scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmark.llm.storage import saved

#: Queries are searched in blocks of about this many characters.
QUERY_BLOCK = 1 << 24
#: Term entries of the documents that share a tree.
TREE_ENTRIES = 1 << 20
LEAF_ROWS = 64
PIECE = 1 << 20
#: Covers the rounding of sums over up to a million terms in double precision.
SLACK = 1e-9

# ASCII letters in lower case, digits and all non-ASCII bytes belong to terms; the rest parts them.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def term_runs(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, some at a time, so that long texts need little memory."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end].translate(_TERMS).split()
        at = end


class BallTree:
    """Documents as sparse vectors, halved again and again between two far apart ones."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, strengths: np.ndarray, weights: np.ndarray):
        """Document ``ids[i]`` has the next ``sizes[i]`` (at least 1) of ``terms`` with whole-number ``strengths``."""
        # The root of a term's weight goes to either side, which leaves products as they are and keeps frequent terms from widening the balls.
        self.roots, scaled = np.sqrt(weights), strengths * np.sqrt(weights)[terms]
        starts = np.append(0, np.cumsum(sizes))[:-1]
        lengths = np.add.reduceat(scaled ** 2, starts)
        dense, order, self.nodes = np.zeros(len(weights)), [], []

        def entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            firsts = np.append(0, np.cumsum(sizes[rows]))[:-1]
            return np.repeat(starts[rows] - firsts, sizes[rows]) + np.arange(sizes[rows].sum()), firsts

        def grow(rows: np.ndarray, placed: int) -> int:
            """Add the node of ``rows`` and all below it; leaves take consecutive places."""
            at, firsts = entries(rows)
            own, values = terms[at], scaled[at]

            def distances(centre: np.ndarray) -> np.ndarray:
                return lengths[rows] - 2 * np.add.reduceat(values * centre[own], firsts) + centre @ centre

            def from_row(i: int) -> np.ndarray:
                part = slice(firsts[i], firsts[i] + sizes[rows[i]])
                dense[own[part]] = values[part]
                found = distances(dense)
                dense[own[part]] = 0
                return found

            centre = np.bincount(own, values, len(weights)) / len(rows)
            radius = math.sqrt(max(distances(centre).max(), 0) + SLACK * (lengths[rows].max() + centre @ centre))
            held = np.flatnonzero(centre)
            node = len(self.nodes)
            self.nodes.append([held, centre[held], radius, placed, placed + len(rows), 0, 0])
            if len(rows) <= LEAF_ROWS:
                order.append(rows)
                return node
            one = from_row(int(np.argmax(distances(centre))))
            nearer = np.argsort(one - from_row(int(np.argmax(one))), kind="stable")
            half = len(rows) // 2
            self.nodes[node][5] = grow(rows[nearer[:half]], placed)
            self.nodes[node][6] = grow(rows[nearer[half:]], placed + half)
            return node

        grow(np.arange(len(ids)), 0)
        rows = np.concatenate(order)
        at, firsts = entries(rows)
        self.ids, self.starts, self.terms, self.strengths = ids[rows], np.append(firsts, len(at)), terms[at], strengths[at]

    def search(self, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (ids, scores) with this tree's documents taken in: the ``top`` highest above 0, ties to the smaller id.

        ``query`` holds each term's whole-number weight, or 0 for terms it lacks.
        """
        side = np.where(query > 0, self.roots, 0)

        def bound(node: int) -> float:
            held, centre, radius = self.nodes[node][:3]
            part = side[held]  # terms that no document of the ball has add nothing
            return (float(centre @ part) + math.sqrt(part @ part) * radius) * (1 + SLACK) + 1

        ids, scores = best
        least = scores[-1] if len(scores) == top else 1
        waiting = [(-bound(0), 0)]
        while waiting and -waiting[0][0] >= least:
            *_, first, last, left, right = self.nodes[heapq.heappop(waiting)[1]]
            if left:
                for child in (left, right):
                    if (most := bound(child)) >= least:
                        heapq.heappush(waiting, (-most, child))
                continue
            a, b = self.starts[first], self.starts[last]
            found = np.add.reduceat(self.strengths[a:b] * query[self.terms[a:b]], self.starts[first:last] - a)
            good = found >= least
            if good.any():
                ids, scores = np.append(ids, self.ids[first:last][good]), np.append(scores, found[good])
                order = np.lexsort((ids, -scores))[:top]
                ids, scores = ids[order], scores[order]
                least = scores[-1] if len(scores) == top else 1
        return ids, scores


def _count_terms(known: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each document its number of terms, and the places and counts of those in ``known``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch.column(1):
                size, found = 0, Counter()
                for terms in term_runs(text.as_py().encode() if text.is_valid else b""):
                    size += len(terms)
                    found.update(filter(known.__contains__, terms))
                sizes.append(size)
                places.append([known[t] for t in found])
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "size", "terms", "counts"])

    return run


def _search(queries: dict[int, np.ndarray], weights: np.ndarray, documents: int, length: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's best documents of a partition; what one tree yields raises the bar for the next."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[BallTree]:
        parts, entries = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                ids, size, terms, counts = batch.slice(at, 1024).columns
                held, terms, counts = (np.asarray(x) for x in (pc.list_value_length(terms), terms.flatten(), counts.flatten()))
                if entries and entries + len(terms) > TREE_ENTRIES:
                    yield BallTree(*map(np.concatenate, zip(*parts, strict=True)), weights)
                    parts, entries = [], 0
                spread = 50 + 50 * np.asarray(size) * documents // length  # 100 for a text of mean length
                parts.append((np.asarray(ids), held, terms, 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(spread, held))))
                entries += len(terms)
        if parts:
            yield BallTree(*map(np.concatenate, zip(*parts, strict=True)), weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = dict.fromkeys(queries, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for tree in trees(batches):
            for item, terms in queries.items():
                query = np.zeros(len(weights), np.int64)
                query[terms] = weights[terms]
                best[item] = tree.search(query, best[item], top)
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return run


def _best_of_block(documents: DataFrame, items: dict[int, set[bytes]], top: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every partition for queries given by their terms."""
    spark = documents.sparkSession
    known = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    vectors = saved(documents.mapInArrow(_count_terms(known), "doc_id long, size long, terms array<int>, counts array<long>"))
    total = vectors.where("size > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("size"), F.lit(1)).alias("length")).first()
    weights = np.zeros(len(known), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * count + 1)))
    queries = {item: np.array(sorted(known[t] for t in terms), np.int64) for item, terms in items.items()}
    search = _search(queries, weights, total["documents"], total["length"], top)
    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each query with a score above 0, ties to the smaller doc_id.

    ``documents`` has (doc_id, text), ``queries`` (item_id, text). Terms are runs
    of letters, digits and non-ASCII characters, with A-Z in lower case. Rare
    terms weigh more, repeated ones add less and less, and long texts count
    their terms for less. Query rows that share an item_id form one query. Null
    and empty texts have no terms; rows with a null id take no part. A document
    row given twice is found twice. Other columns are ignored.
    """
    asked = queries.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BLOCK + 1
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        items: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            for terms in term_runs(row["text"].encode()):
                items.setdefault(row["item_id"], set()).update(terms)
        if items:
            found = found.union(_best_of_block(documents, items, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
