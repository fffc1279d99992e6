"""Approximate nearest neighbours by inner product, over a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is probably a
neighbour. It starts from a few random neighbours, as many per node in a large
table as in a small one. Every node sends its vector to the nodes it is linked with, those
who meet there compare, and each keeps the best it has met, round after round.
Two nodes that met at a place before do not compare there again.
A query then walks the graph greedily from its own node: it scores the
neighbours of the best nodes it knows until they bring nothing better.

Directions are held as 16-bit integers, whose products are exact in any order,
so that equal pairs have equal scores wherever they meet. The final scores come
from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.llm.storage import saved
from quillmark.llm.vectors import best_per_query, usable

#: Nodes compared with each other at one meeting point; larger meetings are split at random.
MEETING = 96
#: Random groups that each node joins at the start. One would leave the groups without links between them.
STARTS = 4


def _codes(nodes: DataFrame) -> DataFrame:
    """(node, code, norm): the direction of each vector as 16-bit integers, and its length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            parts, codes, norms = np.asarray(column.flatten(), np.float64), [], []
            for a, b in zip(offsets := np.append(0, np.cumsum(np.asarray(column.value_lengths()))), offsets[1:], strict=False):
                norms.append(float(np.linalg.norm(parts[a:b])))
                codes.append(np.round(parts[a:b] / norms[-1] * 32767).astype("<i2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(codes, pa.binary()), pa.array(norms)], ["node", "code", "norm"])

    return nodes.select("node", "vector").mapInArrow(encode, "node long, code binary, norm double")


def _meet(groups: DataFrame, keep: int) -> DataFrame:
    """Compare the members (node, code, floor, fresh) of each group, except two that are
    both not fresh; (node, near) has the ``keep`` best that each member met and that beat its floor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            at, members = np.asarray(column.offsets), column.values
            ids, floors, binary = np.asarray(members.field("node")), np.asarray(members.field("floor")), members.field("code")
            old = ~np.asarray(members.field("fresh"))
            if not len(ids):
                continue
            begin = np.frombuffer(binary.buffers()[1], np.int32)[binary.offset]
            codes = np.frombuffer(binary.buffers()[2], "<i2", len(ids) * len(binary[0].as_py()) // 2, begin).reshape(len(ids), -1)
            found: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(at[:-1], at[1:], strict=True):
                if old[a:b].all():
                    continue
                own, all_codes = ids[a:b], codes[a:b].astype(np.float64)
                for i in range(0, b - a, 512):
                    score = all_codes[i:i + 512] @ all_codes.T
                    score[(own[i:i + 512, None] == own[None, :]) | old[a + i:min(a + i + 512, b), None] & old[None, a:b]] = -np.inf
                    best = np.argpartition(-score, keep, axis=1)[:, :keep] if len(own) > keep else np.tile(np.arange(len(own)), (len(score), 1))
                    value = np.take_along_axis(score, best, axis=1)
                    better = value > floors[a + i:min(a + i + 512, b), None]
                    found.append((own[i:i + 512], better.sum(axis=1), own[best[better]], value[better].astype(np.int64)))
                if sum(len(f[2]) for f in found) > 500_000:
                    yield lists(found)
            if found:
                yield lists(found)

    def lists(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        node, size, other, score = map(np.concatenate, zip(*found, strict=True))
        found.clear()
        near = pa.StructArray.from_arrays([pa.array(score), pa.array(other)], ["score", "id"])
        offsets = pa.array(np.append(0, np.cumsum(size)).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.ListArray.from_arrays(offsets, near)], ["node", "near"])

    return groups.select("members").mapInArrow(compare, "node long, near array<struct<score:long,id:long>>").where("size(near) > 0")


def _best(lists: DataFrame, keep: int) -> DataFrame:
    """(node, near): the ``keep`` best neighbours in all lists (node, near, fresh) of each node, best
    first. A neighbour is fresh if only fresh lists have it."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("lists").flatten()
            fresh = np.repeat(np.asarray(parts.field("fresh")), sizes := np.asarray(parts.field("near").value_lengths()))
            entries = parts.field("near").flatten()
            row = np.repeat(np.repeat(np.arange(batch.num_rows), np.asarray(batch.column("lists").value_lengths())), sizes)
            score, other = np.asarray(entries.field("score")), np.asarray(entries.field("id"))
            order = np.lexsort((fresh, -other, -score, row))
            row, score, other, fresh = row[order], score[order], other[order], fresh[order]
            first = np.ones(len(row), bool)
            first[1:] = (row[1:] != row[:-1]) | (other[1:] != other[:-1])  # a pair has one score, so its copies lie side by side
            row, score, other, fresh = row[first], score[first], other[first], fresh[first]
            best = np.arange(len(row)) - np.searchsorted(row, row) < keep
            near = pa.StructArray.from_arrays([pa.array(score[best]), pa.array(other[best]), pa.array(fresh[best])], ["score", "id", "fresh"])
            offsets = np.append(0, np.cumsum(np.bincount(row[best], minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(offsets), near)], ["node", "near"])

    grouped = lists.groupBy("node").agg(F.collect_list(F.struct("near", "fresh")).alias("lists"))
    return grouped.mapInArrow(merge, "node long, near array<struct<score:long,id:long,fresh:boolean>>")


def build_graph(codes: DataFrame, neighbours: int = 48, rounds: int = 12, settled: float = 0.001, seed: int = 1) -> DataFrame:
    """(node, near): for every node of ``codes`` its ``neighbours`` best neighbours by cosine, best first.

    Nodes first meet in ``STARTS`` random groups of about half as many members as
    they keep neighbours. Rounds go on until they find no further neighbours and
    raise the summed similarity by less than ``settled``, or for ``rounds`` at most.
    """
    total = codes.count()
    member = F.struct("node", "code", "floor", "fresh")

    def meeting(i: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed + i), "node"), F.lit(total // max(neighbours // 2, 2) + 1))

    opened = codes.withColumns({"floor": F.lit(float("-inf")), "fresh": F.lit(True)})
    starts = [_meet(opened.groupBy(meeting(i).alias("at")).agg(F.collect_list(member).alias("members")), neighbours // 2) for i in range(STARTS)]
    graph = saved(_best(reduce(DataFrame.unionByName, starts).withColumn("fresh", F.lit(True)), neighbours))
    held, reached = 0, 0.0
    for i in range(rounds):
        count, summed = graph.agg(F.sum(F.size("near")), F.sum(F.aggregate("near", F.lit(0.0), lambda s, x: s + x["score"]))).first()
        if not count or count <= held and summed - reached <= settled * abs(summed):
            break
        held, reached = count, summed
        links = graph.select("node", F.explode("near").alias("link")).select("node", F.col("link.id").alias("at"), "link.fresh")
        links = links.union(links.select("at", "node", "fresh")).groupBy("node", "at").agg(F.min("fresh").alias("fresh"))
        crowds = links.groupBy("at").agg(F.floor(F.count("*") / MEETING).alias("extra"), F.max("fresh").alias("news")).where("news").drop("news")
        placed = links.join(crowds, "at").withColumn("table", F.pmod(F.xxhash64(F.lit(i), "node", "at"), F.col("extra") + 1))
        floors = graph.select("node", F.when(F.size("near") >= neighbours, F.element_at("near", -1)["score"].cast("double")).otherwise(float("-inf")).alias("floor"))
        groups = placed.join(codes.select("node", "code").join(floors, "node"), "node").groupBy("at", "table").agg(F.collect_list(member).alias("members"))
        known = graph.select("node", F.transform("near", lambda x: F.struct(x["score"], x["id"])).alias("near"), F.lit(False).alias("fresh"))
        graph = saved(_best(known.union(_meet(groups, max(neighbours // 4, 2)).withColumn("fresh", F.lit(True))), neighbours))
    return graph


def search_graph(queries: DataFrame, graph: DataFrame, codes: DataFrame, width: int = 60) -> DataFrame:
    """(query, beam): the ``width`` best nodes that a greedy walk from each node of ``queries`` (query) finds.

    Each round scores the neighbours of all nodes in the beam that were not
    followed yet, by inner product; a query is done when none is left.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                a, c = (np.frombuffer(b"".join(b.column(x).to_pylist()), "<i2").reshape(b.num_rows, -1).astype(np.int64) for x in ("own", "code"))
                scores = np.einsum("ij,ij->i", a, c) * np.asarray(b.column("norm"))
                yield pa.RecordBatch.from_arrays([b.column("query"), pa.array(scores), b.column("id")], ["query", "score", "id"])

    own = codes.select(F.col("node").alias("query"), F.col("code").alias("own"))
    targets = codes.select(F.col("node").alias("id"), "code", "norm")
    links = graph.select(F.col("node").alias("from"), F.explode("near.id").alias("id"))
    links = saved(links.union(links.select("id", "from")).distinct())  # some nodes are in nobody's list and are reached only backwards
    beams = queries.select("query", F.array().cast("array<struct<score:double,id:long>>").alias("beam"), F.array().cast("array<long>").alias("followed"), F.array("query").alias("open"))
    while True:
        beams = saved(beams)
        if beams.where("size(open) > 0").isEmpty():
            return beams.select("query", "beam")
        seen = F.array_union("beam.id", F.array_union("followed", F.array("query")))
        steps = (beams.where("size(open) > 0").select("query", seen.alias("seen"), F.explode("open").alias("from")).join(links, "from")
                 .where(~F.array_contains("seen", F.col("id"))).select("query", "id").distinct())
        scored = steps.join(targets, "id").join(own, "query").mapInArrow(score, "query long, score double, id long")
        fresh = scored.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "id")), asc=False), 1, width).alias("fresh"))
        beam = F.slice(F.sort_array(F.concat("beam", F.coalesce("fresh", F.array().cast("array<struct<score:double,id:long>>"))), asc=False), 1, width)
        beams = (beams.join(fresh, "query", "left").select("query", beam.alias("beam"), F.array_union("followed", "open").alias("followed"))
                 .withColumn("open", F.array_except("beam.id", "followed")))


def nearest_by_graph(vectors: DataFrame, is_query: Column, top: int = 20, neighbours: int = 48, width: int = 60) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``top`` nearest rows of each query by inner product.

    ``vectors`` has (vec_id, vector), all of one length; ``is_query`` picks the
    queries among them. Null vectors, zero vectors and those with null or
    non-finite components take no part. Equal vectors share a node, and as many
    of their smallest ids as a result can hold stand for it. Rows repeated in
    vec_id and vector count once.
    """
    rows = saved(vectors.where(F.col("vec_id").isNotNull() & usable("vector", allow_zero=False)).select("vec_id", "vector", is_query.alias("asks")).distinct())
    nodes = saved(rows.groupBy("vector").agg(F.min("vec_id").alias("node")))
    codes = saved(_codes(nodes))
    graph = build_graph(codes, neighbours)
    members = rows.join(nodes, "vector").select("vec_id", "node", "asks")
    asked = members.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    walked = search_graph(asked.select("query").distinct(), graph, codes, max(width, top + 1))
    found = walked.select("query", F.explode(F.concat("beam.id", F.array("query"))).alias("node"))
    # A node's rows have equal scores, so its smallest ids, one more than needed for the query's own, are enough.
    chosen = best_per_query(members.select(F.col("node").alias("query_id"), "vec_id", F.lit(0).alias("score")), top + 1).select(F.col("query_id").alias("node"), "vec_id")
    own, other = (nodes.select(F.col("node").alias(n), F.col("vector").alias(v)) for n, v in (("query", "a"), ("node", "b")))
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    exact = found.distinct().join(own, "query").join(other, "node").select("query", "node", product.alias("score"))
    return best_per_query(asked.join(exact, "query").join(chosen, "node").where("vec_id <> query_id"), top)
