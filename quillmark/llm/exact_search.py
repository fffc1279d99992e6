"""Exact top-k search by inner product over whole-number vectors, with MaxScore.

Components are terms and the vectors that have them are their postings. Rows
are dealt to shards. For each query a shard orders its terms by the most they
can add to a score. Terms whose sum stays below the best scores so far cannot
bring in a result alone; only the others' postings are traversed, and the rest
are looked up for rows that can still compete. The shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.llm.storage import saved
from quillmark.llm.vectors import best_per_query, usable

SHARD_ROWS = 8192
QUERY_BLOCK = 1024


class Shard:
    """The postings of some vectors, with each term's largest and smallest weight."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.weights = ids[order], weights[order]
        self.postings = [(rows := np.flatnonzero(column), column[rows]) for column in np.ascontiguousarray(self.weights.T)]
        self.high, self.low = (f(axis=0, initial=0) for f in (self.weights.max, self.weights.min))

    def search(self, query: np.ndarray, own: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best rows but ``own``, ties to the smaller id."""
        most = np.maximum(query * self.high, query * self.low)  # what each term can add; a row without it gets 0
        terms = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)  # what the terms from each place on can add together
        pilot = self.weights[:256] @ query
        pilot = pilot[self.ids[:256] != own]
        threshold = np.partition(pilot, -top)[-top] if len(pilot) >= top else None

        score, done = np.zeros(len(self.ids), np.int64), 0
        while done < len(terms) and (threshold is None or rest[done] >= threshold):  # essential terms
            rows, weights = self.postings[terms[done]]
            score[rows] += query[terms[done]] * weights
            done += 1
        alive = np.flatnonzero((self.ids != own) & (True if threshold is None else score + rest[done] >= threshold))
        score = score[alive]
        for at in range(done, len(terms), 4):
            score += self.weights[alive[:, None], terms[at:at + 4]] @ query[terms[at:at + 4]]
            if threshold is not None:
                keep = score + rest[min(at + 4, len(terms))] >= threshold
                alive, score = alive[keep], score[keep]
        best = np.lexsort((self.ids[alive], -score))[:top]
        return self.ids[alive[best]], score[best]


def exact_top(vectors: DataFrame, is_query: Column, top: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` rows with the highest inner product for each query.

    ``vectors`` has (vec_id, vector), all of one length; ``is_query`` picks the
    queries among them. Components count as floor(``scale`` * component), ties
    go to the smaller vec_id, and a query's own id is no result. Null vectors
    and those with null or non-finite components take no part. Rows repeated in
    vec_id and vector count once.
    """
    rows = saved(vectors.where(F.col("vec_id").isNotNull() & usable("vector")).select("vec_id", "vector", is_query.alias("asks")).distinct())
    asked = rows.where("asks").select("vec_id", "vector")
    shards, blocks = rows.count() // SHARD_ROWS + 1, asked.count() // QUERY_BLOCK + 1

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Give each row its own shard or block, once for every block or shard it must meet."""
        return frame.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other))

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        if not held.num_rows or not queries.num_rows:
            return out.empty_table()
        (ids, weights), (asking, wanted) = ((np.asarray(t["vec_id"]), np.floor(np.asarray(pa.chunked_array(t["vector"].chunks).combine_chunks().flatten(), np.float64) * scale).astype(np.int64).reshape(t.num_rows, -1)) for t in (held, queries))
        shard = Shard(ids, weights)
        results = [(q, *shard.search(w, q, top)) for q, w in zip(asking, wanted, strict=True)]
        return pa.table({"query_id": np.repeat(asking, [len(r[1]) for r in results]), "vec_id": np.concatenate([r[1] for r in results]), "score": np.concatenate([r[2] for r in results])}, schema=out)

    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    keys = ["shard", "block"]
    found = (dealt(rows.select("vec_id", "vector"), "shard", shards, "block", blocks).groupBy(keys)
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score long"))
    return best_per_query(found, top)
