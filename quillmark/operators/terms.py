"""Terms, n-grams, vocabularies and TF-IDF as long (document, term, value) tables.

Document frequencies are a ``groupBy(term)``, IDF is joined back by term,
and per-document norms are a ``groupBy(document)``; no step needs the whole
vocabulary or corpus in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.text import terms_lower


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def drop_stop_words(terms: Column, stop_words: list[str] | None) -> Column:
    if not stop_words:
        return terms
    words = list(stop_words)
    return F.filter(terms, lambda t: ~t.isin(words))


def ngrams(terms: Column, n: int) -> Column:
    """Consecutive n-grams of an array of terms, joined by one space."""
    if n == 1:
        return terms
    return F.when(F.size(terms) >= n, F.transform(
        F.sequence(F.lit(1), F.size(terms) - n + 1),
        lambda i: F.array_join(F.slice(terms, i, n), " "))).otherwise(F.array().cast("array<string>"))


def text_terms(text: Column, stop_words: list[str] | None = None) -> Column:
    """Lower-cased terms of two or more word characters, stop words removed."""
    return drop_stop_words(terms_lower(text), stop_words)


def doc_term_presence(df: DataFrame, keys: list[str], text_col: str, stop_words: list[str] | None = None,
                      max_n: int = 1) -> DataFrame:
    """Distinct (keys, term) for the 1- to ``max_n``-grams of each text."""
    t = df.select(*keys, text_terms(F.col(text_col), stop_words).alias("_t"))
    grams = [ngrams(F.col("_t"), n) for n in range(1, max_n + 1)]
    allg = F.array_distinct(F.concat(*grams)) if len(grams) > 1 else F.array_distinct(grams[0])
    return t.select(*keys, F.explode(allg).alias("term"))


def numbered_terms(terms: DataFrame) -> DataFrame:
    """(term, at): the distinct terms numbered from 0 in their order."""
    ordered = terms.select("term").distinct().orderBy("term").rdd.map(lambda r: r[0]).zipWithIndex()
    return ordered.toDF("term string, at int").persist()


def ngram_counts(posts: DataFrame, key: str, text_col: str, stop_words: list[str] | None = None,
                 orders: tuple[int, ...] = (1, 2, 3), known: DataFrame | None = None) -> DataFrame:
    """(key, n, term, count) over each post's terms, n-grams within one post; with ``known``
    (n, term), a bounded vocabulary, all other terms are left out before they are counted."""
    t = posts.select(key, text_terms(F.col(text_col), stop_words).alias("_t"))
    per = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), ngrams(F.col("_t"), n).alias("g")) for n in orders]))
    g = t.select(key, per.alias("s")).select(key, F.col("s.n").alias("n"), F.explode("s.g").alias("term"))
    if known is not None:
        g = g.join(F.broadcast(known.select("n", "term")), ["n", "term"], "left_semi")
    return g.groupBy(key, "n", "term").agg(F.count(F.lit(1)).alias("count"))


def _leading(max_features: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the ``max_features`` most frequent terms per n of a partition."""
    def best(found: pa.Table) -> pa.Table:
        ordered = found.sort_by([("total_count", "descending"), ("term", "ascending")])
        return pa.concat_tables(ordered.filter(pc.equal(ordered["n"], n)).slice(0, max_features) for n in pc.unique(ordered["n"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, limit = [], 0, 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            rows += batch.num_rows
            if rows > limit + 10 * max_features:
                held = [best(pa.concat_tables(held))]
                rows = limit = held[0].num_rows
        if rows:
            yield from best(pa.concat_tables(held)).combine_chunks().to_batches()

    return run


def top_vocabulary(counts: DataFrame, key: str, max_features: int = 10000) -> DataFrame:
    """Per n: total count and document frequency, keeping the ``max_features``
    most frequent terms (ties by term). Each task that adds up terms passes on
    only its best, so the rare terms are shuffled once and the final ranking is small."""
    agg = counts.groupBy("n", "term").agg(F.sum("count").alias("total_count"),
                                          F.count(F.lit(1)).alias("doc_freq"))
    w = Window.partitionBy("n").orderBy(F.desc("total_count"), "term")
    agg = agg.mapInArrow(_leading(max_features), agg.schema)
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_features)
            .select(F.col("n").cast("int"), "term", F.col("total_count").cast("bigint"),
                    F.col("doc_freq").cast("bigint"), F.col("rank").cast("int")))


def tfidf_weights(counts: DataFrame, key: str, vocab: DataFrame, n_docs: int | Column,
                  sublinear: bool = False, smooth: bool = True, norm: str = "l2",
                  group_cols: list[str] | None = None) -> DataFrame:
    """TF-IDF weight per (key, [group], term) for vocabulary terms.

    ``counts``: key, [group cols], term, count. ``vocab``: [group cols], term, df.
    tf is the count or 1 + ln(count); idf is ln((1+N)/(1+df)) + 1 when smooth,
    else ln(N/df) + 1; rows are then scaled to unit L1 or L2 norm.
    """
    group_cols = group_cols or []
    n = F.lit(float(n_docs)) if not isinstance(n_docs, Column) else n_docs.cast("double")
    df = F.col("df").cast("double")
    idf = (F.log((n + 1.0) / (df + 1.0)) + 1.0) if smooth else (F.log(n / df) + 1.0)
    v = vocab.select(*group_cols, "term", idf.alias("_idf"))
    tf = (F.log(F.col("count").cast("double")) + 1.0) if sublinear else F.col("count").cast("double")
    raw = counts.join(v, [*group_cols, "term"]).select(key, *group_cols, "term", (tf * F.col("_idf")).alias("_raw"))
    w = Window.partitionBy(key, *group_cols)
    if norm == "l2":
        total = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(w))
    elif norm == "l1":
        total = F.sum(F.abs(F.col("_raw"))).over(w)
    else:
        total = F.lit(1.0)
    return raw.select(key, *group_cols, "term", (F.col("_raw") / total).alias("weight"))
