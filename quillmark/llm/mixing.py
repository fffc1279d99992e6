"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order. A document's virtual
finish time is the number of words its source has sent by then over the
source's target; all sources are merged by that time and the mix ends when the
total budget is spent. A source smaller than its target starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.llm.storage import running_sum, saved


def word_count(text: str) -> Column:
    """Number of runs of non-blank characters; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: int = 3) -> DataFrame:
    """Give the sources, by code point with null last, the weights 1, 2, ... ``weights``, over and over."""
    ranked = running_sum(sources.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "_rank")
    return ranked.withColumn("weight", ((F.col("_rank") - 1) % weights + 1).cast("double")).drop("_one", "_rank")


def source_targets(sources: DataFrame, repeats: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): all words shared by
    weight, no source above ``repeats`` times its size, the excess reshared."""
    cap, share, capped = F.col("source_size") * float(repeats), 0.0, -1
    while True:
        full = cap <= F.col("weight") * share
        row = sources.agg(F.count_if(full).alias("full"), F.sum("source_size").alias("words"), F.sum(F.when(full, cap)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["full"] == capped or not row["open"]:
            return sources.withColumn("target", F.least(cap, F.col("weight") * share))
        capped, share = row["full"], ((row["words"] or 0) - (row["given"] or 0.0)) / row["open"]


def _turn(doc_id: str, size: str) -> Column:
    """A document's place in its source's shuffled order."""
    return F.xxhash64(F.lit("turn"), doc_id, size)


def mixing_plan(sizes: DataFrame, repeats: int = 3) -> DataFrame:
    """How far each source gets: (source, source_size, target, rounds, last_turn).

    ``sizes`` has (doc_id, source, size). A source sends every document
    ``rounds`` times and those up to ``last_turn`` once more.
    """
    turns = saved(sizes.groupBy("source", _turn("doc_id", "size").alias("turn")).agg(F.sum("size").alias("size")))
    sources = saved(source_targets(saved(cycling_weights(turns.groupBy("source").agg(F.sum("size").alias("source_size")))), repeats))
    start = running_sum(sources, [F.col("source").asc_nulls_last()], "source_size", "_end").select("source", "source_size", "target", (F.col("_end") - F.col("source_size")).alias("_start"))
    start = saved(start).withColumnRenamed("source", "_source")
    sent = running_sum(turns, [F.col("source").asc_nulls_last(), "turn"], "size", "_sent").join(start, F.col("source").eqNullSafe(F.col("_source")))
    # Every copy that starts before its source's target is reached, by the time it would finish.
    copies = (sent.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("_words", F.col("_sent") - F.col("_start") + F.col("round") * F.col("source_size"))
              .where("size > 0 and _words - size < target").select("source", "turn", "size", "round", (F.col("_words") / F.col("target")).alias("finish")))
    budget = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    mixed = running_sum(copies, ["finish", F.col("source").asc_nulls_last(), "turn"], "size", "_total").where(F.col("_total") <= budget)
    last = mixed.groupBy("source").agg(F.max(F.struct("round", "turn")).alias("last")).withColumnRenamed("source", "_source")
    return saved(sources.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .select("source", "source_size", "target", F.coalesce("last.round", F.lit(0)).alias("rounds"), F.col("last.turn").alias("last_turn")))


def mix_sources(documents: DataFrame, size: Column | None = None, repeats: int = 3) -> DataFrame:
    """``documents`` with size, source_size, target and copies, the number of times the mix takes each.

    ``documents`` has doc_id, source and text; ``size`` defaults to the words of
    the text. Documents without words take no part in the order and follow their
    place in it. Rows equal in doc_id and size are taken alike. Existing
    columns with those names are replaced.
    """
    sized = documents.withColumn("size", word_count("text") if size is None else size)
    plan = mixing_plan(sized.select("doc_id", "source", "size"), repeats).withColumnRenamed("source", "_source")
    kept = [F.col(f"d.`{c}`") for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    again = (F.xxhash64(F.lit("turn"), F.col("d.doc_id"), F.col("d.size")) <= F.col("p.last_turn")).cast("int")
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p._source")))
            .select(*kept, "d.size", "p.source_size", "p.target", F.coalesce(F.col("p.rounds") + again, F.lit(0)).alias("copies")))
