"""Preparing a training corpus: filter, deduplicate, mix and tokenise ``documents``.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. A stage's
result is written to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.llm.labels import held_out
from quillmark.llm.line_dedup import drop_repeated_lines
from quillmark.llm.mixing import mix_sources
from quillmark.llm.pieces import encode_documents, load_vocabulary
from quillmark.llm.quality import fit_quality_model, score_quality
from quillmark.llm.simhash import keep_one_of_each
from quillmark.llm.storage import free_name, saved
from quillmark.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, or all when no label could teach it."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 4, 2))
    model = fit_quality_model(docs, labels)
    if not model.informed:
        return docs
    score = free_name(docs.columns, "quality")
    return score_quality(docs, model, score).where(F.col(score) >= 0.7).drop(score)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; a document with nothing else goes."""
    cut = drop_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    left = cut.where(~emptied)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target; a document taken n times is there n times."""
    mixed = mix_sources(docs)
    return mixed.where("copies > 0").withColumn(free_name(mixed.columns, "copy"), F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    return encode_documents(docs, load_vocabulary()).select("doc_id", "source", "ids", "n_ids")


STAGES = [
    ("quality", drop_poor_documents),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
