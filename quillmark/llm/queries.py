"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.llm.ball_search import rank_documents
from quillmark.llm.byte_pairs import decode_bytes, encode_bytes, load_tokenizer
from quillmark.llm.exact_search import exact_top
from quillmark.llm.graph_search import nearest_by_graph
from quillmark.llm.labels import held_out
from quillmark.llm.language_id import fit_language_model, identify_language
from quillmark.llm.line_dedup import drop_repeated_lines
from quillmark.llm.main_text import extract_main_text, fit_region_weights
from quillmark.llm.mixing import mix_sources
from quillmark.llm.pieces import decode_documents, encode_documents, load_vocabulary
from quillmark.llm.quality import fit_quality_model, score_quality
from quillmark.llm.simhash import fingerprint_documents, near_duplicate_classes
from quillmark.llm.storage import saved
from quillmark.llm.toxicity import fit_toxicity_model, score_toxicity
from quillmark.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.where(~held_out("doc_id", 4, 2)))
    return (identify_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous"))


def _with_verdict(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2)))
    return _with_verdict(score_quality(documents, model), 4, 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(documents, read_table(spark, folder, "labels").where(~held_out("doc_id", 3, 1)))
    return _with_verdict(score_toxicity(documents, model), 3, 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    return (mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document over three-word shingles, and its group of documents within two bits."""
    prints = saved(fingerprint_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "print"))
    return (prints.join(near_duplicate_classes(prints), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 50 or more words that an earlier one already has."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_region_weights(pages))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to the same text."""
    vocabulary = load_vocabulary()
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return decode_documents(encoded, vocabulary).select("doc_id", "ids", "n_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the highest whole-number inner product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return exact_top(vectors, F.col("vec_id") % 20 == 0)


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest rows of every twentieth embedding, found over a neighbour graph."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_graph(vectors, F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark text best by their shared terms."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    tokenizer = load_tokenizer()
    texts = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_bytes(texts, tokenizer).drop("text")
    return decode_bytes(encoded, tokenizer).select(
        "doc_id", F.col("n_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
