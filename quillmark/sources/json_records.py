"""Recipe documents as JSON, one document to a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROKEN = "_broken"
DOCUMENT = f"id bigint, cuisine string, ingredients array<string>, {BROKEN} string"


def _documents(spark: SparkSession, path: str) -> DataFrame:
    # One document to a line lets Spark split large files; line breaks within texts are escaped in JSON.
    lines = spark.read.text(path, lineSep="\n").where(F.trim("value") != "")
    return lines.select("value", F.from_json("value", DOCUMENT, {"columnNameOfCorruptRecord": BROKEN}).alias("document"))


def read_recipe_documents(spark: SparkSession, path: str) -> DataFrame:
    """(recipe_id, cuisine, ingredients) of every sound document; a missing field is null."""
    sound = _documents(spark, path).where(F.col(f"document.{BROKEN}").isNull())
    return sound.select(F.col("document.id").alias("recipe_id"), "document.cuisine", "document.ingredients")


def broken_recipe_documents(spark: SparkSession, path: str) -> DataFrame:
    """(line) of every document that is no JSON or has a field of another type."""
    return _documents(spark, path).where(F.col(f"document.{BROKEN}").isNotNull()).select(F.col("value").alias("line"))


def write_recipe_documents(recipes: DataFrame, path: str) -> None:
    """Write (recipe_id, ingredients and, if there, cuisine) as JSON documents; null fields are left out."""
    recipes.withColumnRenamed("recipe_id", "id").write.json(path)


def recipe_files(spark: SparkSession, training: str, test: str) -> DataFrame:
    """(file, recipe_id, cuisine, ingredients) of a training file and a test file."""
    parts = [read_recipe_documents(spark, path).select(F.lit(name).alias("file"), "*") for name, path in (("train", training), ("test", test))]
    return parts[0].unionByName(parts[1])
