"""Incremental author style profiles with Structured Streaming.

Comments arrive as Parquet files in a landing folder. Each micro-batch
computes per-post markers (stateless), drops comments already seen for the
author (streaming de-duplication: the state keeps (author, comment_id)
keys only), and updates per-author aggregation state: counts, sums and the
value histograms behind the exact medians. No watermark is set, so late
comments are never dropped. State lives in the checkpoint folder, so a
stopped query resumes where it left off without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmark.functions.text import with_post_features
from quillmark.operators.profiles import _style_aggs, _style_select


def profile_stream(spark: SparkSession, landing: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """Streaming per-author aggregation state over comment files in ``landing``."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)
    posts = with_post_features(src.where(F.col("author").isNotNull()), "text_body", ["author", "comment_id"])
    fresh = posts.dropDuplicates(["author", "comment_id"])
    return fresh.groupBy("author").agg(*_style_aggs())


def run_profile_stream(spark: SparkSession, landing: str, schema: StructType, out_path: str,
                       checkpoint: str, max_files: int = 1) -> None:
    """Process every file now in ``landing`` (in micro-batches) and write the
    complete profile table to ``out_path``. Rewriting the whole table in each
    batch makes a replayed batch harmless."""
    agg = profile_stream(spark, landing, schema, max_files)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.select(*_style_select(["author"])).write.mode("overwrite").parquet(out_path)

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
