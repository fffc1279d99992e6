"""Which vectors can take part in a search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str, allow_zero: bool = True) -> Column:
    """True for a vector that is not null and holds neither null nor non-finite components (nor only zeros, unless allowed)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.col(vector).isNotNull() & (F.size(vector) > 0) & finite
    return F.coalesce(fine if allow_zero else fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_per_query(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` highest scores of each query_id with their rank, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
