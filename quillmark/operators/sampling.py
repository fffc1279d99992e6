"""Seeded sampling and splitting with exact counts.

Every row gets ``seeded_hash(seed, key)``; ordering by (hash, key) is a
uniform random permutation that does not depend on partitioning. To take
exactly k rows, or split classes by quota, we need each row's position in
that order. A single window over a whole class would run in one task, so
``rank_within`` ranks inside (group, hash-prefix bucket) in parallel and adds
each bucket's offset from a small table of bucket counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quillmark.functions.hashing import seeded_hash

# Top hash bits that pick a bucket: 2^16 buckets per group.
BUCKET_SHIFT = 16


def rank_within(df: DataFrame, groups: list[str], hash_col: str, keys: list[str],
                out: str = "rank") -> DataFrame:
    """Add the exact 1-based rank of each row by (hash, keys) within ``groups``."""
    d = df.withColumn("_b", F.shiftright(F.col(hash_col), BUCKET_SHIFT))
    w = Window.partitionBy(*groups, "_b").orderBy(hash_col, *keys)
    local = d.withColumn("_r", F.row_number().over(w))
    counts = d.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    ranked = local.join(offsets, [*groups, "_b"])
    return ranked.withColumn(out, (F.col("_r") + F.col("_off")).cast("bigint")).drop("_b", "_r", "_off")


def sample_exact(df: DataFrame, keys: list[str], frac: float, seed: int) -> DataFrame:
    """Exactly round(frac * N) rows, uniformly without replacement."""
    n = df.count()
    k = int(math.floor(frac * n + 0.5))
    h = df.withColumn("_h", seeded_hash(seed, *keys))
    return rank_within(h, [], "_h", keys, "_rank").where(F.col("_rank") <= k).drop("_h", "_rank")


def holdout_split(df: DataFrame, keys: list[str], train_size: float, seed: int) -> DataFrame:
    """Add ``split``: exactly floor(train_size * N) rows are 'train'."""
    n = df.count()
    k = int(math.floor(train_size * n))
    h = df.withColumn("_h", seeded_hash(seed, *keys))
    ranked = rank_within(h, [], "_h", keys, "_rank")
    return ranked.withColumn("split", F.when(F.col("_rank") <= k, "train").otherwise("test")).drop("_h", "_rank")


def stratified_quota(class_sizes: dict, test_size: float) -> dict:
    """Per-class test counts: floor or ceil of test_size * size, summing to ceil(test_size * n).

    The extra units go to the classes with the largest fractional parts.
    """
    n = sum(class_sizes.values())
    total = int(math.ceil(test_size * n - 1e-9))
    base = {c: int(math.floor(test_size * m + 1e-9)) for c, m in class_sizes.items()}
    rest = total - sum(base.values())
    order = sorted(class_sizes, key=lambda c: (-(test_size * class_sizes[c] - base[c]), str(c)))
    for c in order[:max(rest, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, group_cols: list[str], label: str, keys: list[str],
                     test_size: float, seed: int) -> DataFrame:
    """Add ``split`` so that each group holds out ceil(test_size * n) rows,
    each class within one row of its share."""
    sizes = df.groupBy(*group_cols, label).count().collect()
    by_group: dict = {}
    for r in sizes:
        by_group.setdefault(tuple(r[g] for g in group_cols), {})[r[label]] = r["count"]
    quota_rows = []
    for g, cs in by_group.items():
        for c, q in stratified_quota(cs, test_size).items():
            quota_rows.append((*g, c, q))
    spark = df.sparkSession
    schema = df.select(*group_cols, label).schema.add("_quota", LongType())
    quotas = spark.createDataFrame(quota_rows, schema)
    h = df.withColumn("_h", seeded_hash(seed, *keys))
    ranked = rank_within(h, [*group_cols, label], "_h", keys, "_rank")
    j = ranked.join(F.broadcast(quotas), [*group_cols, label])
    return (j.withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train"))
            .drop("_h", "_rank", "_quota"))


def undersample(df: DataFrame, group_cols: list[str], label: str, keys: list[str], seed: int) -> DataFrame:
    """Keep min(class sizes) rows of every class per group, drawn by seeded hash."""
    sizes = df.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("_m"))
    smallest = sizes.groupBy(*group_cols).agg(F.min("_m").alias("_keep"),
                                             F.count(F.lit(1)).alias("_k"))
    h = df.withColumn("_h", seeded_hash(seed, *keys))
    ranked = rank_within(h, [*group_cols, label], "_h", keys, "_rank")
    j = ranked.join(smallest, group_cols)
    return j.where((F.col("_k") > 1) & (F.col("_rank") <= F.col("_keep"))).drop("_h", "_rank", "_keep", "_k")


def folds(df: DataFrame, label: str, keys: list[str], k: int, seed: int) -> DataFrame:
    """Add ``fold`` in 1..k: rank within class modulo k, so fold sizes differ by at most 1 per class."""
    h = df.withColumn("_h", seeded_hash(seed, *keys))
    ranked = rank_within(h, [label], "_h", keys, "_rank")
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_h", "_rank")


def top_by_hash(df: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    """The n rows with the smallest seeded hash: a bounded top-k, planned as
    TakeOrderedAndProject (per-partition top n, then a merge of those)."""
    return (df.withColumn("_h", seeded_hash(seed, *keys)).orderBy("_h", *keys).limit(n).drop("_h"))
