"""Author records: pending work, random batches, flair labels and baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.operators.profiles import FOLLOWERS, LISTINGS
from quillmark.operators.sampling import top_by_hash

# Comment collections each author index reads.
AUTHOR_COLLECTIONS = {"users": LISTINGS, "followers_sample": [FOLLOWERS]}
# Personality axes: (axis name, letter of class 0, letter of class 1).
AXES = [("EI", "I", "E"), ("SN", "N", "S"), ("TF", "F", "T"), ("JP", "P", "J")]
# Batch sizes of one enrichment run per author index.
BATCH_SIZE = {"users": 200, "followers_sample": 1000}


def pending_authors(authors: DataFrame) -> DataFrame:
    """Authors with no earlier result whose comments are already indexed."""
    return (authors.where(F.col("bm").isNull() & F.coalesce(F.col("comments_indexed"), F.lit(False)))
            .select("author_id", "name", "collection"))


def random_batch(authors: DataFrame, collection: str, n: int, seed: int) -> DataFrame:
    """min(n, pending) pending authors of one collection, uniformly by seeded hash."""
    pend = pending_authors(authors).where(F.col("collection") == collection)
    return top_by_hash(pend.select("author_id", "name"), ["author_id"], n, seed)


def comment_owner_collection(comments: DataFrame) -> DataFrame:
    """Map each comment's collection to the author index it belongs to."""
    owner = None
    for author_coll, colls in AUTHOR_COLLECTIONS.items():
        cond = F.col("collection").isin(colls)
        owner = F.when(cond, F.lit(author_coll)) if owner is None else owner.when(cond, F.lit(author_coll))
    return comments.select(F.col("author").alias("name"), owner.alias("collection"))


def without_comments(pending: DataFrame, comments: DataFrame) -> DataFrame:
    """Pending authors with no comment under their exact name in their collections."""
    owners = comment_owner_collection(comments).where(
        F.col("name").isNotNull() & F.col("collection").isNotNull()).distinct()
    return pending.join(owners, ["name", "collection"], "left_anti").select("author_id", "name", "collection")


def flair_labels(flairs: DataFrame) -> DataFrame:
    """Four-letter type and 0/1 axis labels from each author's latest flair.

    The latest flair is chosen with partial aggregation (max_by), so a busy
    author never gathers all their flair rows in one place.
    """
    null_mark = "\u0000"
    ft = F.coalesce(F.col("flair_text"), F.lit(null_mark))
    per_time = flairs.groupBy("author", "seen_at").agg(F.min(ft).alias("lo"), F.max(ft).alias("hi"))
    latest = per_time.groupBy("author").agg(F.max_by(F.struct("lo", "hi"), "seen_at").alias("f"))
    words = F.regexp_extract_all(F.col("f.lo"), F.lit("[A-Za-z]+"), 0)
    codes = F.array_distinct(F.transform(
        F.filter(words, lambda w: F.upper(w).rlike("^[EI][NS][TF][JP]$")), lambda w: F.upper(w)))
    labelled = latest.select("author", F.col("f.lo").alias("lo"), F.col("f.hi").alias("hi"),
                             codes.alias("codes")).where(
        (F.col("lo") == F.col("hi")) & (F.col("lo") != null_mark) & (F.size("codes") == 1))
    code = F.col("codes")[0]
    return labelled.select(
        "author", code.alias("type_code"),
        *[F.when(F.substring(code, i + 1, 1) == one, 1).otherwise(0).cast("int").alias(ax.lower())
          for i, (ax, _, one) in enumerate(AXES)])


def axis_labels_long(labels: DataFrame) -> DataFrame:
    """One row per (axis, author) with the 0/1 label."""
    stack = F.explode(F.array(*[F.struct(F.lit(ax).alias("axis"), F.col(ax.lower()).alias("label"))
                                for ax, _, _ in AXES]))
    return labels.select("author", stack.alias("s")).select("s.axis", "author", F.col("s.label").cast("int").alias("label"))


def majority_baseline(labels: DataFrame) -> DataFrame:
    """Share (in percent) of the larger class per axis."""
    long = axis_labels_long(labels)
    agg = long.groupBy("axis").agg(F.count(F.lit(1)).alias("n_authors"), F.sum("label").alias("n_class1"))
    return agg.select(
        "axis", F.col("n_authors").cast("bigint"), F.col("n_class1").cast("bigint"),
        (100.0 * F.greatest(F.col("n_class1"), F.col("n_authors") - F.col("n_class1")) / F.col("n_authors"))
        .alias("baseline_pct"))


def stored_type(result: Column) -> Column:
    """The overall type in an author's stored JSON results; null unless the JSON is valid and has it as text."""
    alone = F.try_parse_json(F.concat(F.lit("["), result, F.lit("]")))  # the parser would ignore what follows a value outside a list
    found = F.try_variant_get(alone, "$[0].overall.type", "variant")
    sound = F.try_variant_get(alone, "$[1]", "variant").isNull() & (F.schema_of_variant(found) == "STRING")
    return F.when(sound, F.try_variant_get(found, "$", "string"))


def type_distribution(authors: DataFrame, labels: DataFrame) -> DataFrame:
    """Per collection and type, how many authors were predicted it, declare it, and both, with shares.

    ``authors`` has (name, collection, bm), ``labels`` (author, type_code), one row per author.
    """
    declared = labels.select(F.col("author").alias("name"), F.col("type_code").alias("declared"))
    rows = authors.select("name", "collection", stored_type(F.col("bm")).alias("predicted")).join(declared, "name", "left")
    both = F.array(F.struct(F.col("predicted").alias("type_code"), F.lit(True).alias("is_predicted")), F.struct(F.col("declared").alias("type_code"), F.lit(False).alias("is_predicted")))
    agree = (F.col("predicted") == F.col("declared")).alias("agree")
    counts = (rows.select("collection", agree, F.inline(both)).where("type_code is not null").groupBy("collection", "type_code")
              .agg(F.count_if("is_predicted").alias("n_predicted"), F.count_if(~F.col("is_predicted")).alias("n_declared"), F.count_if(F.col("is_predicted") & F.col("agree")).alias("n_agree")))
    whole = Window.partitionBy("collection")  # a row per type
    return counts.select("*", *(F.try_divide(f"n_{x}", F.sum(f"n_{x}").over(whole)).alias(f"{x}_share") for x in ("predicted", "declared")))
