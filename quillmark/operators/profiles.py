"""Author style profiles: per-post markers rolled up per author.

A profile is a set of marker rates per 50 posts, capital ratios and median
post lengths. All of it is one ``groupBy`` with partial (map-side)
aggregation: sums are combined per partition, and the exact medians use
Spark's ``median``, whose buffer is a value histogram, so even an author with
a third of all posts is merged from small partial buffers, not from rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.text import POST_COUNTS, WEB_COUNTS, with_post_features

STYLE_RATE_COLS = ["emoticon_count", "dots_count", "n_action", "n_caps", "n_caps_char",
                   "n_char", "n_word"]
STYLE_COLUMNS = STYLE_RATE_COLS + ["word_cap_ratio", "char_cap_ratio", "med_char",
                                   "med_word", "word_char_ratio"]
LISTINGS = ["controversial", "hot", "new", "top"]
FOLLOWERS = "followers"
# Comments kept per author and listing, as the enrichment job reads them.
DEFAULT_CAP = 99


def comment_features(comments: DataFrame) -> DataFrame:
    """One row of marker counts per distinct (comment_id, collection).

    Features are computed before de-duplication, so the shuffle that removes
    repeated rows carries a few integers instead of the comment text.
    """
    feats = with_post_features(comments, "text_body", ["comment_id", "collection", "author"])
    return _one_per_key(feats, ["comment_id", "collection"], ["author"] + POST_COUNTS)


def _one_per_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keep one whole row per key (a deterministic choice among copies)."""
    picked = df.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in cols])


def author_posts(comments: DataFrame) -> DataFrame:
    """Post features per (author, comment_id): a comment counts once per author,
    however many listings hold it or how often it repeats."""
    feats = with_post_features(comments.where(F.col("author").isNotNull()), "text_body",
                               ["author", "comment_id"])
    return _one_per_key(feats, ["author", "comment_id"], POST_COUNTS)


def _style_aggs() -> list[Column]:
    return ([F.count(F.lit(1)).alias("n_posts")]
            + [F.sum(c).alias("_s_" + c) for c in STYLE_RATE_COLS]
            + [F.median("raw_char").alias("_med_char"), F.median("raw_word").alias("_med_word")])


def _style_select(keys: list[str]) -> list[Column]:
    n = F.col("n_posts")
    has_words = F.col("_s_n_word") > 0
    zero = F.lit(0.0)
    med_char = F.when(has_words, F.col("_med_char")).otherwise(zero)
    med_word = F.when(has_words, F.col("_med_word")).otherwise(zero)
    rates = [(F.col("_s_" + c) * 50.0 / n).cast("double").alias(c) for c in STYLE_RATE_COLS]
    return ([F.col(k) for k in keys] + [n.cast("bigint").alias("n_posts")] + rates + [
        F.when(has_words, F.col("_s_n_caps") / F.col("_s_n_word")).otherwise(zero).alias("word_cap_ratio"),
        F.when(F.col("_s_n_char") > 0, F.col("_s_n_caps_char") / F.col("_s_n_char")).otherwise(zero)
        .alias("char_cap_ratio"),
        med_char.cast("double").alias("med_char"),
        med_word.cast("double").alias("med_word"),
        F.when(has_words & (F.col("_med_word") != 0), F.col("_med_char") / F.col("_med_word"))
        .otherwise(zero).cast("double").alias("word_char_ratio"),
    ])


def style_profile(posts: DataFrame, keys: list[str]) -> DataFrame:
    """Style profile per ``keys`` over rows of post features (one row per post)."""
    return posts.groupBy(*keys).agg(*_style_aggs()).select(*_style_select(keys))


def web_profile(posts: DataFrame, keys: list[str]) -> DataFrame:
    """The nine web-marker rates per 50 posts per ``keys``."""
    agg = posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.sum(c).alias("_s_" + c) for c in WEB_COUNTS])
    return agg.select(*keys, *[(F.col("_s_" + c) * 50.0 / F.col("_n")).cast("double").alias(c)
                               for c in WEB_COUNTS])


def author_style_profile(comments: DataFrame) -> DataFrame:
    """One style profile per non-null author over their distinct comments."""
    return style_profile(author_posts(comments), ["author"])


def author_web_profile(comments: DataFrame) -> DataFrame:
    """Web-marker rates per author over their distinct comments."""
    return web_profile(author_posts(comments), ["author"])


def capped_comments(comments: DataFrame, n: int = DEFAULT_CAP,
                    collections: list[str] | None = None) -> DataFrame:
    """Each author's first ``n`` comments per collection by (created_at, comment_id).

    ``dense_rank`` gives repeated rows the same position, so copies are
    removed after the limit inside the same partitioning (no extra shuffle).
    Spark plans the rank filter as a per-partition group limit before the
    exchange, so a prolific author ships at most ``n`` rows per map task.
    """
    src = comments.where(F.col("author").isNotNull())
    if collections is not None:
        src = src.where(F.col("collection").isin(collections))
    w = Window.partitionBy("author", "collection").orderBy("created_at", "comment_id")
    ranked = (src.select("comment_id", "collection", "author", "text_body", "created_at")
              .withColumn("seq", F.dense_rank().over(w))
              .where(F.col("seq") <= n))
    # One copy per comment: the lowest-ranked one (deterministic among copies).
    one = ranked.groupBy("author", "collection", "comment_id").agg(
        F.min(F.struct("seq", "created_at", "text_body")).alias("c"))
    return one.select("comment_id", "collection", "author", F.col("c.text_body").alias("text_body"),
                      F.col("c.created_at").alias("created_at"), F.col("c.seq").cast("bigint").alias("seq"))


def listing_rollup(capped: DataFrame, listings: list[str] | None = None,
                   overall: str = "overall", per_listing: bool = True) -> DataFrame:
    """Style profile per (author, listing) plus a pooled profile per author.

    One aggregation over grouping sets: the pooled row counts a comment kept
    in two listings twice, exactly like concatenating the listings.
    """
    listings = listings or LISTINGS
    posts = with_post_features(capped.where(F.col("collection").isin(listings))
                               .withColumnRenamed("collection", "listing"), "text_body",
                               ["author", "listing"])
    sets = [["author", "listing"], ["author"]] if per_listing else [["author"]]
    grouped = posts.groupingSets(sets, "author", "listing").agg(
        *_style_aggs(), F.grouping("listing").alias("_g"))
    labelled = grouped.withColumn(
        "listing", F.when(F.col("_g") == 1, F.lit(overall)).otherwise(F.col("listing")))
    return labelled.select(*_style_select(["author", "listing"]))


def concat_posts(comments: DataFrame) -> DataFrame:
    """Each author's distinct posts joined by one space in posting order.

    The output holds one string per author, so its size is that of the
    author's text; the ordered pieces are gathered with partial aggregation.
    """
    posts = (comments.where(F.col("author").isNotNull())
             .select("author", "comment_id", "created_at", F.coalesce("text_body", F.lit("")).alias("t")))
    one = posts.groupBy("author", "comment_id").agg(F.max(F.struct("created_at", "t")).alias("p"))
    agg = one.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.array_sort(F.collect_list(F.struct(F.col("p.created_at").alias("ts"), F.col("comment_id").alias("id"),
                                             F.col("p.t").alias("t")))).alias("ps"))
    return agg.select("author", F.col("n_posts").cast("bigint"),
                      F.array_join(F.transform("ps", lambda x: x["t"]), " ").alias("text"))


def running_rates(comments: DataFrame) -> DataFrame:
    """Cumulative marker totals and rates after each of an author's posts.

    A running window over an author would put a prolific author in one task,
    so the prefix sums run in two levels: within (author, hour) buckets in
    parallel, then over the small table of bucket totals, joined back.
    """
    feats = author_posts(comments.select("author", "comment_id", "text_body"))
    ts = comments.where(F.col("author").isNotNull()).groupBy("author", "comment_id").agg(
        F.min("created_at").alias("created_at"))
    posts = feats.join(ts, ["author", "comment_id"]).withColumn(
        "bucket", F.date_trunc("hour", "created_at"))
    sums = ["n_word", "n_caps", "emoticon_count", "dots_count"]
    w_in = (Window.partitionBy("author", "bucket").orderBy("created_at", "comment_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = posts.select("author", "comment_id", "bucket",
                         F.count(F.lit(1)).over(w_in).alias("_seq"),
                         *[F.sum(c).over(w_in).alias("_c_" + c) for c in sums])
    totals = posts.groupBy("author", "bucket").agg(F.count(F.lit(1)).alias("_t_n"),
                                                   *[F.sum(c).alias("_t_" + c) for c in sums])
    w_b = (Window.partitionBy("author").orderBy("bucket")
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("author", "bucket",
                            F.coalesce(F.sum("_t_n").over(w_b), F.lit(0)).alias("_o_n"),
                            *[F.coalesce(F.sum("_t_" + c).over(w_b), F.lit(0)).alias("_o_" + c)
                              for c in sums])
    j = local.join(offsets, ["author", "bucket"])
    seq = (F.col("_seq") + F.col("_o_n")).cast("bigint")
    tot = {c: (F.col("_c_" + c) + F.col("_o_" + c)).cast("bigint") for c in sums}
    return j.select(
        "author", "comment_id", seq.alias("seq"),
        tot["n_word"].alias("total_words"), tot["n_caps"].alias("total_caps"),
        (tot["n_caps"] * 50.0 / seq).alias("caps_rate"),
        (tot["emoticon_count"] * 50.0 / seq).alias("emoticon_rate"),
        (tot["dots_count"] * 50.0 / seq).alias("dots_rate"),
        F.when(tot["n_word"] > 0, tot["n_caps"] / tot["n_word"]).otherwise(F.lit(0.0)).alias("word_cap_ratio"),
    )


def post_file_lines(text_lines: DataFrame, prefix: str = "posts_", suffix: str = ".txt") -> DataFrame:
    """(handle, line_no, line) of the one-post-per-line files; a handle is the file's name without prefix and suffix."""
    name = F.expr(f"substr(file_name, {len(prefix) + 1})")
    handle = F.when(name.endswith(suffix), F.expr(f"substr(file_name, {len(prefix) + 1}, length(file_name) - {len(prefix) + len(suffix)})")).otherwise(name)
    return text_lines.where(F.col("file_name").startswith(prefix)).select(handle.alias("handle"), "line_no", "line")


def post_file_profiles(text_lines: DataFrame) -> DataFrame:
    """Style profile of each one-post-per-line file, keyed by its handle."""
    posts = with_post_features(post_file_lines(text_lines), "line", ["handle"])
    return style_profile(posts, ["handle"])


def approx_medians(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-author median raw post length in characters and words, approximately.

    ``percentile_approx`` keeps a bounded sketch per group, so the memory per
    author does not grow with the number of posts.
    """
    posts = author_posts(comments)
    return posts.groupBy("author").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.percentile_approx("raw_char", 0.5, accuracy).cast("double").alias("med_char"),
        F.percentile_approx("raw_word", 0.5, accuracy).cast("double").alias("med_word"))
