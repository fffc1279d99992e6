"""Column expressions for social text: tokens, links, style and web markers.

Everything here is a native Spark expression (regex, array and higher-order
functions), so it runs inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A Unicode word character: letters, numbers and underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# Runs of characters that are not white space (white space as Python's
# str.split() sees it, which adds the separators \x1c-\x1f to Unicode's).
TOKEN_RE = r"(?U)[^\s\x1c-\x1f]+"
# Lower-case terms for vectorising: runs of two or more word characters.
TERM_RE = r"[\p{L}\p{N}_]{2,}"
# Words for matching trends and tags: maximal runs of word characters.
WORD_RE = r"[\p{L}\p{N}_]+"

# Marker patterns of the author style profile, case-sensitive, each counted
# once per word that contains a match. \w stands for WORD_CHAR, \d for a
# Unicode decimal digit.
MARKER_PATTERNS = {
    "emoticon_count": r":\w*:",
    "dots_count": r"\.\.\.",
    "n_action": r"\*\w.*\*",
    "mention_count": r"@\w*",
    "hashtag_count": r"#\w[\w\d]*",
    "mbti_ref_count": r"[eiEI][snSN][tfTF][jpJP]",
    "ennea_count": r"\dw\d",
    "bracket_count": r"\[.*?\]",
    "n_caps": r"(?!([eiEI]?[snSN][tfTF][jpJP]|MBTI))[A-Z]{3,}",
}
# Substrings that make a link an image link, and a video link.
IMAGE_MARKERS = [".jpg", ".png", ".jpeg", ".gif", "img", "image"]
VIDEO_MARKERS = ["youtu", "vimeo"]
# A token holding either scheme is a link.
LINK_MARKERS = ["http://", "https://"]

STYLE_COUNTS = ["emoticon_count", "dots_count", "n_action", "n_caps", "n_caps_char"]
WEB_COUNTS = ["n_links", "n_image", "n_video", "n_otherlink", "mention_count",
              "hashtag_count", "mbti_ref_count", "ennea_count", "bracket_count"]
POST_COUNTS = WEB_COUNTS + ["emoticon_count", "dots_count", "n_action", "n_caps",
                            "n_caps_char", "n_word", "n_char", "raw_char", "raw_word"]


def java_pattern(pattern: str) -> str:
    """Translate a marker pattern's \\w and \\d into Unicode classes Java reads alike."""
    return pattern.replace(r"[\w\d]", r"[\p{L}\p{N}_]").replace(r"\w", WORD_CHAR).replace(r"\d", r"\p{Nd}")


def tokens(text: Column) -> Column:
    """Runs of non-white-space characters; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_RE), 0)


def _contains_any(c: Column, needles: list[str]) -> Column:
    cond = None
    for n in needles:
        cond = c.contains(n) if cond is None else (cond | c.contains(n))
    return cond


def _matcher(pattern: str):
    def pred(t: Column) -> Column:
        return t.rlike(pattern)
    return pred


def _count_matching(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred)).cast("bigint")


def with_post_features(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Add the per-post marker counts of ``text_col`` to ``keep`` columns.

    Tokens holding a link scheme are links; the rest are words. Every count
    of a pattern is the number of words containing at least one match.
    """
    toks = df.select(*keep, F.col(text_col).alias("_text"),
                     tokens(F.col(text_col)).alias("_tok"))
    split = toks.select(
        *keep,
        F.coalesce(F.length("_text"), F.lit(0)).cast("bigint").alias("raw_char"),
        F.size("_tok").cast("bigint").alias("raw_word"),
        F.filter("_tok", lambda t: _contains_any(t, LINK_MARKERS)).alias("_links"),
        F.filter("_tok", lambda t: ~_contains_any(t, LINK_MARKERS)).alias("_words"),
    )
    pats = {k: java_pattern(v) for k, v in MARKER_PATTERNS.items()}
    caps = pats["n_caps"]
    counts = [
        _count_matching("_links", lambda t: F.lit(True)).alias("n_links"),
        _count_matching("_links", lambda t: _contains_any(t, IMAGE_MARKERS)).alias("n_image"),
        _count_matching("_links", lambda t: _contains_any(t, VIDEO_MARKERS)).alias("n_video"),
    ]
    for name in ["mention_count", "hashtag_count", "mbti_ref_count", "ennea_count",
                 "bracket_count", "emoticon_count", "dots_count", "n_action", "n_caps"]:
        counts.append(_count_matching("_words", _matcher(pats[name])).alias(name))
    counts += [
        F.aggregate("_words", F.lit(0).cast("bigint"),
                    lambda acc, t: acc + F.length(F.regexp_extract(t, caps, 0)).cast("bigint")
                    ).alias("n_caps_char"),
        F.size("_words").cast("bigint").alias("n_word"),
        F.length(F.array_join("_words", " ")).cast("bigint").alias("n_char"),
    ]
    out = split.select(*keep, "raw_char", "raw_word", *counts)
    return out.withColumn("n_otherlink", F.col("n_links") - F.col("n_image") - F.col("n_video"))


def link_free_text(text: Column) -> Column:
    """The post's words (links removed) joined by single spaces."""
    return F.array_join(F.filter(tokens(text), lambda t: ~_contains_any(t, LINK_MARKERS)), " ")


def words_lower(text: Column) -> Column:
    """Lower-cased maximal runs of word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_RE), 0)


def terms_lower(text: Column) -> Column:
    """Lower-cased runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_RE), 0)


# Social-text cleaner: a mention, any character other than an ASCII letter,
# digit, space or tab, or a URL is blanked (first alternative wins).
CLEAN_SOCIAL_RE = r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|(\w+://\S+)"


def clean_social_text(text: Column) -> Column:
    """Blank mentions, URLs and non-alphanumerics, then collapse spaces and tabs."""
    pattern = CLEAN_SOCIAL_RE.replace(r"\w", WORD_CHAR).replace(r"\S", r"[^\s\x1c-\x1f]")
    blanked = F.regexp_replace(text, "(?U)" + pattern, " ")
    return F.trim(F.regexp_replace(blanked, r"[ \t]+", " "))
