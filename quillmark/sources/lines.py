"""Readers of line-oriented files stored as (file, line number, line) rows.

Each parser returns the parsed rows and a quarantine of lines it could not
read, keeping file name, line number and the raw line for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field separator of the labelled sentiment files.
CORPUS_SEP = "&&&"


def parse_delimited_corpus(lines: DataFrame, prefix: str = "labelled_") -> tuple[DataFrame, DataFrame]:
    """Split ``id&&&label&&&text`` lines at the first two separators.

    A trailing carriage return is dropped, blank lines are skipped, and text
    keeps any further separators. Lines with fewer than two separators go to
    the quarantine.
    """
    src = lines.where(F.col("file_name").startswith(prefix)).select(
        "file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    src = src.where(~F.col("line").rlike(r"^\s*$"))
    parts = src.withColumn("_p", F.split("line", CORPUS_SEP, 3))
    ok = F.size("_p") == 3
    good = parts.where(ok).select("file_name", "line_no", F.col("_p")[0].alias("id"),
                                  F.col("_p")[1].alias("sentiment"), F.col("_p")[2].alias("text"))
    bad = parts.where(~ok).select("file_name", "line_no", "line")
    return good, bad


def parse_id_text(lines: DataFrame, prefix: str = "unlabelled_") -> tuple[DataFrame, DataFrame]:
    """Split ``id<TAB>text`` lines at the first tab; other tabs stay in the text."""
    src = lines.where(F.col("file_name").startswith(prefix)).select("file_name", "line_no", "line")
    parts = src.withColumn("_p", F.split("line", "\t", 2))
    ok = F.size("_p") == 2
    good = parts.where(ok).select("file_name", "line_no", F.col("_p")[0].alias("id"),
                                  F.col("_p")[1].alias("text"))
    bad = parts.where(~ok).select("file_name", "line_no", "line")
    return good, bad


# A Python dict literal on one line: {'key': value, ...} with values that are
# numbers, quoted strings, True, False or None.
_KEY = r"'[^'\\]*'"
_VALUE = r"(?:'[^'\\]*'|\"[^\"\\]*\"|True|False|None|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
_PAIR = _KEY + r"\s*:\s*" + _VALUE
TRIAL_LINE_RE = r"^\s*\{\s*(?:" + _PAIR + r"(?:\s*,\s*" + _PAIR + r")*\s*,?)?\s*\}\s*$"
PAIR_RE = r"'([^'\\]*)'\s*:\s*(" + _VALUE + ")"


def _literal_text(v):
    """A literal's value as text: strings unquoted, True/False lower-cased, None null."""
    return (F.when(v.rlike(r"^['\"]"), F.regexp_replace(v, r"^['\"]|['\"]$", ""))
            .when(v == "True", F.lit("true")).when(v == "False", F.lit("false"))
            .when(v == "None", F.lit(None).cast("string")).otherwise(v))


def _numeric_text(v):
    """Unwrap a numpy scalar repr such as np.float64(0.73) to the number it holds."""
    return F.regexp_replace(v, r"^\s*(?:np\.|numpy\.)?float(?:16|32|64)?\((.*)\)\s*$", "$1")


def parse_trial_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse tuning-log dict literals into (kind, score, params map) rows.

    ``score`` is read as a number whether written bare or quoted; every other
    key goes into ``params`` as text.
    """
    ok = F.coalesce(F.col("line").rlike(TRIAL_LINE_RE), F.lit(False))
    bad = lines.where(~ok).select("log_name", "line_no", "line")
    keys = F.regexp_extract_all("line", F.lit(PAIR_RE), 1)
    vals = F.regexp_extract_all("line", F.lit(PAIR_RE), 2)
    pairs = lines.where(ok).select(
        "log_name", "line_no",
        F.transform(F.arrays_zip(keys.alias("k"), vals.alias("v")),
                    lambda x: F.struct(x["k"].alias("k"), _literal_text(x["v"]).alias("v"))).alias("kv"))
    score_text = F.try_element_at(F.transform(F.filter("kv", lambda x: x["k"] == "score"), lambda x: x["v"]), F.lit(-1))
    # A repeated key has its last value, as in a Python dict literal.
    last = F.filter("kv", lambda x, i: (x["k"] != "score")
                    & ~F.exists(F.slice("kv", i + 2, F.size("kv")), lambda y: y["k"] == x["k"]))
    good = pairs.select(
        "log_name", "line_no",
        F.regexp_extract("log_name", r"^([^_]*)", 1).alias("kind"),
        _numeric_text(score_text).try_cast("double").alias("score"),
        F.map_from_entries(last).alias("params"))
    return good, bad
