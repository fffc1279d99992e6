"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for rows kept out of training: crc32 of the id's text modulo ``folds`` is ``fold``; False for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most ``bound`` rows, chosen by a hash of ``key`` so that reruns agree."""
    return rows.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(bound)
