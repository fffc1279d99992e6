"""Portable seeded hashing used for every sampling and splitting decision.

``seeded_hash(seed, key)`` is the first 8 hex digits of md5('<seed>:<key>')
read as an unsigned 32-bit integer. It is a pure function of the row, so a
split is reproducible, independent of partitioning, and survives task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """Unsigned 32-bit hash of ``seed`` and the key columns (joined by ':')."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
