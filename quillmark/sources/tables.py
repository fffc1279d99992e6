"""Table access: each input table is one Parquet dataset under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Column selection and filters applied later are pushed into the scan.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
