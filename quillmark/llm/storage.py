"""Intermediate tables in the shared checkpoint folder, and sums along a global order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.session import scratch_path


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written once as Parquet and read back.

    This cuts the lineage, survives lost executors, and gives the planner the
    true size, so that it broadcasts the table only when it is small.
    """
    path = scratch_path(rows.sparkSession, "tables", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until none of ``columns`` has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def running_sum(rows: DataFrame, order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to and including each row, in ``order``, as ``name``.

    The rows are range-sorted over all partitions; only one total per partition
    is summed in a single place, so no task sees more than its share.
    """
    placed = rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = saved(placed.withColumn("_part", F.shiftright("_place", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(F.broadcast(offsets), "_part")  # a row per partition
            .withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_part", "_place", "_before"))
