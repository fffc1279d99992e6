"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Each round points the larger neighbours of every node, then the smaller
    ones, at its smallest neighbour, until every component is one star. The
    links stay distributed; a round sends one checksum row to the driver.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = both.join(least, "a")
        moved = joined.where("b > a") if larger else joined.union(least.select("a", F.col("a").alias("b"), "least"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()

    def checksum(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, last = saved(links.select("a", "b").where("a <> b").distinct()), None
    while (now := checksum(edges)) != last:
        edges, last = saved(star(star(edges, True), False)), now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
