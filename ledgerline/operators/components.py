"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources import files, tables


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats;
    links that are null or join a node to itself are ignored. Nodes without
    links do not appear.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then every node's smaller neighbours
    are. Each step keeps the components, and paths shrink to stars in a number
    of steps that grows with the logarithm of their length. A node's neighbours
    are never gathered in one place: the smallest is a mergeable aggregate, and
    Spark splits the join of a node with very many."""
    links = _staged(links.filter("a != b").select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).distinct())
    while True:  # a > b throughout
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        # A link to a larger neighbour moves to the smallest one.
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct())
        new = _staged(small)
        if _same(links, new):
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = new


def _staged(links: DataFrame) -> DataFrame:
    return files.stage_parquet(links, tables.work_dir(links.sparkSession, "links"))


def _same(links: DataFrame, new: DataFrame) -> bool:
    """Equal row counts and digests; both tables hold distinct links."""
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    return links.agg(*digest).first() == new.agg(*digest).first()
