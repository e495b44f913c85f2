"""Spellings that mean the same thing, found from where they stand for one another."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.sources import files, tables


def distinct_spellings(seen: DataFrame, things: list[str], spelling: str) -> DataFrame:
    """Each spelling of each thing once: the columns ``things`` and ``spelling``.

    A thing's rows are brought together before repeats are dropped. They mostly lie far apart,
    as in different extracts, so a task that reads a large part of the input would hold nearly
    every row of it in memory and drop few."""
    return seen.select(*things, F.col(spelling).alias("spelling")).repartition(*things).distinct()


def spelling_groups(seen: DataFrame, things: list[str], spelling: str, min_share: float = 0.05) -> DataFrame:
    """Group the spellings that the same things bear.

    ``seen`` says which spelling was seen on which thing (``things`` are its key columns);
    repeats don't matter. Two spellings are linked if at least ``min_share`` of the things
    that bear the rarer one bear both; spellings joined by links, over any number of steps,
    form a group. Returns ``spelling``, ``bearers`` (how many things bear it) and ``leader``,
    the spelling of its group with the most bearers, ties going to the smallest by code point.

    Only things with several spellings give pairs, one for every two spellings of theirs,
    and pairs are counted before they are shuffled."""
    spark = seen.sparkSession
    named = distinct_spellings(seen, things, spelling)
    named = files.stage_parquet(named, tables.work_dir(spark, "spellings"))
    counts = files.stage_parquet(named.groupBy("spelling").agg(F.count(F.lit(1)).alias("bearers")),
                                 tables.work_dir(spark, "spelling-counts"))
    pairs = named.withColumnRenamed("spelling", "a").join(named.withColumnRenamed("spelling", "b"), things) \
        .filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    of = lambda side: counts.select(F.col("spelling").alias(side), F.col("bearers").alias(f"bearers_{side}"))
    share = F.lit(Decimal(str(min_share)))  # exact: a share in binary could miss a pair on the limit
    links = pairs.join(of("a"), "a").join(of("b"), "b").filter(F.col("both") >= share * F.least("bearers_a", "bearers_b"))
    grouped = counts.join(connected_components(links.select("a", "b")).withColumnRenamed("node", "spelling"), "spelling", "left") \
        .withColumn("root", F.coalesce("root", "spelling"))
    leaders = grouped.groupBy("root").agg(F.min(F.struct(-F.col("bearers"), "spelling"))["spelling"].alias("leader"))
    return grouped.join(leaders, "root").select("spelling", "bearers", "leader")
