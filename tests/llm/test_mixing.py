"""Budgets worked out by hand, and prefixes of the seeded order."""

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing


def budgets(spark, rows, budget, weights):
    leaves = spark.createDataFrame(rows, "domain string, lang string, source string, capacity double")
    return {r.source: pytest.approx(r.budget) for r in mixing.share_budget(leaves, budget, mixing.LEVELS, weights).collect()}


def test_shortages_go_to_siblings_first(spark):
    rows = [("a", "en", "a1", 10.0), ("a", "en", "a2", 100.0), ("a", "de", "a3", 100.0), ("b", "en", "b1", 100.0)]
    # a and b get 80 each, en and de 40 each; a1 lacks 10 of its 20, which a2 takes.
    assert budgets(spark, rows, 160, {}) == {"a1": 10, "a2": 30, "a3": 40, "b1": 80}
    assert budgets(spark, rows, 160, {"domain": {"a": 3.0}}) == {"a1": 10, "a2": 50, "a3": 60, "b1": 40}
    assert budgets(spark, rows, 1000, {}) == {"a1": 10, "a2": 100, "a3": 100, "b1": 100}
    assert budgets(spark, rows, 100, {"domain": {"a": 0.0}}) == {"a1": 0, "a2": 0, "a3": 0, "b1": 100}


def test_prefix_reaches_the_budget_with_its_last_document(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('abcd', int(id % 7))").alias("text"), F.lit("en").alias("lang"),
                                    F.when(F.col("id") % 3 > 0, "web1").when(F.col("id") % 2 > 0, "book1").alias("source"), F.lit(1).alias("mix"))
    mixed = mixing.mix_documents(docs, budget=6000.0, max_epochs=2).select("doc_id", "mix.*")
    used = mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("used"), F.max("copies").alias("copies")).collect()
    assert {r.source for r in used} == {"web1", "book1", "unknown"}
    assert all(2000 <= r.used < 2010 and r.copies <= 2 for r in used)
    again = mixing.mix_documents(docs.repartition(5), budget=6000.0, max_epochs=2).select("doc_id", "mix.*")
    assert again.exceptAll(mixed).count() == mixed.exceptAll(again).count() == 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0
