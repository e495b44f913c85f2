"""Mix sources to target weights under a token budget.

Sources form a tree, by default domain, language, source. The budget flows down
it by weight. A node that cannot use its share, because its documents are used up
even after the largest number of epochs, leaves the rest to its siblings; only
what all of them together cannot use goes back up to the parent's siblings. Each
source then gives whole epochs of its documents and, for the remainder, the first
documents of one more epoch in a seeded order.

All steps are DataFrame operations. Documents are only ever summed by source and
by slices of the seeded order, so a source may hold any share of the rows."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.sources import tables

LEVELS = ("domain", "lang", "source")
LANGUAGE_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
BUDGET_SHARE = 1.0  # of the corpus's own tokens
MAX_EPOCHS = 3
BROADCAST_SOURCES = 20_000  # a plan for more sources than this is joined by a shuffle
CHARS_PER_TOKEN = 4


def document_levels() -> dict[str, Column]:
    """Domain, language and source of a document. A source's domain is its name up to its
    first digit, with that digit (``web1`` for ``web12``); null values count as ``unknown``."""
    source = F.coalesce("source", F.lit("unknown"))
    return {"domain": F.regexp_extract(source, r"^(\D*\d?)", 1), "lang": F.coalesce("lang", F.lit("unknown")), "source": source}


def document_tokens() -> Column:
    """About as many tokens as the text has groups of four characters; a null text has none."""
    return F.ceil(F.coalesce(F.length("text"), F.lit(0)) / CHARS_PER_TOKEN)


def share_budget(leaves: DataFrame, budget: float, levels: tuple[str, ...], weights: dict[str, dict[str, float]]) -> DataFrame:
    """Add ``budget`` to ``leaves``, which has the columns of ``levels`` and ``capacity``.

    ``weights`` holds, by level, the weight of each value beside its siblings; a value
    without one has 1. Children get the same amount per weight, but none more than its
    capacity. With children sorted by capacity per weight, that amount is the largest of
    (budget - capacities before) / (weights from here on)."""
    shared = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        known = weights.get(level) or {}
        weight = F.coalesce(F.create_map(*(F.lit(x) for pair in known.items() for x in pair))[F.col(level)], F.lit(1.0)) \
            if known else F.lit(1.0)
        parent = Window.partitionBy(*levels[:depth], F.lit(0))
        ordered = parent.orderBy(F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))), level)
        nodes = (shared.groupBy(*levels[:depth + 1]).agg(F.sum("capacity").alias("capacity"), F.first("budget").alias("budget"))
                 .withColumn("weight", weight.cast("double"))
                 .withColumn("before", F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("onward", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
                 .withColumn("per_weight", F.max(F.try_divide(F.col("budget") - F.col("before"), F.col("onward"))).over(parent))
                 .select(*levels[:depth + 1], F.greatest(F.lit(0.0), F.coalesce(
                     F.least("capacity", F.col("per_weight") * F.col("weight")), F.lit(0.0))).alias("budget")))
        shared = shared.drop("budget").join(nodes, list(levels[:depth + 1]))
    return shared


def plan_mix(sized: DataFrame, levels: tuple[str, ...] = LEVELS, weights: dict[str, dict[str, float]] | None = None,
             budget: float | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """What each source gives: ``epochs`` whole passes, and one more pass up to the place
    ``last_place`` in the seeded order (null: none).

    ``sized`` has the columns of ``levels``, ``key`` (any hashable id) and ``tokens``.
    ``budget`` is in tokens, by default as many as there are. The last document taken is the
    one that reaches the budget. Rows with the same key are taken together."""
    leaves = stage(sized.groupBy(*levels).agg(F.sum("tokens").alias("total"), F.count(F.lit(1)).alias("n")), "sources")
    whole = leaves.agg(F.sum("total").alias("total"), F.max("n").alias("n")).first()
    budget = (whole["total"] or 0) * BUDGET_SHARE if budget is None else budget
    plan = stage(share_budget(leaves.withColumn("capacity", (F.col("total") * max_epochs).cast("double")), budget, levels, weights or {})
                 .withColumn("epochs", F.coalesce(F.floor(F.try_divide("budget", "total")), F.lit(0)).cast("int"))
                 .withColumn("rest", F.round(F.col("budget") - F.col("epochs") * F.col("total"), 3))
                 .select(*levels, "epochs", "rest"), "budgets")
    # Slices of the order, about as many as each then holds documents.
    bits = max(1, ceil(log2(max(whole["n"] or 1, 1)) / 2))
    placed = (join_plan(sized, plan, levels).filter("rest > 0").withColumn("place", place(F.col("key"), F.col("epochs"), seed))
              .withColumn("slice", F.shiftright("place", 63 - bits)))
    by_slice = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (placed.groupBy(*levels, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
               .withColumn("before", F.coalesce(F.sum("tokens").over(by_slice), F.lit(0)))
               .filter("before < rest and before + tokens >= rest").select(*levels, "slice", "before"))
    by_place = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    last = (placed.join(F.broadcast(reached) if leaves.count() <= BROADCAST_SOURCES else reached, [*levels, "slice"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(by_place), F.lit(0)))
            .filter("before < rest").groupBy(*levels).agg(F.max("place").alias("last_place")))
    return plan.join(last, list(levels), "left").select(*levels, "epochs", "last_place")


def place(key: Column, epoch: Column, seed: int) -> Column:
    """Place of a document in the seeded order of an epoch: a number from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key, epoch, F.lit(seed)), 1)


def join_plan(rows: DataFrame, plan: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Join a table of sources to rows, without moving the rows while the sources are few."""
    return rows.join(F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan, list(levels))


def mix_documents(docs: DataFrame, weights: dict[str, dict[str, float]] | None = None, budget: float | None = None,
                  max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, and ``mix``: a struct of their domain,
    lang, source, tokens and ``copies``, how often each is to be seen.

    ``docs`` has doc_id, text, lang and source; a column already named ``mix`` is replaced.
    Null languages and sources are mixed as ``unknown``; null and empty texts have no tokens.
    An empty table gives an empty mix."""
    names = document_levels()
    key = F.xxhash64("doc_id")
    sized = stage(docs.select(*(c.alias(n) for n, c in names.items()), key.alias("key"), document_tokens().alias("tokens")), "sizes")
    plan = stage(plan_mix(sized, LEVELS, weights, budget, max_epochs, seed), "mix")
    kept = docs.columns if "mix" not in docs.columns else [c for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*kept).alias("doc"), *(c.alias(n) for n, c in names.items()),
                       key.alias("key"), document_tokens().alias("tokens"))
    more = F.coalesce(place(F.col("key"), F.col("epochs"), seed) <= F.col("last_place"), F.lit(False)).cast("int")
    return (join_plan(rows, plan, LEVELS).withColumn("copies", F.col("epochs") + more).filter("copies > 0")
            .select("doc.*", F.struct(*LEVELS, "tokens", "copies").alias("mix")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix as large as the corpus, by language weights and with equal domains."""
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(docs, LANGUAGE_WEIGHTS).select("doc_id", "mix.*")
