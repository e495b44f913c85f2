"""Turn a raw corpus into training tokens, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` applies
them in order to the documents of a tables folder; what one stage returns is
written as Parquet and read again as the next one's documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, mixing, quality, secrets, simhash
from ledgerline.llm.staging import stage
from ledgerline.sources import tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; it learns from the table ``labels``."""
    model = quality.train(docs, tables.read_table(spark, tables_dir, "labels"))
    return docs.filter(quality.scorer(model)("text") >= quality.KEEP_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, repeated rows included."""
    # Two hashes: one alone would take some pairs of documents for one among many billions.
    hashes = F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id", "text")
    keyed = docs.withColumn("_row_key", F.concat(*map(F.hex, hashes)))
    groups = simhash.near_duplicates(keyed, doc_id="_row_key")
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row_key"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the secrets in every text and keep ``n_chars`` in step."""
    return docs.withColumn("text", secrets.redactor(secrets.cut_offs())("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Select documents by the target weights; one that is to be seen again gives a row each time."""
    whole = docs.select("doc_id", "text", "lang", "source", F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix_documents(whole, mixing.LANGUAGE_WEIGHTS)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` holds the token ids, and ``decoded_sha256`` a digest of the text
    that they decode to."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Written first, so that no executor holds workers of both steps at once.
    encoded = stage(bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), tokens), "token-ids")
    return bpe.decode_documents(encoded, tokens).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the corpus after all stages."""
    docs = tables.read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
