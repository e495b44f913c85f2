"""The raw history stored without repeats: every distinct document once, its landings apart.

Files are often landed again unchanged, and each landing adds the whole text to the raw
table. Kept apart, a repeated landing costs one short row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.sources import files, tables


@dataclass
class CompactHistory:
    documents: DataFrame  # id (the smallest raw id with the text), json_content, landings
    landings: DataFrame   # id, file_name, loaded_at, document_id: one row per raw row

    def restored(self) -> DataFrame:
        """The raw table again, row for row."""
        texts = self.documents.select(F.col("id").alias("document_id"), "json_content")
        return self.landings.join(texts, "document_id").select(*settings.RAW_DOCUMENT_SCHEMA.fieldNames())


def _digest() -> Column:
    """Tells texts apart exactly as they are written; null is a text of its own."""
    return F.coalesce(F.sha2("json_content", 256), F.lit(""))


def compact_history(raw: DataFrame, out_dir: str) -> CompactHistory:
    """Write the documents and landings of ``raw`` below ``out_dir``, which must be new.

    ``raw`` is only read, and its ids must be unique. Texts are told apart by their SHA-256
    digests, taken in the scan, so that just the first landing of each text is looked up by
    id and no text is a grouping key. Both tables are then read back and compared with
    ``raw``; a difference raises an error."""
    spark = raw.sparkSession
    rows = raw.select("id", "file_name", "loaded_at", _digest().alias("digest"))
    firsts = files.stage_parquet(rows.groupBy("digest").agg(F.min("id").alias("document_id"), F.count(F.lit(1)).alias("landings")),
                                 f"{out_dir}/digests")
    landings = files.stage_parquet(rows.join(firsts, "digest").select("id", "file_name", "loaded_at", "document_id"), f"{out_dir}/landings")
    documents = files.stage_parquet(
        raw.select("id", "json_content").join(firsts.select(F.col("document_id").alias("id"), "landings"), "id"), f"{out_dir}/documents")
    texts = documents.select(F.col("id").alias("document_id"), _digest().alias("digest"))
    if _summary(rows) != _summary(landings.join(texts, "document_id")) or \
            documents.agg(F.sum("landings")).first() != landings.agg(F.nullif(F.count(F.lit(1)), F.lit(0))).first():
        raise ValueError(f"the tables in {out_dir} do not give back the raw history; are its ids unique?")
    return CompactHistory(documents, landings)


def _summary(rows: DataFrame) -> tuple:
    """Row count and digest of a table's rows in any order, texts standing in by their digests."""
    row = F.xxhash64("id", "file_name", "loaded_at", "digest").cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row)).first())


def raw_history_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed document once, with the number of its landings; the landings
    are written beside it."""
    raw = tables.read_table(spark, tables_dir, "raw_json_data")
    return compact_history(raw, tables.work_dir(spark, "raw-history")).documents
