"""Clean measurements from the raw history, and the dates that have to be exported again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import metric_fields as mf
from ledgerline.operators import flatten
from ledgerline.sources import files, tables

SERIES_STATUS = "MetricDataResults array<struct<Id string, StatusCode string, Timestamps array<string>>>"
COMPLETE = "Complete"


@dataclass
class Measurements:
    table: DataFrame      # id, ts, runtime_date, load_time, raw_id
    pairs_read: int       # timestamps and values that stand at the same place of a series
    rows_written: int


def measure(raw: DataFrame, out_dir: str) -> Measurements:
    """One load time per metric and instant, written to ``out_dir``; the latest landing wins, then the larger value.

    Unlike points, measurements leave out all fillers: a pair counts if its series has an
    id, its timestamp isn't blank and its value is a finite number or the text of one. The
    winners are found by a mergeable maximum, so no group of landings is gathered."""
    pair = F.arrays_zip(F.col("timestamps").alias("t"), F.col("values").alias("v"))  # nulls pad the shorter one
    in_both = F.least(F.size("timestamps"), F.size("values"))
    series = flatten.explode_series(flatten.parse_documents(raw)).filter("id is not null and timestamps is not null and values is not null")
    pairs = series.select("raw_id", "id", F.inline(pair))
    value = F.trim("v").try_cast("double")
    finite = mf.is_numeric_text("v") & (F.abs(value) < float("inf"))
    best = (pairs.filter((F.col("t") != "") & finite).select("id", mf.parse_instant("t").alias("ts"), "raw_id", mf.ms_to_minutes(value).alias("load_time"))
            .groupBy("id", "ts").agg(F.max(F.struct("raw_id", "load_time")).alias("best")))
    table = files.stage_parquet(best.select("id", "ts", mf.local_date("ts").alias("runtime_date"), "best.load_time", "best.raw_id"), f"{out_dir}/measurements")
    return Measurements(table, series.agg(F.sum(in_both)).first()[0] or 0, table.count())


def metric_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean load time per metric and instant."""
    raw = tables.spread(tables.read_table(spark, tables_dir, "raw_json_data"))
    return measure(raw, tables.work_dir(spark, "measurements")).table


def metric_reexport_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of dates, per metric, that only incomplete exports cover."""
    return incomplete_ranges(tables.spread(tables.read_table(spark, tables_dir, "raw_json_data")))


def incomplete_ranges(raw: DataFrame) -> DataFrame:
    """``id``, ``from_date``, ``to_date``: the longest runs of dates with timestamps in series
    that are not complete, and in none that is.

    Each document gives its different dates only, which are then merged by metric and date."""
    series = raw.select(F.explode(F.from_json("json_content", SERIES_STATUS, mf.JSON_LIMITS)["MetricDataResults"]).alias("s")).filter("s.Id is not null")
    stamps = series.select(F.col("s.Id").alias("id"), F.coalesce(F.col("s.StatusCode") == COMPLETE, F.lit(False)).alias("complete"),
                           F.explode("s.Timestamps").alias("t")).filter("t != ''")
    dates = stamps.select("id", "complete", mf.local_date(mf.parse_instant("t")).alias("day")).groupBy("id", "day").agg(F.max("complete").alias("complete"))
    # Consecutive dates less their place in the metric's order give the same date.
    place = F.row_number().over(Window.partitionBy("id").orderBy("day"))
    runs = dates.filter("not complete").withColumn("run", F.date_sub("day", place))
    return runs.groupBy("id", "run").agg(F.min("day").alias("from_date"), F.max("day").alias("to_date")).drop("run")
