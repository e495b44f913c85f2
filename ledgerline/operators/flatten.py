"""Metric documents to series and point records.

A raw document holds a list of series; each series holds two parallel arrays,
timestamps and values, paired by position. Flattening is two generators over
a single projection, so it needs no shuffle and its cost grows linearly with
the documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import metric_fields as mf
from ledgerline.functions.json_text import messages_text


def parse_documents(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Raw rows (``id``, ``json_content``, ...) to one parsed row per document.

    Output: ``raw_id``, ``series`` (the parsed list, null when absent),
    ``message`` and the raw rows' other columns (``loaded_at``, ``file_name``). A
    malformed document has no series; with ``strict`` it raises instead."""
    parsed = raw.withColumn("_doc", mf.extract_json_fields("json_content", strict))
    extra = [c for c in raw.columns if c not in ("id", "json_content")]
    parsed = parsed.withColumn("_series", mf.mark_text_true(F.col("_doc.MetricDataResults"), "json_content"))
    return parsed.select(
        F.col("id").alias("raw_id"),
        *extra,
        F.col("_series").alias("series"),
        messages_text(F.col("_doc.Messages"), F.col("json_content")).alias("message"),
    )


def explode_series(docs: DataFrame) -> DataFrame:
    """One row per series, each carrying its document's message text.

    A document without a series list gives no rows (``explode``, not
    ``explode_outer``). ``series_index`` is the 0-based position."""
    keep = [c for c in docs.columns if c != "series"]
    # The outer form plus a filter on the generated position keeps the
    # optimizer from inferring a filter on the parsed list and evaluating
    # the parse a second time below an earlier exchange.
    exploded = docs.select(*keep, F.posexplode_outer("series").alias("series_index", "s"))
    return exploded.filter(F.col("series_index").isNotNull()).select(
        *keep, "series_index",
        F.col("s.Id").alias("id"),
        F.col("s.Timestamps").alias("timestamps"),
        F.col("s.Values").alias("values"),
    )


def explode_points(series: DataFrame, run_ts: datetime | None,
                   zone: str = settings.REPORTING_ZONE) -> DataFrame:
    """One row per position of the two arrays, after filling and padding.

    Missing, null or empty arrays become one filler; the shorter array is
    padded at its end (``arrays_zip`` pads with nulls, which read as the
    fillers). Adds ``ts`` (the instant, null when blank), ``runtime_date``
    (local date, the run's local date when blank, or null when no ``run_ts``
    is given) and ``load_time`` (minutes, NaN kept, unreadable values 0)."""
    keep = [c for c in series.columns if c not in ("timestamps", "values")]
    zipped = F.arrays_zip(mf.default_if_empty("timestamps").alias("t"),
                          mf.default_if_empty("values").alias("v"))
    points = series.select(*keep, F.inline(zipped))
    run_date = F.lit(mf.run_local_date(run_ts, zone)) if run_ts else F.lit(None).cast("date")
    return points.select(
        *keep,
        mf.parse_instant("t").alias("ts"),
        mf.ms_to_minutes(mf.number_or_zero("v")).alias("load_time"),
    ).withColumn("runtime_date", F.coalesce(mf.local_date("ts", zone), run_date))


def flatten_metrics(raw: DataFrame, run_ts: datetime | None,
                    zone: str = settings.REPORTING_ZONE, strict: bool = False) -> DataFrame:
    """Documents to point records: parse, explode series, explode points.

    Output columns: ``raw_id``, ``id``, ``ts``, ``runtime_date``,
    ``load_time``, ``message`` plus ``loaded_at`` / ``file_name`` when the
    raw rows have them. ``id`` is null for series without an ``Id``."""
    return explode_points(explode_series(parse_documents(raw, strict)), run_ts, zone)


def point_records(raw: DataFrame, run_ts: datetime,
                  zone: str = settings.REPORTING_ZONE) -> DataFrame:
    """The warehouse's point records: ``raw_id, id, runtime_date, load_time, message``."""
    return flatten_metrics(raw, run_ts, zone).select(*settings.POINT_SCHEMA.fieldNames())


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a null in any key column; null metric ids form no group."""
    return df.dropna(subset=keys)


def series_listing(raw: DataFrame) -> DataFrame:
    """One row per series of every document, with array lengths and the point
    count it yields (the longer array, at least 1)."""
    series = explode_series(parse_documents(raw))
    n_t = F.when(F.col("timestamps").isNull(), None).otherwise(F.size("timestamps"))
    n_v = F.when(F.col("values").isNull(), None).otherwise(F.size("values"))
    return series.select(
        "raw_id",
        F.col("series_index").cast("int").alias("series_index"),
        "id",
        n_t.cast("int").alias("n_timestamps"),
        n_v.cast("int").alias("n_values"),
        F.greatest(F.coalesce(n_t, F.lit(0)), F.coalesce(n_v, F.lit(0)), F.lit(1))
        .cast("int").alias("points"),
        "message",
    )
