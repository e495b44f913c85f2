"""Metric rollup jobs and the reports built on landed documents.

The raw table holds every landed document; each job flattens the documents
it needs into point records (one per array position) and aggregates them.
``run_ts`` dates the points whose timestamp is blank; by default it is the
instant of the latest landing run, the first day of the month of the latest
``loaded_at``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import metric_fields as mf
from ledgerline.functions.json_text import message_descriptions
from ledgerline.operators import flatten, quality, rollup
from ledgerline.sources import files, tables


# --------------------------------------------------------------------------- helpers

def latest_landing_run(raw: DataFrame) -> datetime | None:
    """Instant of the latest landing run: 00:00 UTC on the first of its month.
    None for an empty raw table, which has no blank timestamps to date."""
    row = raw.agg(F.max("loaded_at").alias("m")).first()
    if row is None or row["m"] is None:
        return None
    m = row["m"]
    return datetime(m.year, m.month, 1, tzinfo=timezone.utc)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(tables.read_table(spark, tables_dir, "raw_json_data"))


def _points(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return flatten.flatten_metrics(raw, run_ts or latest_landing_run(raw))


def _with_id(points: DataFrame) -> DataFrame:
    return points.filter(F.col("id").isNotNull())


def _numbers(points: DataFrame) -> DataFrame:
    return points.filter(~F.isnan("load_time"))


# --------------------------------------------------------------------------- flatten

def metric_points(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """One record per time-series point of every landed document."""
    return _points(spark, tables_dir, run_ts).select(*settings.POINT_SCHEMA.fieldNames())


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series of every landed document with its array lengths."""
    return flatten.series_listing(_raw(spark, tables_dir))


def metric_points_json_handoff(spark: SparkSession, tables_dir: str,
                               run_ts: datetime | None = None) -> DataFrame:
    """Point records handed from flattening to aggregation through JSON lines."""
    path = tables.work_dir(spark, "points-json")
    return files.stage_json(metric_points(spark, tables_dir, run_ts), path)


# --------------------------------------------------------------------------- daily rollup

@dataclass
class RollupResult:
    table: DataFrame      # the upserted daily table, read back from its new location
    produced: DataFrame   # the daily rows this run produced
    counts: DataFrame     # (stage, rows) handled by each stage
    location: str


def daily_rollup(raw: DataFrame, target: DataFrame, run_ts: datetime, out_dir: str,
                 zone: str = settings.REPORTING_ZONE, stage_format: str = "parquet") -> RollupResult:
    """Roll all raw documents up to daily means and upsert them into ``target``.

    Point records are staged between flattening and aggregation; the new
    table is written to ``out_dir`` (never over its input). Stage counts come
    from the written tables."""
    spark = raw.sparkSession
    if tables.reads_from(target, out_dir) or tables.reads_from(raw, out_dir):
        raise ValueError("the daily table must be written to a new location")
    read, seen = raw.count(), Observation("series")
    docs = flatten.parse_documents(raw).observe(seen, F.sum(F.coalesce(F.size("series"), F.lit(0))).alias("series"))
    points = flatten.explode_points(flatten.explode_series(docs), run_ts, zone).select(*settings.POINT_SCHEMA.fieldNames())
    if stage_format == "json":
        staged = files.stage_json(points, f"{out_dir}/points")
    else:
        staged = files.stage_parquet(points, f"{out_dir}/points")
    produced = files.stage_parquet(rollup.daily_means(staged), f"{out_dir}/produced")
    table = files.stage_parquet(rollup.upsert_replace(target.select(*settings.METRIC_COLUMNS), produced, settings.METRIC_KEYS),
                                f"{out_dir}/table")
    n_points = staged.agg(F.count(F.lit(1)), F.count("id")).first()
    counts = quality.counts_frame(spark, [
        # Spark drops a plan over no rows, and its observer with it.
        ("documents", read), ("series", seen.get["series"] if read else 0), ("points", n_points[0]), ("points_with_id", n_points[1]),
        ("daily_rows", produced.count()), ("table_rows", table.count())])
    return RollupResult(table, produced, counts, out_dir)


def _rollup_run(spark: SparkSession, tables_dir: str) -> RollupResult:
    raw = _raw(spark, tables_dir)
    target = tables.read_table(spark, tables_dir, "transformed_metrics")
    return daily_rollup(raw, target, latest_landing_run(raw), tables.work_dir(spark, "daily-rollup"))


def metric_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after upserting the rollup of all landed documents."""
    return _rollup_run(spark, tables_dir).table


def metric_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, series, points and daily rows handled by each rollup stage."""
    return _rollup_run(spark, tables_dir).counts


def rolled_up_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolled-up daily table as a plan (not written), as a base for reports."""
    raw = _raw(spark, tables_dir)
    points = flatten.flatten_metrics(raw, latest_landing_run(raw))
    target = tables.read_table(spark, tables_dir, "transformed_metrics")
    return rollup.upsert_replace(target.select(*settings.METRIC_COLUMNS),
                                 rollup.daily_means(points), settings.METRIC_KEYS)


def metric_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes and joined messages per metric and day, from documents alone."""
    return rollup.daily_means(_points(spark, tables_dir))


def metric_daily_rollup_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means counting each distinct file version once.

    Rows with equal name and text collapse to the one with the smallest id.
    Texts are compared through their SHA-256 digest so the shuffle carries
    64 characters per row instead of whole documents."""
    raw = _raw(spark, tables_dir)
    firsts = (raw.groupBy("file_name", F.sha2("json_content", 256).alias("_digest"))
              .agg(F.min("id").alias("id")).select("id"))
    once = raw.join(firsts, "id", "left_semi")
    return rollup.daily_means(flatten.flatten_metrics(once, latest_landing_run(raw)))


# --------------------------------------------------------------------------- distributions

def metric_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median minutes per metric and day (mean of the middle two for even counts)."""
    pts = _numbers(_with_id(_points(spark, tables_dir)))
    return rollup.exact_median(pts, settings.METRIC_KEYS, "load_time").select(
        *settings.METRIC_KEYS, F.col("median").alias("median_minutes"), F.col("n").alias("points"))


def metric_daily_percentiles_approx(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate 50th and 95th percentile minutes per metric and day.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side; with accuracy 10000 the rank error is at most 0.01% of
    the group's points."""
    pts = _numbers(_with_id(_points(spark, tables_dir)))
    q = F.percentile_approx("load_time", [0.5, 0.95], accuracy)
    return pts.groupBy(*settings.METRIC_KEYS).agg(q.alias("_q"), F.count(F.lit(1)).alias("points")) \
        .select(*settings.METRIC_KEYS, F.col("_q")[0].alias("p50_minutes"),
                F.col("_q")[1].alias("p95_minutes"), "points")


def metric_daily_distinct_docs_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct files contributing to each metric-day.

    The sketch is exact for small groups and within about 1% for large ones."""
    pts = _with_id(_points(spark, tables_dir))
    return pts.groupBy(*settings.METRIC_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("file_name", 14)).cast("double").alias("files_estimate"))


def _period_rollup(points: DataFrame, period: F.Column, name: str) -> DataFrame:
    v = mf.nan_to_null("load_time")
    return _with_id(points).groupBy("id", period.alias(name)).agg(
        F.avg(v).alias("load_time"), F.count(F.lit(1)).alias("points"))


def metric_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per metric and ISO week (Monday start), over all points."""
    return _period_rollup(_points(spark, tables_dir), F.trunc("runtime_date", "week"), "week_start")


def metric_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per metric and calendar month, over all points."""
    return _period_rollup(_points(spark, tables_dir), F.trunc("runtime_date", "month"), "month")


def metric_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per metric and local hour of day, over timed points."""
    pts = _points(spark, tables_dir).filter(F.col("ts").isNotNull())
    hour = F.hour(mf.local_wall_time("ts")).cast("int")
    return _period_rollup(pts, hour, "hour")


def metric_load_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per metric in 0.01-minute buckets; one minute and above share bucket 100."""
    pts = _numbers(_with_id(_points(spark, tables_dir)))
    # Beyond the smallest whole number that the column holds, values share its bucket.
    bucket = F.greatest(F.least(F.floor(F.col("load_time") * 100), F.lit(100)), F.lit(-2**31)).cast("int")
    return pts.groupBy("id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("points"))


# --------------------------------------------------------------------------- points by instant

def metric_latest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric's most recent measurement; ties go to the larger raw id, then value."""
    pts = _with_id(_points(spark, tables_dir)).filter(F.col("ts").isNotNull())
    best = F.max(F.struct("ts", "raw_id", "load_time")).alias("_b")
    return pts.groupBy("id").agg(best).select(
        "id", F.col("_b.ts").alias("ts"), F.col("_b.load_time").alias("load_time"),
        F.col("_b.raw_id").alias("raw_id"))


def metric_duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of one metric and instant reported on two or more points."""
    pts = _with_id(_points(spark, tables_dir)).filter(F.col("ts").isNotNull())
    return (pts.groupBy("id", "ts").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("raw_id").alias("documents"),
        F.count_distinct("load_time").alias("distinct_values"))
        .filter(F.col("occurrences") >= 2))


def metric_late_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points dated before the month preceding their landing month, per run and metric."""
    pts = _with_id(_points(spark, tables_dir)).filter(F.col("ts").isNotNull())
    run_month = F.trunc(F.to_date("loaded_at"), "month")
    late = pts.withColumn("run_month", run_month) \
        .filter(F.col("runtime_date") < F.add_months("run_month", -1))
    return late.groupBy("run_month", "id").agg(
        F.count(F.lit(1)).alias("late_points"), F.min("runtime_date").alias("earliest_date"))


def metric_placeholder_rows(spark: SparkSession, tables_dir: str,
                            run_ts: datetime | None = None) -> DataFrame:
    """Daily rows of the latest run made only of filler points.

    A series without timestamps (or with fewer timestamps than values) yields
    points dated on the run's own day; where a metric has no real point on
    that day, its daily row is a placeholder that reports a made-up mean.
    One row per such metric: the run day, the filler points and their mean."""
    raw = _raw(spark, tables_dir)
    run_ts = run_ts or latest_landing_run(raw)
    if run_ts is None:
        return spark.createDataFrame([], "id string, runtime_date date, points bigint, load_time double")
    run_date = mf.run_local_date(run_ts)
    pts = _with_id(flatten.flatten_metrics(raw, None))
    blank = F.col("runtime_date").isNull()
    per_id = pts.groupBy("id").agg(
        F.count_if(blank).alias("points"),
        F.count_if(F.col("runtime_date") == F.lit(run_date)).alias("_real"),
        F.avg(F.when(blank, mf.nan_to_null("load_time"))).alias("load_time"))
    return per_id.filter((F.col("points") > 0) & (F.col("_real") == 0)).select(
        "id", F.lit(run_date).alias("runtime_date"), "points", "load_time")


# --------------------------------------------------------------------------- documents

def metric_doc_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed document: missing ids, empty or mismatched arrays, bad elements."""
    return quality.document_profile(flatten.parse_documents(_raw(spark, tables_dir)))


def metric_message_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct document message texts with how many documents carry each."""
    docs = flatten.parse_documents(_raw(spark, tables_dir))
    return docs.groupBy("message").agg(F.count(F.lit(1)).alias("documents"),
                                       F.min("raw_id").alias("first_raw_id"))


def metric_message_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes of each metric in the documents that carry a warning, and in all others.

    Points are summed per document and metric first. The sums of the other documents are
    those of all documents less those of the carrying ones. So that a huge value leaves
    nothing behind when it is taken off again, sums are decimals, one for each power of
    10^9 that the values reach; infinite values are only counted."""
    pts = _numbers(_with_id(flatten.flatten_metrics(_raw(spark, tables_dir), None)))
    v, infinity = F.col("load_time"), float("inf")
    finite = (F.abs(v) < infinity) & (v != 0)
    power = F.when(finite, F.greatest(F.floor(F.log10(F.abs(v)) / 9), F.lit(-33))).otherwise(0).cast("int")
    part = F.when(finite, v / F.pow(F.lit(10.0), F.col("power") * 9)).otherwise(0.0).cast("decimal(38,17)")
    per_document = files.stage_parquet(pts.withColumn("power", power).groupBy("raw_id", "id", "message", "power").agg(
        F.count(F.lit(1)).alias("n"), F.sum(part).alias("total"),
        F.count_if(v == infinity).alias("up"), F.count_if(v == -infinity).alias("down")), tables.work_dir(spark, "message-impact"))
    parts = ("n", "total", "up", "down")
    overall = per_document.groupBy("id", "power").agg(*(F.sum(c).alias(f"all_{c}") for c in parts))
    warned = per_document.withColumn("description", F.explode(message_descriptions(F.col("message"))))
    documents = warned.groupBy("description", "id").agg(F.count_distinct("raw_id").alias("documents"))
    carrying = warned.groupBy("description", "id", "power").agg(*(F.sum(c).alias(c) for c in parts))
    # Every power that the metric has anywhere, for each warning that its documents carry.
    both = documents.join(overall, "id").join(carrying, ["description", "id", "power"], "left")

    def mean(n: Column, total: Column, up: Column, down: Column) -> Column:
        minutes = F.sum(total.cast("double") * F.pow(F.lit(10.0), F.col("power") * 9))
        beyond = F.when(F.sum(up) > 0, infinity).otherwise(0.0) - F.when(F.sum(down) > 0, infinity).otherwise(0.0)
        return F.when(F.sum(n) > 0, (minutes + beyond) / F.sum(n))

    own = [F.coalesce(c, F.lit(0)) for c in parts]
    return both.groupBy("description", "id", "documents").agg(
        mean(*own).alias("load_time_with"), mean(*(F.col(f"all_{c}") - o for c, o in zip(parts, own))).alias("load_time_without")) \
        .select("description", "id", "documents", "load_time_with", "load_time_without")


def raw_duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than once, with how many distinct versions were landed.

    Versions are told apart by the SHA-256 digest of the text, taken as the
    table is scanned."""
    raw = tables.read_table(spark, tables_dir, "raw_json_data")
    return (raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct(F.sha2("json_content", 256)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
        .filter(F.col("landings") >= 2))


# --------------------------------------------------------------------------- reports on the daily table

def metric_trailing_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric's daily means smoothed over a trailing seven-day window."""
    return rollup.trailing_average(rolled_up_table(spark, tables_dir))


def metric_daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days far above the metric's median of the previous two weeks."""
    return rollup.daily_anomalies(rolled_up_table(spark, tables_dir))


def metric_top_slowest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric's three slowest days."""
    return rollup.top_slowest_days(rolled_up_table(spark, tables_dir))


def metric_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each metric's daily series."""
    return rollup.coverage_gaps(rolled_up_table(spark, tables_dir))


def metric_id_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, not-null and length rules of the daily table, checked before a write."""
    return quality.check_contract(rolled_up_table(spark, tables_dir), settings.METRIC_KEYS,
                                  not_null=["id", "runtime_date"],
                                  max_lengths={"id": settings.METRIC_ID_MAX_LENGTH})


def metric_load_time_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's daily mean per metric from a least-squares trend of its last four weeks."""
    return rollup.trend_forecast(rolled_up_table(spark, tables_dir))
