"""The monthly metric job: pick up the files waiting in a run's folder,
validate them, land them raw, then roll all raw history up into the daily
table.

The raw table is append-only. Here it is a base table plus one appended
batch folder per landing, so landing never rewrites earlier rows."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import metric_fields as mf
from ledgerline.operators import flatten, landing, rollup
from ledgerline.sources import files, storage, tables


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(tables.read_table(spark, tables_dir, "landing_files"))


def metric_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landing files each monthly run picks up."""
    return landing.list_landing_files(_landing(spark, tables_dir)) \
        .select("file_path", "run_date", "selected")


def selected_files(files_df: DataFrame) -> DataFrame:
    return landing.list_landing_files(files_df).filter("selected")


def metric_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected files that must not be landed, with the first rule each breaks."""
    return landing.validate_files(selected_files(_landing(spark, tables_dir))) \
        .select("file_path", "problem")


@dataclass
class RawHistory:
    """An append-only raw document table: a base table and appended batches."""
    paths: list[str]
    max_id: int

    def read(self, spark: SparkSession) -> DataFrame:
        return files.read_raw(spark, self.paths)

    def append(self, rows: DataFrame, path: str) -> tuple["RawHistory", int]:
        """Write new rows as one more batch; earlier batches are never rewritten.

        Returns the longer history and the number of rows landed."""
        batch = files.stage_parquet(rows.select(*settings.RAW_DOCUMENT_SCHEMA.fieldNames()), path)
        landed = batch.agg(F.count("id").alias("n"), F.max("id").alias("m")).first()
        return RawHistory(self.paths + [path], max(self.max_id, landed["m"] or self.max_id)), landed["n"]


def land_documents(docs: DataFrame, history: RawHistory, run_ts: datetime, path: str
                   ) -> tuple[DataFrame, RawHistory]:
    """Append documents (``file_name``, ``json_content``), for example from
    ``scan_json_files``, to the raw history: ids above every existing id in
    file-name order, ``loaded_at`` the run's UTC wall time. Files have different
    names; their texts are never deduplicated."""
    stamp = run_ts.astimezone(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    rows = docs.select("file_name", "json_content",
                       F.lit(stamp).cast("timestamp_ntz").alias("loaded_at"))
    rows = landing.assign_ids(rows, history.max_id, ["file_name"])
    new_history, _ = history.append(rows, path)
    return docs.sparkSession.read.parquet(path), new_history


def open_raw_history(spark: SparkSession, base_path: str) -> RawHistory:
    m = spark.read.parquet(base_path).agg(F.max("id").alias("m")).first()["m"]
    return RawHistory([base_path], int(m or 0))


@dataclass
class FolderLanding:
    run_date: date
    landed: DataFrame | None
    problems: DataFrame           # file_path, problem of the folder's invalid files
    files_landed: int = 0

    @property
    def rejected(self) -> bool:
        return self.landed is None


@dataclass
class LandingReport:
    folders: list[FolderLanding] = field(default_factory=list)
    history: RawHistory | None = None


def folder_outcomes(selected: DataFrame) -> tuple[list[date], set[date], DataFrame]:
    """Validate every selected file once; return the run dates in order, the
    dates of folders holding an invalid file, and the problems."""
    problems = landing.validate_files(selected).select("run_date", "file_path", "problem")
    problems = files.stage_parquet(problems, tables.work_dir(selected.sparkSession, "problems"))
    dates = [r["run_date"] for r in selected.select("run_date").distinct().orderBy("run_date").collect()]
    bad = {r["run_date"] for r in problems.select("run_date").distinct().collect()}
    return dates, bad, problems


def run_dates(files_df: DataFrame) -> list[date]:
    """Dates of all run folders in order, those without a selected file included."""
    in_run = landing.list_landing_files(files_df).filter(
        F.col("run_date").isNotNull() & F.col("file_path").rlike(r"^inbox/run=[^/]+/"))
    return [r["run_date"] for r in in_run.select("run_date").distinct().orderBy("run_date").collect()]


def land_folder(selected: DataFrame, run_date: date, history: RawHistory, out_dir: str
                ) -> tuple[DataFrame, RawHistory, int]:
    """Land one validated folder: one new raw row per file, text unchanged,
    ``loaded_at`` the run's 00:00 UTC, ids above every existing id."""
    rows = selected.filter(F.col("run_date") == F.lit(run_date)).select(
        "file_path", "file_name", F.col("content").alias("json_content"),
        F.lit(run_date).cast("timestamp_ntz").alias("loaded_at"))
    rows = landing.assign_ids(rows, history.max_id, ["file_path"])
    new_history, n = history.append(rows, out_dir)
    landed = rows.sparkSession.read.parquet(out_dir)
    return landed, new_history, n


def land_all(files_df: DataFrame, history: RawHistory, work: str) -> LandingReport:
    """Land each run folder in date order; a folder with any invalid file lands nothing."""
    selected = files.stage_parquet(selected_files(files_df), f"{work}/selected")
    dates, bad, problems = folder_outcomes(selected)
    report = LandingReport()
    for d in dates:
        folder_problems = problems.filter(F.col("run_date") == F.lit(d)).select("file_path", "problem")
        if d in bad:
            report.folders.append(FolderLanding(d, None, folder_problems))
            continue
        landed, history, n = land_folder(selected, d, history, f"{work}/raw/run={d.isoformat()}")
        report.folders.append(FolderLanding(d, landed, folder_problems, n))
    report.history = history
    return report


def metric_file_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows landed from every valid waiting folder."""
    history = open_raw_history(spark, tables.table_path(tables_dir, "raw_json_data"))
    report = land_all(_landing(spark, tables_dir), history, tables.work_dir(spark, "landing"))
    landed = [f.landed for f in report.folders if f.landed is not None]
    if not landed:
        return spark.createDataFrame([], settings.RAW_DOCUMENT_SCHEMA)
    out = landed[0]
    for df in landed[1:]:
        out = out.unionByName(df)
    return out.select(*settings.RAW_DOCUMENT_SCHEMA.fieldNames())


def run_instant(d: date) -> datetime:
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


@dataclass
class MonthlyRun:
    run_date: date
    applied: bool
    problems: DataFrame
    report: tuple                 # the run's row of RUN_REPORT


RUN_REPORT = ("run_date date, outcome string, selected_files long, invalid_files long, landed_files long, "
              "documents long, points long, daily_rows long, table_rows long")


def staged_partials(raw: DataFrame, path: str, earlier: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Mergeable partial aggregates of raw documents, merged with ``earlier`` ones
    and written; and the number of point records in all of them.

    The day is left open (null) for blank timestamps, which each run dates on
    its own day."""
    partials = rollup.message_partials(flatten.flatten_metrics(raw, None))
    if earlier is not None:
        partials = rollup.merge_partials(earlier, partials, keys=settings.METRIC_KEYS)
    partials = files.stage_parquet(partials, path)
    return partials, partials.agg(F.sum("points")).first()[0] or 0


def rollup_at(partials: DataFrame, run_ts: datetime) -> DataFrame:
    """Daily rows of a run from the partials of all history landed so far."""
    dated = partials.withColumn(
        "runtime_date", F.coalesce("runtime_date", F.lit(mf.run_local_date(run_ts))))
    return rollup.finalize_partials(rollup.merge_partials(dated))


def monthly_runs(files_df: DataFrame, history: RawHistory, daily: DataFrame, work: str,
                 empty_folders: list[date] = ()) -> tuple[DataFrame, list[MonthlyRun]]:
    """Run the monthly job for every waiting folder in date order.

    Each run validates its folder before landing anything; a rejected folder
    fails its run, leaving both tables unchanged. Otherwise the folder lands
    and all raw history is rolled up with the run's instant and upserted.
    A folder without a file to land still rolls history up on its date; dates of
    folders that hold no file at all come in ``empty_folders``.
    History enters as partial aggregates: a run flattens only the files it
    landed and merges them into the partials of earlier history."""
    spark = files_df.sparkSession
    selected = files.stage_parquet(selected_files(files_df), f"{work}/selected")
    _, bad, problems = folder_outcomes(selected)
    dates = sorted({*run_dates(files_df), *empty_folders})
    per_run = lambda df: {r["run_date"]: r["count"] for r in df.groupBy("run_date").count().collect()}
    n_selected, n_invalid = per_run(selected), per_run(problems)
    documents, table_rows = history.read(spark).count(), daily.count()
    partials, points = staged_partials(history.read(spark), f"{work}/partials/base")
    runs = []
    for d in dates:
        folder_problems = problems.filter(F.col("run_date") == F.lit(d)).select("file_path", "problem")
        if d in bad:
            runs.append(MonthlyRun(d, False, folder_problems, (
                d, "rejected", n_selected[d], n_invalid[d], 0, 0, 0, 0, table_rows)))
            continue
        tag = d.isoformat()
        n_landed = 0
        if d in n_selected:
            landed, history, n_landed = land_folder(selected, d, history, f"{work}/raw/run={tag}")
            partials, points = staged_partials(landed, f"{work}/partials/run={tag}", partials)
        produced = files.stage_parquet(rollup_at(partials, run_instant(d)), f"{work}/produced/run={tag}")
        daily = files.stage_parquet(rollup.upsert_replace(daily.select(*settings.METRIC_COLUMNS), produced, settings.METRIC_KEYS),
                                    f"{work}/daily/run={tag}")
        documents, table_rows = documents + n_landed, daily.count()
        runs.append(MonthlyRun(d, True, folder_problems, (
            d, "applied", n_selected.get(d, 0), 0, n_landed, documents, points, produced.count(), table_rows)))
    return daily, runs


def _run_all(spark: SparkSession, tables_dir: str, files_df: DataFrame, empty_folders: list[date] = ()) -> tuple[DataFrame, list[MonthlyRun]]:
    history = open_raw_history(spark, tables.table_path(tables_dir, "raw_json_data"))
    daily = tables.read_table(spark, tables_dir, "transformed_metrics")
    return monthly_runs(files_df, history, daily, tables.work_dir(spark, "monthly"), empty_folders)


def metric_monthly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after running the monthly job for every waiting folder."""
    return _run_all(spark, tables_dir, _landing(spark, tables_dir))[0]


def metric_monthly_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each monthly run: its outcome, and the files, documents, points and daily rows it handled."""
    _, runs = _run_all(spark, tables_dir, _landing(spark, tables_dir))
    return spark.createDataFrame([r.report for r in runs], RUN_REPORT)


def run_landing_folder(spark: SparkSession, landing_dir: str, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The monthly job on a real folder that holds ``inbox/run=<date>/*.json``.

    Returns the daily table after the last run, the report of all runs, and the
    problems of the files that kept a folder from landing."""
    work = tables.work_dir(spark, "landing-files")
    names = storage.list_folders(spark, f"{landing_dir.rstrip('/')}/inbox")
    dates = [date.fromisoformat(n[4:]) for n in names if re.fullmatch(r"run=\d{4}-\d{2}-\d{2}", n)]
    daily, runs = _run_all(spark, tables_dir, files.stage_parquet(files.scan_files(spark, landing_dir), work), dates)
    problems = spark.createDataFrame([], "file_path string, problem string")
    for r in runs:
        problems = problems.unionByName(r.problems)
    return daily, spark.createDataFrame([r.report for r in runs], RUN_REPORT), problems


def landing_runs(raw: DataFrame) -> list[datetime]:
    """Instants of the past landing runs: the first of each month holding landings."""
    months = raw.select(F.trunc(F.to_date("loaded_at"), "month").alias("m")).distinct() \
        .orderBy("m").collect()
    return [run_instant(r["m"]) for r in months]


def replay_rollups(raw: DataFrame, daily: DataFrame, work: str) -> list[tuple[date, DataFrame]]:
    """Rebuild the daily table as the past monthly runs left it: each run rolls
    up the raw rows landed in it or earlier, with its own instant, and upserts.
    Returns each run's date with the table after it.

    History is flattened once into partial aggregates per landing month,
    metric, day and message, with the day left open for blank timestamps.
    Run k merges the partials of months up to k, dates the open ones on its
    own day and upserts; it never re-reads the documents."""
    runs = landing_runs(raw)
    month = F.trunc(F.to_date("loaded_at"), "month")
    points = flatten.flatten_metrics(raw.withColumn("_month", month), None)
    partials = files.stage_parquet(
        rollup.message_partials(points, ["_month", "id", "runtime_date"]), f"{work}/partials")
    after = []
    for run_ts in runs:
        run_date = mf.run_local_date(run_ts)
        upto = partials.filter(F.col("_month") <= F.lit(run_ts.date())).drop("_month") \
            .withColumn("runtime_date", F.coalesce("runtime_date", F.lit(run_date)))
        produced = rollup.finalize_partials(rollup.merge_partials(upto))
        daily = files.stage_parquet(
            rollup.upsert_replace(daily.select(*settings.METRIC_COLUMNS), produced, settings.METRIC_KEYS),
            f"{work}/run={run_date.isoformat()}")
        after.append((run_ts.date(), daily))
    return after


def metric_rollup_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table as the past monthly landing runs left it."""
    raw = tables.spread(tables.read_table(spark, tables_dir, "raw_json_data"))
    daily = tables.read_table(spark, tables_dir, "transformed_metrics")
    after = replay_rollups(raw, daily, tables.work_dir(spark, "replay"))
    return after[-1][1] if after else daily


def metric_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily values that a later monthly run overwrote with different ones."""
    raw = tables.spread(tables.read_table(spark, tables_dir, "raw_json_data"))
    before = tables.read_table(spark, tables_dir, "transformed_metrics")
    found = spark.createDataFrame([], "run_date date, id string, runtime_date date, old_load_time double, "
                                      "new_load_time double, message_changed boolean")
    for run_date, after in replay_rollups(raw, before, tables.work_dir(spark, "restatements")):
        found = found.unionByName(restated(before, after).withColumn("run_date", F.lit(run_date)))
        before = after
    return found


def restated(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys of both tables whose load time (beyond a relative ``tolerance``) or message differs."""
    old = before.select(*settings.METRIC_KEYS, F.col("load_time").alias("old_load_time"), F.col("message").alias("_old"))
    new = after.select(*settings.METRIC_KEYS, F.col("load_time").alias("new_load_time"), F.col("message").alias("_new"))
    a, b = F.col("old_load_time"), F.col("new_load_time")
    same = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False)) \
        & ~F.isnan(a) & ~F.isnan(b)
    return (old.join(new, settings.METRIC_KEYS).withColumn("message_changed", ~F.col("_old").eqNullSafe(F.col("_new")))
            .filter(~same | F.col("message_changed")).drop("_old", "_new"))
