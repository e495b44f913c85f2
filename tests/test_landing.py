"""Picking up, validating and landing monthly metric files."""

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.plans import monthly
from tests.support import utc

FILE_DDL = "file_path string, folder string, file_name string, content string, arrived_at timestamp"
GOOD = json.dumps({"MetricDataResults": [{"Id": "m", "Timestamps": ["2025-06-30T10:00:00Z"],
                                          "Values": [60000]}], "Messages": []})


def _files(spark, entries):
    rows = []
    for path, content in entries:
        folder, name = path.rsplit("/", 1)
        rows.append((path, folder, name, content, utc(2025, 6, 1)))
    return spark.createDataFrame(rows, FILE_DDL)


def _raw_base(spark, path, docs):
    rows = [(i + 1, n, c, dt.datetime(2025, 6, 1)) for i, (n, c) in enumerate(docs)]
    spark.createDataFrame(rows, settings.RAW_DOCUMENT_SCHEMA).write.parquet(path)
    return monthly.open_raw_history(spark, path)


def test_folders_land_all_or_nothing(spark, scratch):
    work = scratch("landing")
    history = _raw_base(spark, f"{work}/base", [("old.json", GOOD)])
    files = _files(spark, [
        ("inbox/run=2025-07-01/a.json", GOOD), ("inbox/run=2025-07-01/copy.json", GOOD),
        ("inbox/run=2025-08-01/b.json", GOOD), ("inbox/run=2025-08-01/bad.json", "[1]"),
        ("inbox/run=2025-09-01/c.JSON", GOOD), ("inbox/run=2025-09-01/archive/d.json", "x")])
    report = monthly.land_all(files, history, f"{work}/out")
    by_date = {f.run_date: f for f in report.folders}
    assert by_date[dt.date(2025, 8, 1)].rejected
    assert [r["problem"] for r in by_date[dt.date(2025, 8, 1)].problems.collect()] == ["not_object"]
    july = by_date[dt.date(2025, 7, 1)].landed.collect()
    sept = by_date[dt.date(2025, 9, 1)].landed.collect()
    assert sorted(r["file_name"] for r in july) == ["a.json", "copy.json"]
    assert [r["file_name"] for r in sept] == ["c.JSON"]
    ids = [r["id"] for r in july] + [r["id"] for r in sept]
    assert len(set(ids)) == 3 and min(ids) > 1 and max(r["id"] for r in july) < sept[0]["id"]
    assert all(r["loaded_at"] == dt.datetime(2025, 7, 1) for r in july)
    assert all(r["json_content"] == GOOD for r in july)
    assert report.history.read(spark).count() == 4


def test_monthly_runs_keep_placeholders_and_count_relandings(spark, scratch):
    work = scratch("monthly")
    empty = json.dumps({"MetricDataResults": [{"Id": "e", "Timestamps": [], "Values": []}]})
    a = json.dumps({"MetricDataResults": [{"Id": "m", "Timestamps": ["2025-06-10T01:00:00Z"],
                                           "Values": [60000]}]})
    b = json.dumps({"MetricDataResults": [{"Id": "m", "Timestamps": ["2025-06-10T02:00:00Z"],
                                           "Values": [240000]}]})
    history = _raw_base(spark, f"{work}/base", [("a.json", a), ("e.json", empty)])
    daily = spark.createDataFrame([], settings.DAILY_SCHEMA)
    files = _files(spark, [("inbox/run=2025-07-01/a.json", a), ("inbox/run=2025-07-01/b.json", b),
                           ("inbox/run=2025-08-01/e.json", empty)])
    final, runs = monthly.monthly_runs(files, history, daily, f"{work}/out")
    got = {(r["id"], r["runtime_date"]): r["load_time"] for r in final.collect()}
    # a landed twice and b once: (1 + 1 + 4) / 3
    assert got[("m", dt.date(2025, 6, 10))] == 2.0
    # the empty series leaves a zero dated on each run's day
    assert got[("e", dt.date(2025, 7, 1))] == 0.0 and got[("e", dt.date(2025, 8, 1))] == 0.0
    assert [r.applied for r in runs] == [True, True]


def test_incremental_runs_equal_full_rollups(spark, tables_dir, scratch):
    from ledgerline.plans.metrics import daily_rollup
    from tests.support import same_multiset
    work = scratch("monthly-check")
    base = f"{tables_dir}/raw_json_data.parquet"
    files = spark.read.parquet(f"{tables_dir}/landing_files.parquet")
    daily0 = spark.read.parquet(f"{tables_dir}/transformed_metrics.parquet")
    fast, runs = monthly.monthly_runs(files, monthly.open_raw_history(spark, base), daily0, f"{work}/fast")
    # brute force: land the same folders, then roll all raw history up from scratch each run
    history, daily = monthly.open_raw_history(spark, base), daily0
    selected = monthly.selected_files(files)
    for r in runs:
        if not r.applied:
            continue
        _, history, _ = monthly.land_folder(selected, r.run_date, history, f"{work}/slow/raw/{r.run_date}")
        daily = daily_rollup(history.read(spark), daily, monthly.run_instant(r.run_date),
                             f"{work}/slow/daily/{r.run_date}").table
    assert same_multiset([tuple(x) for x in fast.collect()], [tuple(x) for x in daily.collect()])


def test_replayed_runs_equal_full_rollups(spark, tables_dir, scratch):
    from ledgerline.plans.metrics import daily_rollup
    from tests.support import same_multiset
    work = scratch("replay-check")
    raw = spark.read.parquet(f"{tables_dir}/raw_json_data.parquet")
    daily0 = spark.read.parquet(f"{tables_dir}/transformed_metrics.parquet")
    fast = monthly.replay_rollups(raw, daily0, f"{work}/fast")[-1][1]
    daily = daily0
    for run_ts in monthly.landing_runs(raw):
        upto = raw.filter(F.trunc(F.to_date("loaded_at"), "month") <= F.lit(run_ts.date()))
        daily = daily_rollup(upto, daily, run_ts, f"{work}/slow/{run_ts.date()}").table
    assert same_multiset([tuple(x) for x in fast.collect()], [tuple(x) for x in daily.collect()])
