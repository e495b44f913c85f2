"""File sources and sinks, and the small building blocks of the jobs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import metric_fields as mf
from ledgerline.operators import flatten, merge, quality, rollup
from ledgerline.sources import files
from tests.support import SHIPMENT_DDL, gateway_calls, utc, wall


def test_scan_json_files_reads_json_names_directly_in_the_folder(spark, tmp_path):
    for name in ["a.json", "B.JSON", "e.txt", "_c.json", ".d.json", "sub/f.json", "my file.json"]:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text('{\n  "MetricDataResults": []\n}\n')
    got = {r["file_name"]: r["json_content"] for r in files.scan_json_files(spark, str(tmp_path)).collect()}
    assert set(got) == {"a.json", "B.JSON", "my file.json", "_c.json", ".d.json"}
    assert all(v == '{\n  "MetricDataResults": []\n}\n' for v in got.values())


def test_many_files_are_read_without_a_call_for_each(spark, tmp_path):
    made = {f"{'_' * (k % 2)}{k % 7}/{'.' * (k % 3 == 0)}f {k}%.txt": f"é{k}" * (k % 5) for k in range(1500)}
    for name, text in made.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    with gateway_calls(spark) as calls:
        found = files.scan_files(spark, str(tmp_path))
    assert len(calls) < 1500 and {r.file_path: r.content for r in found.collect()} == made


def test_json_hand_over_round_trip(spark, scratch):
    rows = [(1, "a", dt.date(2025, 1, 1), float("nan"), "[]"), (2, None, dt.date(2025, 1, 2), 0.5, "null"),
            (3, "c", dt.date(2025, 1, 3), -1.0, '[{"Description": "x"}]')]
    df = spark.createDataFrame(rows, settings.POINT_SCHEMA)
    back = files.stage_json(df, scratch("hand-over")).collect()
    norm = lambda r: tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)
    assert sorted(map(norm, back), key=repr) == sorted(map(norm, rows), key=repr)


def test_audit_stamps_and_projection(spark):
    df = spark.createDataFrame([(1, 2, "A", "B", "C")], SHIPMENT_DDL)
    stamped = merge.project_target(merge.stamp_audit(df, utc(2025, 6, 2, 1, 0, 2)))
    assert stamped.columns == settings.SYNCED_COLUMNS
    r = stamped.first()
    assert r["created_at"] == r["updated_at"] == wall(2025, 6, 2, 1, 0, 2) and r["deleted_at"] is None
    snap = merge.stamp_snapshot(df, utc(2025, 6, 2, 1, 0, 2))
    assert snap.schema["snapshot_ts"].dataType.typeName() == "timestamp"


def test_pad_arrays_never_truncates(spark):
    df = spark.createDataFrame([(["a"], [1.0, 2.0, 3.0])], "a array<string>, b array<double>")
    out = df.select(mf.pad_arrays("a", "b", F.lit(""), F.lit(0.0)).alias("p")).first()["p"]
    assert out["a"] == ["a", "", ""] and out["b"] == [1.0, 2.0, 3.0]


def test_grouped_mean_and_ordered_distinct_concat(spark):
    pts = spark.createDataFrame(
        [(3, "m", "x", 1.0), (1, "m", "y", float("nan")), (2, "m", "x", 3.0), (4, None, "z", 5.0)],
        "raw_id long, id string, message string, load_time double")
    kept = flatten.drop_null_keys(pts, ["id"])
    assert rollup.grouped_mean(kept, ["id"]).first()["load_time"] == 2.0
    assert rollup.distinct_concat(kept, ["id"]).first()["message"] == "y; x"


def test_check_contract_counts_every_rule(spark):
    df = spark.createDataFrame([(1, None, "x" * 21, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1)),
                                (1, 5, "ok", dt.datetime(2025, 1, 1), None),
                                (2, 6, None, None, None)],
                               "id long, customer_id long, last_status string, created_at timestamp_ntz, "
                               "updated_at timestamp_ntz")
    got = {(r["rule"], r["column"]): r["violations"] for r in quality.check_contract(
        df, ["id"], not_null=["customer_id", "created_at"], max_lengths={"last_status": 20},
        time_order={"updated_at": "created_at"}).collect()}
    assert got == {("duplicate_key", "id"): 1, ("not_null", "customer_id"): 1,
                   ("not_null", "created_at"): 1, ("max_length", "last_status"): 1,
                   ("time_order", "updated_at"): 1}


def test_files_on_disk_land_and_roll_up(spark, tmp_path, scratch):
    import json
    from ledgerline.plans import monthly
    docs = {"a.json": {"MetricDataResults": [{"Id": "m", "Timestamps": ["2025-07-01T01:00:00Z"],
                                              "Values": [60000]}]},
            "b.JSON": {"MetricDataResults": [{"Id": "m", "Timestamps": ["2025-07-01T02:00:00Z"],
                                              "Values": [180000]}], "Messages": []}}
    for name, doc in docs.items():
        (tmp_path / name).write_text(json.dumps(doc, indent=2))
    work = scratch("files")
    spark.createDataFrame([(7, "old.json", json.dumps({"MetricDataResults": []}), dt.datetime(2025, 6, 1))],
                          settings.RAW_DOCUMENT_SCHEMA).write.parquet(f"{work}/base")
    history = monthly.open_raw_history(spark, f"{work}/base")
    landed, history = monthly.land_documents(files.scan_json_files(spark, str(tmp_path)), history,
                                             utc(2025, 8, 1), f"{work}/landed")
    got = sorted((r["file_name"], r["loaded_at"]) for r in landed.collect())
    assert got == [("a.json", dt.datetime(2025, 8, 1)), ("b.JSON", dt.datetime(2025, 8, 1))]
    assert min(r["id"] for r in landed.collect()) > 7 and history.max_id > 7
    daily = rollup.daily_means(flatten.flatten_metrics(history.read(spark), utc(2025, 8, 1))).collect()
    assert [(r["id"], r["load_time"]) for r in daily] == [("m", 2.0)]


def test_command_line_lists_every_job():
    from ledgerline.__main__ import jobs
    names = set(jobs())
    assert {"shipment_sync_replay", "metric_daily_rollup", "metric_monthly_run",
            "raw_duplicate_landings", "metric_file_validation"} <= names
