"""The monthly job on real files, and its reports."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.__main__ import main
from ledgerline.functions import metric_fields as mf
from ledgerline.operators import flatten
from ledgerline.plans import metrics, monthly


def document(metric, value, **more):
    series = {"Id": metric, "Timestamps": ["2025-06-10T01:00:00Z"], "Values": [value], **more}
    return json.dumps({"MetricDataResults": [series]})


def write_tables(spark, root, raw, daily):
    spark.createDataFrame(raw, settings.RAW_DOCUMENT_SCHEMA).write.parquet(f"{root}/raw_json_data.parquet")
    spark.createDataFrame(daily, settings.DAILY_SCHEMA).write.parquet(f"{root}/transformed_metrics.parquet")


def test_folders_of_files(spark, tmp_path):
    empty = json.dumps({"MetricDataResults": [{"Id": "gap", "Timestamps": [], "Values": []}]})
    write_tables(spark, tmp_path / "tables", [(7, "old.json", empty, dt.datetime(2025, 6, 1))], [("m", dt.date(2025, 6, 10), 9.0, "x")])
    files = {
        "run=2025-07-01/_hidden.json": document("hidden", 60000), "run=2025-07-01/.dot name+%é.JSON": document("dot", 60000),
        "run=2025-07-01/large.json": document("large", 60000, Label="x" * 21_000_000), "run=2025-07-01/archive/not-this.json": "[",
        "run=2025-08-01/only.txt": "no metric file", "run=2025-09-01/zero.json": "", "run=2025-09-01/good.json": document("late", 60000),
    }
    for name, content in files.items():
        path = tmp_path / "landing" / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    (tmp_path / "landing" / "inbox" / "run=2025-08-15").mkdir()  # holds no file at all
    assert main(["--landing", str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "out")]) == 0
    daily, report, problems = (spark.read.parquet(str(tmp_path / "out" / name)) for name in ("daily", "report", "problems"))
    day = dt.date(2025, 6, 10)
    assert {(r.id, r.runtime_date): r.load_time for r in daily.collect()} == {
        ("m", day): 9.0, ("hidden", day): 1.0, ("dot", day): 1.0, ("large", day): 1.0,
        ("gap", dt.date(2025, 7, 1)): 0.0, ("gap", dt.date(2025, 8, 1)): 0.0, ("gap", dt.date(2025, 8, 15)): 0.0}
    assert [tuple(r) for r in report.orderBy("run_date").collect()] == [
        (dt.date(2025, 7, 1), "applied", 3, 0, 3, 4, 4, 4, 5),
        (dt.date(2025, 8, 1), "applied", 0, 0, 0, 4, 4, 4, 6),
        (dt.date(2025, 8, 15), "applied", 0, 0, 0, 4, 4, 4, 7),
        (dt.date(2025, 9, 1), "rejected", 2, 1, 0, 0, 0, 0, 7)]
    assert [tuple(r) for r in problems.collect()] == [("inbox/run=2025-09-01/zero.json", "empty")]


def test_restated_values(spark):
    day, nan = dt.date(2025, 1, 1), float("nan")
    old = [("same", 1.0, "a"), ("close", 1.0, "a"), ("value", 1.0, "a"), ("text", None, "a"), ("nan", nan, "a"), ("to nan", 1.0, None), ("gone", 1.0, "a")]
    new = [("same", 1.0, "a"), ("close", 1.0 + 1e-12, "a"), ("value", 2.0, "a"), ("text", None, None), ("nan", nan, "a"), ("to nan", nan, None), ("new", 1.0, "a")]
    frame = lambda rows: spark.createDataFrame([(k, day, v, m) for k, v, m in rows], settings.DAILY_SCHEMA)
    assert {r.id: r.message_changed for r in monthly.restated(frame(old), frame(new)).collect()} == {"value": False, "text": True, "to nan": False}


def test_repeated_keys_of_the_table_are_reported(spark, tmp_path):
    day = dt.date(2025, 6, 9)
    write_tables(spark, tmp_path, [(1, "a.json", document("m", 1), dt.datetime(2025, 6, 1))], [("twice", day, 1.0, "a"), ("twice", day, 2.0, "b")])
    found = {r["rule"]: r["violations"] for r in metrics.metric_id_contract_check(spark, str(tmp_path)).collect()}
    assert found["duplicate_key"] == 1


def test_string_messages_keep_their_type(spark):
    messages = ['"123"', '"null"', '"[1]"', '"é\\"x"', "123", "null", '[{"bb": 1, "a": "Messages"}]']
    raw = spark.createDataFrame([(k, "f", f'{{"MetricDataResults": [], "Messages": {m}}}', None) for k, m in enumerate(messages)], settings.RAW_DOCUMENT_SCHEMA)
    found = [r["message"] for r in flatten.parse_documents(raw).orderBy("raw_id").collect()]
    assert found == ['"123"', '"null"', '"[1]"', '"\\u00e9\\"x"', "123", "null", '[{"a": "Messages", "bb": 1}]']


def test_signed_nan_is_no_gap(spark):
    values = spark.createDataFrame([("-nan",), ("abc",), ("1e2",)], "v string").select(mf.number_or_zero("v")).collect()
    assert [r[0] for r in values] == [0.0, 0.0, 100.0]


def test_small_groups_are_counted_exactly(spark):
    groups = spark.range(30_000).select((F.col("id") % 2000).alias("g"), F.col("id").alias("v"))
    assert groups.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 14)).alias("n")).filter("abs(n - 15) > 0.75").count() == 0
