"""Monthly runs, validation and reports on documents that hold no points, odd values or text that isn't JSON."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators import flatten, quality
from ledgerline.plans import metrics, monthly
from tests.test_landing import GOOD, _files


def raw_table(spark, documents):
    return spark.createDataFrame([(k, f"{k}.json", d, dt.datetime(2025, 5, 1)) for k, d in enumerate(documents, 1)], settings.RAW_DOCUMENT_SCHEMA)


NO_ID = json.dumps({"MetricDataResults": [{"Timestamps": ["2025-06-10T01:00:00Z"], "Values": [60000, 1]}]})


@pytest.mark.parametrize("history, files, documents, points", [
    ([], ["{}"], [1, 1], [0, 0]),
    (["{}"], ["{}"], [2, 2], [0, 0]),
    ([NO_ID], ["{}", NO_ID], [3, 3], [4, 4]),
    (["{}"], [GOOD], [2, 2], [1, 1]),
])
def test_runs_without_points_or_ids(spark, scratch, history, files, documents, points):
    work = scratch("no-points")
    raw_table(spark, history).write.parquet(f"{work}/base")
    waiting = [(f"inbox/run=2025-07-01/{k}.json", f) for k, f in enumerate(files)] + [("inbox/run=2025-08-01/archive/old.json", "{}")]
    _, runs = monthly.monthly_runs(_files(spark, waiting), monthly.open_raw_history(spark, f"{work}/base"),
                                   spark.createDataFrame([], settings.DAILY_SCHEMA), f"{work}/out")
    assert [r.report[5] for r in runs] == documents and [r.report[6] for r in runs] == points
    assert [r.report[7] for r in runs] == ([1, 1] if GOOD in files else [0, 0])


def test_stage_counts_without_documents(spark, scratch):
    work = scratch("counts")
    empty = spark.createDataFrame([], settings.DAILY_SCHEMA)
    for documents, want in (([], [0] * 6), (["{}"], [1, 0, 0, 0, 0, 0]), ([NO_ID], [1, 1, 2, 0, 0, 0])):
        found = metrics.daily_rollup(raw_table(spark, documents), empty, dt.datetime(2025, 6, 1), f"{work}/{len(documents)}{want[1]}").counts
        assert [r["rows"] for r in found.collect()] == want


def test_json_true_is_one(spark):
    values = [True, False, "true", "false", None, 1, "1", [True], {"a": 1}]
    stamps = [f"2025-06-10T01:00:{k:02}Z" for k in range(len(values))]
    documents = [json.dumps({"MetricDataResults": [{"Id": "m", "Timestamps": stamps, "Values": values}, {"Id": "n"}, None]}),
                 json.dumps({"MetricDataResults": [{"Id": "t", "Values": ["true"]}]})]
    points = flatten.flatten_metrics(raw_table(spark, documents), None).filter("id in ('m', 't')").orderBy("raw_id", "ts").collect()
    assert [round(p.load_time * 60000) for p in points] == [1, 0, 0, 0, 0, 1, 1, 0, 0, 0]
    profile = quality.document_profile(flatten.parse_documents(raw_table(spark, documents))).orderBy("raw_id").collect()
    assert [r.bad_values for r in profile] == [7, 1]


def test_warnings_with_a_huge_value(spark, tmp_path):
    document = lambda value, text: json.dumps({"MetricDataResults": [{"Id": "m", "Timestamps": ["2025-06-10T01:00:00Z"], "Values": [value]}],
                                               "Messages": [{"Description": text}] if text else []})
    # Load times and warnings made up for the test.
    raw_table(spark, [document(1e22, "slow"), document(60_000, ""), document(180_000, "other"), document("inf", "endless"), document(-1e15, "other")]) \
        .write.parquet(str(tmp_path / "raw_json_data.parquet"))
    found = {r.description: r for r in metrics.metric_message_impact(spark, str(tmp_path)).collect()}
    assert found["endless"].load_time_with == float("inf") and found["endless"].documents == 1
    assert found["endless"].load_time_without == pytest.approx((1e22 / 60000 + 1 + 3 - 1e15 / 60000) / 4)
    assert found["slow"].load_time_without == float("inf") and found["other"].documents == 2
    raw_table(spark, [document(1e22, "slow"), document(60_000, ""), document(60_000, "")]).write.parquet(str(tmp_path / "two" / "raw_json_data.parquet"))
    assert metrics.metric_message_impact(spark, str(tmp_path / "two")).first().load_time_without == 1.0
    assert metrics.metric_load_time_histogram(spark, str(tmp_path)).filter(F.col("bucket") < -10**6).count() == 1
