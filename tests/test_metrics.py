"""Flattening documents into points and rolling points up to daily rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json_text import canonical_json
from ledgerline.operators import flatten, quality, rollup
from tests.support import utc

RUN = utc(2025, 4, 1)
D = dt.date


def _doc(series, messages="absent"):
    d = {"MetricDataResults": series} if series is not None else {}
    if messages != "absent":
        d["Messages"] = messages
    return json.dumps(d)


def _series(id_, ts, vals, **extra):
    s = {"Label": "VisualLoadTime", "StatusCode": "Complete"}
    if id_ is not None:
        s["Id"] = id_
    if ts is not None:
        s["Timestamps"] = ts
    if vals is not None:
        s["Values"] = vals
    return s


DAY = "2025-03-01"
DOCS = [
    _doc([_series("edge", [f"{DAY}T16:59:59+00:00", f"{DAY}T17:00:00+00:00", f"{DAY}T17:00:00"],
                  [60000, 120000, 240000])], []),
    _doc([_series("short_v", [f"{DAY}T01:00:00+00:00", f"{DAY}T02:00:00+00:00"], [120000])], []),
    _doc([_series("short_t", [f"{DAY}T01:00:00+00:00"], [60000, 180000])], []),
    _doc([_series("empty", [], None)], []),
    _doc([_series("junk", [DAY] * 4, ["180000", "abc", None, "NaN"])], []),
    _doc([_series(None, [DAY], [60000])], []),
    _doc(None, []),
    _doc([_series("msg", [DAY], [60000])], [{"Description": "z"}]),
    _doc([_series("msg", [DAY], [120000])], []),
    _doc([_series("msg", [DAY], [180000])], [{"Description": "z"}]),
    _doc([_series("a", [DAY], [60000]), _series("b", [DAY], [120000])], None),
    _doc([_series("dilute", ["2025-04-01T01:00:00+00:00"], [120000]), _series("dilute", None, None)], []),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame([(i + 1, f"f{i}.json", d) for i, d in enumerate(DOCS)],
                                 "id bigint, file_name string, json_content string")


def test_daily_means_edge_cases(spark, raw):
    daily = rollup.daily_means(flatten.flatten_metrics(raw, RUN))
    got = {(r["id"], r["runtime_date"]): (r["load_time"], r["message"]) for r in daily.collect()}
    assert got == {
        ("edge", D(2025, 3, 1)): (1.0, "[]"), ("edge", D(2025, 3, 2)): (3.0, "[]"),
        ("short_v", D(2025, 3, 1)): (1.0, "[]"),
        ("short_t", D(2025, 3, 1)): (1.0, "[]"), ("short_t", D(2025, 4, 1)): (3.0, "[]"),
        ("empty", D(2025, 4, 1)): (0.0, "[]"),
        ("junk", D(2025, 3, 1)): (1.0, "[]"),
        ("msg", D(2025, 3, 1)): (2.0, '[{"Description": "z"}]; []'),
        ("a", D(2025, 3, 1)): (1.0, "null"), ("b", D(2025, 3, 1)): (2.0, "null"),
        ("dilute", D(2025, 4, 1)): (1.0, "[]"),
    }


def test_point_counts_per_series(spark, raw):
    series = flatten.series_listing(raw)
    points = flatten.flatten_metrics(raw, RUN)
    per_series = points.groupBy("raw_id").count().collect()
    expected = series.groupBy("raw_id").agg(F.sum("points").alias("n")).collect()
    assert sorted((r[0], r[1]) for r in per_series) == sorted((r[0], r[1]) for r in expected)
    assert points.filter(F.col("id").isNull()).count() == 1


def test_nan_only_group_is_null(spark):
    raw = spark.createDataFrame([(1, _doc([_series("n", [DAY], ["NaN"])]))], "id bigint, json_content string")
    out = rollup.daily_means(flatten.flatten_metrics(raw, RUN)).collect()
    assert out[0]["load_time"] is None


@pytest.mark.parametrize("text", [
    '{"MetricDataResults": [',                                   # made up: malformed JSON
    '[{"MetricDataResults": []}]',                               # made up: a top-level array
    _doc([_series("t", ["junk"], [1])]),                        # made up: unparseable timestamp
])
def test_bad_documents_raise(spark, text):
    raw = spark.createDataFrame([(1, text)], "id bigint, json_content string")
    with pytest.raises(Exception):
        flatten.flatten_metrics(raw, RUN, strict=True).collect()


def test_malformed_documents_yield_no_points_by_default(spark):
    raw = spark.createDataFrame([(1, '{"MetricDataResults": ['), (2, _doc([_series("k", [DAY], [60000])]))],
                                "id bigint, json_content string")  # made up: one truncated document
    assert [r["id"] for r in flatten.flatten_metrics(raw, RUN).collect()] == ["k"]


def test_message_text_is_canonical(spark):
    msgs = [{"Description": "Latência", "Code": "X", "A": {"zz": 1, "b": [1.5, None]}}]
    raw = spark.createDataFrame([(1, _doc([_series("m", [DAY], [1])], msgs))], "id bigint, json_content string")
    got = flatten.point_records(raw, RUN).first()["message"]
    assert got == '[{"A": {"b": [1.5, null], "zz": 1}, "Code": "X", "Description": "Lat\\u00eancia"}]'
    assert canonical_json(got) == got


def test_message_string_value_is_printed_as_a_string(spark):
    raw = spark.createDataFrame([(1, _doc([_series("m", [DAY], [1])], "all good"))],
                                "id bigint, json_content string")
    assert flatten.point_records(raw, RUN).first()["message"] == '"all good"'


def test_offsets_and_fractions(spark):
    ts = ["2025-03-01T23:30:00+07:00", "2025-03-01T16:59:59.999Z", "2025-03-01T17:00:00.5+00:00",
          "2025-03-01T10:00:00-0800", "2025-03-01T17:00Z"]
    raw = spark.createDataFrame([(1, _doc([_series("o", ts, [60000] * 5)]))], "id bigint, json_content string")
    dates = [r["runtime_date"] for r in flatten.flatten_metrics(raw, RUN).collect()]
    assert dates == [D(2025, 3, 1), D(2025, 3, 1), D(2025, 3, 2), D(2025, 3, 2), D(2025, 3, 2)]


def test_values_read_as_numbers(spark):
    vals = [60000, "60000", " 6e4 ", "1,204", "n/a", "", None, True, -60000, "NaN"]
    raw = spark.createDataFrame([(1, _doc([_series("v", [DAY] * len(vals), vals)]))],
                                "id bigint, json_content string")
    got = [r["load_time"] for r in flatten.flatten_metrics(raw, RUN).collect()]
    assert got[:9] == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1 / 1000 / 60, -1.0]  # true counts as 1
    assert got[9] != got[9]


def test_document_profile(spark):
    doc = _doc([_series(None, ["", None, DAY], [1, "x", "NaN"]), _series("b", None, []),
                _series("c", [DAY], None)])
    raw = spark.createDataFrame([(7, doc), (8, "{}")], "id bigint, json_content string")
    prof = {r["raw_id"]: r for r in quality.document_profile(flatten.parse_documents(raw)).collect()}
    r = prof[7]
    assert (r.series, r.series_without_id, r.empty_series, r.length_mismatches,
            r.blank_timestamps, r.bad_values, r.nan_values) == (3, 1, 1, 1, 2, 1, 1)
    assert prof[8].series == 0


def test_upsert_replace_keeps_unproduced_rows(spark):
    target = spark.createDataFrame([("a", D(2025, 1, 1), 1.0, "[]"), ("a", D(2025, 1, 1), 1.0, "[]"),
                                    ("b", D(2025, 1, 1), 2.0, "[]")],
                                   "id string, runtime_date date, load_time double, message string")
    updates = spark.createDataFrame([("a", D(2025, 1, 1), 5.0, "x"), ("c", D(2025, 1, 2), 3.0, "[]")],
                                    "id string, runtime_date date, load_time double, message string")
    out = sorted(tuple(r) for r in rollup.upsert_replace(target, updates, ["id", "runtime_date"]).collect())
    assert out == [("a", D(2025, 1, 1), 5.0, "x"), ("b", D(2025, 1, 1), 2.0, "[]"),
                   ("c", D(2025, 1, 2), 3.0, "[]")]


def test_partials_merge_like_one_pass(spark, raw):
    pts = flatten.flatten_metrics(raw, RUN)
    a, b = pts.filter("raw_id <= 6"), pts.filter("raw_id > 6")
    merged = rollup.finalize_partials(rollup.merge_partials(rollup.message_partials(a),
                                                            rollup.message_partials(b)))
    assert sorted(merged.collect()) == sorted(rollup.daily_means(pts).collect())


def test_window_reports(spark):
    days = [("m", D(2025, 1, d), None if v is None else float(v)) for d, v in
            [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1), (8, 9), (12, 2), (13, None)]]
    daily = spark.createDataFrame(days, "id string, runtime_date date, load_time double")
    trail = {r["runtime_date"].day: (r["trailing_7d"], r["days_in_window"])
             for r in rollup.trailing_average(daily).collect()}
    assert trail[8] == (15 / 7, 7) and trail[13] == (4.0, 3)
    anomalies = rollup.daily_anomalies(daily).collect()
    assert [(r["runtime_date"].day, r["baseline"], r["ratio"]) for r in anomalies] == [(8, 1.0, 9.0)]
    gaps = [(r["gap_start"].day, r["gap_end"].day, r["days"]) for r in rollup.coverage_gaps(daily).collect()]
    assert gaps == [(9, 11, 3)]
    top = [(r["rank"], r["runtime_date"].day) for r in rollup.top_slowest_days(daily).orderBy("rank").collect()]
    assert top == [(1, 8), (2, 12), (3, 1)]
    fc = rollup.trend_forecast(daily).collect()
    assert len(fc) == 7 and all(r["load_time_forecast"] >= 0 for r in fc)


def test_empty_raw_table_leaves_the_daily_table(spark, scratch):
    from ledgerline import settings
    from ledgerline.plans import metrics
    work = scratch("empty")
    spark.createDataFrame([], settings.RAW_DOCUMENT_SCHEMA).write.parquet(f"{work}/raw_json_data.parquet")
    spark.createDataFrame([("m", D(2025, 1, 1), 1.0, "[]")], settings.DAILY_SCHEMA) \
        .write.parquet(f"{work}/transformed_metrics.parquet")
    assert [tuple(r) for r in metrics.metric_daily_rollup(spark, work).collect()] == \
        [("m", D(2025, 1, 1), 1.0, "[]")]
    assert metrics.metric_points(spark, work).count() == 0
    assert metrics.metric_placeholder_rows(spark, work).count() == 0
