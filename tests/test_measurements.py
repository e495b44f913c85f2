"""Measurements and dates to export again, against plain Python over whole tables."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import measurements
from tests.test_edge_documents import raw_table
from tests.test_points_model import JAKARTA, NUMBER, _instant


def documents(folder):
    table = pq.read_table(os.path.join(folder, "raw_json_data.parquet"), columns=["id", "json_content"])
    return [(i, json.loads(text)) for i, text in zip(*(c.to_pylist() for c in table.columns))]


def day_of(stamp):
    return (_instant(stamp).astimezone(dt.timezone.utc) + JAKARTA).date()


def best_values(docs):
    best = {}
    for raw_id, doc in docs:
        for s in doc.get("MetricDataResults") or []:
            for t, v in zip(s.get("Timestamps") or [], s.get("Values") or []) if s.get("Id") is not None else ():
                number = not isinstance(v, bool) and (isinstance(v, (int, float)) or (isinstance(v, str) and NUMBER.match(v) is not None))
                if t and number and math.isfinite(float(v)):
                    key = s["Id"], _instant(t).astimezone(dt.timezone.utc)
                    best[key] = max(best.get(key, (-1, 0.0)), (raw_id, float(v) / 1000 / 60))
    return best


def open_ranges(docs):
    covered = defaultdict(set)
    for _, doc in docs:
        for s in doc.get("MetricDataResults") or []:
            if s.get("Id") is not None:
                covered[s["Id"], s.get("StatusCode") == "Complete"] |= {day_of(t) for t in s.get("Timestamps") or [] if t}
    out = []
    for (name, complete), days in covered.items():
        left = sorted(days - covered.get((name, True), set())) if not complete else []
        starts = [d for d in left if d - dt.timedelta(1) not in left]
        ends = [d for d in left if d + dt.timedelta(1) not in left]
        out += [(name, a, b) for a, b in zip(starts, ends)]
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equal_plain_python(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = documents(folder)
    found = measurements.metric_measurements(spark, folder).selectExpr("id", "unix_micros(ts) t", "runtime_date", "load_time", "raw_id").collect()
    want = {(i, round(t.timestamp() * 1e6)): (raw, round(v, 12), (t + JAKARTA).date()) for (i, t), (raw, v) in best_values(docs).items()}
    assert {(r.id, r.t): (r.raw_id, round(r.load_time, 12), r.runtime_date) for r in found} == want and len(found) == len(want) > 0
    assert sorted(map(tuple, measurements.metric_reexport_ranges(spark, folder).collect())) == open_ranges(docs)


def test_counts_and_odd_pairs(spark, scratch):
    stamp = "2025-06-10T01:00:00Z"
    series = [{"Id": "m", "Timestamps": [stamp, "", None, stamp], "Values": [1, 2, 3, "inf", 5]}, {"Id": "m", "Timestamps": [stamp]}, {"Timestamps": [stamp], "Values": [1]}]
    raw = raw_table(spark, [json.dumps({"MetricDataResults": series}), "{}", json.dumps({"MetricDataResults": [{"Id": "t", "Timestamps": [stamp] * 2, "Values": [True, "true"]}]})])
    result = measurements.measure(raw, scratch("measure"))
    assert (result.pairs_read, result.rows_written) == (6, 1)
    assert measurements.measure(raw.limit(0), scratch("measure")).rows_written == 0
