"""The Spark flattening and daily means against a plain-Python model of the same
rules, over every document of the sf0.01 raw table and of the odd copy."""

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import metrics

NUMBER = re.compile(r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|nan|inf(inity)?)\s*$", re.I)
JAKARTA = dt.timedelta(hours=7)


def _ordered(v):
    if isinstance(v, dict):
        return {k: _ordered(v[k]) for k in sorted(v, key=lambda k: (len(k), k))}
    if isinstance(v, list):
        return [_ordered(x) for x in v]
    return v


def _instant(text):
    t = text.replace("z", "Z")
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        t += "T00:00:00"
    value = dt.datetime.fromisoformat(t)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _minutes(v):
    if isinstance(v, (bool, int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMBER.match(v):
        x = float(v)
    else:
        x = 0.0
    return x / 1000 / 60


def model_points(raw_rows, run_date):
    out = []
    for raw_id, text in raw_rows:
        doc = json.loads(text)
        msg = "[]" if "Messages" not in doc else json.dumps(_ordered(doc["Messages"]), ensure_ascii=True)
        for s in doc.get("MetricDataResults") or []:
            ts = s.get("Timestamps") or [""]
            vs = s.get("Values") or [0]
            n = max(len(ts), len(vs))
            ts, vs = ts + [""] * (n - len(ts)), vs + [0] * (n - len(vs))
            for t, v in zip(ts, vs):
                day = (_instant(t).astimezone(dt.timezone.utc) + JAKARTA).date() if t else run_date
                out.append((raw_id, s.get("Id"), day, _minutes(v), msg))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def model(sf):
    table = pq.read_table(os.path.join(sf, "raw_json_data.parquet"), columns=["id", "json_content", "loaded_at"])
    rows = list(zip(table.column("id").to_pylist(), table.column("json_content").to_pylist()))
    last = max(table.column("loaded_at").to_pylist())
    return model_points(rows, dt.date(last.year, last.month, 1))


def _key(r):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else
                 round(x, 12) if isinstance(x, float) else x for x in r)


def test_points_equal_the_model(spark, sf, model):
    got = sorted(map(_key, metrics.metric_points(spark, sf).collect()), key=repr)
    assert got == sorted(map(_key, model), key=repr)


def test_daily_means_equal_the_model(spark, sf, model):
    groups = defaultdict(list)
    for raw_id, id_, day, minutes, msg in model:
        if id_ is not None:
            groups[(id_, day)].append((raw_id, minutes, msg))
    expected = {}
    for key, pts in groups.items():
        numbers = [m for _, m, _ in pts if not math.isnan(m)]
        first = {}
        for raw_id, _, msg in sorted(pts):
            first.setdefault(msg, raw_id)
        text = "; ".join(m for m, _ in sorted(first.items(), key=lambda kv: kv[1]))
        expected[key] = (sum(numbers) / len(numbers) if numbers else None, text)
    got = {(r["id"], r["runtime_date"]): (r["load_time"], r["message"])
           for r in metrics.metric_daily_means(spark, sf).collect()}
    assert got.keys() == expected.keys()
    for k, (mean, text) in expected.items():
        g_mean, g_text = got[k]
        assert g_text == text
        assert (mean is None and g_mean is None) or math.isclose(g_mean, mean, rel_tol=1e-9)
