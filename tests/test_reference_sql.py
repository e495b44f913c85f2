"""Each job with a reference SQL statement equals it over the same tables."""

import pytest

from ledgerline.plans import metrics, monthly, raw_history, shipments
from ledgerline.plans.sql import reference_sql
from tests.support import duck_over, norm, same_multiset

JOBS = {
    **{n: getattr(shipments, n) for n in dir(shipments) if n.startswith("shipment_")},
    **{n: getattr(metrics, n) for n in dir(metrics) if n.startswith(("metric_", "raw_"))},
    **{n: getattr(monthly, n) for n in dir(monthly) if n.startswith("metric_")},
    "raw_history_compact": raw_history.raw_history_compact,
}
CASES = sorted(n for n in reference_sql() if n in JOBS)


@pytest.fixture(scope="module")
def duck(tables_dir):
    return duck_over(tables_dir)


@pytest.mark.parametrize("name", CASES)
def test_job_equals_reference_sql(spark, tables_dir, duck, name):
    df = JOBS[name](spark, tables_dir)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    rel = duck.sql(reference_sql()[name])
    idx = [rel.columns.index(c) for c in df.columns]
    want = [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert same_multiset(got, want)
