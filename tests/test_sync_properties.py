"""Properties of one sync run over generated tables and snapshots."""

import datetime as dt

from hypothesis import given, settings as hsettings, strategies as st

from ledgerline.operators import merge
from tests.support import SHIPMENT_DDL, SYNCED_DDL, utc

RUN = utc(2025, 6, 2, 5)
STATUSES = st.sampled_from(["pending", "DELIVRD", "Shipped", None, ""])
PLACES = st.sampled_from(["jkt", "BDG", "Jakarta", None, " sby"])


@st.composite
def tables(draw):
    ids = draw(st.lists(st.integers(1, 40), unique=True, max_size=15))
    target = []
    for i in ids:
        deleted = draw(st.booleans())
        created = dt.datetime(2025, 5, 1) + dt.timedelta(hours=i)
        target.append((i, i * 10, draw(STATUSES), draw(PLACES), draw(PLACES), created, created,
                       created + dt.timedelta(hours=1) if deleted else None))
    snap_ids = draw(st.lists(st.integers(1, 40), unique=True, min_size=1, max_size=15))
    snapshot = [(i, i * 10 + draw(st.integers(0, 1)), draw(STATUSES), draw(PLACES), draw(PLACES))
                for i in snap_ids]
    return target, snapshot


@hsettings(max_examples=8, deadline=None)
@given(tables())
def test_sync_properties(spark, data):
    target_rows, snapshot_rows = data
    target = spark.createDataFrame(target_rows, SYNCED_DDL)
    out = {r["id"]: r for r in merge.sync_snapshot(
        target, spark.createDataFrame(snapshot_rows, SHIPMENT_DDL), RUN).collect()}
    snap_ids = {r[0] for r in snapshot_rows}
    assert set(out) == snap_ids | {r[0] for r in target_rows}
    assert {i for i, r in out.items() if r["deleted_at"] is None} == snap_ids
    for r in target_rows:
        assert out[r[0]]["created_at"] == r[5]
    for i in snap_ids:
        assert out[i]["updated_at"] == dt.datetime(2025, 6, 2, 5)
