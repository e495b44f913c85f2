"""Results don't depend on the time zone of the session or of the process."""

import time

import pytest

from ledgerline.functions import metric_fields as mf
from ledgerline.plans import shipments
from tests.support import SYNCED_DDL, rows, utc, wall


@pytest.fixture(params=["Asia/Jakarta", "America/New_York"])
def elsewhere(request, spark, monkeypatch):
    before = spark.conf.get("spark.sql.session.timeZone")
    with monkeypatch.context() as patch:
        patch.setenv("TZ", request.param)
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", request.param)
        yield
        spark.conf.set("spark.sql.session.timeZone", before)
    time.tzset()


def test_wall_time_when_summer_time_ends(spark, elsewhere):
    found = spark.sql("SELECT explode(array('2025-11-02T05:30:00Z', '2025-11-02T06:30:00Z')) AS t").select(mf.local_wall_time(mf.parse_instant("t")).alias("w"))
    assert [r["w"] for r in found.collect()] == [wall(2025, 11, 2, 12, 30), wall(2025, 11, 2, 13, 30)]


def test_sync_times(spark, elsewhere, tmp_path):
    spark.createDataFrame([(1, utc(2025, 6, 2, 1, 0, 2)), (2, utc(2025, 6, 2, 2, 0, 2))], "run_id int, run_ts timestamp").write.parquet(f"{tmp_path}/shipment_runs.parquet")
    spark.createDataFrame([(1, 5, 1, "A", "B", "C"), (2, 5, 1, "A", "B", "C")], "run_id int, id long, customer_id long, last_status string, "
                          "pos_origin string, pos_destination string").write.parquet(f"{tmp_path}/shipment_snapshots.parquet")
    spark.createDataFrame([(4, 1, "A", "B", "C", wall(2025, 1, 1), wall(2025, 1, 1), None)], SYNCED_DDL).write.parquet(f"{tmp_path}/shipments_dwh.parquet")
    first, second = wall(2025, 6, 2, 1, 0, 2), wall(2025, 6, 2, 2, 0, 2)
    old = (4, 1, "A", "B", "C", wall(2025, 1, 1), wall(2025, 1, 1))
    assert rows(shipments.shipment_sync_replay(spark, str(tmp_path))) == [(*old, first), (5, 1, "A", "B", "C", first, second, None)]
    assert rows(shipments.shipment_sync_run(spark, str(tmp_path))) == [(*old, second), (5, 1, "A", "B", "C", second, second, None)]
    assert [tuple(r) for r in shipments.shipment_extract_stage_counts(spark, str(tmp_path)).orderBy("run_id").collect()] == [
        (1, 1, 1, 1, 1, 0, 1), (2, 1, 1, 1, 0, 1, 0)]
