"""Both streams over made-up arrivals, stopped and restarted from their checkpoints."""

import datetime as dt
import json
from ledgerline.operators import flatten
from ledgerline.plans import shipments
from ledgerline.streaming.snapshot_stream import MARKER_SCHEMA, run_reports, stream_snapshot_sync, waiting_runs
from tests.support import SHIPMENT_DDL, SYNCED_DDL, rows, utc, wall
from tests.test_sync import RUNS, T


def test_snapshot_stream_equals_fold_across_restart(spark, scratch):
    root = scratch("stream")
    target = spark.createDataFrame([(1, 10, "PENDING", "JAKARTA", "BANDUNG", wall(2024, 1, 1),
                                     wall(2024, 1, 2), None)], SYNCED_DDL)
    target.write.parquet(f"{root}/start")
    markers = []
    for k, batch in enumerate(RUNS, start=1):
        path = f"{root}/snap/run={k}"
        spark.createDataFrame(batch, SHIPMENT_DDL).write.parquet(path)
        markers.append((2 * k, T[k], path, 2 * k - 2 if k > 1 else None))  # ids have gaps
    final = None
    # The second run arrives after the third; the last wave replays old markers.
    for wave in (markers[:1] + markers[2:3], markers[1:2], markers[3:], markers[:2]):
        spark.createDataFrame(wave, MARKER_SCHEMA).write.mode("append").parquet(f"{root}/markers")
        final = stream_snapshot_sync(spark, f"{root}/markers", f"{root}/start", f"{root}/out",
                                     f"{root}/ckpt")
    snaps = spark.createDataFrame([(k, *r) for k, b in enumerate(RUNS, start=1) for r in b],
                                  "run_id int, " + SHIPMENT_DDL)
    runs = spark.createDataFrame([(k, T[k]) for k in range(1, len(RUNS) + 1)], "run_id int, run_ts timestamp")
    folded, _ = shipments.replay_by_fold(spark.read.parquet(f"{root}/start"), snaps, runs,
                                         scratch("fold"))
    assert rows(final) == rows(folded)
    reports = run_reports(spark, f"{root}/out").orderBy("run_id").collect()
    assert [r.run_id for r in reports] == [m[0] for m in markers] and reports[-1].table_rows == final.count()
    assert all(b.table_rows - a.table_rows == b.inserted for a, b in zip(reports, reports[1:]))
    # A run that follows an unknown one is reported as waiting.
    spark.createDataFrame([(99, T[1], markers[0][2], 98)], MARKER_SCHEMA).write.mode("append").parquet(f"{root}/markers")
    assert [m["run_id"] for m in waiting_runs(spark, f"{root}/markers", f"{root}/out")[1].values()] == [99]


def _doc(id_, ts, v):
    return json.dumps({"MetricDataResults": [{"Id": id_, "Timestamps": [ts], "Values": [v]}]})
