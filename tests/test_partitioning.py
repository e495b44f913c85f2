"""Results do not depend on how the input is split or how many shuffle partitions run."""

from ledgerline.operators import flatten, history, rollup
from ledgerline.plans import shipments
from ledgerline.sources import files
from tests.support import SHIPMENT_DDL, SYNCED_DDL, rows, same_multiset, utc, wall


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_daily_means_ignore_partitioning(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/raw_json_data.parquet")
    ts = shipments.run_instant(spark.read.parquet(f"{tables_dir}/shipment_runs.parquet"), 1)
    results = []
    for n, split in ((1, 1), (7, 5), (16, 13)):
        results.append(_with_partitions(spark, n, lambda: rows(
            rollup.daily_means(flatten.flatten_metrics(raw.repartition(split), ts)))))
    # sums run in a different order per split: means agree to a relative 1e-9
    assert same_multiset(results[0], results[1]) and same_multiset(results[0], results[2])


def test_sync_history_ignores_partitioning(spark, tables_dir):
    target = shipments._target(spark, tables_dir)
    snaps, runs = shipments._snapshots(spark, tables_dir), shipments._runs(spark, tables_dir)
    results = []
    for n, split in ((2, 1), (11, 7)):
        def build():
            h = history.sync_history(target.repartition(split), snaps.repartition(split), runs)
            out = rows(h.final_table()), rows(h.events())
            return out
        results.append(_with_partitions(spark, n, build))
    assert results[0] == results[1]


def test_tasks_of_a_sync_follow_the_rows(spark, scratch, monkeypatch):
    target = spark.createDataFrame([(k, 1, "PENDING", "A", "B", wall(2024, 1, 1), wall(2024, 1, 2), None) for k in range(1000)], SYNCED_DDL)
    snapshot = spark.createDataFrame([(k, k % 7, "SENT", "A", "C") for k in range(500, 2500)], SHIPMENT_DDL)
    sync = lambda name: _with_partitions(spark, 2, lambda: shipments.sync_run(target, snapshot, utc(2025, 1, 1), scratch(name)))
    plain = sync("plain")
    monkeypatch.setattr(files, "TASK_ROWS", 100, raising=False)
    dealt = sync("dealt")
    assert rows(dealt.table) == rows(plain.table) and dealt.table.count() == 2500
    assert dealt.counts == plain.counts == {"inserted": 1500, "updated": 500, "revived": 0, "soft_deleted": 500}
    in_file = [r["count"] for r in dealt.table.groupBy("_metadata.file_path").count().collect()]
    assert len(in_file) > 25 and max(in_file) < 200
