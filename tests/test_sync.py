"""The snapshot sync: one run, many runs in closed form, and the run-by-run fold."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import history, merge
from ledgerline.plans import shipments
from tests.support import SHIPMENT_DDL, SYNCED_DDL, rows, utc, wall

T = {n: utc(2024, 2, 1, n - 1) for n in range(1, 8)}
W = {n: wall(2024, 2, 1, n - 1) for n in range(1, 8)}

BATCH1 = [(1, 101, "DELIVRD", "JKT", "BDG"), (2, 102, "PENDING", "BDG", "JKT"),
          (3, 103, "SHIPPED", "JKT", "JKT"), (4, 104, "DELIVRD", "BDG", "BDG")]
BATCH2 = [(1, 101, "DELIVERED", "JAKARTA", "BANDUNG"), (2, 102, "DELIVERED", "BANDUNG", "JAKARTA"),
          (4, 104, "DELIVERED", "BANDUNG", "BANDUNG"), (5, 105, "PENDING", "JKT", "JKT")]


def _snap(spark, data):
    return spark.createDataFrame(data, SHIPMENT_DDL)


def _empty_target(spark):
    return spark.createDataFrame([], SYNCED_DDL)


def _fold(spark, batches, touch="always"):
    table = _empty_target(spark)
    for n, batch in enumerate(batches, start=1):
        table = merge.sync_snapshot(table, _snap(spark, batch), T[n], touch=touch)
        table = spark.createDataFrame(table.collect(), SYNCED_DDL)  # cut lineage for the test
    return table


def test_walkthrough_two_batches(spark):
    table = _fold(spark, [BATCH1, BATCH2])
    assert rows(table) == [
        (1, 101, "DELIVERED", "JAKARTA", "BANDUNG", W[1], W[2], None),
        (2, 102, "DELIVERED", "BANDUNG", "JAKARTA", W[1], W[2], None),
        (3, 103, "SHIPPED", "JAKARTA", "JAKARTA", W[1], W[1], W[2]),
        (4, 104, "DELIVERED", "BANDUNG", "BANDUNG", W[1], W[2], None),
        (5, 105, "PENDING", "JAKARTA", "JAKARTA", W[2], W[2], None),
    ]


def test_changed_touch_keeps_updated_at_of_unchanged_rows(spark):
    table = {r[0]: r for r in rows(_fold(spark, [BATCH1, BATCH2], touch="changed"))}
    assert table[1][6] == W[1] and table[4][6] == W[1]
    assert table[2][6] == W[2] and table[5][6] == W[2]


def test_later_runs_delete_revive_and_ignore_empty(spark):
    b3 = [r for r in BATCH2 if r[0] in (1, 2, 5)]
    b4 = b3 + [(3, 103, "SHIPPED", "JKT", "JKT")]
    table = _fold(spark, [BATCH1, BATCH2, b3, b4, []])
    got = {r[0]: r for r in rows(table)}
    assert got[4][5:] == (W[1], W[2], W[3])
    assert got[3][5:] == (W[1], W[4], None)
    assert len(got) == 5


def test_soft_delete_ignores_null_keys_and_keeps_earlier_deletions(spark):
    target = spark.createDataFrame([
        (1, 1, "A", "X", "Y", W[1], W[1], None),
        (2, 1, "A", "X", "Y", W[1], W[1], W[2]),
        (3, 1, "A", "X", "Y", W[1], W[1], None)], SYNCED_DDL)
    snap = _snap(spark, [(1, 1, "A", "X", "Y"), (None, 1, "A", "X", "Y")])
    out = {r[0]: r for r in rows(merge.soft_delete_missing(target, snap, T[3]))}
    assert out[1][7] is None and out[2][7] == W[2] and out[3][7] == W[3]
    assert out[3][6] == W[1]


def test_sync_run_rejects_rule_breaking_snapshot(spark, scratch):
    target = spark.createDataFrame([(1, 1, "A", "X", "Y", W[1], W[1], None)], SYNCED_DDL)
    for bad in ([(2, 1, "A", "X", "Y"), (2, 1, "B", "X", "Y")],        # one id, two rows
                [(2, None, "A", "X", "Y")],                              # null customer
                [(2, 1, "A" * 21, "X", "Y")],                            # status too long
                [(2, 1, "A", "ß" * 26, "Y")]):                           # 52 after cleansing
        res = shipments.sync_run(target, _snap(spark, bad), T[2], scratch("run"))
        assert res.outcome == "rejected"
        assert rows(res.table) == rows(target)
    empty = shipments.sync_run(target, _snap(spark, []), T[2], scratch("run"))
    assert empty.outcome == "empty"
    ok = shipments.sync_run(target, _snap(spark, [(2, 1, "a", "x", "y"), (2, 1, "a", "x", "y")]),
                            T[2], scratch("run"))
    assert ok.outcome == "applied"
    assert ok.counts == {"inserted": 1, "updated": 0, "revived": 0, "soft_deleted": 1}


RUNS = [  # made-up runs exercising gaps, revivals, a rejected and an empty run
    [(1, 10, "PENDING", "JKT", "BDG"), (2, 20, "pending", "bdg", None), (3, 30, None, "SBY", "SBY")],
    [(1, 10, "SHIPPED", "JKT", "BDG"), (2, 20, "PENDING", "BDG", None), (4, 40, "PENDING", "X", "Y"),
     (4, 40, "PENDING", "X", "Y")],
    [(1, 10, "DELIVRD", "JKT", "BDG"), (1, 10, "SHIPPED", "JKT", "BDG")],          # rejected
    [],                                                                            # empty
    [(2, 20, "DELIVERED", "BDG", None), (3, 30, "RETURNED", "SBY", "SBY"), (5, 50, "P", "A", "B")],
    [(1, 10, "DELIVERED", "JKT", "BDG"), (2, 20, "DELIVERED", "BDG", None)],
]


def _runs_frames(spark):
    snaps = [(k, *r) for k, batch in enumerate(RUNS, start=1) for r in batch]
    snapshots = spark.createDataFrame(snaps, "run_id int, " + SHIPMENT_DDL)
    runs = spark.createDataFrame([(k, T[k]) for k in range(1, len(RUNS) + 1)], "run_id int, run_ts timestamp")
    target = spark.createDataFrame([
        (1, 10, "PENDING", "JAKARTA", "BANDUNG", wall(2024, 1, 1), wall(2024, 1, 2), None),
        (6, 60, "PENDING", "JAKARTA", "BANDUNG", wall(2024, 1, 1), wall(2024, 1, 2), None),
        (7, 70, "legacy", None, "BANDUNG", wall(2024, 1, 1), wall(2024, 1, 2), wall(2024, 1, 3)),
        (3, 30, "UNKNOWN", "SBY", "SBY", wall(2024, 1, 1), wall(2024, 1, 2), wall(2024, 1, 3)),
    ], SYNCED_DDL)
    return target, snapshots, runs


def test_closed_form_equals_fold(spark, scratch):
    target, snapshots, runs = _runs_frames(spark)
    folded, results = shipments.replay_by_fold(target, snapshots, runs, scratch("fold"))
    h = history.sync_history(target, snapshots, runs)
    assert rows(h.final_table()) == rows(folded)
    outcomes = {r["run_id"]: r["outcome"] for r in h.plan.rows}
    assert outcomes == {1: "applied", 2: "applied", 3: "rejected", 4: "empty", 5: "applied", 6: "applied"}
    ev = h.events()
    for rid, res in results:
        if res.outcome != "applied":
            continue
        got = {k: ev.filter((F.col("run_id") == rid) & cond).count() for k, cond in {
            "inserted": F.col("change_type") == "insert",
            "updated": F.col("change_type").isin("update", "revive"),
            "revived": F.col("change_type") == "revive",
            "soft_deleted": F.col("change_type") == "delete"}.items()}
        assert got == res.counts, rid


def test_closed_form_equals_fold_on_tables(spark, tables_dir, scratch):
    target = shipments._target(spark, tables_dir)
    snaps, runs = shipments._snapshots(spark, tables_dir), shipments._runs(spark, tables_dir)
    folded, _ = shipments.replay_by_fold(target, snaps, runs, scratch("fold"))
    closed = history.sync_history(target, snaps, runs).final_table()
    assert folded.exceptAll(closed).count() == 0 and closed.exceptAll(folded).count() == 0


def test_status_counts_follow_each_run(spark):
    target, snapshots, runs = _runs_frames(spark)
    h = history.sync_history(target, snapshots, runs)
    counts = {(r[0], r[1]): r[2] for r in history.status_counts_by_run(h, target).collect()}
    final = h.final_table().filter("deleted_at is null").groupBy("last_status").count().collect()
    assert {s: n for (rid, s), n in counts.items() if rid == 6} == {r[0]: r[1] for r in final}
    # rejected and empty runs repeat the previous counts
    assert {s: n for (rid, s), n in counts.items() if rid == 3} == \
        {s: n for (rid, s), n in counts.items() if rid == 2} == \
        {s: n for (rid, s), n in counts.items() if rid == 4}


def test_version_history_intervals(spark):
    target, snapshots, runs = _runs_frames(spark)
    h = history.sync_history(target, snapshots, runs)
    v = {(r["id"], r["valid_from"]): r for r in history.version_history(h).collect()}
    one = sorted((k[1], r["valid_to"], r["last_status"]) for k, r in v.items() if k[0] == 1)
    # id 1: PENDING (run 1), SHIPPED (run 2), absent in 5, DELIVERED (run 6)
    assert [s for _, _, s in one] == ["PENDING", "SHIPPED", "DELIVERED"]
    assert one[1][1] is not None and one[2][1] is None


def test_merge_statement_text():
    from ledgerline.sources.jdbc import merge_statement
    sql = merge_statement("daily", "daily_work", ["id", "runtime_date", "load_time"],
                          ["id", "runtime_date"], ["load_time"])
    assert sql == ("MERGE INTO daily t USING daily_work s ON (t.id = s.id AND t.runtime_date = "
                   "s.runtime_date) WHEN MATCHED THEN UPDATE SET load_time = s.load_time WHEN NOT "
                   "MATCHED THEN INSERT (id, runtime_date, load_time) VALUES (s.id, s.runtime_date, "
                   "s.load_time)")


def test_sync_refuses_to_write_over_its_input(spark, scratch):
    path = scratch("table")
    spark.createDataFrame([(1, 1, "A", "X", "Y", W[1], W[1], None)], SYNCED_DDL).write.parquet(path)
    target = spark.read.parquet(path)
    with pytest.raises(ValueError):
        shipments.sync_run(target, _snap(spark, [(2, 1, "A", "X", "Y")]), T[2], path, replace=True)
    assert rows(spark.read.parquet(path)) == [(1, 1, "A", "X", "Y", W[1], W[1], None)]


def test_no_snapshot_rows_leave_the_table(spark):
    target, _, runs = _runs_frames(spark)
    empty = spark.createDataFrame([], "run_id int, " + SHIPMENT_DDL)
    h = history.sync_history(target, empty, runs)
    assert {r["outcome"] for r in h.plan.rows} == {"empty"}
    assert rows(h.final_table()) == rows(target)
    assert h.events().count() == 0
