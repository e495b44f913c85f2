"""Physical plans: built-in expressions only, no nested-loop or cartesian joins,
filters reaching the scan, and one shuffle of the snapshots for the history."""

from ledgerline.operators import history
from ledgerline.plans import metrics, shipments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shipment_plans_stay_in_the_jvm(spark, tables_dir):
    h, _ = shipments.history_of(spark, tables_dir)
    for df in (shipments.shipment_cleanse(spark, tables_dir),
               shipments.shipment_upsert_only(spark, tables_dir),
               h.final_table(), h.events()):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_run_filter_is_pushed_to_the_scan(spark, tables_dir):
    snap = shipments.snapshot_of(shipments._snapshots(spark, tables_dir), 12)
    plan = _plan(snap)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,12)]" in plan


def test_history_shuffles_snapshots_once(spark, tables_dir):
    target = shipments._target(spark, tables_dir)
    h = history.sync_history(target, shipments._snapshots(spark, tables_dir),
                             shipments._runs(spark, tables_dir), keep=False)
    plan = _plan(h.final_table())
    # one exchange by id for the snapshots (dedupe, windows, join) and one for the table
    assert plan.count("Exchange hashpartitioning(id") == 2
    kept = history.sync_history(target, shipments._snapshots(spark, tables_dir),
                                shipments._runs(spark, tables_dir))
    plan = _plan(kept.final_table())
    # the written rows lie in buckets of ids: only the table is shuffled
    added = [ln for ln in plan.splitlines()
             if "Exchange hashpartitioning(id" in ln and "ENSURE_REQUIREMENTS" in ln]
    assert "SelectedBucketsCount" in plan and len(added) == 1


def test_metric_reports_prune_the_message_helper(spark, tables_dir):
    plan = _plan(metrics.metric_daily_median(spark, tables_dir))
    assert "ArrowEvalPython" not in plan


def test_message_helper_runs_per_document_before_the_explode(spark, tables_dir):
    lines = _plan(metrics.metric_daily_means(spark, tables_dir)).splitlines()
    generates = [i for i, ln in enumerate(lines) if "Generate" in ln]
    helper = [i for i, ln in enumerate(lines) if "ArrowEvalPython" in ln]
    # deeper plan nodes print further down: the helper sits below both generators
    assert len(helper) == 1 and len(generates) == 2 and helper[0] > max(generates)
