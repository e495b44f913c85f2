"""Keep the synced shipment table in step as complete snapshots arrive.

A snapshot is never read while it is being written: the extract first writes
the snapshot's rows, then one marker row ``(run_id, run_ts, snapshot_path, after_run)``.
The stream reads markers and applies each run exactly once, after the run that its marker
names as its predecessor (null for the first one); ids grow, but may have gaps. Runs whose
predecessor has not arrived wait, and are logged. The table after run k goes to
``<out>/run=<k>``, and what the run did, also if it was empty or rejected, to ``<out>/report=<k>``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.operators.merge import instant_of
from ledgerline.plans.shipments import sync_run
from ledgerline.sources import storage

MARKER_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("snapshot_path", T.StringType()),
    T.StructField("after_run", T.IntegerType()),
])

_RUN_WIDTH = 9
COUNTS = ("inserted", "updated", "revived", "soft_deleted")
REPORT = f"run_id int, outcome string, snapshot_rows long, {', '.join(f'{c} long' for c in COUNTS)}, table_rows long"
log = logging.getLogger(__name__)


def run_folder(out_dir: str, run_id: int) -> str:
    return f"{out_dir}/run={run_id:0{_RUN_WIDTH}d}"


def current_table(spark: SparkSession, out_dir: str, start_path: str) -> tuple[int, DataFrame]:
    """The latest committed table and the run that produced it (0: the start table)."""
    runs = storage.committed_children(spark, out_dir, "run=")
    if not runs:
        return 0, spark.read.parquet(start_path).select(*settings.SYNCED_COLUMNS)
    last = runs[-1]
    return int(last.split("=", 1)[1]), spark.read.parquet(f"{out_dir}/{last}")


def waiting_runs(spark: SparkSession, markers_dir: str, out_dir: str) -> tuple[int | None, dict[int | None, dict]]:
    """The last run applied, and the markers of later runs by the run that they follow.

    Marker rows are one per finished snapshot: run metadata, not data."""
    done = storage.committed_children(spark, out_dir, "report=")
    last = int(done[-1].split("=", 1)[1]) if done else None
    markers = spark.read.schema(MARKER_SCHEMA).parquet(markers_dir).select("run_id", "after_run", "snapshot_path", F.unix_micros("run_ts").alias("micros"))
    later = markers if last is None else markers.filter(F.col("run_id") > last)
    return last, {m["after_run"]: m.asDict() for m in later.collect()}


def _apply_batch(spark: SparkSession, markers_dir: str, out_dir: str, start_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        last, waiting = waiting_runs(spark, markers_dir, out_dir)  # earlier batches may have left some
        while last in waiting:
            marker = waiting.pop(last)
            last = marker["run_id"]
            _, table = current_table(spark, out_dir, start_path)
            snapshot = spark.read.parquet(marker["snapshot_path"]).select(*settings.SHIPMENT_COLUMNS)
            # a run seen again after a restart rewrites its own folders
            result = sync_run(table, snapshot, instant_of(marker["micros"]), run_folder(out_dir, last), replace=True)
            report = (last, result.outcome, result.snapshot_rows, *(int(result.counts.get(c, 0)) for c in COUNTS), result.table.count())
            spark.createDataFrame([report], REPORT).write.mode("overwrite").parquet(f"{out_dir}/report={last:0{_RUN_WIDTH}d}")
        for after, marker in waiting.items():
            log.warning("run %s waits for run %s, which has not arrived", marker["run_id"], after)
    return apply


def run_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """What every run did that the stream has taken up so far."""
    done = storage.committed_children(spark, out_dir, "report=")
    return spark.read.schema(REPORT).parquet(*(f"{out_dir}/{name}" for name in done)) if done else spark.createDataFrame([], REPORT)


def stream_snapshot_sync(spark: SparkSession, markers_dir: str, start_path: str, out_dir: str,
                         checkpoint_dir: str) -> DataFrame:
    """Apply every snapshot marked so far (trigger ``availableNow``) and return
    the table. Restarting with the same checkpoint continues where it stopped."""
    markers = spark.readStream.schema(MARKER_SCHEMA).parquet(markers_dir)
    query = (markers.writeStream.foreachBatch(_apply_batch(spark, markers_dir, out_dir, start_path))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_table(spark, out_dir, start_path)[1]
