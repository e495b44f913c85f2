"""Shipment sync jobs and the reports built on the synced table.

The source table is extracted whole every hour; each extract (a snapshot) is
cleansed and merged into the warehouse table, which keeps ``created_at``,
``updated_at`` and a soft-delete ``deleted_at``. A snapshot that is empty or
breaks the table's key, not-null or length rules changes nothing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions.cleanse import cleanse_columns, cleanse_value
from ledgerline.operators import history as hist
from ledgerline.operators import merge, quality, rollup
from ledgerline.operators.spellings import spelling_groups
from ledgerline.sources import files, tables


# --------------------------------------------------------------------------- inputs

def _target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "shipments_dwh").select(*settings.SYNCED_COLUMNS)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "shipment_snapshots")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "shipment_runs")


def run_instant(runs: DataFrame, run_id: int) -> datetime:
    """The instant of one run (one row of the small runs table)."""
    row = runs.filter(F.col("run_id") == run_id).select(F.unix_micros("run_ts").alias("micros")).first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the runs table")
    return merge.instant_of(row["micros"])


def _pick_run(runs: DataFrame, run_id: int | None, latest: bool = True) -> int:
    if run_id is not None:
        return run_id
    agg = F.max("run_id") if latest else F.min("run_id")
    return runs.agg(agg.alias("r")).first()["r"]


def snapshot_of(snapshots: DataFrame, run_id: int) -> DataFrame:
    """One run's extract; the run filter is pushed down to the Parquet scan."""
    return snapshots.filter(F.col("run_id") == run_id).select(*settings.SHIPMENT_COLUMNS)


# --------------------------------------------------------------------------- one run

@dataclass
class SyncRunResult:
    table: DataFrame                 # the synced table after the run
    outcome: str                     # applied, empty or rejected
    violations: DataFrame            # (rule, column, violations) of the snapshot
    counts: dict = field(default_factory=dict)   # inserted, updated, revived, soft_deleted
    location: str | None = None
    snapshot_rows: int = 0           # distinct rows as extracted


def validate_snapshot(snapshot: DataFrame,
                      rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES,
                      max_lengths: Mapping[str, int] = settings.SHIPMENT_MAX_LENGTHS) -> DataFrame:
    """Key, not-null and length rules of one snapshot, exact repeats counted once,
    lengths measured after cleansing."""
    rows = snapshot.select(*settings.SHIPMENT_COLUMNS).dropDuplicates()
    return quality.check_contract(cleanse_columns(rows, rules), settings.SHIPMENT_KEYS,
                                  not_null=["id", "customer_id"], max_lengths=max_lengths)


def sync_run(target: DataFrame, snapshot: DataFrame, run_ts: datetime, out_dir: str,
             rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES,
             max_lengths: Mapping[str, int] = settings.SHIPMENT_MAX_LENGTHS,
             touch: str = "always", replace: bool = False,
             soft_delete: bool = True) -> SyncRunResult:
    """Apply one snapshot: validate, then cleanse, upsert and (unless
    ``soft_delete`` is off) soft-delete.

    Validation runs before any write; an empty or rejected snapshot leaves
    the table untouched. The new table goes to ``out_dir``, never over its
    input (an existing ``out_dir`` is an error unless ``replace``); change
    counts are observed while it is written. The snapshot is shuffled by id once and
    written in buckets, so the rule checks and the merge join need no shuffle of it. The
    buckets follow the rows of table and snapshot, so a task's share stays small."""
    spark = target.sparkSession
    buckets = files.partitions_for(target, snapshot)
    rows = snapshot.select(*settings.SHIPMENT_COLUMNS).repartition(buckets, "id").dropDuplicates()
    rows = files.stage_by_key(rows, tables.work_dir(spark, "snapshot"), "id", buckets)
    cleansed = cleanse_columns(rows, rules)
    violations = quality.check_contract(cleansed, settings.SHIPMENT_KEYS, not_null=["id", "customer_id"], max_lengths=max_lengths)
    n = rows.count()
    if not n:
        return SyncRunResult(target, "empty", violations)
    if violations.filter(F.col("violations") > 0).limit(1).count():
        return SyncRunResult(target, "rejected", violations, snapshot_rows=n)
    if tables.reads_from(target, out_dir):
        raise ValueError("the synced table must be written to a new location")
    obs = Observation("sync")
    c = F.col("_change")
    merged = merge.merge_snapshot(target, cleansed, run_ts, soft_delete=soft_delete, touch=touch).observe(
        obs, F.count_if(c == "insert").alias("inserted"), F.count_if(c.isin("update", "revive")).alias("updated"),
        F.count_if(c == "revive").alias("revived"), F.count_if(c == "delete").alias("soft_deleted"))
    table = files.stage_parquet(merged.select(*settings.SYNCED_COLUMNS), out_dir, replace)
    return SyncRunResult(table, "applied", violations, dict(obs.get), out_dir, n)


def _one_run(spark: SparkSession, tables_dir: str, run_id: int | None, touch: str = "always"
             ) -> SyncRunResult:
    runs = _runs(spark, tables_dir)
    rid = _pick_run(runs, run_id)
    return sync_run(_target(spark, tables_dir), snapshot_of(_snapshots(spark, tables_dir), rid),
                    run_instant(runs, rid), tables.work_dir(spark, f"sync-run-{rid}"), touch=touch)


def shipment_sync_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The warehouse table after applying one hourly snapshot (default: the latest run)."""
    return _one_run(spark, tables_dir, run_id).table


def shipment_sync_changed_touch(spark: SparkSession, tables_dir: str,
                                run_id: int | None = None) -> DataFrame:
    """Like :func:`shipment_sync_run`, but ``updated_at`` moves only on a real change."""
    return _one_run(spark, tables_dir, run_id, touch="changed").table


def shipment_upsert_only(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Insert and overwrite from a cleansed snapshot; nothing is soft-deleted.

    The snapshot is validated first, as for the full sync: a snapshot with
    conflicting rows for one id would otherwise yield two rows for it."""
    runs = _runs(spark, tables_dir)
    rid = _pick_run(runs, run_id)
    return sync_run(_target(spark, tables_dir), snapshot_of(_snapshots(spark, tables_dir), rid),
                    run_instant(runs, rid), tables.work_dir(spark, f"upsert-{rid}"),
                    soft_delete=False).table


def shipment_soft_delete_only(spark: SparkSession, tables_dir: str,
                              run_id: int | None = None) -> DataFrame:
    """Stamp ``deleted_at`` on live rows whose id left the snapshot; empty deletes nothing."""
    runs = _runs(spark, tables_dir)
    rid = _pick_run(runs, run_id)
    target = _target(spark, tables_dir)
    snap = snapshot_of(_snapshots(spark, tables_dir), rid)
    return merge.guard_empty(
        target, snap, lambda t, s: merge.soft_delete_missing(t, s, run_instant(runs, rid)))


def shipment_sync_reconcile(spark: SparkSession, tables_dir: str,
                            run_id: int | None = None) -> DataFrame:
    """Ids on which the table and a cleansed snapshot (default: the first run) disagree."""
    runs = _runs(spark, tables_dir)
    rid = _pick_run(runs, run_id, latest=False)
    snap = merge.prepare_snapshot(snapshot_of(_snapshots(spark, tables_dir), rid))
    t = _target(spark, tables_dir).withColumn("_in_t", F.lit(True)).alias("t")
    s = snap.withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, F.col("t.id") == F.col("s.id"), "full_outer")
    per_row = j.select(
        F.coalesce("t.id", "s.id").alias("id"),
        F.col("t._in_t").isNotNull().alias("in_t"),
        F.col("s._in_s").isNotNull().alias("in_s"),
        F.col("t.deleted_at").isNotNull().alias("deleted"),
        merge.data_differs("t", "s").alias("differs"))
    per_id = per_row.groupBy("id").agg(
        F.max("in_t").alias("in_t"), F.max("in_s").alias("in_s"),
        F.max("deleted").alias("deleted"), F.max(F.col("differs") & F.col("in_t") & F.col("in_s"))
        .alias("differs"))
    issue = (F.when(~F.col("in_t"), "missing_in_target")
             .when(F.col("in_s") & F.col("deleted"), "deleted_in_target")
             .when(~F.col("in_s") & ~F.col("deleted"), "absent_from_source")
             .when(F.col("in_s") & F.col("differs"), "data_differs"))
    return per_id.select("id", issue.alias("issue")).filter(F.col("issue").isNotNull())


def shipment_source_extract(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                            stage_dir: str | None = None) -> DataFrame:
    """One run's whole source extract with its ``snapshot_ts``, staged for the sync."""
    runs = _runs(spark, tables_dir)
    rid = _pick_run(runs, run_id)
    extract = merge.stamp_snapshot(snapshot_of(_snapshots(spark, tables_dir), rid), run_instant(runs, rid))
    return stage_extract(extract, rid, stage_dir or tables.work_dir(spark, "extract"))


def stage_extract(extract: DataFrame, run_id: int, stage_dir: str) -> DataFrame:
    """Write a run's extract to ``stage_dir/run=<id>`` and the number of its rows to ``stage_dir/rows/run=<id>``.

    A repeated run replaces its own stage. An empty extract writes none, so that its sync
    finds nothing, whatever earlier runs have left (see :func:`staged_extract`)."""
    spark = extract.sparkSession
    rows = 0
    if not extract.isEmpty():
        extract = files.stage_parquet(extract, f"{stage_dir}/run={run_id}", replace=True)
        rows = extract.count()
    files.stage_parquet(spark.createDataFrame([(run_id, rows)], "run_id int, rows long"), f"{stage_dir}/rows/run={run_id}", replace=True)
    return extract


def staged_extract(spark: SparkSession, stage_dir: str, run_id: int) -> DataFrame | None:
    """The extract that a run has staged, or None if its source was empty."""
    rows = spark.read.schema("run_id int, rows long").parquet(f"{stage_dir}/rows/run={run_id}").first()["rows"]
    return spark.read.parquet(f"{stage_dir}/run={run_id}") if rows else None


# --------------------------------------------------------------------------- extracts

def shipment_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted row with status and places cleansed; one pass, no row added or dropped."""
    snaps = _snapshots(spark, tables_dir).select("run_id", *settings.SHIPMENT_COLUMNS)
    return cleanse_columns(snaps)


def shipment_place_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed place values with row counts per column and raw spellings."""
    snaps = _snapshots(spark, tables_dir)
    places = settings.PLACE_RENAMES
    pairs = F.array(
        F.struct(F.col("pos_origin").alias("raw"), F.lit(True).alias("origin")),
        F.struct(F.col("pos_destination").alias("raw"), F.lit(False).alias("origin")))
    both = snaps.select(F.inline(pairs)).withColumn("place", cleanse_value("raw", places))
    per_raw = both.groupBy("place", "raw").agg(
        F.count_if("origin").alias("o"), F.count_if(~F.col("origin")).alias("d"))
    return per_raw.groupBy("place").agg(
        F.sum("o").cast("long").alias("origin_rows"),
        F.sum("d").cast("long").alias("destination_rows"),
        F.count(F.lit(1)).alias("raw_spellings"))


def shipment_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids extracted more than once in a run; conflicting when the rows differ."""
    rows = _snapshots(spark, tables_dir).select("run_id", *settings.SHIPMENT_COLUMNS)
    per_row = rows.repartition("id").groupBy("run_id", *settings.SHIPMENT_COLUMNS).count()
    per_key = per_row.groupBy("run_id", "id").agg(
        F.sum("count").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col("total_rows") >= 2).select(
        "run_id", "id", F.col("total_rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("distinct_rows") > 1).alias("conflicting"))


def shipment_snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run with rows: the six table rules and their violation counts."""
    rows = hist.distinct_snapshot_rows(_snapshots(spark, tables_dir))
    counts = hist.snapshot_rule_counts(rows)
    stack = ", ".join(f"'{r}', '{c}', `{r}__{c}`" for r, c in hist.RULES)
    return counts.selectExpr("run_id", f"stack({len(hist.RULES)}, {stack}) as (rule, column, violations)")


def shipment_target_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, not-null, length and audit-time rules of the warehouse table."""
    return quality.check_contract(
        _target(spark, tables_dir), settings.SHIPMENT_KEYS,
        not_null=["customer_id", "created_at", "updated_at"],
        max_lengths=settings.SHIPMENT_MAX_LENGTHS,
        time_order={"updated_at": "created_at", "deleted_at": "created_at"})


def shipment_live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipments that are not soft-deleted."""
    return merge.live_rows(_target(spark, tables_dir))


def shipment_distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per run and cleansed origin.

    The sketch is exact for small groups and within about 1% for large ones."""
    snaps = _snapshots(spark, tables_dir)
    origin = cleanse_value("pos_origin", settings.PLACE_RENAMES)
    return snaps.groupBy("run_id", origin.alias("pos_origin")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 14)).cast("double").alias("customers_estimate"))


def shipment_place_synonyms(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Place spellings that mean the same place, each with its group's most common one.

    A shipment's origin is one place however its extracts spell it, and so is its
    destination; see :func:`ledgerline.operators.spellings.spelling_groups`. Spellings are
    compared after cleansing; unknown and empty ones say nothing and are left out."""
    ends = cleanse_columns(_snapshots(spark, tables_dir)).select("id", F.explode(F.array(
        *[F.struct(F.lit(c).alias("end"), F.col(c).alias("place")) for c in ("pos_origin", "pos_destination")])).alias("e"))
    borne = ends.select("id", "e.end", "e.place").filter(~F.col("place").isin(settings.UNKNOWN, "") & F.col("id").isNotNull())
    return spelling_groups(borne, ["id", "end"], "place", min_share).select(
        F.col("spelling").alias("place"), F.col("bearers").alias("ends"), F.col("leader").alias("group_place"))


# --------------------------------------------------------------------------- all runs

def history_of(spark: SparkSession, tables_dir: str) -> tuple[hist.SyncHistory, DataFrame]:
    target = _target(spark, tables_dir)
    return hist.sync_history(target, _snapshots(spark, tables_dir), _runs(spark, tables_dir)), target


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a report built on the run history and return the written report."""
    return files.stage_parquet(df, tables.work_dir(spark, name))


def final_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after every run applied in order, as a plan for reports that need few of its columns."""
    return history_of(spark, tables_dir)[0].final_table()


def replay_by_fold(target: DataFrame, snapshots: DataFrame, runs: DataFrame, out_dir: str
                   ) -> tuple[DataFrame, list[tuple[int, SyncRunResult]]]:
    """Apply the runs one at a time, in run order, each to the previous result.

    Each applied run writes its table under ``out_dir/run=<id>`` so the next
    run reads from files, not from a growing lineage. The run list is small
    metadata; the rows stay in Spark."""
    results = []
    for r in runs.select("run_id").orderBy("run_id").collect():
        rid = r["run_id"]
        res = sync_run(target, snapshot_of(snapshots, rid), run_instant(runs, rid),
                       f"{out_dir}/run={rid}")
        results.append((rid, res))
        target = res.table
    return target, results


def shipment_sync_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly snapshot folded into the table in run order, written to a new location."""
    return _written(spark, final_table(spark, tables_dir), "replay")


def shipment_sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: outcome, distinct rows and the rows inserted, updated, revived and deleted."""
    h, _ = history_of(spark, tables_dir)
    k = F.col("change_type")
    counts = h.events().groupBy("run_id").agg(
        F.count_if(k == "insert").alias("inserted"),
        F.count_if(k.isin("update", "revive")).alias("updated"),
        F.count_if(k == "revive").alias("revived"),
        F.count_if(k == "delete").alias("soft_deleted"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    report = h.runs.join(counts, "run_id", "left") \
        .select("run_id", "outcome", F.col("snapshot_rows").cast("long"),
                z("inserted"), z("updated"), z("revived"), z("soft_deleted"))
    return _written(spark, report, "sync-counts")


def shipment_extract_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows extracted, distinct and cleansed, and ids inserted, updated and soft-deleted."""
    extracted = _snapshots(spark, tables_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("extracted"))
    return shipment_sync_counts(spark, tables_dir).join(extracted, "run_id", "left").select(
        "run_id", F.coalesce("extracted", F.lit(0)).cast("long").alias("extracted"), F.col("snapshot_rows").alias("distinct_rows"),
        F.col("snapshot_rows").alias("cleansed"), "inserted", "updated", "soft_deleted")


def shipment_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real change of every applied run: inserts, data updates, revivals, deletes."""
    h, _ = history_of(spark, tables_dir)
    feed = h.events().filter(F.col("data_changed")).select(
        "run_id", "id", "change_type", "last_status", "changed_at")
    return _written(spark, feed, "change-feed")


def shipment_revivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-deleted shipments that came back, with the deletion time cleared."""
    h, _ = history_of(spark, tables_dir)
    revived = h.events().filter(F.col("change_type") == "revive").select(
        "run_id", "id", F.col("cleared_deleted_at").alias("deleted_at"),
        F.col("changed_at").alias("revived_at"))
    return _written(spark, revived, "revivals")


def shipment_status_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live shipments per status after each hourly run."""
    h, target = history_of(spark, tables_dir)
    return _written(spark, hist.status_counts_by_run(h, target), "status-by-run")


def shipment_status_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applied snapshots each shipment spent in each cleansed status."""
    h, _ = history_of(spark, tables_dir)
    hours = h.presence.groupBy("id", "last_status").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("run_id").cast("int").alias("first_run"), F.max("run_id").cast("int").alias("last_run"))
    return _written(spark, hours, "status-hours")


def shipment_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status moves between consecutive applied snapshots."""
    h, _ = history_of(spark, tables_dir)
    moved = h.presence.filter((F.col("prev_seq") == F.col("seq") - 1)
                              & (F.col("prev_data.last_status") != F.col("last_status")))
    moves = moved.groupBy("run_id", F.col("prev_data.last_status").alias("from_status"),
                          F.col("last_status").alias("to_status")) \
        .agg(F.count(F.lit(1)).alias("shipments"))
    return _written(spark, moves, "status-transitions")


def shipment_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every shipment's cleansed state."""
    h, _ = history_of(spark, tables_dir)
    return _written(spark, hist.version_history(h), "version-history")


def shipment_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live, delivered and soft-deleted shipments per customer in the synced table."""
    final = final_table(spark, tables_dir)
    live = F.col("deleted_at").isNull()
    return final.groupBy("customer_id").agg(
        F.count_if(live).alias("live"),
        F.count_if(live & (F.col("last_status") == "DELIVERED")).alias("delivered"),
        F.count_if(~live).alias("deleted"))


def shipment_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live shipments and distinct customers per origin and destination."""
    live = merge.live_rows(final_table(spark, tables_dir))
    return live.groupBy("pos_origin", "pos_destination").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_distinct("customer_id").alias("customers"))


def shipment_top_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most live shipments; ties go to the smaller id."""
    live = merge.live_rows(final_table(spark, tables_dir))
    top = live.groupBy("customer_id").agg(F.count(F.lit(1)).alias("live")) \
        .orderBy(F.col("live").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("live").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "live")


def shipment_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live shipments not yet delivered, per origin and status."""
    live = merge.live_rows(final_table(spark, tables_dir))
    open_ = live.filter(~F.coalesce(F.col("last_status") == "DELIVERED", F.lit(False)))
    return open_.groupBy("pos_origin", "last_status").agg(
        F.count(F.lit(1)).alias("shipments"), F.min("created_at").alias("oldest_created_at"))


# --------------------------------------------------------------------------- deliveries

def _hours_between(start: str, end: str) -> F.Column:
    """Hours from one zoneless timestamp to another, fractions kept."""
    gap = F.col(end) - F.col(start)
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    return part("DAY") * 24 + part("HOUR") + (part("MINUTE") * 60 + part("SECOND")) / 3600


def timed_deliveries(h: hist.SyncHistory) -> DataFrame:
    """Each delivered shipment once, in the first run that leaves it delivered, with its
    ``hours`` since it was first loaded.

    Those already delivered when first seen have no known duration and are left out."""
    known = F.col("in_t").isNotNull()
    delivered = h.joined.filter("last_status = 'DELIVERED'").withColumn(
        "_first", F.row_number().over(Window.partitionBy("id").orderBy("seq"))).filter("_first = 1")
    timed = delivered.filter(known | F.col("prev_seq").isNotNull()) \
        .filter(~known | (cleanse_value("t_data.last_status", settings.STATUS_RENAMES) != "DELIVERED")) \
        .withColumn("created_at", F.when(known, F.col("t_created")).otherwise(F.col("first_changed_at")))
    return timed.withColumn("hours", _hours_between("created_at", "changed_at"))


def shipment_delivery_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: shipments delivered, and the median and longest hours from first load to delivery."""
    h, _ = history_of(spark, tables_dir)
    routes = rollup.exact_median(timed_deliveries(h), ["pos_origin", "pos_destination"], "hours")
    return _written(spark, routes.select("pos_origin", "pos_destination", F.col("n").alias("deliveries"),
                                            F.col("median").alias("median_hours"), F.col("largest").alias("longest_hours")),
                    "delivery-hours")


def shipment_overdue(spark: SparkSession, tables_dir: str, share: float = 0.9) -> DataFrame:
    """Open shipments that have waited longer than ``share`` of the deliveries on their route took.

    Waiting counts from a shipment's first load to the latest run. Routes without deliveries
    have no usual time, so nothing on them is overdue."""
    h, _ = history_of(spark, tables_dir)
    route = ["pos_origin", "pos_destination"]
    usual = rollup.smallest_covering(timed_deliveries(h), route, "hours", share).withColumnRenamed("hours", "usual_hours")
    latest = h.plan.rows[-1]["changed_at"] if h.plan.rows else None
    open_ = merge.live_rows(h.final_table()).filter(~F.col("last_status").eqNullSafe("DELIVERED")) \
        .withColumn("_now", merge.utc_wall_literal(latest)).withColumn("waiting_hours", _hours_between("created_at", "_now"))
    overdue = open_.join(usual, route).filter("waiting_hours > usual_hours")
    return _written(spark, overdue.select("id", *route, "last_status", "waiting_hours", "usual_hours"), "overdue")


def shipment_delivery_forecast(spark: SparkSession, tables_dir: str, after_run: int = 9, horizon: int = 3,
                               prior_rows: int = 20) -> DataFrame:
    """Chance that each open shipment is delivered within ``horizon`` runs after ``after_run``.

    It is the share of shipments that were delivered that soon after earlier runs left
    them in the same status, drawn towards the share of all shipments as if by
    ``prior_rows`` further ones. Only runs up to ``after_run`` are read. Where they are
    too few to look ahead from any of them, every chance is one half."""
    known = F.col("run_id") <= after_run
    h = hist.sync_history(_target(spark, tables_dir), _snapshots(spark, tables_dir).filter(known),
                          _runs(spark, tables_dir).filter(known))
    ahead = Window.partitionBy("id").orderBy("run_id").rangeBetween(0, horizon)
    seen = h.presence.select("run_id", "last_status", F.last("last_status").over(ahead).alias("later")) \
        .filter((F.col("run_id") <= after_run - horizon) & (F.col("last_status") != "DELIVERED"))
    rates = files.stage_parquet(seen.groupBy("last_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("later") == "DELIVERED").alias("delivered")),
        tables.work_dir(spark, "delivery-rates"))
    whole = rates.agg(F.try_divide(F.sum("delivered"), F.sum("n"))).first()[0]
    share = 0.5 if whole is None else whole
    open_ = merge.live_rows(h.final_table()).filter(~F.col("last_status").eqNullSafe("DELIVERED"))
    chance = (F.col("delivered") + share * prior_rows) / (F.col("n") + prior_rows)
    return _written(spark, open_.join(rates, "last_status", "left").select(
        "id", F.coalesce(chance, F.lit(share)).alias("p_delivered")), "delivery-forecast")
