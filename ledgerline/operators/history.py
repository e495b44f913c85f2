"""The hourly snapshot sync over many runs, in closed form.

Folding the sync over runs one at a time costs one full outer join of the
whole table per run. The same final table, and every per-run change, follow
from where each key was present: a key's last applied run decides its data
and ``updated_at``; the next applied run after it, if any, deleted it; its
first applied run created it unless the starting table had it. So the history
is computed from one shuffle of the snapshots by key: window functions over
each key's (at most one row per run) presence, then one full outer join with
the starting table. Runs that are empty or break the table rules are skipped,
exactly as the fold skips them.

Run metadata (one row per scheduled run) is small and is brought to the
driver; snapshot rows never are."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.functions.cleanse import cleanse_columns
from ledgerline.functions.metric_fields import utc_wall_time
from ledgerline.operators.merge import utc_wall_literal
from ledgerline.sources import files, tables

RULES = [("duplicate_key", "id"), ("not_null", "id"), ("not_null", "customer_id"),
         ("max_length", "last_status"), ("max_length", "pos_origin"),
         ("max_length", "pos_destination")]

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("run_idx", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("snapshot_rows", T.LongType()),
    T.StructField("seq", T.IntegerType()),
] + [T.StructField(f"{r}__{c}", T.LongType()) for r, c in RULES])


def _rule_col(rule: str, column: str) -> str:
    return f"{rule}__{column}"


def distinct_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Each run's rows with exact repeats once, hash-partitioned by key.

    One shuffle by ``id`` serves the dedupe, the per-key rule checks, the
    per-key windows and the join with the table."""
    return (snapshots.select("run_id", *settings.SHIPMENT_COLUMNS)
            .repartition(files.shuffle_partitions(snapshots.sparkSession), "id").dropDuplicates())


def snapshot_rule_counts(rows: DataFrame,
                         rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES,
                         max_lengths: Mapping[str, int] = settings.SHIPMENT_MAX_LENGTHS) -> DataFrame:
    """Per run: distinct rows and the violations of each table rule.

    Length rules apply to cleansed values; duplicate keys are ids on two or
    more distinct rows. Two-level aggregate: per (run, id), then per run."""
    cl = cleanse_columns(rows, rules)
    per_key = cl.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("_null_customer"),
        *[F.count_if(F.char_length(c) > n).alias(f"_len_{c}") for c, n in max_lengths.items()])
    return per_key.groupBy("run_id").agg(
        F.sum("_rows").cast("long").alias("snapshot_rows"),
        F.count_if((F.col("_rows") > 1) & F.col("id").isNotNull()).cast("long")
        .alias(_rule_col("duplicate_key", "id")),
        F.sum(F.when(F.col("id").isNull(), F.col("_rows")).otherwise(0)).cast("long")
        .alias(_rule_col("not_null", "id")),
        F.sum("_null_customer").cast("long").alias(_rule_col("not_null", "customer_id")),
        *[F.sum(f"_len_{c}").cast("long").alias(_rule_col("max_length", c)) for c in max_lengths])


@dataclass
class RunPlan:
    """Outcome of every scheduled run, kept on the driver (one row per run)."""
    rows: list[dict]

    @property
    def applied(self) -> list[dict]:
        return [r for r in self.rows if r["outcome"] == "applied"]

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame([tuple(r[f.name] for f in RUN_SCHEMA.fields) for r in self.rows],
                                     RUN_SCHEMA)


def plan_runs(runs: DataFrame, rule_counts: DataFrame) -> RunPlan:
    """Classify each run as empty, rejected or applied, in run order."""
    joined = runs.select("run_id", "run_ts", utc_wall_time("run_ts").alias("changed_at")) \
        .join(rule_counts, "run_id", "left").orderBy("run_id").collect()
    rows, seq = [], 0
    for idx, r in enumerate(joined, start=1):
        d = r.asDict()
        counts = {f"{a}__{b}": int(d.get(f"{a}__{b}") or 0) for a, b in RULES}
        n = int(d.get("snapshot_rows") or 0)
        if n == 0:
            outcome = "empty"
        elif any(counts.values()):
            outcome = "rejected"
        else:
            outcome = "applied"
        if outcome == "applied":
            seq += 1
        rows.append({"run_id": d["run_id"], "run_ts": d["run_ts"], "changed_at": d["changed_at"],
                     "run_idx": idx, "outcome": outcome, "snapshot_rows": n,
                     "seq": seq if outcome == "applied" else None, **counts})
    return RunPlan(rows)


def presence(rows: DataFrame, plan: RunPlan, spark,
             rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES) -> DataFrame:
    """Cleansed rows of applied runs, one per (id, run), with each key's
    previous and next presence from a window over its own runs."""
    applied = plan.applied
    nxt = {a["seq"] - 1: a for a in applied if a["seq"] > 1}
    meta = spark.createDataFrame(
        [(a["run_id"], a["seq"], a["changed_at"], a["run_ts"],
          nxt.get(a["seq"], {}).get("run_id"), nxt.get(a["seq"], {}).get("changed_at"))
         for a in applied],
        "run_id int, seq int, changed_at timestamp_ntz, run_ts timestamp, "
        "next_run_id int, next_changed_at timestamp_ntz")
    p = cleanse_columns(rows, rules).join(F.broadcast(meta), "run_id")
    w = Window.partitionBy("id").orderBy("seq")
    data = F.struct(*settings.SHIPMENT_DATA_COLUMNS)
    return p.select(
        "*",
        F.lag("seq").over(w).alias("prev_seq"),
        F.lead("seq").over(w).alias("next_seq"),
        F.lag(data).over(w).alias("prev_data"),
        F.lag("next_changed_at").over(w).alias("prev_next_changed_at"),
        F.min("changed_at").over(Window.partitionBy("id")).alias("first_changed_at"),
    )


def _target_side(target: DataFrame) -> DataFrame:
    return target.select(
        "id", F.struct(*settings.SHIPMENT_DATA_COLUMNS).alias("t_data"),
        F.col("created_at").alias("t_created"), F.col("updated_at").alias("t_updated"),
        F.col("deleted_at").alias("t_deleted"), F.lit(True).alias("in_t"))


@dataclass
class SyncHistory:
    runs: DataFrame      # one row per run: outcome, counts of rule violations, order
    presence: DataFrame  # applied, cleansed snapshot rows with their neighbours
    joined: DataFrame    # presence full-outer-joined with the starting table
    plan: RunPlan

    def final_table(self) -> DataFrame:
        """The table after all runs, one row per key ever seen."""
        j = self.joined
        first_applied = self.plan.applied[0]["changed_at"] if self.plan.applied else None
        t1 = utc_wall_literal(first_applied)
        present = F.col("seq").isNotNull()
        in_t = F.coalesce(F.col("in_t"), F.lit(False))
        cols = [F.col("id")]
        for c in settings.SHIPMENT_DATA_COLUMNS:
            cols.append(F.when(present, F.col(c)).otherwise(F.col(f"t_data.{c}")).alias(c))
        cols += [
            F.when(present & in_t, F.col("t_created")).when(present, F.col("first_changed_at"))
            .otherwise(F.col("t_created")).alias("created_at"),
            F.when(present, F.col("changed_at")).otherwise(F.col("t_updated")).alias("updated_at"),
            F.when(present, F.col("next_changed_at"))
            .otherwise(F.coalesce(F.col("t_deleted"), t1)).alias("deleted_at"),
        ]
        return j.filter(~present | F.col("next_seq").isNull()).select(*cols)

    def events(self) -> DataFrame:
        """Every change each applied run made to each key.

        Columns: ``run_id, id, change_type, changed_at, last_status``
        (status after the run), ``before_status``, ``data_changed`` and
        ``cleared_deleted_at`` (for revivals)."""
        j = self.joined
        applied = self.plan.applied
        first = applied[0] if applied else None
        t1 = utc_wall_literal(first["changed_at"] if first else None)
        r1 = F.lit(first["run_id"] if first else None).cast("int")
        present = F.col("seq").isNotNull()
        has_prev = F.col("prev_seq").isNotNull()
        contiguous = F.col("prev_seq") == F.col("seq") - 1
        in_t = F.coalesce(F.col("in_t"), F.lit(False))
        t_deleted = F.col("t_deleted").isNotNull()
        change = (F.when(has_prev & contiguous, "update").when(has_prev, "revive")
                  .when(~in_t, "insert").when(t_deleted, "revive")
                  .when(F.col("seq") > 1, "revive").otherwise("update"))
        before = F.when(has_prev, F.col("prev_data")).when(in_t, F.col("t_data"))
        data = F.struct(*settings.SHIPMENT_DATA_COLUMNS)
        differs = F.lit(False)
        for c in settings.SHIPMENT_DATA_COLUMNS:
            differs = differs | ~before[c].eqNullSafe(data[c])
        cleared = (F.when(has_prev & ~contiguous, F.col("prev_next_changed_at"))
                   .when(~has_prev & t_deleted, F.col("t_deleted"))
                   .when(~has_prev & in_t & (F.col("seq") > 1), t1))

        def ev(run_id, changed_at, kind, after, before_status, changed, cleared_at) -> Column:
            return F.struct(run_id.cast("int").alias("run_id"), changed_at.alias("changed_at"),
                            kind.alias("change_type"), after.alias("last_status"),
                            before_status.alias("before_status"), changed.alias("data_changed"),
                            cleared_at.cast("timestamp_ntz").alias("cleared_deleted_at"))

        nul = F.lit(None)
        on_presence = F.when(present, ev(F.col("run_id"), F.col("changed_at"), change,
                                         F.col("last_status"), before["last_status"],
                                         F.when(change == "update", differs).otherwise(True),
                                         cleared))
        gap_after = present & F.col("next_changed_at").isNotNull() & \
            (F.col("next_seq").isNull() | (F.col("next_seq") != F.col("seq") + 1))
        delete_after = F.when(gap_after, ev(F.col("next_run_id"), F.col("next_changed_at"),
                                            F.lit("delete"), F.col("last_status"),
                                            F.col("last_status"), F.lit(True), nul))
        first_missed = in_t & ~t_deleted & F.lit(first is not None) & \
            (~present | (~has_prev & (F.col("seq") > 1)))
        delete_first = F.when(first_missed, ev(r1, t1, F.lit("delete"),
                                               F.col("t_data.last_status"),
                                               F.col("t_data.last_status"), F.lit(True), nul))
        evs = F.filter(F.array(on_presence, delete_after, delete_first), lambda e: e.isNotNull())
        return j.select("id", F.explode(evs).alias("e")).select(
            F.col("e.run_id").alias("run_id"), "id", "e.change_type", "e.changed_at",
            "e.last_status", "e.before_status", "e.data_changed", "e.cleared_deleted_at")


def sync_history(target: DataFrame, snapshots: DataFrame, runs: DataFrame,
                 rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES,
                 max_lengths: Mapping[str, int] = settings.SHIPMENT_MAX_LENGTHS,
                 keep: bool = True) -> SyncHistory:
    """Validate every run, then derive the history of all applied runs.

    The snapshots are read and shuffled by id once. With ``keep`` (the default) the
    deduplicated rows are written to the shared work folder, in buckets of ids: the rule
    checks, which must finish before any run is applied, and the history both start from
    there without another shuffle, also after executors were lost."""
    spark = target.sparkSession
    rows = distinct_snapshot_rows(snapshots)
    if keep:
        rows = files.stage_by_key(rows, tables.work_dir(spark, "snapshots"), "id")
    plan = plan_runs(runs, snapshot_rule_counts(rows, rules, max_lengths))
    p = presence(rows, plan, spark, rules)
    joined = p.join(_target_side(target), "id", "full_outer")
    return SyncHistory(plan.frame(spark), p, joined, plan)


def status_counts_by_run(history: SyncHistory, target: DataFrame) -> DataFrame:
    """Live rows per status after every run, empty and rejected runs repeating
    the previous counts.

    Each change is a +1/-1 delta on a status; deltas are summed per (status,
    run), a running sum per status gives the count from that run until the
    status's next delta, and that span is expanded over the (few) runs."""
    spark = target.sparkSession
    ev = history.events()
    plus = F.struct(F.col("last_status").alias("s"), F.lit(1).alias("d"))
    minus = F.struct(F.col("before_status").alias("s"), F.lit(-1).alias("d"))
    kind = F.col("change_type")
    deltas = F.when(kind.isin("insert", "revive"), F.array(plus)) \
        .when(kind == "update", F.array(minus, plus)) \
        .otherwise(F.array(F.struct(F.col("last_status").alias("s"), F.lit(-1).alias("d"))))
    idx = spark.createDataFrame([(r["run_id"], r["run_idx"]) for r in history.plan.rows],
                                "run_id int, run_idx int")
    per_run = ev.select("run_id", F.explode(deltas).alias("x")) \
        .join(F.broadcast(idx), "run_id") \
        .select("run_idx", F.col("x.s").alias("last_status"), F.col("x.d").alias("d"))
    initial = live_of(target).select(F.lit(0).alias("run_idx"), "last_status", F.lit(1).alias("d"))
    summed = per_run.unionByName(initial).groupBy("last_status", "run_idx").agg(F.sum("d").alias("d"))
    last_idx = len(history.plan.rows)
    w = Window.partitionBy("last_status").orderBy("run_idx")
    spans = summed.select(
        "last_status", "run_idx",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("shipments"),
        F.coalesce(F.lead("run_idx").over(w) - 1, F.lit(last_idx)).alias("_until"))
    start = F.greatest("run_idx", F.lit(1))
    span = F.when(F.col("_until") >= start, F.sequence(start, F.col("_until"))) \
        .otherwise(F.array().cast("array<int>"))
    expanded = spans.select("last_status", "shipments", F.explode(span).alias("run_idx"))
    return expanded.filter((F.col("shipments") > 0) & (F.col("run_idx") >= 1)) \
        .join(F.broadcast(idx), "run_idx") \
        .select("run_id", "last_status", F.col("shipments").cast("long"))


def live_of(df: DataFrame) -> DataFrame:
    return df.filter(F.col("deleted_at").isNull())


def version_history(history: SyncHistory) -> DataFrame:
    """Validity intervals of each key's cleansed state over the applied runs.

    A version is a stretch of consecutive applied runs with equal data; it
    ends at the next applied run in which the key is absent or different."""
    p = history.presence
    data = F.struct(*settings.SHIPMENT_DATA_COLUMNS)
    prev = F.col("prev_data")
    same = F.lit(True)
    for c in settings.SHIPMENT_DATA_COLUMNS:
        same = same & prev[c].eqNullSafe(data[c])
    starts = F.when(F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("seq") - 1) | ~same, 1) \
        .otherwise(0)
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = p.withColumn("_version", F.sum(starts).over(w))
    versions = numbered.groupBy("id", "_version").agg(
        F.min("run_ts").alias("valid_from"),
        F.max(F.struct("seq", "next_seq", "next_run_id")).alias("_end"),
        F.min_by(data, "seq").alias("_data"))
    nxt_ts = {a["seq"]: a["run_ts"] for a in history.plan.applied}
    spark = p.sparkSession
    lookup = spark.createDataFrame([(s, ts) for s, ts in nxt_ts.items()], "seq int, run_ts timestamp")
    ends = versions.withColumn("_end_seq", F.col("_end.seq") + 1) \
        .join(F.broadcast(lookup.withColumnRenamed("seq", "_end_seq")
                          .withColumnRenamed("run_ts", "valid_to")), "_end_seq", "left")
    return ends.select("id", "valid_from", "valid_to",
                       *[F.col(f"_data.{c}").alias(c) for c in settings.SHIPMENT_DATA_COLUMNS])
