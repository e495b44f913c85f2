"""Keyed merges of a snapshot into a synced table with audit timestamps.

A run of the sync is one full outer join between the table and the cleansed
snapshot on the key, with a presence flag on each side; every output column
is then picked by those flags. Picking by flag, not ``coalesce``, keeps a new
null from being replaced by an old value."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions.cleanse import cleanse_columns


def utc_wall_literal(run_ts: datetime | None) -> Column:
    """A run instant as a zoneless literal holding its UTC wall time; None gives null.

    Built from text, so the result does not depend on the session zone."""
    if run_ts is None:
        return F.lit(None).cast("timestamp_ntz")
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    text = run_ts.astimezone(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def instant_of(micros: int) -> datetime:
    """The instant so many microseconds after the epoch.

    Collected timestamps are in the process's own zone; counts are in none."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def instant_literal(run_ts: datetime) -> Column:
    """A run instant as a TIMESTAMP literal, independent of the session zone."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return F.to_timestamp(F.lit(run_ts.astimezone(timezone.utc).isoformat()))


def stamp_snapshot(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add one ``snapshot_ts`` to every row of an extract."""
    return df.withColumn("snapshot_ts", instant_literal(run_ts))


def stamp_audit(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the same run instant."""
    t = utc_wall_literal(run_ts)
    return df.withColumns({"created_at": t, "updated_at": t})


def project_target(df: DataFrame, columns: list[str] = settings.SYNCED_COLUMNS) -> DataFrame:
    """Select the target's columns in order; a missing ``deleted_at`` is null."""
    cols = []
    for c in columns:
        if c in df.columns:
            cols.append(F.col(c))
        elif c == "deleted_at":
            cols.append(F.lit(None).cast("timestamp_ntz").alias(c))
        else:
            raise ValueError(f"column {c} is missing")
    return df.select(*cols)


def guard_empty(target: DataFrame, incoming: DataFrame,
                apply: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Empty input leaves the target untouched; an empty source deletes nothing."""
    if incoming.isEmpty():
        return target
    return apply(target, incoming)


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(F.col("deleted_at").isNull())


def data_differs(a: str, b: str, columns: list[str] = settings.SHIPMENT_DATA_COLUMNS) -> Column:
    """True when any data column differs between two aliases; two nulls are equal."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def prepare_snapshot(snapshot: DataFrame,
                     rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES
                     ) -> DataFrame:
    """Exact repeats once, then cleanse: the rows a run applies."""
    return cleanse_columns(snapshot.select(*settings.SHIPMENT_COLUMNS).dropDuplicates(), rules)


def _joined(target: DataFrame, snapshot: DataFrame, keys: list[str]) -> DataFrame:
    t = target.select(*[F.col(c) for c in target.columns], F.lit(True).alias("_in_t")).alias("t")
    s = snapshot.select(*[F.col(c) for c in settings.SHIPMENT_COLUMNS],
                        F.lit(True).alias("_in_s")).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    return t.join(s, cond, "full_outer")


def merge_snapshot(target: DataFrame, snapshot: DataFrame, run_ts: datetime,
                   keys: list[str] = settings.SHIPMENT_KEYS, soft_delete: bool = True,
                   touch: str = "always") -> DataFrame:
    """Merge a validated, cleansed snapshot into the synced table.

    Snapshot keys are inserted (created = updated = run) or
    overwrite the data of known keys, live or deleted, clearing
    ``deleted_at`` and keeping ``created_at``; ``touch='changed'`` moves
    ``updated_at`` only for inserts, revivals and real data changes. With
    ``soft_delete``, live keys absent from the snapshot get ``deleted_at`` =
    run. Adds ``_change`` (insert, update, revive, delete or null)."""
    T = utc_wall_literal(run_ts)
    j = _joined(target, snapshot, keys)
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    was_deleted = F.col("t.deleted_at").isNotNull()
    differs = data_differs("t", "s")
    if touch == "always":
        updated = T
    elif touch == "changed":
        updated = F.when(~in_t | was_deleted | differs, T).otherwise(F.col("t.updated_at"))
    else:
        raise ValueError("touch must be 'always' or 'changed'")
    out = []
    for k in keys:
        out.append(F.when(in_t, F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k))
    for c in settings.SHIPMENT_DATA_COLUMNS:
        out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.when(in_s & in_t, F.col("t.created_at")).when(in_s, T)
               .otherwise(F.col("t.created_at")).alias("created_at"))
    out.append(F.when(in_s, updated).otherwise(F.col("t.updated_at")).alias("updated_at"))
    absent = in_t & ~in_s
    deleted = F.col("t.deleted_at")
    if soft_delete:
        deleted = F.when(absent & ~was_deleted, T).otherwise(deleted)
    out.append(F.when(in_s, F.lit(None).cast("timestamp_ntz")).otherwise(deleted).alias("deleted_at"))
    change = (F.when(in_s & ~in_t, "insert")
              .when(in_s & was_deleted, "revive")
              .when(in_s, "update")
              .when(F.lit(soft_delete) & absent & ~was_deleted, "delete"))
    out.append(change.alias("_change"))
    return j.select(*out)


def sync_snapshot(target: DataFrame, snapshot: DataFrame, run_ts: datetime,
                  keys: list[str] = settings.SHIPMENT_KEYS,
                  rules: Mapping[str, Mapping[str, str]] = settings.SHIPMENT_CLEANSE_RULES,
                  touch: str = "always") -> DataFrame:
    """One run of the snapshot sync on an already validated snapshot: dedupe and
    cleanse, upsert with audit times, soft-delete vanished keys. An empty
    snapshot changes nothing."""
    prepared = prepare_snapshot(snapshot, rules)
    return guard_empty(
        target, prepared,
        lambda t, s: merge_snapshot(t, s, run_ts, keys, touch=touch).select(*settings.SYNCED_COLUMNS))


def upsert_audited(target: DataFrame, snapshot: DataFrame, run_ts: datetime,
                   keys: list[str] = settings.SHIPMENT_KEYS) -> DataFrame:
    """Insert new keys and overwrite known ones; nothing is soft-deleted."""
    return merge_snapshot(target, snapshot, run_ts, keys, soft_delete=False) \
        .select(*settings.SYNCED_COLUMNS)


def soft_delete_missing(target: DataFrame, snapshot: DataFrame, run_ts: datetime,
                        keys: list[str] = settings.SHIPMENT_KEYS) -> DataFrame:
    """Stamp ``deleted_at`` on live rows whose key is absent from the snapshot.

    A left join to the snapshot's distinct keys; null keys match nothing.
    Earlier deletion times and ``updated_at`` are left alone."""
    T = utc_wall_literal(run_ts)
    present = snapshot.select(*keys).dropna().distinct().withColumn("_present", F.lit(True))
    j = target.join(present, keys, "left")
    deleted = F.when(F.col("deleted_at").isNull() & F.col("_present").isNull(), T) \
        .otherwise(F.col("deleted_at"))
    return j.withColumn("deleted_at", deleted).select(*target.columns)
