"""Relational tables over JDBC: a parallel whole-table read and a keyed merge
that commits in one transaction.

The merge writes the rows in parallel to a work table with Spark's JDBC
writer, then runs one standard ``MERGE`` from the work table into the target
on a single connection, so readers see all of a run's changes or none."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings


def _reader(spark: SparkSession, url: str, options: Mapping[str, str] | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def scan_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 64, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read every row and column of a table.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` ranges between its minimum and maximum, each its own
    query; stage the result (``stage_parquet``) when later steps must all see
    one consistent copy of a changing source."""
    reader = _reader(spark, url, options).option("dbtable", table)
    if partition_column is None:
        return reader.load()
    bounds = (_reader(spark, url, options)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                               f"FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(num_partitions)).load())


def merge_statement(table: str, staging: str, columns: list[str], keys: list[str],
                    update_columns: list[str]) -> str:
    """A standard SQL MERGE applying the work table's rows to the target by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in update_columns)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str], update_columns: list[str],
                options: Mapping[str, str] | None = None) -> int:
    """Insert or update ``df``'s rows by key in ``table``, in one transaction.

    Rows are first written in parallel to a new work table; the merge and the
    removal of the work table run on one connection opened by the Spark
    driver. Returns the number of rows the merge touched."""
    spark = df.sparkSession
    opts = dict(options or {})
    staging = f"{table}_work_{uuid.uuid4().hex[:12]}"
    writer = df.write.format("jdbc").option("url", url).option("dbtable", staging)
    for k, v in opts.items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k in ("user", "password"):
        if k in opts:
            props.setProperty(k, opts[k])
    if "driver" in opts:
        jvm.java.lang.Class.forName(opts["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        touched = stmt.executeUpdate(merge_statement(table, staging, df.columns, keys, update_columns))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        return int(touched)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def sync_run_jdbc(spark: SparkSession, url: str, table: str, snapshot: DataFrame, run_ts: datetime,
                  work: str, options: Mapping[str, str] | None = None) -> str:
    """One hourly sync against a database table: read and stage the table,
    validate and merge the snapshot in Spark, then write only the changed rows
    (inserts, updates, revivals and soft deletes) back in one transaction.

    Returns the run's outcome: applied, empty or rejected."""
    from ledgerline.operators import merge
    from ledgerline.plans.shipments import validate_snapshot
    from ledgerline.sources.files import stage_parquet

    if snapshot.isEmpty():
        return "empty"
    if validate_snapshot(snapshot).filter(F.col("violations") > 0).limit(1).count():
        return "rejected"
    current = stage_parquet(scan_table(spark, url, table, "id", options=options), f"{work}/current")
    merged = merge.merge_snapshot(current, merge.prepare_snapshot(snapshot), run_ts)
    changed = merged.filter(F.col("_change").isNotNull()).select(*settings.SYNCED_COLUMNS)
    upsert_jdbc(changed, url, table, settings.SHIPMENT_KEYS,
                settings.SHIPMENT_DATA_COLUMNS + settings.AUDIT_COLUMNS, options)
    return "applied"
