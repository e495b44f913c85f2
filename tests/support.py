"""Helpers shared by the tests: building frames and comparing results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from contextlib import contextmanager

import duckdb

SHIPMENT_DDL = ("id bigint, customer_id bigint, last_status string, pos_origin string, "
                "pos_destination string")
SYNCED_DDL = SHIPMENT_DDL + ", created_at timestamp_ntz, updated_at timestamp_ntz, " \
                            "deleted_at timestamp_ntz"


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def wall(*args) -> dt.datetime:
    return dt.datetime(*args)


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def same_multiset(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Equal as multisets; floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    key = lambda r: tuple(None if isinstance(x, float) else x for x in r)
    pool: dict = {}
    for r in b:
        pool.setdefault(key(r), []).append(r)
    for r in a:
        cands = pool.get(key(r), [])
        for i, c in enumerate(cands):
            if all((math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
                    if isinstance(x, float) and isinstance(y, float) else x == y)
                   for x, y in zip(r, c)):
                cands.pop(i)
                break
        else:
            return False
    return True


def counter(rows_: list[tuple]) -> Counter:
    return Counter(rows_)


@contextmanager
def gateway_calls(spark):
    """A list that gets an entry for each call that this process makes to the JVM meanwhile."""
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command

    def counted(*args, **named):
        calls.append(1)
        return send(*args, **named)

    client.send_command = counted
    try:
        yield calls
    finally:
        client.send_command = send
