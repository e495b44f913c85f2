"""Approximate reports against exact brute-force answers over the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.cleanse import cleanse_value
from ledgerline.plans import metrics, shipments
from ledgerline import settings


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_percentile_ranks_within_one_percent(spark, sf001):
    est = {(r["id"], r["runtime_date"]): r for r in
           metrics.metric_daily_percentiles_approx(spark, sf001).collect()}
    pts = metrics._points(spark, sf001).filter(F.col("id").isNotNull() & ~F.isnan("load_time"))
    groups = pts.groupBy("id", "runtime_date").agg(F.sort_array(F.collect_list("load_time")).alias("v"))
    n_groups = 0
    for g in groups.collect():
        values = g["v"]
        n = len(values)
        e = est[(g["id"], g["runtime_date"])]
        assert e["points"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, e["p50_minutes"]), (0.95, e["p95_minutes"])):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol
        n_groups += 1
    assert n_groups == len(est)


def test_distinct_files_within_five_percent(spark, sf001):
    est = {(r["id"], r["runtime_date"]): r["files_estimate"] for r in
           metrics.metric_daily_distinct_docs_approx(spark, sf001).collect()}
    exact = metrics._points(spark, sf001).filter(F.col("id").isNotNull()) \
        .groupBy("id", "runtime_date").agg(F.count_distinct("file_name").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r["id"], r["runtime_date"])] - r["n"]) <= 0.05 * r["n"]


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {(r["run_id"], r["pos_origin"]): r["customers_estimate"] for r in
           shipments.shipment_distinct_customers_approx(spark, sf001).collect()}
    snaps = spark.read.parquet(f"{sf001}/shipment_snapshots.parquet")
    exact = snaps.groupBy("run_id", cleanse_value("pos_origin", settings.PLACE_RENAMES).alias("o")) \
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r["run_id"], r["o"])] - r["n"]) <= 0.05 * r["n"]
