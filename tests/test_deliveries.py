"""Delivery times and forecasts, and the effect of warnings, on small tables and on known outcomes."""

import os

from ledgerline.plans import metrics, shipments
from tests.support import SHIPMENT_DDL, SYNCED_DDL, rows, utc, wall


def write(spark, folder, **made):
    for name, (data, ddl) in made.items():
        spark.createDataFrame(data, ddl).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def shipment_tables(spark, folder, snapshots):
    known = [(1, 7, "SHIPPED", "JAKARTA", "BANDUNG", wall(2025, 6, 1, 22, 30), wall(2025, 6, 2), None),
             (2, 7, "DELIVRD", "JAKARTA", "BANDUNG", wall(2025, 6, 1), wall(2025, 6, 2), None),
             (3, 7, None, "JAKARTA", "BANDUNG", wall(2025, 6, 1), wall(2025, 6, 2), wall(2025, 6, 2))]
    return write(spark, folder, shipments_dwh=(known, SYNCED_DDL), shipment_snapshots=(snapshots, "run_id int, " + SHIPMENT_DDL),
                 shipment_runs=([(r, utc(2025, 6, 2, r)) for r in (1, 2, 3)], "run_id int, run_ts timestamp"))


def test_delivery_hours(spark, tmp_path):
    place = ("JKT", "BDG")
    snapshots = [(1, 1, 7, "delivrd", *place), (1, 2, 7, "DELIVERED", *place), (1, 3, 7, "PENDING", *place),
                 (1, 4, 7, "DELIVERED", *place), (1, 5, 7, "SHIPPED", *place),
                 (2, 1, 7, "SHIPPED", *place), (2, 3, 7, "DELIVERED", *place), (2, 5, 7, "DELIVERED", "BDG", None),
                 (3, 1, 7, "DELIVERED", *place), (3, 4, 7, "DELIVERED", *place)]
    found = shipments.shipment_delivery_hours(spark, shipment_tables(spark, tmp_path / "t", snapshots))
    # 1 takes 2.5 hours, 3 takes 26, 5 takes 1; 2 and 4 were delivered when first seen.
    assert rows(found) == [("BANDUNG", "UNKNOWN", 1, 1.0, 1.0), ("JAKARTA", "BANDUNG", 2, 14.25, 26.0)]


def test_forecast_without_applied_runs(spark, tmp_path):
    found = shipments.shipment_delivery_forecast(spark, shipment_tables(spark, tmp_path / "t", []))
    assert rows(found) == [(1, 0.5), (2, 0.5)]


def test_forecast_beats_a_constant_on_known_outcomes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    chances = shipments.shipment_delivery_forecast(spark, folder)
    later = shipments.shipment_sync_replay(spark, folder).selectExpr("id", "int(last_status <=> 'DELIVERED') AS outcome")
    judged = chances.join(later, "id").toPandas()
    assert len(judged) == chances.count() and judged["p_delivered"].between(0, 1).all()
    share = judged["outcome"].mean()
    assert ((judged["p_delivered"] - judged["outcome"])**2).mean() <= 0.9 * share * (1 - share)


def test_message_impact(spark, tmp_path):
    def doc(values, messages):
        return f'{{"MetricDataResults": [{{"Id": "a", "Timestamps": [], "Values": {values}}}], "Messages": {messages}}}'

    slow = '[{"Description": "sl\\u006fw"}, {"Description": "x", "Description": "slow"}, {"Description": 5}, "slow", null]'
    texts = [doc("[60000, 180000]", slow), doc("[60000]", '[{"Description": "slow"}, {"Description": "Slow"}]'),
             doc('[300000, "NaN"]', '{"Description": "slow"}'), doc('["inf"]', '[{"Description": "odd"}]'), doc("[300000]", "null")]
    raw = [(i, f"{i}.json", text, wall(2025, 6, 1)) for i, text in enumerate(texts)]
    folder = write(spark, tmp_path / "t", raw_json_data=(raw, "id long, file_name string, json_content string, loaded_at timestamp_ntz"))
    assert rows(metrics.metric_message_impact(spark, folder)) == [
        ("Slow", "a", 1, 1.0, float("inf")), ("odd", "a", 1, float("inf"), 3.0), ("slow", "a", 2, 5 / 3, float("inf"))]
