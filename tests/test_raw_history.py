"""The raw history without repeats gives back every row and every mean."""

import pytest
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators import flatten, rollup
from ledgerline.plans import metrics
from ledgerline.plans.raw_history import compact_history
from ledgerline.sources import tables
from tests.support import rows, same_multiset, wall


def raw_rows(spark, data):
    return spark.createDataFrame(data, settings.RAW_DOCUMENT_SCHEMA)


def test_equal_texts_are_one_document(spark, scratch):
    day = wall(2025, 6, 1)
    # Made-up texts: spacing, letter case and broken JSON all count as written.
    raw = raw_rows(spark, [(5, "a.json", "{}", day), (2, "b.json", "{}", day), (3, "a.json", "{ }", day), (4, "c.json", "{", day),
                           (7, "c.json", "", day), (9, "d.json", "", wall(2025, 7, 1)), (8, "e.json", '{"A":1}', day), (6, "e.json", '{"a":1}', day)])
    found = compact_history(raw, scratch("compact"))
    assert rows(found.documents) == [(2, "{}", 2), (3, "{ }", 1), (4, "{", 1), (6, '{"a":1}', 1), (7, "", 2), (8, '{"A":1}', 1)]
    assert rows(found.landings.select("id", "document_id")) == [(2, 2), (3, 3), (4, 4), (5, 2), (6, 6), (7, 7), (8, 8), (9, 7)]
    assert rows(found.restored()) == rows(raw)


def test_empty_history(spark, scratch):
    found = compact_history(raw_rows(spark, []), scratch("compact"))
    assert rows(found.documents) == [] and rows(found.restored()) == []


def test_repeated_ids_are_reported(spark, scratch):
    day = wall(2025, 6, 1)
    with pytest.raises(ValueError, match="unique"):
        compact_history(raw_rows(spark, [(1, "a", "x", day), (1, "b", "y", day)]), scratch("compact"))


def test_no_result_changes(spark, tables_dir, scratch):
    raw = tables.read_table(spark, tables_dir, "raw_json_data")
    found = compact_history(raw, scratch("compact"))
    assert rows(found.restored()) == rows(raw.select(*settings.RAW_DOCUMENT_SCHEMA.fieldNames()))
    # Each point of a document counts once for every landing.
    points = flatten.flatten_metrics(found.documents, metrics.latest_landing_run(raw)) \
        .withColumn("_", F.explode(F.sequence(F.lit(1), F.col("landings"))))
    assert same_multiset(rows(rollup.daily_means(points)), rows(metrics.metric_daily_means(spark, tables_dir)))
