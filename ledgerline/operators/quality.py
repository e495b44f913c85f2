"""Table rules checked before a write, and per-document quality profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import metric_fields as mf

RULE_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def check_contract(df: DataFrame, keys: list[str], not_null: list[str] = (),
                   max_lengths: Mapping[str, int] | None = None,
                   time_order: Mapping[str, str] | None = None) -> DataFrame:
    """Count violations of key, not-null, length and time-order rules.

    One row per rule, zero counts included: ``(rule, column, violations)``.
    ``duplicate_key`` counts keys found on two or more rows; lengths are in
    Unicode code points and nulls pass length and order rules. ``time_order``
    maps a column to the column it must not precede. Rows are read once: they are
    counted by key, and these counts are summed up."""
    max_lengths = dict(max_lengths or {})
    time_order = dict(time_order or {})
    checks: list[tuple[str, str, F.Column]] = []
    for c in not_null:
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, n in max_lengths.items():
        checks.append(("max_length", c, F.count_if(F.char_length(c) > n)))
    for c, before in time_order.items():
        checks.append(("time_order", c, F.count_if(F.col(c) < F.col(before))))
    key_label = ", ".join(keys)
    by_key = df.groupBy(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys))).agg(
        F.count(F.lit(1)).alias("_rows"), *(e.alias(f"_c{i}") for i, (_, _, e) in enumerate(checks)))
    totals = by_key.agg(F.count_if(F.col("_rows") > 1).alias("_dup"),
                        *(F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(checks))))
    stack = "".join(f", '{r}', '{c}', _c{i}" for i, (r, c, _) in enumerate(checks))
    return totals.selectExpr(f"stack({len(checks) + 1}, 'duplicate_key', '{key_label}', _dup{stack}) as (rule, column, violations)")


def _count_elements(arr: F.Column, pred) -> F.Column:
    return F.coalesce(F.size(F.filter(arr, pred)), F.lit(0))


def document_profile(docs: DataFrame) -> DataFrame:
    """Per parsed document: series, series without id, empty series, length
    mismatches, blank timestamps, unreadable values and NaN values.

    ``docs`` is the output of ``parse_documents``. All counts are
    higher-order functions over the document's own arrays: no shuffle."""
    s = F.coalesce(F.col("series"), F.array())
    size0 = lambda a: F.coalesce(F.size(a), F.lit(0))
    ts_all = F.flatten(F.transform(s, lambda e: F.coalesce(e["Timestamps"], F.array())))
    vals_all = F.flatten(F.transform(s, lambda e: F.coalesce(e["Values"], F.array())))
    return docs.select(
        "raw_id",
        F.size(s).cast("int").alias("series"),
        _count_elements(s, lambda e: e["Id"].isNull()).cast("int").alias("series_without_id"),
        _count_elements(s, lambda e: (size0(e["Timestamps"]) == 0) & (size0(e["Values"]) == 0))
        .cast("int").alias("empty_series"),
        _count_elements(s, lambda e: size0(e["Timestamps"]) != size0(e["Values"]))
        .cast("int").alias("length_mismatches"),
        _count_elements(ts_all, lambda t: t.isNull() | (t == "")).cast("int").alias("blank_timestamps"),
        _count_elements(vals_all, lambda v: ~mf.is_numeric_text(v)).cast("int").alias("bad_values"),
        _count_elements(vals_all, lambda v: F.coalesce(v == "NaN", F.lit(False)))
        .cast("int").alias("nan_values"),
    )


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]],
                 label: str = "stage") -> DataFrame:
    """A small (label, rows) report from counts gathered during the writes."""
    schema = T.StructType([T.StructField(label, T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame([(k, int(v or 0)) for k, v in counts], schema)
