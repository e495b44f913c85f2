"""Aggregations of point records into daily (and other) metric tables.

Every rollup starts with a partial aggregate on the map side, so a metric that
holds a large share of all points is reduced to one row per map task before
the shuffle; no group is ever collected whole."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import metric_fields as mf


def grouped_mean(points: DataFrame, keys: list[str], value: str = "load_time") -> DataFrame:
    """Unweighted mean per group; NaN is skipped, a group with no number left is null."""
    v = mf.nan_to_null(value)
    return points.groupBy(*keys).agg(F.avg(v).alias(value))


def _ordered_listagg(text: str, order: str, sep: str) -> Column:
    return F.expr(f"listagg({text}, '{sep}') WITHIN GROUP (ORDER BY {order})")


def distinct_concat(points: DataFrame, keys: list[str], text: str = "message",
                    order: str = "raw_id", sep: str = settings.MESSAGE_SEPARATOR) -> DataFrame:
    """Join each group's distinct texts with ``sep`` in order of first appearance."""
    firsts = points.groupBy(*keys, text).agg(F.min(order).alias("_first"))
    return firsts.groupBy(*keys).agg(_ordered_listagg(text, "_first", sep).alias(text))


def message_partials(points: DataFrame, keys: list[str] = settings.METRIC_KEYS) -> DataFrame:
    """Mergeable partial aggregates per (keys, message): first raw id, sum and
    count of the non-NaN minutes, and the number of points. Points without an id
    have groups of their own, which only count."""
    v = mf.nan_to_null("load_time")
    return (points.groupBy(*keys, "message")
            .agg(F.min("raw_id").alias("first_raw_id"), F.sum(v).alias("minutes_sum"),
                 F.count(v).alias("minutes_n"), F.count(F.lit(1)).alias("points")))


def merge_partials(*parts: DataFrame, keys: list[str] = settings.METRIC_KEYS) -> DataFrame:
    """Combine partial aggregates of disjoint point sets."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys, "message").agg(
        F.min("first_raw_id").alias("first_raw_id"), F.sum("minutes_sum").alias("minutes_sum"),
        F.sum("minutes_n").alias("minutes_n"), F.sum("points").alias("points"))


def finalize_partials(partials: DataFrame, keys: list[str] = settings.METRIC_KEYS,
                      sep: str = settings.MESSAGE_SEPARATOR) -> DataFrame:
    """Daily rows from partials: mean of the non-NaN minutes (null if none) and
    the distinct messages joined in order of their first raw id. Groups without an id give none."""
    return drop_null_ids(partials).groupBy(*keys).agg(
        F.try_divide(F.sum("minutes_sum"), F.sum("minutes_n")).alias("load_time"),
        _ordered_listagg("message", "first_raw_id", sep).alias("message"),
    ).select(*settings.METRIC_COLUMNS)


def daily_means(points: DataFrame, keys: list[str] = settings.METRIC_KEYS,
                sep: str = settings.MESSAGE_SEPARATOR) -> DataFrame:
    """Mean load minutes and joined distinct messages per metric and day.

    Fuses the mean and the ordered distinct concatenation into one two-level
    aggregate: first per (keys, message) for the sum, count and first raw id
    of the message (combined map-side), then per key. Points without an id
    are dropped. Output: ``id, runtime_date, load_time, message``."""
    return finalize_partials(message_partials(points, keys), keys, sep)


def drop_null_ids(points: DataFrame) -> DataFrame:
    return points.filter(F.col("id").isNotNull())


def upsert_replace(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace or insert whole rows by key; never deletes.

    Rows of the target whose key is not updated stay as they are, repeats
    included, so that a check of the table can report them."""
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def trailing_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of non-null daily means over the trailing ``days`` calendar days."""
    w = (Window.partitionBy("id").orderBy(F.unix_date("runtime_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "id", "runtime_date", "load_time",
        F.avg("load_time").over(w).alias("trailing_7d"),
        F.count("load_time").over(w).cast("int").alias("days_in_window"),
    )


def daily_anomalies(daily: DataFrame, lookback_days: int = 14, min_days: int = 7,
                    factor: float = 2.0) -> DataFrame:
    """Days whose mean exceeds ``factor`` times the median of the same metric's
    non-null means 1 to ``lookback_days`` days earlier, given ``min_days`` of them."""
    w = (Window.partitionBy("id").orderBy(F.unix_date("runtime_date"))
         .rangeBetween(-lookback_days, -1))
    # The frame spans at most ``lookback_days`` rows of one metric, so its
    # values are gathered and the median read from the sorted list.
    earlier = F.array_sort(F.collect_list("load_time").over(w))
    scored = daily.filter(F.col("load_time").isNotNull()).select(
        "id", "runtime_date", "load_time", earlier.alias("_v"))
    n = F.size("_v")
    mid = F.element_at("_v", (n / 2).cast("int") + 1)
    lower = F.element_at("_v", (n / 2).cast("int"))
    scored = scored.select(
        "id", "runtime_date", "load_time", n.alias("_n"),
        F.when(n == 0, None).when(n % 2 == 1, mid).otherwise((lower + mid) / 2).alias("baseline"))
    return scored.filter((F.col("_n") >= min_days) & (F.col("load_time") > factor * F.col("baseline"))) \
        .select("id", "runtime_date", "load_time", "baseline",
                F.when(F.col("baseline") == 0, None)
                .otherwise(F.col("load_time") / F.col("baseline")).alias("ratio"))


def top_slowest_days(daily: DataFrame, k: int = 3) -> DataFrame:
    """Each metric's ``k`` slowest days; ties go to the earlier day."""
    w = Window.partitionBy("id").orderBy(F.col("load_time").desc(), F.col("runtime_date").asc())
    return (daily.filter(F.col("load_time").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("id", "rank", "runtime_date", "load_time"))


def coverage_gaps(daily: DataFrame) -> DataFrame:
    """Maximal runs of missing calendar days between each metric's first and last day."""
    w = Window.partitionBy("id").orderBy("runtime_date")
    days = daily.select("id", "runtime_date").distinct()
    prev = days.withColumn("_prev", F.lag("runtime_date").over(w))
    gaps = prev.filter(F.datediff("runtime_date", "_prev") > 1)
    return gaps.select(
        "id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("runtime_date", 1).alias("gap_end"),
        (F.datediff("runtime_date", "_prev") - 1).cast("int").alias("days"),
    )


def trend_forecast(daily: DataFrame, horizon_days: int = 7, history_days: int = 28) -> DataFrame:
    """Forecast each metric's next ``horizon_days`` daily means from a least-squares
    line over its last ``history_days`` days of non-null means.

    The fit needs only five sums per metric, so it is one aggregate; metrics
    with a single day get a flat forecast. Forecasts are floored at 0."""
    valid = daily.filter(F.col("load_time").isNotNull() & ~F.isnan("load_time"))
    last = valid.groupBy("id").agg(F.max("runtime_date").alias("_last"))
    recent = (valid.join(last, "id")
              .filter(F.col("runtime_date") > F.date_sub("_last", history_days))
              .withColumn("x", F.datediff("runtime_date", "_last").cast("double")))
    fit = recent.groupBy("id", "_last").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("load_time").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("load_time")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom > 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope) \
        .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"))
    return steps.select(
        "id",
        F.date_add("_last", F.col("h")).alias("forecast_date"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h"))
        .alias("load_time_forecast"),
        F.col("n").cast("int").alias("history_days"),
    )


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: the ``median`` of ``value`` (mean of the middle two for even counts), the
    ``largest`` value and ``n``, the number of rows. ``value`` must not be null.

    Equal values are counted first; the middle ones follow from a running count,
    which can spill, so no group's values are held in memory together."""
    group = Window.partitionBy(*keys)
    counted = rows.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_upto": F.sum("_n").over(group.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)),
        "n": F.sum("_n").over(group),
        "largest": F.max("_value").over(group)})
    middle = counted.filter((F.col("_upto") * 2 >= F.col("n")) & ((F.col("_upto") - F.col("_n")) * 2 <= F.col("n")))
    return middle.groupBy(*keys).agg(((F.min("_value") + F.max("_value")) / 2).alias("median"),
                                     F.first("largest").alias("largest"), F.first("n").alias("n"))


def smallest_covering(rows: DataFrame, keys: list[str], value: str, share: float) -> DataFrame:
    """Per group: the smallest ``value`` that at least ``share`` of its rows don't exceed.

    Counts equal values first and reads the result from a running count, as :func:`exact_median` does."""
    group = Window.partitionBy(*keys)
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_upto": F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
        "_all": F.sum("_n").over(group)})
    return counted.filter(F.col("_upto") >= F.lit(Decimal(str(share))) * F.col("_all")).groupBy(*keys).agg(F.min(value).alias(value))
