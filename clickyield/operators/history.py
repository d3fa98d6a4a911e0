"""Trailing five-day statistics and device histories for target days.

For a target day ``T`` the frame is the calendar days ``T-5 .. T-1``; ``T``
itself is excluded so a feature never sees its own day.  Frames are built by
lag expansion: each daily row is repeated once per lag ``d`` in ``1..5`` with
``T = day + d``, and only target days are kept.  That allows weighting by lag
(which a range window cannot) and emits a key for every target it reaches.
Daily totals are aggregated first, so at most five copies of an aggregated
row are made.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.profiling import unpivot_text

FRAME_DAYS = 5
# Decayed weight of a day at lag d = 1..5: alpha + (1 - alpha)^(d - 1) with alpha 0.4.
LAG_WEIGHTS = [1.4, 1.0, 0.76, 0.616, 0.5296]
# Device-affinity decay: a bundle's first day in the frame weighs 1, later days 0.4;
# clicks fade by 0.6 per day before the last active day, and the whole score by 0.4
# per idle day after it.
FIRST_DAY_WEIGHT = 1.0
REPEAT_DAY_WEIGHT = 0.4
DAY_FADE = 0.6
IDLE_FADE = 0.4
# Recency and active-day count of a device with no activity in the frame.
EMPTY_FRAME_LAST = 7
EMPTY_FRAME_COUNT = 0


def latest_days(df: DataFrame, n: int = 2, col: str = "ymd") -> list[dt.date]:
    """The ``n`` latest days present (a handful of dates reach the driver)."""
    return [r[0] for r in df.select(col).distinct().orderBy(F.col(col).desc()).limit(n).collect()]


def expand_lags(daily: DataFrame, targets: Sequence[dt.date], days: int = FRAME_DAYS, col: str = "ymd") -> DataFrame:
    """Repeat each daily row for the target days whose frame contains it.

    Adds ``target`` and ``lag`` (1..days); the input keeps its own day column.
    """
    lags = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("lag")
    target_list = [F.lit(t).cast("date") for t in targets]
    return (
        daily.select("*", lags)
        .withColumn("target", F.date_add(F.col(col), F.col("lag")))
        .where(F.col("target").isin(*target_list))
    )


def lag_weight(lag: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in LAG_WEIGHTS]), lag)


def daily_dimension_counts(df: DataFrame, dims: Sequence[str], label: Column) -> DataFrame:
    """Requests and conversions per (dimension, value as text, day)."""
    long = unpivot_text(df.withColumn("_conv", label.cast("long")), dims, keep=["ymd", "_conv"])
    return long.groupBy("column_name", "value", "ymd").agg(
        F.count(F.lit(1)).alias("req"), F.sum("_conv").alias("conv")
    ).withColumnRenamed("column_name", "dim")


def trailing_stats(daily: DataFrame, targets: Sequence[dt.date]) -> DataFrame:
    """Plain and decayed trailing requests, conversions and rates per
    (target day, dimension, value)."""
    lagged = expand_lags(daily, targets)
    w = lag_weight(F.col("lag"))
    agg = lagged.groupBy(F.col("target").alias("ymd"), "dim", "value").agg(
        F.sum("req").cast("long").alias("req"),
        F.sum("conv").cast("long").alias("conv"),
        F.round(F.sum(F.col("req") * w), 5).alias("req_f"),
        F.round(F.sum(F.col("conv") * w), 5).alias("conv_f"),
    )
    return agg.select(
        "ymd",
        "dim",
        "value",
        "req",
        "conv",
        F.round(F.try_divide(F.col("conv").cast("double"), F.col("req")), 6).alias("conv_r"),
        "req_f",
        "conv_f",
        F.round(F.try_divide(F.col("conv_f"), F.col("req_f")), 6).alias("conv_r_f"),
    )


def device_history(segment: DataFrame, targets: Sequence[dt.date], label: Column) -> DataFrame:
    """Recency, active days, converted apps and decayed publisher-app affinity
    of each device over the frame of each target day.

    Clicks are counted per (device, day, bundle) before the lag expansion.
    The per-(target, device) window then sees at most five days of one
    device's bundles, so even a device with a third of all clicks stays a
    bounded group.
    """
    daily = segment.groupBy("device_id", "ymd", "media_bundle").agg(
        F.count(F.lit(1)).alias("c"),
        F.collect_set(F.when(label, F.col("app_id"))).alias("apps"),
    )
    lagged = expand_lags(daily, targets)
    dev = Window.partitionBy("target", "device_id")
    bundle = Window.partitionBy("target", "device_id", "media_bundle")
    with_l = lagged.withColumn("last_day", F.max("ymd").over(dev)).withColumn("first_day", F.min("ymd").over(bundle))
    weight = F.when(F.col("ymd") == F.col("first_day"), F.lit(FIRST_DAY_WEIGHT)).otherwise(F.lit(REPEAT_DAY_WEIGHT))
    term = weight * F.col("c") * F.pow(F.lit(DAY_FADE), F.datediff("last_day", "ymd"))
    per_bundle = with_l.groupBy("target", "device_id", "media_bundle").agg(
        F.sum(term).alias("_s"),
        F.first("last_day").alias("last_day"),
        F.flatten(F.collect_list("apps")).alias("_apps"),
        F.collect_set("ymd").alias("_days"),
    )
    idle = F.pow(F.lit(IDLE_FADE), F.datediff("target", "last_day") - 1)
    per_device = per_bundle.groupBy("target", "device_id").agg(
        F.first("last_day").alias("last_day"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_days")))).alias("did_cnt"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_apps")))).alias("conv_apps"),
        F.map_from_entries(
            F.collect_list(F.struct(F.coalesce("media_bundle", F.lit("")), F.col("_s")))
        ).alias("_raw"),
    )
    framed = per_device.select(
        F.col("target").alias("ymd"),
        "device_id",
        F.datediff("target", "last_day").cast("int").alias("did_last"),
        F.col("did_cnt").cast("int").alias("did_cnt"),
        "conv_apps",
        F.transform_values("_raw", lambda k, v: F.round(v * idle, 5)).alias("bundle_scores"),
    )
    on_target = (
        segment.where(F.col("ymd").isin(*[F.lit(t).cast("date") for t in targets]))
        .select("ymd", "device_id")
        .distinct()
    )
    empty = on_target.join(framed.select("ymd", "device_id"), ["ymd", "device_id"], "left_anti").select(
        "ymd",
        "device_id",
        F.lit(EMPTY_FRAME_LAST).alias("did_last"),
        F.lit(EMPTY_FRAME_COUNT).alias("did_cnt"),
        F.array().cast("array<string>").alias("conv_apps"),
        F.create_map().cast("map<string,double>").alias("bundle_scores"),
    )
    return framed.unionByName(empty)
