"""The daily refresh of the stored warehouse tables.

All tables lie under one ``store`` folder that stays the same from day to day:
attributed clicks by day and hour, the three conversion summaries, the catalog
copy, the smoothed device activity and the training sample.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators import attribution as attr
from clickyield.plans import affinity_jobs, warehouse
from clickyield.session import materialize, scratch_path
from clickyield.sources import sinks
from clickyield.sources.tables import NO_DAY, day_window, latest_day, read_table, scan_days


def refresh_day(spark: SparkSession, base_dir: str, store: str, day: dt.date) -> None:
    """Bring every stored table up to ``day``, using nothing later.

    Clicks and the training sample of the latest 16 days are replaced, since
    callbacks arrive up to 15 days late; older days stay.  Running a day again
    changes nothing.
    """
    start, end = day_window(day, attr.HORIZON_DAYS + 1)
    clicks = scan_days(read_table(spark, base_dir, "ad_clicks"), start, end)
    callbacks = scan_days(read_table(spark, base_dir, "ad_callbacks"), start, end)
    attributed = materialize(attr.attribute_conversions(clicks, callbacks, extra=["callback_key"]), "attributed_days")
    sinks.replace_days(attributed.select(*attr.ATTRIBUTED_COLUMNS), f"{store}/attributed", ["ymd", "h"], start, end)
    warehouse.store_summaries(attr.conversion_counts(attributed), f"{store}/summaries")
    sinks.replace_table(read_table(spark, base_dir, "app_catalog"), f"{store}/catalog")

    activity = scan_days(read_table(spark, base_dir, "device_activity"), None, day)
    affinity_jobs.update_stored_day(spark, activity, f"{store}/affinity", day)
    state = affinity_jobs.stored_state(spark, f"{store}/affinity")
    sample = affinity_jobs.sample_rows(attributed, scan_days(state, start - dt.timedelta(days=1), end))
    sinks.replace_days(materialize(sample, "sample_days"), f"{store}/training_sample", ["ymd"], start, end)


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """Row counts and sums of every stored table, by day where it has days."""

    def totals(table: DataFrame, name: str, day: str | None, converted=None, amount=None) -> DataFrame:
        ymd = F.col(day) if day else F.lit(None).cast("date")
        return table.groupBy(ymd.alias("ymd")).agg(
            F.count(F.lit(1)).alias("rows"),
            (F.lit(None) if converted is None else F.sum(converted)).cast("long").alias("converted"),
            (F.lit(None) if amount is None else F.sum(F.coalesce(amount, F.lit(0.0)))).cast("double").alias("amount"),
        ).select(F.lit(name).alias("table_name"), "ymd", "rows", "converted", "amount")

    attributed = sinks.read_back(spark, f"{store}/attributed", warehouse.attributed_schema())
    state = affinity_jobs.stored_state(spark, f"{store}/affinity")
    parts = [
        totals(attributed, "attributed", "ymd", (attr.conversion_value() > 0).cast("long"), F.col("revenue")),
        totals(state, "affinity", "ymd", amount=F.col("cnt")),
        totals(spark.read.parquet(f"{store}/catalog"), "catalog", None),
    ]
    for dim in attr.SUMMARY_DIMENSIONS:
        parts.append(totals(spark.read.parquet(f"{store}/summaries/{dim}_summary"), dim, None, F.col("convert_cnt")))
    return reduce(DataFrame.unionByName, parts)


def warehouse_daily_refresh(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the stored tables for the last two activity days, one after the
    other, and report what is stored."""
    store = store or scratch_path(spark, "warehouse")
    last = latest_day(read_table(spark, base_dir, "device_activity")) or NO_DAY
    for day in (last - dt.timedelta(days=1), last):
        refresh_day(spark, base_dir, store, day)
    return stored_totals(spark, store)
