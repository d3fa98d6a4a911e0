"""Warehouse jobs over the click and callback tables.

Each job takes a SparkSession and the folder holding the raw tables, and
returns its result as a DataFrame.  Jobs that store a table write it under the
session's shared folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators import attribution as attr
from clickyield.plans.sqlfrag import ATTRIBUTION_CTE, CONVERTED, half_up
from clickyield.schemas import AD_CLICKS
from clickyield.session import materialize, scratch_path
from clickyield.sources import sinks
from clickyield.sources.tables import day_window, earliest_day, latest_day, read_table, scan_days


def attributed_rows(spark: SparkSession, base_dir: str, keep_match_flag: bool = False) -> DataFrame:
    """Attributed clicks over every click day."""
    clicks = read_table(spark, base_dir, "ad_clicks")
    callbacks = read_table(spark, base_dir, "ad_callbacks")
    return attr.attribute_conversions(clicks, callbacks, keep_match_flag=keep_match_flag)


def store_attributed_days(clicks: DataFrame, callbacks: DataFrame, out_path: str, start: dt.date, end: dt.date) -> None:
    """Attribute the clicks of the days from ``start`` to ``end``, and make them the stored content of these days.

    The callback scan is bounded to the click days plus the horizon, so callback
    partitions outside the range are never read.  Days without clicks end up empty.
    """
    attributed = attr.attribute_conversions(scan_days(clicks, start, end), scan_days(callbacks, start, end + dt.timedelta(days=attr.HORIZON_DAYS)))
    sinks.replace_days(attributed, out_path, ["ymd", "h"], start, end)


def attribute_click_days(
    spark: SparkSession,
    base_dir: str,
    out_path: str,
    end_day=None,
    days: int | None = attr.HORIZON_DAYS + 1,
) -> DataFrame:
    """The daily attribution run: re-credit the latest click days and store them.

    ``days=None`` backfills every click day.
    """
    clicks = read_table(spark, base_dir, "ad_clicks")
    start, end = day_window(end_day or latest_day(clicks), days or 1)
    if days is None:
        start = earliest_day(clicks) or start
    store_attributed_days(clicks, read_table(spark, base_dir, "ad_callbacks"), out_path, start, end)
    return sinks.read_back(spark, out_path, attributed_schema()).select(*attr.ATTRIBUTED_COLUMNS)


def attributed_schema():
    from pyspark.sql import types as T

    fields = [f for f in AD_CLICKS.fields if f.name not in ("ymd", "h")]
    fields += [
        T.StructField("revenue", T.DoubleType()),
        T.StructField("install_conversion", T.IntegerType()),
        T.StructField("event_conversion", T.IntegerType()),
        T.StructField("ymd", T.DateType()),
        T.StructField("h", T.IntegerType()),
    ]
    return T.StructType(fields)


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit every click of sources 2 and 5 with its callbacks of the next 15 days.

    The attributed clicks are stored by day and hour and read back.
    """
    return attribute_click_days(spark, base_dir, scratch_path(spark, "attributed_clicks"), days=None)


CLICK_ATTRIBUTION_SQL = f"""
WITH {ATTRIBUTION_CTE}
SELECT * EXCLUDE (matched) FROM attributed
"""


def conversion_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks and converted clicks over the latest 16 click days, per publisher
    app, device model and advertised app; the three summary tables are replaced."""
    clicks = read_table(spark, base_dir, "ad_clicks")
    callbacks = read_table(spark, base_dir, "ad_callbacks")
    start, end = day_window(latest_day(clicks), attr.HORIZON_DAYS + 1)
    attributed = attr.attribute_conversions(
        scan_days(clicks, start, end), scan_days(callbacks, start, end + dt.timedelta(days=attr.HORIZON_DAYS))
    )
    counts = attr.conversion_counts(attributed)
    if out_dir is None:
        return counts
    return store_summaries(counts, out_dir)


def store_summaries(counts: DataFrame, out_dir: str) -> DataFrame:
    """Replace the three summary tables; the counts are computed once for all of them."""
    counts = materialize(counts, "summary_counts")
    for dim in attr.SUMMARY_DIMENSIONS:
        sinks.replace_table(counts.where(F.col("dim") == dim), f"{out_dir}/{dim}_summary")
    return counts.sparkSession.read.parquet(*[f"{out_dir}/{d}_summary" for d in attr.SUMMARY_DIMENSIONS])


def conversion_summaries_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion_summaries(spark, base_dir, scratch_path(spark, "summaries"))


CONVERSION_SUMMARIES_SQL = f"""
WITH {ATTRIBUTION_CTE},
w AS (SELECT * FROM attributed
      WHERE ymd BETWEEN (SELECT max(ymd) FROM ad_clicks) - 15 AND (SELECT max(ymd) FROM ad_clicks)),
u AS (
  SELECT 'media_bundle' AS dim, media_bundle AS value, {CONVERTED} AS conv FROM w
  UNION ALL SELECT 'model', model, {CONVERTED} FROM w
  UNION ALL SELECT 'app_id', app_id, {CONVERTED} FROM w
)
SELECT dim, value, count(*)::BIGINT AS click_cnt, sum(CASE WHEN conv THEN 1 ELSE 0 END)::BIGINT AS convert_cnt
FROM u GROUP BY dim, value
"""


def publisher_conversion_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publisher apps ranked by conversions once late callbacks are counted."""
    return attr.publisher_leaderboard(attributed_rows(spark, base_dir))


PUBLISHER_LEADERBOARD_SQL = f"""
WITH {ATTRIBUTION_CTE},
g AS (
  SELECT media_bundle, count(*)::BIGINT AS clicks,
         sum(CASE WHEN {CONVERTED} THEN 1 ELSE 0 END)::BIGINT AS conversions
  FROM attributed GROUP BY media_bundle
),
r AS (SELECT *, {half_up('conversions / clicks', 6)} AS rate FROM g)
SELECT media_bundle, clicks, conversions, rate,
       CAST(row_number() OVER (ORDER BY conversions DESC, rate DESC, media_bundle ASC NULLS LAST) AS INTEGER) AS rank
FROM r
"""


def unattributed_callbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callbacks that attribution cannot credit, with the reason."""
    return attr.unattributed_callbacks(
        read_table(spark, base_dir, "ad_clicks"), read_table(spark, base_dir, "ad_callbacks")
    )


UNATTRIBUTED_CALLBACKS_SQL = """
WITH c AS (SELECT DISTINCT click_id, source, ymd FROM ad_clicks),
b AS (SELECT DISTINCT * FROM ad_callbacks),
j AS (
  SELECT b.*, c.source AS c_source, c.ymd AS c_ymd, CAST(date_diff('day', c.ymd, b.ymd) AS INTEGER) AS days
  FROM b LEFT JOIN c ON b.click_id = c.click_id
),
r AS (
  SELECT *, CASE
    WHEN c_ymd IS NULL THEN 'no_click'
    WHEN NOT (coalesce(c_source IN (2, 5), false) AND coalesce(click_source IN (2, 5), false)) THEN 'filtered_source'
    WHEN days < 0 THEN 'too_early'
    WHEN days > 15 THEN 'too_late'
  END AS reason FROM j
)
SELECT click_id, click_source, active_time, revenue, ymd, reason, days FROM r WHERE reason IS NOT NULL
"""


def repeated_callback_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks credited with more than one callback, with their totals."""
    return attr.repeated_callback_clicks(attributed_rows(spark, base_dir, keep_match_flag=True))


REPEATED_CALLBACK_CLICKS_SQL = f"""
WITH {ATTRIBUTION_CTE}
SELECT click_id, count(*)::BIGINT AS callbacks,
       sum(coalesce(install_conversion, 0))::BIGINT AS installs,
       sum(coalesce(event_conversion, 0))::BIGINT AS events,
       sum(coalesce(revenue, 0.0)) AS revenue
FROM attributed WHERE matched GROUP BY click_id HAVING count(*) >= 2
"""


def conversion_delay_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after the click conversions arrive, per advertised app.

    Only click days whose whole horizon has been observed count, so recent
    days don't make conversions look faster than they are.
    """
    callbacks = read_table(spark, base_dir, "ad_callbacks")
    last = latest_day(callbacks)
    complete = last and last - dt.timedelta(days=attr.HORIZON_DAYS)
    clicks = scan_days(read_table(spark, base_dir, "ad_clicks"), None, complete)
    return attr.conversion_delays(attr.attribute_conversions(clicks, callbacks, extra=["lag"]))


CONVERSION_DELAY_CURVE_SQL = """
WITH c AS (SELECT DISTINCT * FROM ad_clicks
           WHERE source IN (2, 5) AND ymd + 15 <= (SELECT max(ymd) FROM ad_callbacks)),
b AS (SELECT DISTINCT * FROM ad_callbacks WHERE click_source IN (2, 5)),
p AS (SELECT c.app_id, CAST(date_diff('day', c.ymd, b.ymd) AS INTEGER) AS lag
      FROM c JOIN b ON c.click_id = b.click_id AND b.ymd BETWEEN c.ymd AND c.ymd + 15
      WHERE coalesce(install_conversion, 0) + coalesce(event_conversion, 0) > 0),
l AS (SELECT CAST(range AS INTEGER) AS lag FROM range(16)),
a AS (SELECT app_id, count(*) AS total FROM p GROUP BY app_id)
SELECT a.app_id, l.lag, count(*) FILTER (WHERE p.lag = l.lag)::BIGINT AS conversions,
       count(*) FILTER (WHERE p.lag <= l.lag) / any_value(total) AS share
FROM a CROSS JOIN l JOIN p ON p.app_id IS NOT DISTINCT FROM a.app_id
GROUP BY a.app_id, l.lag
"""


def campaign_revenue_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's clicks, conversions and revenue per click day; late
    payouts and reversals go to the day of the click."""
    return attr.campaign_revenue(attributed_rows(spark, base_dir))


CAMPAIGN_REVENUE_DAILY_SQL = f"""
WITH {ATTRIBUTION_CTE}
SELECT ymd, campaign_id, count(DISTINCT click_id)::BIGINT AS clicks,
       count(DISTINCT CASE WHEN {CONVERTED} THEN click_id END)::BIGINT AS conversions,
       sum(CASE WHEN revenue > 0 THEN revenue ELSE 0.0 END) AS payouts,
       sum(CASE WHEN revenue < 0 THEN revenue ELSE 0.0 END) AS reversals
FROM attributed GROUP BY ymd, campaign_id
"""


def assisted_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publisher apps with the conversions that they prepared for others, so
    that their traffic isn't judged by last clicks alone."""
    return attr.assisted_conversions(attributed_rows(spark, base_dir))


ASSISTED_CONVERSIONS_SQL = f"""
WITH {ATTRIBUTION_CTE},
k AS (SELECT click_id, device_id, app_id, media_bundle, ts, bool_or({CONVERTED}) AS converts FROM attributed GROUP BY ALL),
assists AS (
  SELECT DISTINCT a.media_bundle, c.click_id
  FROM k a JOIN k c ON a.device_id = c.device_id AND a.app_id = c.app_id AND a.ts < c.ts AND c.ts <= a.ts + INTERVAL 360 HOUR
  WHERE c.converts AND a.media_bundle IS DISTINCT FROM c.media_bundle AND translate(a.device_id, '0-', '') <> ''
),
n AS (SELECT media_bundle, count(*) AS assisted FROM assists GROUP BY media_bundle),
t AS (SELECT media_bundle, count(*)::BIGINT AS clicks, count(*) FILTER (WHERE converts)::BIGINT AS converted FROM k GROUP BY media_bundle)
SELECT t.media_bundle, clicks, converted, coalesce(assisted, 0)::BIGINT AS assisted
FROM t LEFT JOIN n ON t.media_bundle IS NOT DISTINCT FROM n.media_bundle
"""
