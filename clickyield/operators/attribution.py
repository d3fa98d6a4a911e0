"""Crediting conversion callbacks to ad clicks, and the counts built on it.

Callbacks arrive up to ``horizon`` days after their click, so a click day is
only final once that many days have passed; the daily job recomputes the
latest ``horizon + 1`` click days.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.numbering import Key, with_positions
from clickyield.schemas import CLICK_COLUMNS
from clickyield.session import materialize

ATTRIBUTED_SOURCES = (2, 5)
HORIZON_DAYS = 15
CALLBACK_FIELDS = ["revenue", "install_conversion", "event_conversion"]
ATTRIBUTED_COLUMNS = CLICK_COLUMNS + CALLBACK_FIELDS + ["ymd", "h"]
SUMMARY_DIMENSIONS = ["media_bundle", "model", "app_id"]


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click.

    Rows that share a ``click_id`` are exact copies, so a full-row distinct
    keeps one per click.  Partitioning on ``click_id`` first lets the
    distinct run as a hash aggregate inside that exchange and leaves the
    clicks partitioned for the callback join, so clicks shuffle once.
    """
    return clicks.repartition("click_id").dropDuplicates(["click_id"])


def distinct_callbacks(callbacks: DataFrame) -> DataFrame:
    """Resent exact copies of a callback count once.

    Partitioning on ``click_id`` first lets the full-row distinct and the
    join with the clicks share one exchange.
    """
    return callbacks.repartition("click_id").distinct()


def conversion_value(install: Column | str = "install_conversion", event: Column | str = "event_conversion") -> Column:
    """Install plus event flags, each NULL taken as 0 (can be 2)."""
    install = F.col(install) if isinstance(install, str) else install
    event = F.col(event) if isinstance(event, str) else event
    return (F.coalesce(install, F.lit(0)) + F.coalesce(event, F.lit(0))).cast("int")


def label_conversions(df: DataFrame, binary: bool = True, name: str = "convert") -> DataFrame:
    """Add the conversion label: 1 when any conversion flag is set, or the raw sum."""
    value = conversion_value()
    return df.withColumn(name, (value > 0).cast("int") if binary else value)


def filter_sources(df: DataFrame, col: str, sources: Iterable[int] = ATTRIBUTED_SOURCES) -> DataFrame:
    return df.where(F.col(col).isin(list(sources)))


def attribute_conversions(
    clicks: DataFrame,
    callbacks: DataFrame,
    horizon: int = HORIZON_DAYS,
    sources: Sequence[int] = ATTRIBUTED_SOURCES,
    collapse: bool = False,
    keep_match_flag: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Left-join clicks of the attributed sources to their callbacks.

    A callback counts when it has an attributed source and its day lies in
    ``[click day, click day + horizon]``.  A click with several callbacks
    gives several rows; ``collapse=True`` sums them into one.  Unmatched
    clicks keep one row with NULL callback fields.  With ``keep_match_flag``
    a ``matched`` column tells real callback rows from NULL fill.  ``extra``
    adds ``lag`` (days from click to callback) or ``callback_key`` (a hash of
    the whole callback row); neither goes with ``collapse``.
    """
    c = distinct_clicks(filter_sources(clicks, "source", sources)).alias("c")
    b = distinct_callbacks(filter_sources(callbacks, "click_source", sources)).select(
        "click_id",
        F.col("ymd").alias("cb_ymd"),
        *CALLBACK_FIELDS,
        F.xxhash64(*callbacks.columns).alias("callback_key"),
    ).alias("b")
    cond = (
        (F.col("c.click_id") == F.col("b.click_id"))
        & (F.col("b.cb_ymd") >= F.col("c.ymd"))
        & (F.col("b.cb_ymd") <= F.date_add(F.col("c.ymd"), horizon))
    )
    joined = c.join(b, cond, "left").select(
        *[F.col(f"c.{n}") for n in CLICK_COLUMNS],
        *[F.col(f"b.{n}") for n in CALLBACK_FIELDS],
        F.col("c.ymd"),
        F.col("c.h"),
        F.col("b.cb_ymd").isNotNull().alias("matched"),
        F.datediff("b.cb_ymd", "c.ymd").alias("lag"),
        F.col("b.callback_key"),
    )
    if collapse:
        joined = joined.groupBy(*CLICK_COLUMNS, "ymd", "h").agg(
            F.sum("revenue").alias("revenue"),
            F.sum("install_conversion").cast("int").alias("install_conversion"),
            F.sum("event_conversion").cast("int").alias("event_conversion"),
            F.max("matched").alias("matched"),
        ).select(*ATTRIBUTED_COLUMNS, "matched")
    return joined.select(*ATTRIBUTED_COLUMNS, *(["matched"] if keep_match_flag else []), *extra)


def conversion_counts(attributed: DataFrame, dims: Sequence[str] = SUMMARY_DIMENSIONS) -> DataFrame:
    """Attributed and converted rows per (dim, value), for several dims in one scan.

    Counts rows, not distinct clicks: a click with two callbacks counts twice.
    The unpivot feeds one partial aggregate, so a hot value is combined
    map-side before the shuffle.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value")) for d in dims])
    ).alias("p")
    return (
        attributed.select(pairs, (conversion_value() > 0).cast("long").alias("conv"))
        .groupBy(F.col("p.dim").alias("dim"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("click_cnt"), F.sum("conv").alias("convert_cnt"))
    )


def conversion_delays(pairs: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Converting rows per advertised app at every ``lag`` from 0 to ``horizon``,
    and the share of the app's conversions that had arrived by then.

    One aggregate counts all lags of an app, so a hot app is combined before
    the shuffle and lags without a conversion still get their row.
    """
    per_app = pairs.where(conversion_value() > 0).groupBy("app_id").agg(
        F.array(*[F.count_if(F.col("lag") == i) for i in range(horizon + 1)]).alias("_counts")
    )

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)

    by_lag = per_app.select("app_id", "_counts", F.posexplode("_counts").alias("lag", "conversions"))
    arrived = total(F.slice("_counts", F.lit(1), F.col("lag") + 1))
    return by_lag.select("app_id", "lag", "conversions", (arrived / total(F.col("_counts"))).alias("share"))


def campaign_revenue(attributed: DataFrame) -> DataFrame:
    """Clicks, converted clicks, payouts and reversals per click day and campaign.

    Rows are first folded per click, which the attribution join has already
    brought together, so a click with several callbacks counts once.
    """
    revenue = F.coalesce("revenue", F.lit(0.0))
    per_click = attributed.groupBy("click_id", "ymd", "campaign_id").agg(
        F.max((conversion_value() > 0).cast("long")).alias("_converted"),
        F.sum(F.greatest(revenue, F.lit(0.0))).alias("_in"),
        F.sum(F.least(revenue, F.lit(0.0))).alias("_out"),
    )
    return per_click.groupBy("ymd", "campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum("_converted").alias("conversions"),
        F.sum("_in").alias("payouts"),
        F.sum("_out").alias("reversals"),
    )


def publisher_totals(attributed: DataFrame) -> DataFrame:
    """Attributed rows, converted rows and their rate per publisher app."""
    return attributed.groupBy("media_bundle").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum((conversion_value() > 0).cast("long")).alias("conversions"),
    ).withColumn("rate", F.round(F.col("conversions") / F.col("clicks"), 6))


def publisher_leaderboard(attributed: DataFrame) -> DataFrame:
    """Publisher apps ranked by attributed conversions, then rate, then name."""
    # The numbering reads its input three times; stored totals keep that from repeating the join.
    ranked = with_positions(
        materialize(publisher_totals(attributed), "publisher_totals"),
        [Key("conversions", False), Key("rate", False), Key("media_bundle", True, nulls_last=True)],
        name="pos",
    )
    return ranked.select(
        "media_bundle", "clicks", "conversions", "rate", (F.col("pos") + 1).cast("int").alias("rank")
    )


def assisted_conversions(attributed: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """``media_bundle, clicks, converted, assisted`` per publisher app.

    A click assists the conversions of other publisher apps that the same device
    makes for the same advertised app up to ``days`` times 24 hours later;
    ``assisted`` counts each conversion once per publisher app.  Clicks without
    a time, an advertised app or a real device id (NULL, empty, or only zeros
    and hyphens) take no part in that.

    No click meets another.  With the running number of other apps'
    conversions known at each click and at the end of its period, a click adds what
    comes until its period ends or the publisher app's next click takes over.
    """
    clicks = attributed.groupBy("click_id", "device_id", "app_id", "media_bundle", F.unix_micros("ts").alias("at")).agg(
        F.max((conversion_value() > 0).cast("long")).alias("converts")
    )
    clicks = materialize(clicks, "clicks")
    journey, own = ["device_id", "app_id"], ["device_id", "app_id", "media_bundle"]
    named = clicks.where("translate(device_id, '0-', '') != '' and app_id is not null and at is not null")
    moments = named.groupBy(*own, "at").agg(F.sum("converts").alias("converts"))
    period = days * 24 * 3600 * 1_000_000
    ends = F.array(
        F.struct(F.col("at").alias("time"), F.col("converts").alias("n"), F.lit(False).alias("over")),
        F.struct((F.col("at") + period).alias("time"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("over")),
    )
    times = moments.select(*own, "at", F.explode(ends).alias("e")).select(*own, "at", "e.*")

    def until(keys: Sequence[str]) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow))

    counted = times.select(*own, "at", "over", (until(journey) - until(own)).alias("others"))
    periods = counted.groupBy(*own, "at").agg(
        F.max(F.when(~F.col("over"), F.col("others"))).alias("before"), F.max(F.when(F.col("over"), F.col("others"))).alias("after")
    )
    following = F.lead("before").over(Window.partitionBy(*own).orderBy("at"))
    assisted = periods.select("media_bundle", (F.least("after", following) - F.col("before")).alias("assisted"))
    none = F.lit(0).cast("long")
    parts = clicks.select("media_bundle", F.lit(1).cast("long").alias("clicks"), F.col("converts").alias("converted"), none.alias("assisted"))
    parts = parts.unionByName(assisted.select("media_bundle", none.alias("clicks"), none.alias("converted"), "assisted"))
    return parts.groupBy("media_bundle").agg(*[F.sum(c).alias(c) for c in ("clicks", "converted", "assisted")])


def unattributed_callbacks(
    clicks: DataFrame,
    callbacks: DataFrame,
    horizon: int = HORIZON_DAYS,
    sources: Sequence[int] = ATTRIBUTED_SOURCES,
) -> DataFrame:
    """Every distinct callback that attribution cannot credit, with the reason."""
    c = distinct_clicks(clicks).select("click_id", F.col("source").alias("c_source"), F.col("ymd").alias("c_ymd"))
    b = distinct_callbacks(callbacks)
    j = b.join(c, "click_id", "left")
    days = F.datediff(F.col("ymd"), F.col("c_ymd"))
    src_ok = F.coalesce(F.col("c_source").isin(list(sources)), F.lit(False)) & F.coalesce(
        F.col("click_source").isin(list(sources)), F.lit(False)
    )
    reason = (
        F.when(F.col("c_ymd").isNull(), F.lit("no_click"))
        .when(~src_ok, F.lit("filtered_source"))
        .when(days < 0, F.lit("too_early"))
        .when(days > horizon, F.lit("too_late"))
    )
    return (
        j.select(
            "click_id", "click_source", "active_time", "revenue", "ymd", reason.alias("reason"), days.alias("days")
        )
        .where(F.col("reason").isNotNull())
    )


def repeated_callback_clicks(attributed_with_flag: DataFrame) -> DataFrame:
    """Clicks credited with two or more callbacks, with their totals."""
    return (
        attributed_with_flag.where("matched")
        .groupBy("click_id")
        .agg(
            F.count(F.lit(1)).alias("callbacks"),
            F.sum(F.coalesce("install_conversion", F.lit(0))).cast("long").alias("installs"),
            F.sum(F.coalesce("event_conversion", F.lit(0))).cast("long").alias("events"),
            F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
        )
        .where(F.col("callbacks") >= 2)
    )
