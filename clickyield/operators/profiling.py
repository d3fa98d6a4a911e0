"""Profiles of the export, the segment and the catalog: value counts,
cardinalities, breakdowns, per-device summaries and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.numbering import with_positions
from clickyield.session import materialize


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(column_name, value)`` with every value cast to text."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    ).alias("p")
    return df.select(*keep, pairs).select(*keep, "p.column_name", "p.value")


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def profile_values(
    df: DataFrame,
    cols: Sequence[str],
    seq: str,
    label: Column,
    cap: int = 100,
    always: str = "",
) -> DataFrame:
    """Rows and conversions per value of each column, for each column's first
    ``cap`` values in ``seq`` order plus the value ``always`` wherever it occurs.

    ``first_pos`` is the value's zero-based order of first appearance.  The
    ``row_number() <= cap`` filter lets Spark keep only the top rows of each
    column in every partition before the shuffle, so a column with billions
    of distinct values never lands whole in one task.
    """
    long = unpivot_text(df.withColumn("_conv", label.cast("long")), cols, keep=[seq, "_conv"])
    # Three branches read the per-value counts; writing them once avoids three
    # aggregations of the unpivoted input (column pruning makes the branches
    # differ, so Spark cannot reuse one exchange for all of them).
    per_value = materialize(
        long.groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("_conv").alias("conversions"),
            F.min(seq).alias("_first"),
        ),
        "value_counts",
    )
    w = Window.partitionBy("column_name").orderBy("_first", "value")
    top = per_value.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
    top = top.select("column_name", "value", "rows", "conversions", (F.col("_rn") - 1).cast("int").alias("first_pos"))
    # The always-listed value: its position is the number of values seen before it.
    pinned = per_value.where(F.col("value") == always).alias("e")
    before = (
        per_value.alias("v")
        .join(F.broadcast(pinned.select("column_name", F.col("_first").alias("_e_first"))), "column_name")
        .where(F.col("_first") < F.col("_e_first"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("_before"))
    )
    late = (
        pinned.join(before, "column_name", "left")
        .select(
            "column_name",
            "value",
            "rows",
            "conversions",
            F.coalesce(F.col("_before"), F.lit(0)).cast("int").alias("first_pos"),
        )
        .where(F.col("first_pos") >= cap)
    )
    return top.unionByName(late)


def profile_cardinality(df: DataFrame, cols: Sequence[str], cap: int = 1000) -> DataFrame:
    """Distinct values per column, saturating at ``cap``.

    Sketches find the columns whose cardinality is well above the cap.  Only
    the values of the others are compared, so a column of unique values is
    never shuffled.
    """
    # A sketch is off by 0.8 % as a rule, so a fifth above the cap is beyond doubt.
    estimates = _estimates(df, cols)
    few = [c for c in cols if estimates[c] < 1.2 * cap]
    spark = df.sparkSession
    full = spark.createDataFrame([(c, cap) for c in cols if c not in few], "column_name string, distinct long")
    if not few:
        return full
    counted = unpivot_text(df, few).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    names = spark.createDataFrame([(c,) for c in few], "column_name string")
    counts = F.least(F.coalesce("_n", F.lit(0)), F.lit(cap)).cast("long").alias("distinct")
    return full.unionByName(names.join(counted, "column_name", "left").select("column_name", counts))


def _estimates(df: DataFrame, cols: Sequence[str], lg_k: int = 14) -> dict[str, int]:
    """Estimated distinct non-NULL values per column; one number each reaches the driver."""
    return df.select(*[hll_estimate(F.col(c).cast("string"), lg_k).alias(c) for c in cols]).first().asDict()


def hll_estimate(col: Column, lg_k: int = 14) -> Column:
    """HyperLogLog sketch estimate; ``lg_k=14`` gives a relative standard error
    near 0.8 %.  The sketch is one binary buffer per group, so many columns or
    groups aggregate without a wide generated buffer."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_cardinality(df: DataFrame, cols: Sequence[str], lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Distinct non-NULL values per column, estimated by HyperLogLog in one pass.

    Columns whose estimate is under ``exact_below`` are recounted exactly;
    their values are few, so the partial aggregate keeps that shuffle small.
    Only one estimate per column reaches the driver.
    """
    est = _estimates(df, cols, lg_k)
    small = [c for c in cols if est[c] < exact_below]
    rows = [(c, int(est[c])) for c in cols]
    spark = df.sparkSession
    estimates = spark.createDataFrame(rows, "column_name string, distinct_estimate bigint")
    if not small:
        return estimates
    exact = (
        unpivot_text(df, small)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return estimates.join(exact, "column_name", "left").select(
        "column_name", F.coalesce("_exact", "distinct_estimate").cast("long").alias("distinct_estimate")
    )


def group_reach_approx(
    df: DataFrame, keys: Sequence[str], item: str, lg_k: int = 14, exact_below: int = 200
) -> DataFrame:
    """Rows and estimated distinct non-NULL ``item`` per group.

    Groups with a small estimate are recounted exactly from their own rows
    only (a semi-join on the small groups), so small groups are exact while
    large groups cost one HyperLogLog sketch each.
    """
    est = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clicks"), hll_estimate(F.col(item), lg_k).alias("_est")
    )
    small = est.where(F.col("_est") < exact_below).select(*keys)
    cond = [df[k].eqNullSafe(small[k]) for k in keys]
    exact = (
        df.join(small, cond, "left_semi")
        .where(F.col(item).isNotNull())
        .select(*keys, item)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    cond2 = [est[k].eqNullSafe(exact[k]) for k in keys]
    return est.join(exact, cond2, "left").select(
        *[est[k] for k in keys],
        est["clicks"],
        F.coalesce(exact["_exact"], est["_est"]).cast("long").alias("devices_estimate"),
    )


def first_row_by(df: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """Columns of each key's row with the smallest ``seq`` (one partial aggregate)."""
    first = F.min_by(F.struct(*cols), F.col(seq)).alias("_f")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_f.{c}").alias(c) for c in cols])


def device_day_summary(df: DataFrame, label: Column) -> DataFrame:
    """Per (device, day): sorted converted apps and click counts per publisher app.

    Clicks are first counted per (device, day, bundle) and the bundle counts
    are then folded into a map, so no raw rows are collected into a group.
    """
    per_bundle = df.groupBy("device_id", "ymd", "media_bundle").agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set(F.when(label, F.col("app_id"))).alias("_apps"),
    )
    return per_bundle.groupBy("device_id", "ymd").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_apps")))).alias("conv_apps"),
        F.map_from_entries(
            F.collect_list(F.struct(F.coalesce("media_bundle", F.lit("")), F.col("_n")))
        ).alias("bundle_clicks"),
    )


def traffic_totals(df: DataFrame, label: Column) -> DataFrame:
    """Requests, conversions, distinct devices and positive share in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(label.cast("long")), F.lit(0)).cast("long").alias("conversions"),
        F.countDistinct("device_id").alias("devices"),
    ).withColumn("positive_share", F.try_divide(F.col("conversions").cast("double"), F.col("requests")))


def dense_ids(df: DataFrame, key: str, seq: str, name: str = "idx") -> DataFrame:
    """Zero-based ids in order of first appearance, numbered without one big task."""
    first = df.groupBy(key).agg(F.min(seq).alias("_first"))
    return with_positions(first, ["_first", key], name=name).select(key, name)


def catalog_breakdown(latest: DataFrame) -> DataFrame:
    """App counts by platform, by category, and by both, in one aggregate.

    ``grouping_id`` tells the levels apart, so a NULL category is its own
    group and never mistaken for a rolled-up one.
    """
    cols = ["plat", "category_id", "category"]
    levels = {3: "plat", 4: "category", 0: "plat_category"}
    counted = latest.groupingSets([["plat"], ["category_id", "category"], cols], *cols).agg(
        F.count(F.lit(1)).alias("apps"), F.grouping_id(*cols).alias("_gid")
    )
    level = F.when(F.col("_gid") == 3, "plat").when(F.col("_gid") == 4, "category").otherwise("plat_category")
    return counted.select(level.alias("level"), *cols, "apps")
