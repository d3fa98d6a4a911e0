"""Lookups that enrich segment clicks: store rank, app metadata, device history
and trailing statistics, and the 60-column feature table built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.schemas import STAT_DIMENSIONS, STAT_SUFFIXES

DEFAULT_RANK = 500
APP_FIELDS = ["rate", "price", "bundle", "size"]

FEATURE_COLUMNS = (
    ["convert", "app_plat", "con_type", "h"]
    + ["app_rank", "app_rate", "app_price", "app_bundle", "app_size"]
    + ["mb_rank", "mb_rate", "mb_price", "mb_bundle", "mb_size"]
    + ["did_last", "did_cnt", "did_conv_app", "did_conv_bundle"]
    + [f"{d}_{s}" for d in STAT_DIMENSIONS for s in STAT_SUFFIXES]
)
STAT_COLUMNS = [f"{d}_{s}" for d in STAT_DIMENSIONS for s in STAT_SUFFIXES]


def lookup_rank(df: DataFrame, ranks: DataFrame, roles: Sequence[tuple[str, str]], default: int = DEFAULT_RANK) -> DataFrame:
    """Add a rank column per (app column, output name), keyed by (country, app).

    ``ranks`` is one row per (country, app_id) (see ``rank_latest``), so each
    lookup keeps the row count.  A stored rank of 0 stays 0; a miss gets
    ``default``.
    """
    out = df
    for app_col, name in roles:
        r = ranks.select(
            F.col("country").alias("_rc"), F.col("app_id").alias("_ra"), F.col("rank").alias(f"_{name}")
        )
        out = out.join(r, (F.col("country") == F.col("_rc")) & (F.col(app_col) == F.col("_ra")), "left").select(
            *out.columns, F.coalesce(F.col(f"_{name}"), F.lit(default)).cast("int").alias(name)
        )
    return out


def lookup_defaults(df: DataFrame, catalog: DataFrame, roles: Sequence[tuple[str, str]]) -> DataFrame:
    """Neutral values for apps missing from the catalog: the midrange of rating
    and size over every matched lookup of all roles, price 0, and the code
    after the last category code.  One row, so it is joined by broadcast.
    """
    matched = None
    for app_col, _ in roles:
        m = df.select(F.col("app_platform").alias("plat"), F.col(app_col).alias("app_id")).join(
            catalog.select("plat", "app_id", "rating", "size_mb"), ["plat", "app_id"]
        )
        matched = m if matched is None else matched.unionByName(m)
    ranges = matched.agg(
        ((F.min("rating") + F.max("rating")) / 2).alias("_d_rate"),
        ((F.min("size_mb") + F.max("size_mb")) / 2).alias("_d_size"),
    )
    n_codes = catalog.agg(F.countDistinct("category_code").cast("int").alias("_d_bundle"))
    return ranges.crossJoin(n_codes)


def lookup_app(df: DataFrame, catalog: DataFrame, roles: Sequence[tuple[str, str]], defaults: DataFrame | None = None) -> DataFrame:
    """Add rating, price, category code and size for each app role, keyed by
    (platform, app); misses get the neutral values of ``lookup_defaults``
    (or those given, e.g. the training defaults when scoring)."""
    defaults = defaults if defaults is not None else lookup_defaults(df, catalog, roles)
    out = df.crossJoin(F.broadcast(defaults))
    base_cols = df.columns
    added: list[str] = []
    for app_col, prefix in roles:
        c = catalog.select(
            F.col("plat").alias("_cp"),
            F.col("app_id").alias("_ca"),
            F.col("rating").alias("_rate"),
            F.col("price").alias("_price"),
            F.col("category_code").alias("_bundle"),
            F.col("size_mb").alias("_size"),
        )
        j = out.join(c, (F.col("app_platform") == F.col("_cp")) & (F.col(app_col) == F.col("_ca")), "left")
        hit = F.col("_ca").isNotNull()
        new = [
            F.when(hit, F.col("_rate")).otherwise(F.col("_d_rate")).alias(f"{prefix}_rate"),
            F.when(hit, F.col("_price")).otherwise(F.lit(0.0)).alias(f"{prefix}_price"),
            F.when(hit, F.col("_bundle")).otherwise(F.col("_d_bundle")).cast("int").alias(f"{prefix}_bundle"),
            F.when(hit, F.col("_size")).otherwise(F.col("_d_size")).alias(f"{prefix}_size"),
        ]
        out = j.select(*base_cols, *added, "_d_rate", "_d_size", "_d_bundle", *new)
        added += [f"{prefix}_{f}" for f in APP_FIELDS]
    return out.select(*base_cols, *added)


def missing_keys(df: DataFrame, ranks: DataFrame, catalog: DataFrame, roles: Sequence[str] = ("app_id", "media_bundle")) -> DataFrame:
    """Distinct apps, in any role, with no rank for the row's country or no
    catalog record for the row's platform."""
    apps = None
    for role in roles:
        a = df.select("country", "app_platform", F.col(role).alias("app_id"))
        apps = a if apps is None else apps.unionByName(a)
    apps = apps.distinct()
    no_rank = apps.join(
        ranks.select("country", "app_id"), ["country", "app_id"], "left_anti"
    ).select(F.lit("rank").alias("kind"), "app_id")
    no_cat = apps.join(
        catalog.select(F.col("plat").alias("app_platform"), "app_id"), ["app_platform", "app_id"], "left_anti"
    ).select(F.lit("catalog").alias("kind"), "app_id")
    return no_rank.unionByName(no_cat).distinct()


def attach_device_history(df: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``did_last``, ``did_cnt`` and two flags from the device's history on
    the row's day: it converted on this app, or on an app of this app's
    category.  A device without history gets (7, 0, 0, 0).

    The category flag compares category codes.  The converted apps of a
    device are reduced to their set of codes per platform first, a set
    bounded by the number of categories, so no row is multiplied by a
    device's app list.
    """
    conv = history.select("ymd", "device_id", F.explode("conv_apps").alias("app_id"))
    codes = (
        conv.join(catalog.select("plat", "app_id", "category_code"), "app_id")
        .groupBy("ymd", "device_id", "plat")
        .agg(F.collect_set("category_code").alias("_codes"))
    )
    h = history.select("ymd", "device_id", "did_last", "did_cnt", F.col("conv_apps").alias("_apps"))
    j = df.join(h, ["ymd", "device_id"], "left").join(
        codes.withColumnRenamed("plat", "app_platform"), ["ymd", "device_id", "app_platform"], "left"
    )
    return j.select(
        *df.columns,
        F.coalesce("did_last", F.lit(7)).cast("int").alias("did_last"),
        F.coalesce("did_cnt", F.lit(0)).cast("int").alias("did_cnt"),
        F.coalesce(F.array_contains("_apps", F.col("app_id")), F.lit(False)).cast("int").alias("did_conv_app"),
        F.coalesce(F.array_contains("_codes", F.col("app_bundle")), F.lit(False)).cast("int").alias("did_conv_bundle"),
    )


def attach_trailing_stats(df: DataFrame, stats: DataFrame, dims: Sequence[str] = STAT_DIMENSIONS) -> DataFrame:
    """Add the six trailing statistics of each dimension value on the row's
    day; a value with no history gets six zeros.

    One join per dimension against that dimension's slice of the statistics,
    an aggregated table whose size follows the dimension's cardinality;
    adaptive execution broadcasts it when it is small.
    """
    out = df
    for d in dims:
        s = stats.where(F.col("dim") == d).select(
            F.col("ymd").alias("_sy"),
            F.col("value").alias("_sv"),
            *[F.col(x).alias(f"_{x}") for x in STAT_SUFFIXES],
        )
        j = out.join(s, (F.col("ymd") == F.col("_sy")) & (F.col(d).cast("string") == F.col("_sv")), "left")
        zero = {"req": F.lit(0).cast("long"), "conv": F.lit(0).cast("long")}
        out = j.select(
            *out.columns,
            *[F.coalesce(F.col(f"_{x}"), zero.get(x, F.lit(0.0))).alias(f"{d}_{x}") for x in STAT_SUFFIXES],
        )
    return out
