"""Cleaning of the app catalog and the store ranks: defaults, latest record
per key, size in megabytes and a dense category code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.operators.numbering import with_positions

MEGABYTE = 1048576


def latest_by_key(df: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """The row with the highest ``seq`` per key, as one partial aggregate
    (no sort of whole groups)."""
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.col(seq)).alias("_l")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in others])


def text_or_empty(col: Column, token: str | None = "null") -> Column:
    """Lower-cased text, with NULL (and the missing-value token) as ''."""
    low = F.lower(col)
    cond = low.isNull() if token is None else (low.isNull() | (low == token))
    return F.when(cond, F.lit("")).otherwise(low)


def megabytes(bytes_col: Column, places: int = 2) -> Column:
    return F.round(bytes_col / F.lit(MEGABYTE), places)


def normalise_catalog(catalog: DataFrame) -> DataFrame:
    """Lower-cased text with '' for missing, 0 for missing numbers, size in MB."""
    return catalog.select(
        "seq",
        F.coalesce("plat", F.lit(0)).alias("plat"),
        text_or_empty(F.col("app_id")).alias("app_id"),
        text_or_empty(F.col("category")).alias("category"),
        "category_id",
        F.coalesce("rating_value", F.lit(0.0)).alias("rating"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        megabytes(F.coalesce("file_size", F.lit(0)).cast("double")).alias("size_mb"),
    )


def category_codes(normalised: DataFrame) -> DataFrame:
    """Zero-based code per category text in order of its first ``seq``."""
    first = normalised.groupBy("category").agg(F.min("seq").alias("_first"))
    return with_positions(first, ["_first", "category"], name="category_code").select(
        "category", F.col("category_code").cast("int").alias("category_code")
    )


def catalog_latest(catalog: DataFrame, keep_category_id: bool = False) -> DataFrame:
    """One cleaned row per (platform, app) from its latest record.

    The category code is built over every record, superseded ones included.
    The code table has one row per category text, a small bounded table.
    """
    norm = normalise_catalog(catalog)
    codes = category_codes(norm)
    latest = latest_by_key(norm, ["plat", "app_id"])
    cols = ["plat", "app_id", "category_code", "rating", "price", "size_mb"]
    if keep_category_id:
        cols += ["category", "category_id"]
    return latest.join(F.broadcast(codes), "category", "left").select(*cols)


def rank_latest(ranks: DataFrame) -> DataFrame:
    """Latest rank per (country, app), text lower-cased, NULL rank as 0."""
    norm = ranks.select(
        "seq",
        text_or_empty(F.col("country"), token=None).alias("country"),
        text_or_empty(F.col("app_id"), token=None).alias("app_id"),
        F.coalesce("rank", F.lit(0)).cast("int").alias("rank"),
    )
    return latest_by_key(norm, ["country", "app_id"]).select("country", "app_id", "rank")


def reciprocal_rank(ranks: DataFrame, default: int = 200) -> DataFrame:
    """1 / rank per rank record, a missing or zero rank counting as ``default``."""
    r = F.coalesce(F.nullif(F.col("rank"), F.lit(0)), F.lit(default))
    return ranks.select("seq", (F.lit(1.0) / r).alias("rr"))
