"""The 30-feature compact vector and its sparse text form.

Compact layout (index: feature, encoder):

    0       app_plat                     0/1 flag
    1-4     con_type 0, 2, 6, other      one-hot
    5-16    two-hour bucket of h         one-hot
    17      app_rank                     rank score
    18      app_rate                     midrange scaling
    19      app_price                    0/1 flag
    20      app_size                     midrange scaling
    21-23   did_last, did_cnt, did_conv_app   0/1 flags
    24-29   conv_r_f of brand, model, advertiser, app, OS version and
            publisher app, rounded to 5 places

The publisher-app and category fields and the ad-network statistics are
masked out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.encoders import (
    CONNECTION_TYPES,
    HOUR_SLOTS,
    binarize,
    hour_slot,
    index_with_other,
    midrange_scale,
    one_hot,
    rank_score,
)

COMPACT_WIDTH = 30
ONE_HOT_SLOTS = range(1, 17)
COMPACT_RATES = ["brand", "model", "advertiser_id", "app_id", "os_version", "media_bundle"]


def _as_double(c: Column) -> Column:
    return c.cast("double")


def compact_vector(features: DataFrame, ranges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(line_id, ymd, label, f)`` with ``f`` the 30 doubles of the compact layout, and the columns of ``keep``.

    ``ranges`` holds the 'rate' and 'size' rows of the feature ranges; they
    are one row after pivoting and joined by broadcast.
    """
    r = ranges.where(F.col("feature").isin("rate", "size")).agg(
        F.max(F.when(F.col("feature") == "rate", F.col("min_value"))).alias("_rate_lo"),
        F.max(F.when(F.col("feature") == "rate", F.col("max_value"))).alias("_rate_hi"),
        F.max(F.when(F.col("feature") == "size", F.col("min_value"))).alias("_size_lo"),
        F.max(F.when(F.col("feature") == "size", F.col("max_value"))).alias("_size_hi"),
    )
    df = features.crossJoin(F.broadcast(r))
    parts = [
        F.array(_as_double(binarize("app_plat"))),
        one_hot(index_with_other("con_type", CONNECTION_TYPES), len(CONNECTION_TYPES) + 1),
        one_hot(hour_slot("h"), HOUR_SLOTS),
        F.array(
            rank_score("app_rank"),
            midrange_scale("app_rate", F.col("_rate_lo"), F.col("_rate_hi")),
            _as_double(binarize("app_price")),
            midrange_scale("app_size", F.col("_size_lo"), F.col("_size_hi")),
            _as_double(binarize("did_last")),
            _as_double(binarize("did_cnt")),
            _as_double(binarize("did_conv_app")),
        ),
        F.array(*[F.round(F.col(f"{d}_conv_r_f"), 5) for d in COMPACT_RATES]),
    ]
    return df.select("line_id", "ymd", F.col("convert").alias("label"), F.concat(*parts).alias("f"), *keep)


def decimal_text(v: Column) -> Column:
    """Shortest plain decimal text of a double: no exponent, no trailing '.0'."""
    dec = v.cast("string").cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def sparse_lines(rows: DataFrame, width: int = COMPACT_WIDTH, keep: Sequence[str] = ()) -> DataFrame:
    """``label i:v ...`` with zero-based indices; zero one-hot entries are
    omitted and zero scalars kept.  Columns of ``keep`` stay beside the line."""
    one_hot_idx = F.array(*[F.lit(i) for i in ONE_HOT_SLOTS])
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(
            ~(F.array_contains(one_hot_idx, i) & (F.element_at("f", i + 1) == 0.0)),
            F.concat(i.cast("string"), F.lit(":"), decimal_text(F.element_at("f", i + 1))),
        ),
    )
    body = F.array_join(entries, " ")
    return rows.select(
        "line_id", F.concat_ws(" ", F.col("label").cast("string"), body).alias("line"), *keep
    )


def parse_sparse_lines(lines: DataFrame, width: int = COMPACT_WIDTH) -> DataFrame:
    """Read ``label i:v ...`` back into a label and a dense vector of ``width``."""
    tokens = F.split(F.regexp_replace(F.col("line"), r"^ +| +$", ""), " +")
    pairs = F.transform(
        F.slice(tokens, 2, width + 1),
        lambda t: F.struct(
            F.split(t, ":")[0].cast("int").alias("k"), F.split(t, ":")[1].cast("double").alias("v")
        ),
    )
    parsed = lines.select("line_id", tokens[0].cast("int").alias("label"), F.map_from_entries(pairs).alias("_m"))
    return parsed.select(
        "line_id",
        "label",
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0))).alias(
            "f"
        ),
    )
