"""The country segment extract of the attributed-click export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.schemas import SEGMENT_FIELDS
from clickyield.sources.export_text import clean_value, fill_null_tokens

SEGMENT_COUNTRY = "sau"

LONG_FIELDS = ["advertiser_network_id", "advertiser_id"]
INT_FIELDS = ["app_platform", "con_type", "install_conversion", "event_conversion", "h"]
TEXT_FIELDS = ["country", "brand", "model", "app_id", "device_id", "os_version", "media_bundle"]


def to_number(col: Column, kind: str) -> Column:
    """Cast text to a number; anything that is not a plain integer is NULL."""
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), col.try_cast(kind))


def segment_extract(kept: DataFrame, country: str = SEGMENT_COUNTRY) -> DataFrame:
    """Keep one country's lines and the 15 extract fields, cleaned and typed.

    ``kept`` holds the valid export lines as text fields (already stripped
    and lower-cased).  Missing-value tokens get their defaults, each value is
    stripped and its commas become dots, and numbers and the day are parsed.
    """
    filled = fill_null_tokens(kept.select("line_id", *SEGMENT_FIELDS)).where(F.col("country") == country)
    cols = [F.col("line_id")]
    for name in SEGMENT_FIELDS:
        v = clean_value(F.col(name))
        if name in LONG_FIELDS:
            v = to_number(v, "bigint")
        elif name in INT_FIELDS:
            v = to_number(v, "int")
        elif name == "ymd":
            v = F.try_to_date(v, "yyyyMMdd")
        cols.append(v.alias(name))
    return filled.select(*cols)


def converted(df_install: str = "install_conversion", df_event: str = "event_conversion") -> Column:
    """A row converts when install plus event flags (NULL as 0) are above 0."""
    return (F.coalesce(F.col(df_install), F.lit(0)) + F.coalesce(F.col(df_event), F.lit(0))) > 0
