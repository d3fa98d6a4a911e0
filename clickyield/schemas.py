"""Declared schemas of the raw tables and of the attributed-click export.

Reading with a declared schema means a drifted file fails loudly at the scan
instead of silently changing a type further down a job.
"""

from pyspark.sql import types as T

CLICK_FIELDS = [
    ("click_id", T.StringType()),
    ("source", T.IntegerType()),
    ("country", T.StringType()),
    ("sdk_version", T.StringType()),
    ("make", T.StringType()),
    ("brand", T.StringType()),
    ("model", T.StringType()),
    ("request_id", T.StringType()),
    ("bid_time", T.StringType()),
    ("advertiser_network_id", T.LongType()),
    ("advertiser_id", T.LongType()),
    ("campaign_id", T.StringType()),
    ("exchange_id", T.StringType()),
    ("app_platform", T.IntegerType()),
    ("app_id", T.StringType()),
    ("inner_subid", T.StringType()),
    ("position_id", T.StringType()),
    ("device_id", T.StringType()),
    ("os_version", T.StringType()),
    ("carrier", T.StringType()),
    ("ts", T.TimestampType()),
    ("media_bundle", T.StringType()),
    ("con_type", T.IntegerType()),
]

# The 23 click columns that attribution passes through, in table order.
CLICK_COLUMNS = [name for name, _ in CLICK_FIELDS]

AD_CLICKS = T.StructType(
    [T.StructField(n, t) for n, t in CLICK_FIELDS]
    + [T.StructField("ymd", T.DateType()), T.StructField("h", T.IntegerType())]
)

AD_CALLBACKS = T.StructType(
    [
        T.StructField("click_id", T.StringType()),
        T.StructField("click_source", T.IntegerType()),
        T.StructField("click_time", T.TimestampType()),
        T.StructField("active_time", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("media_bundle", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("install_conversion", T.IntegerType()),
        T.StructField("event_conversion", T.IntegerType()),
        T.StructField("ymd", T.DateType()),
        T.StructField("h", T.IntegerType()),
    ]
)

APP_CATALOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("plat", T.IntegerType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("rating_value", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("file_size", T.LongType()),
    ]
)

APP_RANKS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

DEVICE_ACTIVITY = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("media_bundle", T.StringType()),
        T.StructField("cnt", T.DoubleType()),
        T.StructField("ymd", T.DateType()),
    ]
)

CLICK_EXPORT = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

NUMERIC_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)

TABLES = {
    "ad_clicks": AD_CLICKS,
    "ad_callbacks": AD_CALLBACKS,
    "app_catalog": APP_CATALOG,
    "app_ranks": APP_RANKS,
    "device_activity": DEVICE_ACTIVITY,
    "click_export": CLICK_EXPORT,
    "numeric_rows": NUMERIC_ROWS,
}

# The 29 fields of one attributed-click export line, in line order:
# the 23 click fields, then revenue, the two conversion flags, day, hour and a
# random number.
EXPORT_FIELDS = CLICK_COLUMNS + [
    "revenue",
    "install_conversion",
    "event_conversion",
    "ymd",
    "h",
    "r",
]

# The 15 fields of the country segment extract, in extract order.
SEGMENT_FIELDS = [
    "country",
    "brand",
    "model",
    "advertiser_network_id",
    "advertiser_id",
    "app_platform",
    "app_id",
    "device_id",
    "os_version",
    "media_bundle",
    "con_type",
    "install_conversion",
    "event_conversion",
    "ymd",
    "h",
]

# Missing-value token defaults of the export: these fields turn the token
# into '0', these into the empty string.
TOKEN_TO_ZERO = [
    "advertiser_network_id",
    "advertiser_id",
    "app_platform",
    "con_type",
    "install_conversion",
    "event_conversion",
]
TOKEN_TO_EMPTY = ["brand", "model", "app_id", "os_version", "media_bundle"]

# The seven dimensions that carry daily and trailing statistics, in feature order.
STAT_DIMENSIONS = [
    "brand",
    "model",
    "advertiser_network_id",
    "advertiser_id",
    "app_id",
    "os_version",
    "media_bundle",
]

# Per dimension, the six trailing statistics in feature order.
STAT_SUFFIXES = ["req", "conv", "conv_r", "req_f", "conv_f", "conv_r_f"]
