"""Jobs over the attributed-click text export, the catalog and the ranks.

The export is validated and split into fields, the country segment is
extracted, and the segment and export are profiled.  Catalog and rank
snapshots are cleaned to one latest record per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyield.operators import cleaning, profiling
from clickyield.operators.numbering import with_positions
from clickyield.operators.segment import converted, segment_extract as extract_segment
from clickyield.plans.sqlfrag import CATALOG_CTE, EXPORT_CTE, EXPORT_FIELD_NAMES
from clickyield.schemas import APP_CATALOG, AD_CLICKS, EXPORT_FIELDS, SEGMENT_FIELDS
from clickyield.session import materialize, scratch_path
from clickyield.sources import sinks
from clickyield.sources.export_text import fill_null_tokens, line_counts, read_delimited, strip_ws
from clickyield.sources.tables import read_table

PART_LINES = 10240


def export_fields(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid export lines as 29 text fields, and the dropped lines."""
    return read_delimited(read_table(spark, base_dir, "click_export"))


def export_with_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid export lines with missing-value tokens replaced by their defaults."""
    kept, _ = export_fields(spark, base_dir)
    return fill_null_tokens(kept)


def segment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed country segment of the export, written once as a stage table
    so the profiles and features built on it do not re-parse the export."""
    kept, _ = export_fields(spark, base_dir)
    return materialize(extract_segment(kept), "segment")


# ---------------------------------------------------------------------------
# Validation and extract


def export_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, kept and dropped per export file; dropped lines are
    quarantined with their id and field count."""
    lines = read_table(spark, base_dir, "click_export")
    _, bad = read_delimited(lines)
    bad.write.mode("overwrite").parquet(scratch_path(spark, "quarantine"))
    return line_counts(lines)


EXPORT_LINE_VALIDATION_SQL = f"""
WITH {EXPORT_CTE}
SELECT file_name, count(*)::BIGINT AS lines_read,
       sum(CASE WHEN len(f) = 29 THEN 1 ELSE 0 END)::BIGINT AS lines_kept,
       sum(CASE WHEN len(f) = 29 THEN 0 ELSE 1 END)::BIGINT AS lines_bad
FROM export_split GROUP BY file_name
"""

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("advertiser_network_id", T.LongType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("app_platform", T.IntegerType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("os_version", T.StringType()),
        T.StructField("media_bundle", T.StringType()),
        T.StructField("con_type", T.IntegerType()),
        T.StructField("install_conversion", T.IntegerType()),
        T.StructField("event_conversion", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
    ]
)


def write_segment_csv(segment: DataFrame, path: str) -> None:
    """Headerless comma-separated extract, one folder per day."""
    sinks.write_csv(segment.hint("rebalance", "ymd"), path, by=["ymd"])


def read_segment_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SEGMENT_SCHEMA.fields + [T.StructField("ymd", T.DateType())])
    df = spark.read.schema(schema).option("header", "false").option("lineSep", "\n").csv(path)
    # Text fields of the extract are never NULL; CSV reads an empty field as NULL.
    text = {"country", "brand", "model", "app_id", "device_id", "os_version", "media_bundle"}
    return df.select(
        "line_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in SEGMENT_FIELDS]
    )


def segment_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saudi traffic from the valid export lines: 15 cleaned, typed fields,
    written as one CSV folder per day and read back."""
    path = scratch_path(spark, "segment")
    write_segment_csv(segment_rows(spark, base_dir), path)
    return read_segment_csv(spark, path)


SEGMENT_EXTRACT_SQL = f"WITH {EXPORT_CTE} SELECT * FROM segment"


def segment_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices of the segment."""
    return profiling.distinct_keys(segment_rows(spark, base_dir), "device_id")


SEGMENT_DEVICES_SQL = f"WITH {EXPORT_CTE} SELECT DISTINCT device_id FROM segment"


# ---------------------------------------------------------------------------
# Export profiles


def _export_label() -> F.Column:
    from clickyield.operators.segment import to_number

    return (
        F.coalesce(to_number(F.col("install_conversion"), "int"), F.lit(0))
        + F.coalesce(to_number(F.col("event_conversion"), "int"), F.lit(0))
    ) > 0


def value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and conversions per value of every export column, for each
    column's first 100 values plus the empty string."""
    df = export_with_defaults(spark, base_dir)
    return profiling.profile_values(df, EXPORT_FIELDS, "line_id", _export_label(), cap=100)


_EXPORT_CONV = (
    "(coalesce(CASE WHEN regexp_matches(install_conversion, '^\\s*[+-]?[0-9]+\\s*$') "
    "THEN TRY_CAST(install_conversion AS INTEGER) END, 0) + "
    "coalesce(CASE WHEN regexp_matches(event_conversion, '^\\s*[+-]?[0-9]+\\s*$') "
    "THEN TRY_CAST(event_conversion AS INTEGER) END, 0) > 0)"
)

_EXPORT_LONG = f"""
export_long AS (
  SELECT line_id, conv, u.column_name, u.value FROM (
    SELECT *, {_EXPORT_CONV} AS conv FROM export_kept) k,
  LATERAL (SELECT unnest([{', '.join(f"'{n}'" for n in EXPORT_FIELD_NAMES)}]) AS column_name,
                  unnest([{', '.join(EXPORT_FIELD_NAMES)}]) AS value) u
)"""

VALUE_PROFILE_SQL = f"""
WITH {EXPORT_CTE}, {_EXPORT_LONG},
g AS (
  SELECT column_name, value, count(*)::BIGINT AS rows, sum(CASE WHEN conv THEN 1 ELSE 0 END)::BIGINT AS conversions,
         min(line_id) AS first_line
  FROM export_long GROUP BY column_name, value
),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_line, value) AS rn FROM g)
SELECT column_name, value, rows, conversions, CAST(rn - 1 AS INTEGER) AS first_pos
FROM r WHERE rn <= 100 OR value = ''
"""


def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of every export column, saturating at 1,000."""
    return profiling.profile_cardinality(export_with_defaults(spark, base_dir), EXPORT_FIELDS, cap=1000)


COLUMN_CARDINALITY_SQL = f"""
WITH {EXPORT_CTE}, {_EXPORT_LONG}
SELECT column_name, least(count(DISTINCT value), 1000)::BIGINT AS distinct
FROM export_long GROUP BY column_name
"""


def column_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every click column."""
    clicks = read_table(spark, base_dir, "ad_clicks")
    return profiling.approx_cardinality(clicks, [f.name for f in AD_CLICKS.fields])


def bundle_device_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and estimated distinct devices per publisher app and day."""
    clicks = read_table(spark, base_dir, "ad_clicks").dropDuplicates(["click_id"])
    return profiling.group_reach_approx(clicks, ["media_bundle", "ymd"], "device_id")


def text_file_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut the raw export into parts of at most 10,240 lines in line order,
    one text file per part, each line written once and unchanged."""
    lines = read_table(spark, base_dir, "click_export").select("line_id", "line")
    numbered = with_positions(lines, ["line_id"], name="pos")
    parts = numbered.select("line_id", F.floor(F.col("pos") / PART_LINES).cast("int").alias("part"), "line")
    sinks.write_text_parts(parts, scratch_path(spark, "export_parts"), "part", "line_id")
    return parts


TEXT_FILE_SPLIT_SQL = f"""
SELECT line_id, CAST(floor((row_number() OVER (ORDER BY line_id) - 1) / {PART_LINES}) AS INTEGER) AS part, line
FROM click_export
"""


# ---------------------------------------------------------------------------
# Segment profiles


def advertiser_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment rows per advertised app, ad network and advertiser."""
    return (
        segment_rows(spark, base_dir)
        .groupBy("app_id", "advertiser_network_id", "advertiser_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


ADVERTISER_COUNTS_SQL = f"""
WITH {EXPORT_CTE}
SELECT app_id, advertiser_network_id, advertiser_id, count(*)::BIGINT AS rows
FROM segment GROUP BY app_id, advertiser_network_id, advertiser_id
"""


def device_first_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform, brand, model and OS version of each device's first segment row."""
    return profiling.first_row_by(
        segment_rows(spark, base_dir), "device_id", "line_id", ["app_platform", "brand", "model", "os_version"]
    )


DEVICE_FIRST_PROFILE_SQL = f"""
WITH {EXPORT_CTE}
SELECT device_id, app_platform, brand, model, os_version FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY line_id) AS rn FROM segment) WHERE rn = 1
"""


def device_day_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and day: converted apps and clicks per publisher app."""
    return profiling.device_day_summary(segment_rows(spark, base_dir), converted())


DEVICE_DAY_SUMMARY_SQL = f"""
WITH {EXPORT_CTE},
b AS (
  SELECT device_id, ymd, media_bundle, count(*)::BIGINT AS n,
         list(DISTINCT app_id) FILTER (WHERE coalesce(install_conversion, 0) + coalesce(event_conversion, 0) > 0) AS apps
  FROM segment GROUP BY device_id, ymd, media_bundle
)
SELECT device_id, ymd,
       coalesce(list_sort(list_distinct(flatten(list(apps)))), []) AS conv_apps,
       map_from_entries(list(struct_pack(k := media_bundle, v := n))) AS bundle_clicks
FROM b GROUP BY device_id, ymd
"""


def traffic_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, conversions, distinct devices and class balance of the segment."""
    return profiling.traffic_totals(segment_rows(spark, base_dir), converted())


TRAFFIC_TOTALS_SQL = f"""
WITH {EXPORT_CTE}
SELECT count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN coalesce(install_conversion, 0) + coalesce(event_conversion, 0) > 0 THEN 1 ELSE 0 END), 0)::BIGINT AS conversions,
       count(DISTINCT device_id)::BIGINT AS devices,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         sum(CASE WHEN coalesce(install_conversion, 0) + coalesce(event_conversion, 0) > 0 THEN 1 ELSE 0 END) / count(*) END AS positive_share
FROM segment
"""


def dense_device_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-based device ids in order of first appearance in the segment."""
    return profiling.dense_ids(segment_rows(spark, base_dir), "device_id", "line_id")


DENSE_DEVICE_IDS_SQL = f"""
WITH {EXPORT_CTE}
SELECT device_id, (row_number() OVER (ORDER BY min(line_id)) - 1)::BIGINT AS idx FROM segment GROUP BY device_id
"""


# ---------------------------------------------------------------------------
# Catalog and ranks


def catalog_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned latest catalog record per platform and app."""
    return cleaning.catalog_latest(read_table(spark, base_dir, "app_catalog"))


CATALOG_LATEST_SQL = f"""
WITH {CATALOG_CTE}
SELECT plat, app_id, category_code, rating, price, size_mb FROM cat_latest
"""


def rank_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest store rank per country and app."""
    return cleaning.rank_latest(read_table(spark, base_dir, "app_ranks"))


RANK_LATEST_SQL = f"WITH {CATALOG_CTE} SELECT country, app_id, rank FROM rank_latest"


def catalog_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the catalog into the warehouse as a typed table, replacing the old copy."""
    source = read_table(spark, base_dir, "app_catalog")
    target = scratch_path(spark, "app_catalog_snapshot")
    sinks.replace_table(source.select([F.col(f.name).cast(f.dataType) for f in APP_CATALOG.fields]), target)
    return sinks.read_back(spark, target, APP_CATALOG)


CATALOG_SNAPSHOT_SQL = "SELECT seq, plat, app_id, category, category_id, rating_value, price, file_size FROM app_catalog"


def catalog_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest catalog apps counted by platform, by category, and by both."""
    latest = cleaning.catalog_latest(read_table(spark, base_dir, "app_catalog"), keep_category_id=True)
    return profiling.catalog_breakdown(latest)


CATALOG_BREAKDOWN_SQL = f"""
WITH {CATALOG_CTE}
SELECT 'plat' AS level, plat, NULL::INTEGER AS category_id, NULL::VARCHAR AS category, count(*)::BIGINT AS apps
FROM cat_latest GROUP BY plat
UNION ALL
SELECT 'category', NULL::INTEGER, category_id, category, count(*)::BIGINT FROM cat_latest GROUP BY category_id, category
UNION ALL
SELECT 'plat_category', plat, category_id, category, count(*)::BIGINT FROM cat_latest GROUP BY plat, category_id, category
"""


def reciprocal_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 / rank per rank record, a missing or zero rank counting as 200."""
    return cleaning.reciprocal_rank(read_table(spark, base_dir, "app_ranks"))


RECIPROCAL_RANK_SQL = "SELECT seq, 1.0 / coalesce(nullif(rank, 0), 200) AS rr FROM app_ranks"
