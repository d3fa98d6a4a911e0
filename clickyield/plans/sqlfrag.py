"""Shared fragments of the DuckDB SQL that checks the jobs.

The check SQL states what a job returns in plain SQL over the raw tables
(registered as views under their table names); tests run it in DuckDB and
compare it with the Spark result.
"""


def half_up(expr: str, places: int) -> str:
    """Round a double half away from zero on its shortest decimal text.

    This is what Spark's ``round`` does with doubles; DuckDB's ``round`` of a
    double works in binary and differs on ties such as 1.005.
    """
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


CONVERTED = "(coalesce(install_conversion, 0) + coalesce(event_conversion, 0) > 0)"

CLICK_COLUMN_LIST = (
    "click_id, source, country, sdk_version, make, brand, model, request_id, bid_time, "
    "advertiser_network_id, advertiser_id, campaign_id, exchange_id, app_platform, app_id, inner_subid, "
    "position_id, device_id, os_version, carrier, ts, media_bundle, con_type"
)

# Attributed clicks over every click day, with a flag for real callback rows.
ATTRIBUTION_CTE = f"""
attr_c AS (SELECT DISTINCT * FROM ad_clicks WHERE source IN (2, 5)),
attr_b AS (SELECT DISTINCT * FROM ad_callbacks WHERE click_source IN (2, 5)),
attributed AS (
  SELECT {', '.join('c.' + n.strip() for n in CLICK_COLUMN_LIST.split(','))},
         b.revenue, b.install_conversion, b.event_conversion, c.ymd, c.h,
         b.ymd IS NOT NULL AS matched
  FROM attr_c c LEFT JOIN attr_b b
    ON c.click_id = b.click_id AND b.ymd >= c.ymd AND b.ymd <= c.ymd + 15
)"""

EXPORT_FIELD_NAMES = (
    CLICK_COLUMN_LIST.replace(" ", "").split(",")
    + ["revenue", "install_conversion", "event_conversion", "ymd", "h", "r"]
)
TOKEN_ZERO = ["advertiser_network_id", "advertiser_id", "app_platform", "con_type", "install_conversion",
              "event_conversion"]
TOKEN_EMPTY = ["brand", "model", "app_id", "os_version", "media_bundle"]


def _defaulted(i: int, name: str) -> str:
    v = f"f[{i + 1}]"
    if name in TOKEN_ZERO:
        return f"CASE WHEN {v} = 'null' THEN '0' ELSE {v} END AS {name}"
    if name in TOKEN_EMPTY:
        return f"CASE WHEN {v} = 'null' THEN '' ELSE {v} END AS {name}"
    return f"{v} AS {name}"


def int_text(expr: str, kind: str = "BIGINT") -> str:
    """A plain integer text cast to a number, anything else NULL."""
    return f"CASE WHEN regexp_matches({expr}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST({expr} AS {kind}) END"


def clean_text(expr: str) -> str:
    return f"replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), ',', '.')"


# Valid export lines as 29 text fields with missing-value defaults (export_kept),
# and the typed country segment extract (segment).
EXPORT_CTE = f"""
export_split AS (
  SELECT line_id, file_name,
         string_split(lower(regexp_replace(line, '^\\s+|\\s+$', '', 'g')), chr(1)) AS f
  FROM click_export
),
export_kept AS (
  SELECT line_id, {', '.join(_defaulted(i, n) for i, n in enumerate(EXPORT_FIELD_NAMES))}
  FROM export_split WHERE len(f) = 29
),
segment AS (
  SELECT line_id,
    {clean_text('country')} AS country, {clean_text('brand')} AS brand, {clean_text('model')} AS model,
    {int_text(clean_text('advertiser_network_id'))} AS advertiser_network_id,
    {int_text(clean_text('advertiser_id'))} AS advertiser_id,
    {int_text(clean_text('app_platform'), 'INTEGER')} AS app_platform,
    {clean_text('app_id')} AS app_id, {clean_text('device_id')} AS device_id,
    {clean_text('os_version')} AS os_version, {clean_text('media_bundle')} AS media_bundle,
    {int_text(clean_text('con_type'), 'INTEGER')} AS con_type,
    {int_text(clean_text('install_conversion'), 'INTEGER')} AS install_conversion,
    {int_text(clean_text('event_conversion'), 'INTEGER')} AS event_conversion,
    CAST(try_strptime({clean_text('ymd')}, '%Y%m%d') AS DATE) AS ymd,
    {int_text(clean_text('h'), 'INTEGER')} AS h
  FROM export_kept WHERE country = 'sau'
)"""

CATALOG_CTE = f"""
cat_norm AS (
  SELECT seq, coalesce(plat, 0) AS plat,
    CASE WHEN lower(app_id) IS NULL OR lower(app_id) = 'null' THEN '' ELSE lower(app_id) END AS app_id,
    CASE WHEN lower(category) IS NULL OR lower(category) = 'null' THEN '' ELSE lower(category) END AS category,
    category_id, coalesce(rating_value, 0.0) AS rating, coalesce(price, 0.0) AS price,
    {half_up('CAST(coalesce(file_size, 0) AS DOUBLE) / 1048576', 2)} AS size_mb
  FROM app_catalog
),
cat_codes AS (
  SELECT category, CAST(row_number() OVER (ORDER BY min(seq)) - 1 AS INTEGER) AS category_code
  FROM cat_norm GROUP BY category
),
cat_latest AS (
  SELECT n.plat, n.app_id, c.category_code, n.rating, n.price, n.size_mb, n.category, n.category_id
  FROM (SELECT *, row_number() OVER (PARTITION BY plat, app_id ORDER BY seq DESC) AS rn FROM cat_norm) n
  JOIN cat_codes c ON n.category = c.category WHERE rn = 1
),
rank_latest AS (
  SELECT country, app_id, rank FROM (
    SELECT coalesce(lower(country), '') AS country, coalesce(lower(app_id), '') AS app_id,
           CAST(coalesce(rank, 0) AS INTEGER) AS rank,
           row_number() OVER (PARTITION BY coalesce(lower(country), ''), coalesce(lower(app_id), '')
                              ORDER BY seq DESC) AS rn
    FROM app_ranks) WHERE rn = 1
)"""
