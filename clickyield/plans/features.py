"""Feature jobs of the file pipeline: trailing statistics, device histories,
lookups, the 60-column click feature table, its encoders, splits and the
sparse training files, and evaluation of scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.encoders import (
    CONNECTION_TYPES,
    HOUR_SLOTS,
    binarize,
    hour_slot,
    index_with_other,
    magnitude_bucket,
    midrange_scale,
    one_hot,
    rank_score as rank_score_expr,
)
from clickyield.operators import cleaning, encoding, enrichment, evaluation, history, sampling
from clickyield.operators.segment import converted
from clickyield.plans.file_jobs import segment_rows
from clickyield.plans.sqlfrag import CATALOG_CTE, EXPORT_CTE, half_up
from clickyield.schemas import STAT_DIMENSIONS
from clickyield.session import materialize, scratch_path
from clickyield.sources import sinks
from clickyield.sources.tables import read_table

RANK_ROLES = [("app_id", "app_rank"), ("media_bundle", "mb_rank")]
APP_ROLES = [("app_id", "app"), ("media_bundle", "mb")]
SCORE_THRESHOLD = 0.8


def catalog_and_ranks(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest catalog (with codes), latest ranks, and the one-row count of category codes."""
    raw = read_table(spark, base_dir, "app_catalog")
    catalog = cleaning.catalog_latest(raw)
    ranks = cleaning.rank_latest(read_table(spark, base_dir, "app_ranks"))
    n_codes = cleaning.normalise_catalog(raw).agg(F.countDistinct("category").cast("int").alias("_d_bundle"))
    return catalog, ranks, n_codes


def app_defaults(segment: DataFrame, catalog: DataFrame, n_codes: DataFrame) -> DataFrame:
    ranges = enrichment.lookup_defaults(segment, catalog, APP_ROLES).drop("_d_bundle")
    return ranges.crossJoin(n_codes)


# ---------------------------------------------------------------------------
# Trailing statistics and device history


def trailing_dimension_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing five-day requests, conversions and rates per dimension value,
    plain and decayed, for the two latest segment days."""
    seg = segment_rows(spark, base_dir)
    targets = history.latest_days(seg, 2)
    daily = history.daily_dimension_counts(seg, STAT_DIMENSIONS, converted())
    return history.trailing_stats(daily, targets)


_SEG_CONV = "(coalesce(install_conversion, 0) + coalesce(event_conversion, 0) > 0)"

TRAILING_CTE = f"""
targets AS (SELECT DISTINCT ymd FROM segment ORDER BY ymd DESC LIMIT 2),
seg_long AS (
  SELECT s.ymd, s.conv, u.dim, u.value FROM (SELECT *, {_SEG_CONV} AS conv FROM segment) s,
  LATERAL (SELECT unnest([{', '.join(f"'{d}'" for d in STAT_DIMENSIONS)}]) AS dim,
                  unnest([{', '.join(f'CAST({d} AS VARCHAR)' for d in STAT_DIMENSIONS)}]) AS value) u
),
dim_daily AS (
  SELECT dim, value, ymd, count(*) AS req, sum(CASE WHEN conv THEN 1 ELSE 0 END) AS conv
  FROM seg_long GROUP BY dim, value, ymd
),
dim_lagged AS (
  SELECT d.*, CAST(date_diff('day', d.ymd, t.ymd) AS INTEGER) AS lag, t.ymd AS target
  FROM dim_daily d JOIN targets t ON d.ymd BETWEEN t.ymd - 5 AND t.ymd - 1
),
dim_sums AS (
  SELECT target AS ymd, dim, value, sum(req)::BIGINT AS req, sum(conv)::BIGINT AS conv,
    {half_up('sum(req * CAST(list_extract([1.4, 1.0, 0.76, 0.616, 0.5296], lag) AS DOUBLE))', 5)} AS req_f,
    {half_up('sum(conv * CAST(list_extract([1.4, 1.0, 0.76, 0.616, 0.5296], lag) AS DOUBLE))', 5)} AS conv_f
  FROM dim_lagged GROUP BY target, dim, value
),
stats AS (
  SELECT ymd, dim, value, req, conv, {half_up('conv / req', 6)} AS conv_r, req_f, conv_f,
         {half_up('conv_f / req_f', 6)} AS conv_r_f
  FROM dim_sums
)"""

TRAILING_DIMENSION_STATS_SQL = f"WITH {EXPORT_CTE}, {TRAILING_CTE} SELECT * FROM stats"


def device_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, active days, converted apps and decayed publisher-app affinity
    of each device for the two latest segment days."""
    seg = segment_rows(spark, base_dir)
    return history.device_history(seg, history.latest_days(seg, 2), converted())


HISTORY_CTE = f"""
dh_daily AS (SELECT device_id, ymd, media_bundle, count(*) AS c FROM segment GROUP BY ALL),
dh_lag AS (
  SELECT d.*, t.ymd AS target FROM dh_daily d JOIN targets t ON d.ymd BETWEEN t.ymd - 5 AND t.ymd - 1
),
dh_dev AS (
  SELECT target, device_id, max(ymd) AS last_day, count(DISTINCT ymd) AS did_cnt FROM dh_lag GROUP BY ALL
),
dh_first AS (SELECT target, device_id, media_bundle, min(ymd) AS first_day FROM dh_lag GROUP BY ALL),
dh_score AS (
  SELECT l.target, l.device_id, l.media_bundle,
         sum(CASE WHEN l.ymd = f.first_day THEN 1.0 ELSE 0.4 END * l.c
             * pow(0.6, date_diff('day', l.ymd, v.last_day))) AS s
  FROM dh_lag l JOIN dh_first f USING (target, device_id, media_bundle) JOIN dh_dev v USING (target, device_id)
  GROUP BY ALL
),
dh_apps AS (
  SELECT t.ymd AS target, s.device_id, list_sort(list(DISTINCT s.app_id)) AS conv_apps
  FROM segment s JOIN targets t ON s.ymd BETWEEN t.ymd - 5 AND t.ymd - 1
  WHERE {_SEG_CONV} GROUP BY ALL
),
dh_framed AS (
  SELECT v.target AS ymd, v.device_id, CAST(date_diff('day', v.last_day, v.target) AS INTEGER) AS did_last,
         CAST(v.did_cnt AS INTEGER) AS did_cnt, coalesce(a.conv_apps, []) AS conv_apps,
         map_from_entries(list(struct_pack(k := sc.media_bundle,
           v := {half_up('sc.s * pow(0.4, date_diff(' + "'day'" + ', v.last_day, v.target) - 1)', 5)}))) AS bundle_scores
  FROM dh_dev v JOIN dh_score sc USING (target, device_id)
  LEFT JOIN dh_apps a USING (target, device_id)
  GROUP BY v.target, v.device_id, v.last_day, v.did_cnt, a.conv_apps
),
history AS (
  SELECT * FROM dh_framed
  UNION ALL
  SELECT DISTINCT s.ymd, s.device_id, 7, 0, []::VARCHAR[], MAP {{}}::MAP(VARCHAR, DOUBLE)
  FROM segment s JOIN targets t ON s.ymd = t.ymd
  WHERE NOT EXISTS (SELECT 1 FROM dh_framed f WHERE f.ymd = s.ymd AND f.device_id = s.device_id)
)"""

DEVICE_HISTORY_SQL = f"WITH {EXPORT_CTE}, targets AS (SELECT DISTINCT ymd FROM segment ORDER BY ymd DESC LIMIT 2), {HISTORY_CTE} SELECT * FROM history"


# ---------------------------------------------------------------------------
# Lookups


def rank_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rank of the advertised and the publisher app of every segment click."""
    seg = segment_rows(spark, base_dir)
    ranks = cleaning.rank_latest(read_table(spark, base_dir, "app_ranks"))
    return enrichment.lookup_rank(seg, ranks, RANK_ROLES).select("line_id", "app_rank", "mb_rank")


LOOKUP_CTE = f"""
app_defaults AS (
  SELECT (min(rating) + max(rating)) / 2 AS d_rate, (min(size_mb) + max(size_mb)) / 2 AS d_size,
         (SELECT CAST(count(*) AS INTEGER) FROM cat_codes) AS d_bundle
  FROM (SELECT c.rating, c.size_mb FROM segment s JOIN cat_latest c ON c.plat = s.app_platform AND c.app_id = s.app_id
        UNION ALL
        SELECT c.rating, c.size_mb FROM segment s JOIN cat_latest c ON c.plat = s.app_platform AND c.app_id = s.media_bundle)
),
looked AS (
  SELECT s.*,
    CAST(coalesce(ra.rank, 500) AS INTEGER) AS app_rank, CAST(coalesce(rm.rank, 500) AS INTEGER) AS mb_rank,
    CASE WHEN ca.app_id IS NULL THEN d.d_rate ELSE ca.rating END AS app_rate,
    CASE WHEN ca.app_id IS NULL THEN 0.0 ELSE ca.price END AS app_price,
    CAST(CASE WHEN ca.app_id IS NULL THEN d.d_bundle ELSE ca.category_code END AS INTEGER) AS app_bundle,
    CASE WHEN ca.app_id IS NULL THEN d.d_size ELSE ca.size_mb END AS app_size,
    CASE WHEN cm.app_id IS NULL THEN d.d_rate ELSE cm.rating END AS mb_rate,
    CASE WHEN cm.app_id IS NULL THEN 0.0 ELSE cm.price END AS mb_price,
    CAST(CASE WHEN cm.app_id IS NULL THEN d.d_bundle ELSE cm.category_code END AS INTEGER) AS mb_bundle,
    CASE WHEN cm.app_id IS NULL THEN d.d_size ELSE cm.size_mb END AS mb_size
  FROM segment s CROSS JOIN app_defaults d
  LEFT JOIN rank_latest ra ON ra.country = s.country AND ra.app_id = s.app_id
  LEFT JOIN rank_latest rm ON rm.country = s.country AND rm.app_id = s.media_bundle
  LEFT JOIN cat_latest ca ON ca.plat = s.app_platform AND ca.app_id = s.app_id
  LEFT JOIN cat_latest cm ON cm.plat = s.app_platform AND cm.app_id = s.media_bundle
)"""

RANK_LOOKUP_SQL = f"WITH {EXPORT_CTE}, {CATALOG_CTE}, {LOOKUP_CTE} SELECT line_id, app_rank, mb_rank FROM looked"


def app_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating, price, category code and size of the advertised and publisher
    app of every segment click, with neutral defaults for unknown apps."""
    seg = segment_rows(spark, base_dir)
    catalog, _, n_codes = catalog_and_ranks(spark, base_dir)
    looked = enrichment.lookup_app(seg, catalog, APP_ROLES, app_defaults(seg, catalog, n_codes))
    return looked.select(
        "line_id", *[f"{p}_{f}" for p in ("app", "mb") for f in enrichment.APP_FIELDS]
    )


APP_LOOKUP_SQL = f"""WITH {EXPORT_CTE}, {CATALOG_CTE}, {LOOKUP_CTE}
SELECT line_id, app_rate, app_price, app_bundle, app_size, mb_rate, mb_price, mb_bundle, mb_size FROM looked"""


def missing_lookup_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apps of either role with no rank for the click's country or no catalog
    record for the click's platform."""
    seg = segment_rows(spark, base_dir)
    catalog, ranks, _ = catalog_and_ranks(spark, base_dir)
    return enrichment.missing_keys(seg, ranks, catalog)


MISSING_LOOKUP_KEYS_SQL = f"""WITH {EXPORT_CTE}, {CATALOG_CTE},
apps AS (SELECT country, app_platform, app_id FROM segment UNION SELECT country, app_platform, media_bundle FROM segment)
SELECT DISTINCT 'rank' AS kind, a.app_id FROM apps a
WHERE NOT EXISTS (SELECT 1 FROM rank_latest r WHERE r.country = a.country AND r.app_id = a.app_id)
UNION
SELECT DISTINCT 'catalog', a.app_id FROM apps a
WHERE NOT EXISTS (SELECT 1 FROM cat_latest c WHERE c.plat = a.app_platform AND c.app_id = a.app_id)
"""


# ---------------------------------------------------------------------------
# The click feature table


def build_feature_table(
    segment: DataFrame,
    catalog: DataFrame,
    ranks: DataFrame,
    n_codes: DataFrame,
    targets=None,
    rows: DataFrame | None = None,
    defaults: DataFrame | None = None,
) -> DataFrame:
    """One row per click on a target day: ``line_id``, ``ymd`` and the 60
    features (label, click fields, app and publisher-app lookups, device
    history and the 42 trailing statistics).

    Statistics and histories come from ``segment``; by default the rows are
    the segment's own clicks on the two latest days.  For scoring, ``rows``
    are candidate clicks and ``defaults`` the training lookup defaults.
    """
    label = converted()
    if rows is None:
        targets = targets or history.latest_days(segment, 2)
        rows = segment.where(F.col("ymd").isin(*[F.lit(t).cast("date") for t in targets]))
    else:
        targets = targets or [r[0] for r in rows.select("ymd").distinct().collect()]
    stats = history.trailing_stats(history.daily_dimension_counts(segment, STAT_DIMENSIONS, label), targets)
    hist = history.device_history(segment, targets, label)
    rows = enrichment.lookup_rank(rows, ranks, RANK_ROLES)
    rows = enrichment.lookup_app(rows, catalog, APP_ROLES, defaults if defaults is not None else app_defaults(segment, catalog, n_codes))
    rows = enrichment.attach_device_history(rows, hist, catalog)
    rows = enrichment.attach_trailing_stats(rows, stats)
    rows = rows.withColumn("convert", label.cast("int")).withColumnRenamed("app_platform", "app_plat")
    return rows.select("line_id", "ymd", *enrichment.FEATURE_COLUMNS)


def build_scoring_table(candidates: DataFrame, segment: DataFrame, catalog: DataFrame, ranks: DataFrame, defaults: DataFrame) -> DataFrame:
    """Feature rows for unlabelled candidate clicks (the 13 click fields plus
    an id): label 0, device history and statistics from ``segment`` on each
    candidate's day, and the lookup ``defaults`` that training stored."""
    rows = candidates.withColumn("install_conversion", F.lit(0)).withColumn("event_conversion", F.lit(0))
    return build_feature_table(segment, catalog, ranks, None, rows=rows, defaults=defaults)


def click_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 60-column feature row of every segment click on the two latest days."""
    return features_and_defaults(spark, base_dir)[0]


def features_and_defaults(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The click feature table, and the values that apps missing from the catalog have in it (one row)."""
    seg = segment_rows(spark, base_dir)
    catalog, ranks, n_codes = catalog_and_ranks(spark, base_dir)
    defaults = materialize(app_defaults(seg, catalog, n_codes), "lookup-defaults")
    return materialize(build_feature_table(seg, catalog, ranks, n_codes, defaults=defaults), "click_features"), defaults


def scoring_feature_table(spark: SparkSession, base_dir: str, defaults: DataFrame | None = None) -> DataFrame:
    """The feature rows of the clicks on the two latest days, built as for clicks whose outcome isn't known yet.

    They equal those of ``click_feature_table`` but for the label, which is 0.  ``defaults``
    are those that a training run stored; without them they are taken from the segment.
    """
    seg = segment_rows(spark, base_dir)
    catalog, ranks, n_codes = catalog_and_ranks(spark, base_dir)
    days = history.latest_days(seg, 2)
    candidates = seg.where(F.col("ymd").isin(days)).drop("install_conversion", "event_conversion")
    return build_scoring_table(candidates, seg, catalog, ranks, app_defaults(seg, catalog, n_codes) if defaults is None else defaults)


def _stat_join(d: str) -> str:
    return (
        f"LEFT JOIN stats st_{d} ON st_{d}.ymd = l.ymd AND st_{d}.dim = '{d}' "
        f"AND st_{d}.value = CAST(l.{d} AS VARCHAR)"
    )


def _stat_cols(d: str) -> str:
    cols = []
    for s in ["req", "conv"]:
        cols.append(f"coalesce(st_{d}.{s}, 0)::BIGINT AS {d}_{s}")
    for s in ["conv_r", "req_f", "conv_f", "conv_r_f"]:
        cols.append(f"coalesce(st_{d}.{s}, 0.0) AS {d}_{s}")
    return ", ".join(cols)


FEATURE_CTE = f"""
{TRAILING_CTE}, {HISTORY_CTE}, {LOOKUP_CTE},
conv_codes AS (
  SELECT h.ymd, h.device_id, c.plat, list(DISTINCT c.category_code) AS codes
  FROM (SELECT ymd, device_id, unnest(conv_apps) AS app_id FROM history) h
  JOIN cat_latest c ON c.app_id = h.app_id GROUP BY ALL
),
features AS (
  SELECT l.line_id, l.ymd, CAST({_SEG_CONV} AS INTEGER) AS convert, l.app_platform AS app_plat, l.con_type, l.h,
    l.app_rank, l.app_rate, l.app_price, l.app_bundle, l.app_size,
    l.mb_rank, l.mb_rate, l.mb_price, l.mb_bundle, l.mb_size,
    CAST(coalesce(hi.did_last, 7) AS INTEGER) AS did_last, CAST(coalesce(hi.did_cnt, 0) AS INTEGER) AS did_cnt,
    CAST(coalesce(list_contains(hi.conv_apps, l.app_id), false) AS INTEGER) AS did_conv_app,
    CAST(coalesce(list_contains(cc.codes, l.app_bundle), false) AS INTEGER) AS did_conv_bundle,
    {', '.join(_stat_cols(d) for d in STAT_DIMENSIONS)}
  FROM looked l
  LEFT JOIN history hi ON hi.ymd = l.ymd AND hi.device_id = l.device_id
  LEFT JOIN conv_codes cc ON cc.ymd = l.ymd AND cc.device_id = l.device_id AND cc.plat = l.app_platform
  {' '.join(_stat_join(d) for d in STAT_DIMENSIONS)}
  WHERE l.ymd IN (SELECT ymd FROM targets)
)"""

FEATURE_WITH = f"WITH {EXPORT_CTE}, {CATALOG_CTE}, {FEATURE_CTE}"
CLICK_FEATURE_TABLE_SQL = f"{FEATURE_WITH} SELECT * FROM features"
SCORING_FEATURE_TABLE_SQL = f"{FEATURE_WITH} SELECT * REPLACE (0 AS convert) FROM features"


def feature_ranges_of(features: DataFrame) -> DataFrame:
    """Minimum and maximum of each scaled feature: rating and size pooled over
    both app roles, and each trailing statistic, in one aggregate."""
    pooled = {"rate": ("app_rate", "mb_rate"), "size": ("app_size", "mb_size")}
    aggs = []
    for name, (a, b) in pooled.items():
        aggs += [F.least(F.min(a), F.min(b)).alias(f"{name}__min"), F.greatest(F.max(a), F.max(b)).alias(f"{name}__max")]
    for c in enrichment.STAT_COLUMNS:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    one = features.agg(*aggs)
    names = list(pooled) + enrichment.STAT_COLUMNS
    long = F.explode(
        F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"{n}__min").alias("min_value"), F.col(f"{n}__max").alias("max_value")) for n in names])
    ).alias("r")
    return one.select(long).select("r.feature", "r.min_value", "r.max_value")


def feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature ranges over the click feature table."""
    return feature_ranges_of(click_feature_table(spark, base_dir))


RANGES_CTE = "ranges AS (" + " UNION ALL ".join(
    ["SELECT 'rate' AS feature, least(min(app_rate), min(mb_rate)) AS min_value, greatest(max(app_rate), max(mb_rate)) AS max_value FROM features",
     "SELECT 'size', least(min(app_size), min(mb_size)), greatest(max(app_size), max(mb_size)) FROM features"]
    + [f"SELECT '{c}', CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE) FROM features" for c in enrichment.STAT_COLUMNS]
) + ")"

FEATURE_RANGES_SQL = f"{FEATURE_WITH}, {RANGES_CTE} SELECT * FROM ranges"


# ---------------------------------------------------------------------------
# Splits, capping and encoders over the feature table


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """'test' for the latest day's feature rows, 'train' for earlier days."""
    return sampling.temporal_split(click_feature_table(spark, base_dir)).select("line_id", "ymd", "split")


SPLIT_CTE = "split AS (SELECT *, CASE WHEN ymd = (SELECT max(ymd) FROM features) THEN 'test' ELSE 'train' END AS split FROM features)"
TEMPORAL_SPLIT_SQL = f"{FEATURE_WITH}, {SPLIT_CTE} SELECT line_id, ymd, split FROM split"


def negative_capping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every positive and at most 50 negatives per positive (in line order)
    per training day; test rows stay whole."""
    split = sampling.temporal_split(click_feature_table(spark, base_dir))
    return sampling.cap_negatives(split).select("line_id", "ymd", "convert", "split")


CAPPED_CTE = """capped AS (
  SELECT line_id, ymd, convert, split FROM (
    SELECT s.*, row_number() OVER (PARTITION BY ymd, convert ORDER BY line_id) AS rn,
           count(*) FILTER (WHERE convert = 1) OVER (PARTITION BY ymd) AS pos
    FROM split s)
  WHERE split = 'test' OR convert = 1 OR rn <= 50 * pos
)"""
NEGATIVE_CAPPING_SQL = f"{FEATURE_WITH}, {SPLIT_CTE}, {CAPPED_CTE} SELECT * FROM capped"


DRIFT_FEATURES = [c for c in enrichment.FEATURE_COLUMNS if c != "convert"]
CODE_FEATURES = ["app_plat", "con_type", "app_bundle", "mb_bundle"]


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feature's distribution moved from the training days to the
    next day, to look at before a model's scores there are trusted."""
    return evaluation.feature_drift(sampling.temporal_split(click_feature_table(spark, base_dir)), DRIFT_FEATURES, CODE_FEATURES)


FEATURE_DRIFT_SQL = f"""{FEATURE_WITH}, {SPLIT_CTE},
names AS (SELECT unnest({DRIFT_FEATURES}) AS feature),
long AS (
  SELECT split, unnest({DRIFT_FEATURES}) AS feature, unnest([{', '.join(f'CAST({c} AS DOUBLE)' for c in DRIFT_FEATURES)}]) AS value FROM split),
counts AS (
  SELECT feature, value, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
  FROM long WHERE value IS NOT NULL GROUP BY feature, value),
totals AS (
  SELECT feature, count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
         avg(value) FILTER (WHERE split = 'train') AS train_mean, avg(value) FILTER (WHERE split = 'test') AS test_mean
  FROM long WHERE value IS NOT NULL GROUP BY feature),
shares AS (
  SELECT feature, a / nullif(train_rows, 0) AS a, b / nullif(test_rows, 0) AS b,
         sum(a) OVER w / nullif(train_rows, 0) AS up_to_a, sum(b) OVER w / nullif(test_rows, 0) AS up_to_b
  FROM counts JOIN totals USING (feature) WINDOW w AS (PARTITION BY feature ORDER BY value)),
moved AS (SELECT feature, sum(abs(a - b)) / 2 AS by_code, max(abs(up_to_a - up_to_b)) AS by_value FROM shares GROUP BY feature)
SELECT feature, coalesce(train_rows, 0)::BIGINT AS train_rows, coalesce(test_rows, 0)::BIGINT AS test_rows, train_mean, test_mean,
       CASE WHEN list_contains({CODE_FEATURES}, feature) THEN by_code ELSE by_value END AS distance
FROM names LEFT JOIN totals USING (feature) LEFT JOIN moved USING (feature)"""


def hour_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-hour slot of the click hour and its 12-slot one-hot."""
    f = click_feature_table(spark, base_dir)
    return f.select("line_id", hour_slot("h").alias("slot"), one_hot(hour_slot("h"), HOUR_SLOTS).alias("one_hot"))


HOUR_BUCKETS_SQL = f"""{FEATURE_WITH}
SELECT line_id, CAST(floor(h / 2) AS INTEGER) AS slot,
       list_transform(range(12), lambda i: CASE WHEN i = floor(h / 2) THEN 1.0 ELSE 0.0 END) AS one_hot FROM features"""


def connection_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connection type slot over the known types 0, 2 and 6 plus 'other'."""
    f = click_feature_table(spark, base_dir)
    slot = index_with_other("con_type", CONNECTION_TYPES)
    return f.select("line_id", slot.alias("slot"), one_hot(slot, len(CONNECTION_TYPES) + 1).alias("one_hot"))


CONNECTION_ONE_HOT_SQL = f"""{FEATURE_WITH},
c AS (SELECT line_id, CAST(CASE WHEN con_type = 0 THEN 0 WHEN con_type = 2 THEN 1 WHEN con_type = 6 THEN 2 ELSE 3 END AS INTEGER) AS slot FROM features)
SELECT line_id, slot, list_transform(range(4), lambda i: CASE WHEN i = slot THEN 1.0 ELSE 0.0 END) AS one_hot FROM c"""


def rank_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score in (0, 1] of the advertised app's store rank."""
    return click_feature_table(spark, base_dir).select("line_id", rank_score_expr("app_rank").alias("rank_score"))


_RANK_SCORE = half_up("(1.0 / (1.0 + exp(-((100 - app_rank) / 50.0)))) / (1.0 / (1.0 + exp(-2.0)))", 5)
RANK_SCORE_SQL = f"{FEATURE_WITH} SELECT line_id, {_RANK_SCORE} AS rank_score FROM features"


def midrange_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """App rating and size scaled onto [-1, 1] by the feature ranges."""
    f = click_feature_table(spark, base_dir)
    r = feature_ranges_of(f).where(F.col("feature").isin("rate", "size")).agg(
        *[
            F.max(F.when(F.col("feature") == n, F.col(b))).alias(f"_{n}_{b}")
            for n in ("rate", "size")
            for b in ("min_value", "max_value")
        ]
    )
    j = f.crossJoin(F.broadcast(r))
    return j.select(
        "line_id",
        midrange_scale("app_rate", F.col("_rate_min_value"), F.col("_rate_max_value")).alias("rate_scaled"),
        midrange_scale("app_size", F.col("_size_min_value"), F.col("_size_max_value")).alias("size_scaled"),
    )


def _midrange_sql(x: str, name: str) -> str:
    lo = f"(SELECT min_value FROM ranges WHERE feature = '{name}')"
    hi = f"(SELECT max_value FROM ranges WHERE feature = '{name}')"
    return f"CASE WHEN {hi} = {lo} THEN 0.0 ELSE {half_up(f'({x} - ({hi} + {lo}) / 2) / ({hi} - {lo}) * 2', 5)} END"


MIDRANGE_SCALING_SQL = f"""{FEATURE_WITH}, {RANGES_CTE}
SELECT line_id, {_midrange_sql('app_rate', 'rate')} AS rate_scaled, {_midrange_sql('app_size', 'size')} AS size_scaled
FROM features"""


def magnitude_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magnitude bucket of the model's trailing request count, with the
    one-hot width shared by every row."""
    f = click_feature_table(spark, base_dir).select("line_id", magnitude_bucket("model_req").alias("bucket"))
    width = f.agg((F.max("bucket") + 1).cast("int").alias("width"))
    return f.crossJoin(F.broadcast(width))


MAGNITUDE_BUCKETS_SQL = f"""{FEATURE_WITH},
b AS (
  SELECT line_id, CAST(
    (CASE WHEN floor(model_req) >= 10 THEN length(CAST(CAST(floor(model_req) AS BIGINT) AS VARCHAR)) - 1 ELSE 0 END) * 2
    + floor(floor(model_req) / (pow(10, CASE WHEN floor(model_req) >= 10
        THEN length(CAST(CAST(floor(model_req) AS BIGINT) AS VARCHAR)) - 1 ELSE 0 END) * 5)) AS INTEGER) AS bucket
  FROM features)
SELECT line_id, bucket, CAST((SELECT max(bucket) FROM b) + 1 AS INTEGER) AS width FROM b"""


def binarize_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 flags of platform, price and device-history fields."""
    f = click_feature_table(spark, base_dir)
    cols = ["app_plat", "app_price", "did_last", "did_cnt", "did_conv_app"]
    return f.select("line_id", *[binarize(c).alias(f"{c}_f") for c in cols])


BINARIZE_FLAGS_SQL = f"""{FEATURE_WITH}
SELECT line_id, {', '.join(f'CASE WHEN {c} > 0 THEN 1 ELSE 0 END AS {c}_f' for c in ['app_plat', 'app_price', 'did_last', 'did_cnt', 'did_conv_app'])}
FROM features"""


# ---------------------------------------------------------------------------
# Compact vectors and sparse text files


def compact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, ymd, label, f)`` compact vectors of every feature row."""
    f = click_feature_table(spark, base_dir)
    return encoding.compact_vector(f, feature_ranges_of(f))


def sparse_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact rows as zero-based sparse text lines; training and test lines
    are written to separate text folders."""
    f = click_feature_table(spark, base_dir)
    rows = encoding.compact_vector(sampling.temporal_split(f), feature_ranges_of(f))
    lines = encoding.sparse_lines(rows)
    split = sampling.temporal_split(f).select("line_id", "split")
    out = scratch_path(spark, "sparse")
    sinks.write_lines(lines.join(split.where("split = 'train'"), "line_id", "left_semi"), f"{out}/train")
    sinks.write_lines(lines.join(split.where("split = 'test'"), "line_id", "left_semi"), f"{out}/test")
    return lines


def sparse_text_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse text lines read back into a label and a 30-wide dense vector."""
    rows = compact_rows(spark, base_dir)
    return encoding.parse_sparse_lines(encoding.sparse_lines(rows))


def compact_training_files(spark: SparkSession, base_dir: str, out_dir: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Split by date, cap negatives per training day, encode the compact vector
    and write sparse training and test files.  Returns the written lines with
    their split.  ``features`` is the click feature table, if it is at hand."""
    f = click_feature_table(spark, base_dir) if features is None else features
    capped = sampling.cap_negatives(sampling.temporal_split(f))
    rows = encoding.compact_vector(capped, feature_ranges_of(f), keep=["split"])
    lines = materialize(encoding.sparse_lines(rows, keep=["split", "ymd"]), "compact-lines")
    out = out_dir or scratch_path(spark, "compact")
    for part in ("train", "test"):
        sinks.write_lines(lines.where(F.col("split") == part), f"{out}/{part}")
    return lines


# ---------------------------------------------------------------------------
# Evaluation of scored rows (rank score as a stand-in probability)


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, label, p)``: the conversion label and the rank score."""
    f = click_feature_table(spark, base_dir)
    return f.select("line_id", F.col("convert").alias("label"), rank_score_expr("app_rank").alias("p"))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and precision, recall and accuracy at threshold 0.8."""
    return evaluation.classification_report(scored_rows(spark, base_dir), SCORE_THRESHOLD)


SCORED_CTE = f"scored AS (SELECT line_id, convert AS label, {_RANK_SCORE} AS p FROM features)"
CLASSIFICATION_REPORT_SQL = f"""{FEATURE_WITH}, {SCORED_CTE},
c AS (
  SELECT count(*) FILTER (WHERE p >= 0.8 AND label = 1) AS tp, count(*) FILTER (WHERE p >= 0.8 AND label <> 1) AS fp,
         count(*) FILTER (WHERE p < 0.8 AND label <> 1) AS tn, count(*) FILTER (WHERE p < 0.8 AND label = 1) AS fn
  FROM scored WHERE label IS NOT NULL AND p IS NOT NULL)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision_1,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision_0,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall_1,
  CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy
FROM c"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the scored rows."""
    return evaluation.roc_auc(scored_rows(spark, base_dir))


ROC_AUC_SQL = f"""{FEATURE_WITH}, {SCORED_CTE},
s AS (SELECT * FROM scored WHERE label IS NOT NULL AND p IS NOT NULL),
pairs AS (
  SELECT sum(CASE WHEN n.p < q.p THEN 1.0 WHEN n.p = q.p THEN 0.5 ELSE 0.0 END) AS u
  FROM (SELECT p FROM s WHERE label = 1) q, (SELECT p FROM s WHERE label <> 1) n)
SELECT (SELECT count(*) FROM s WHERE label = 1)::BIGINT AS positives,
       (SELECT count(*) FROM s WHERE label <> 1)::BIGINT AS negatives,
       CASE WHEN (SELECT count(*) FROM s WHERE label = 1) = 0 OR (SELECT count(*) FROM s WHERE label <> 1) = 0 THEN NULL
            ELSE (SELECT u FROM pairs) / ((SELECT count(*) FROM s WHERE label = 1) * (SELECT count(*) FROM s WHERE label <> 1)) END AS auc"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point of the ROC curve of the scored rows, to choose a threshold from."""
    return evaluation.roc_curve(scored_rows(spark, base_dir))


ROC_CURVE_SQL = f"""{FEATURE_WITH}, {SCORED_CTE},
s AS (SELECT * FROM scored WHERE label IS NOT NULL AND p IS NOT NULL),
t AS (SELECT DISTINCT p FROM s UNION ALL SELECT NULL),
c AS (SELECT t.p AS threshold, count(*) FILTER (WHERE label = 1 AND s.p >= t.p)::BIGINT AS tp,
             count(*) FILTER (WHERE label <> 1 AND s.p >= t.p)::BIGINT AS fp
      FROM t LEFT JOIN s ON true GROUP BY t.p)
SELECT threshold, tp, fp, tp / nullif((SELECT count(*) FROM s WHERE label = 1), 0) AS tpr,
       fp / nullif((SELECT count(*) FROM s WHERE label <> 1), 0) AS fpr
FROM c"""


def error_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrong predictions at threshold 0.8 by true class and rounded score."""
    return evaluation.error_histogram(scored_rows(spark, base_dir), SCORE_THRESHOLD)


ERROR_HISTOGRAM_SQL = f"""{FEATURE_WITH}, {SCORED_CTE}
SELECT CAST(label AS INTEGER) AS label, {half_up('p', 1)} AS p_bin, count(*)::BIGINT AS errors
FROM scored WHERE label IS NOT NULL AND p IS NOT NULL AND (CASE WHEN p >= 0.8 THEN 1 ELSE 0 END) <> label
GROUP BY ALL"""
