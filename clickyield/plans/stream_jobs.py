"""Streaming jobs: continuous attribution and daily dimension counts.

Both read the raw tables under ``base_dir`` as streaming sources (a landing
folder would hold one file per day instead), keep their progress and state
in a checkpoint under the shared folder, and return the resulting table.
A table may be one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyield.plans.sqlfrag import ATTRIBUTION_CTE
from clickyield.schemas import STAT_DIMENSIONS
from clickyield.session import scratch_path
from clickyield.streaming import attribution_stream, dimension_stream


def _arrivals(base_dir: str, name: str) -> str:
    """A pattern that matches just the raw table: a stream reads single files by pattern only."""
    return f"{base_dir.rstrip('/')}/{name}[.]parquet"


def callback_stream_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callbacks attributed to clicks as both streams arrive; ends with the
    rows of the batch attribution."""
    return attribution_stream.run(
        spark,
        _arrivals(base_dir, "ad_clicks"),
        _arrivals(base_dir, "ad_callbacks"),
        scratch_path(spark, "stream_attributed"),
        scratch_path(spark, "stream_attributed_checkpoint"),
    )


CALLBACK_STREAM_ATTRIBUTION_SQL = f"""
WITH {ATTRIBUTION_CTE}
SELECT click_id, source, media_bundle, app_id, device_id, revenue, install_conversion, event_conversion, ymd, h
FROM attributed"""


def click_stream_dimension_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct-click counts per dimension value, kept from the click stream."""
    return dimension_stream.run(
        spark,
        _arrivals(base_dir, "ad_clicks"),
        scratch_path(spark, "stream_dimension_counts"),
        scratch_path(spark, "stream_dimension_checkpoint"),
    )


CLICK_STREAM_DIMENSION_COUNTS_SQL = "WITH c AS (SELECT DISTINCT * FROM ad_clicks)\n" + "\nUNION ALL\n".join(
    f"SELECT ymd, '{d}' AS dim, CAST({d} AS VARCHAR) AS value, count(DISTINCT click_id)::BIGINT AS requests "
    f"FROM c GROUP BY ymd, {d}"
    for d in STAT_DIMENSIONS
)
