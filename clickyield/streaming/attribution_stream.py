"""Continuous attribution of callbacks to clicks.

Clicks and callbacks arrive as two streams in day order.  A stream-stream
left outer join matches a callback to its click when the callback's day is
0 to 15 days after the click's day; the join keeps each click in state until
the watermark (the latest day seen) is more than 15 days past it, then
emits the click with NULL callback fields if nothing matched.  Exact repeats
in either stream are dropped within the watermark.

Progress and join state live in the checkpoint folder, and the file sink
commits each micro-batch once, so a restarted query neither loses nor
repeats rows.  Clicks that are still waiting (their horizon has not passed yet) are
added to the table when it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyield.operators.attribution import ATTRIBUTED_SOURCES, HORIZON_DAYS
from clickyield.schemas import AD_CALLBACKS, AD_CLICKS

OUTPUT_COLUMNS = [
    "click_id",
    "source",
    "media_bundle",
    "app_id",
    "device_id",
    "revenue",
    "install_conversion",
    "event_conversion",
    "ymd",
    "h",
]
OUTPUT_SCHEMA = (
    "click_id string, source int, media_bundle string, app_id string, device_id string, "
    "revenue double, install_conversion int, event_conversion int, ymd date, h int"
)


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder, or what a path pattern matches, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# A day's rows may arrive in several files, also after files of the next day.
FILE_DELAY = "1 day"


def attributed_stream(clicks: DataFrame, callbacks: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The streaming left outer join of clicks and callbacks."""
    sources = list(ATTRIBUTED_SOURCES)
    c = (
        clicks.where(F.col("source").isin(sources))
        .select(*[F.col(x) for x in ("click_id", "source", "media_bundle", "app_id", "device_id", "ymd", "h")])
        .withColumn("click_time", F.col("ymd").cast("timestamp"))
        .withWatermark("click_time", FILE_DELAY)
        .dropDuplicatesWithinWatermark(["click_id"])
    )
    b = (
        callbacks.where(F.col("click_source").isin(sources))
        .withColumn("cb_time", F.col("ymd").cast("timestamp"))
        .withWatermark("cb_time", FILE_DELAY)
        .dropDuplicatesWithinWatermark([f.name for f in AD_CALLBACKS.fields])
        .select(
            F.col("click_id").alias("cb_click_id"),
            "cb_time",
            "revenue",
            "install_conversion",
            "event_conversion",
        )
    )
    cond = (
        (F.col("click_id") == F.col("cb_click_id"))
        & (F.col("cb_time") >= F.col("click_time"))
        & (F.col("cb_time") <= F.col("click_time") + F.expr(f"INTERVAL {horizon} DAYS"))
    )
    return c.join(b, cond, "leftOuter").select(*OUTPUT_COLUMNS)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in no more partitions than there are cores.

    Every micro-batch commits a file per partition and store, which takes longer than a
    day's rows do.  A stream keeps the number that it first started with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(clicks: DataFrame, callbacks: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append finished attributed rows to ``out_path/stream`` until the input is consumed."""
    writer = (
        attributed_stream(clicks, callbacks)
        .writeStream.format("parquet")
        .option("path", f"{out_path}/stream")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with state_partitions(clicks.sparkSession):
        return writer.start()


def waiting_clicks(clicks: DataFrame, written: DataFrame) -> DataFrame:
    """Clicks that the stream has no row for yet, with NULL callback fields.

    Their callbacks can still come, so these rows are never stored: they are worked out
    from what the stream has written whenever the table is read.
    """
    pending = (
        clicks.where(F.col("source").isin(list(ATTRIBUTED_SOURCES)))
        .dropDuplicates(["click_id"])
        .join(written.select("click_id").distinct(), "click_id", "left_anti")
    )
    missing = {"revenue": "double", "install_conversion": "int", "event_conversion": "int"}
    return pending.select(*[F.lit(None).cast(missing[c]).alias(c) if c in missing else F.col(c) for c in OUTPUT_COLUMNS])


def run(
    spark: SparkSession,
    click_folder: str,
    callback_folder: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume what both folders hold by now, and return the attributed rows.

    Run it again when more files have come: it goes on from the checkpoint.
    """
    clicks = read_stream(spark, click_folder, AD_CLICKS, files_per_batch)
    callbacks = read_stream(spark, callback_folder, AD_CALLBACKS, files_per_batch)
    query = start(clicks, callbacks, out_path, checkpoint)
    query.awaitTermination()
    batch_clicks = spark.read.schema(AD_CLICKS).parquet(click_folder)
    # The folder is read through the stream's own log, which lists each finished batch once.
    written = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{out_path}/stream")
    return written.unionByName(waiting_clicks(batch_clicks, written))
