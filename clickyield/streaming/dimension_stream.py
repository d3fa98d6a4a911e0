"""Daily request counts per dimension value, kept current from the click stream.

Repeated click rows are dropped within the watermark (the click's day), the
seven dimensions are unpivoted, and distinct clicks are counted per (day,
dimension, value).  The aggregation runs in update mode: each micro-batch
emits the current count of every group it touched, and ``foreachBatch``
writes those rows under the batch id (overwriting that batch's folder, so a
replayed batch writes the same files).  The table's value for a group is its
row from the latest batch.  Groups whose day is behind the watermark are
final and leave the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickyield.schemas import AD_CLICKS, STAT_DIMENSIONS
from clickyield.streaming.attribution_stream import read_stream, state_partitions


def counts_stream(clicks: DataFrame) -> DataFrame:
    deduped = (
        clicks.withColumn("event_day", F.col("ymd").cast("timestamp"))
        .withWatermark("event_day", "1 day")
        .dropDuplicatesWithinWatermark(["click_id"])
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value")) for d in STAT_DIMENSIONS])
    ).alias("p")
    long = deduped.select("event_day", "ymd", pairs).select("event_day", "ymd", "p.dim", "p.value")
    return long.groupBy("event_day", "ymd", "dim", "value").agg(F.count(F.lit(1)).alias("requests"))


def start(clicks: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("ymd", "dim", "value", "requests", F.lit(batch_id).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .parquet(f"{out_path}/batch_id={batch_id}")
        )

    writer = (
        counts_stream(clicks)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with state_partitions(clicks.sparkSession):
        return writer.start()


def current_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every (day, dimension, value)."""
    versions = spark.read.parquet(out_path)
    latest = F.max_by(F.col("requests"), F.col("batch_id"))
    return versions.groupBy("ymd", "dim", "value").agg(latest.cast("long").alias("requests"))


def run(spark: SparkSession, click_folder: str, out_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    clicks = read_stream(spark, click_folder, AD_CLICKS, files_per_batch)
    start(clicks, out_path, checkpoint).awaitTermination()
    return current_counts(spark, out_path)
