"""Streams fed one file per day end with the batch results, also when the
query is stopped and restarted from its checkpoint."""

import os
from collections import Counter

from pyspark.sql import functions as F

from clickyield.operators import attribution
from clickyield.plans import stream_jobs
from clickyield.schemas import AD_CALLBACKS, AD_CLICKS
from clickyield.sources.tables import read_table
from clickyield.streaming import attribution_stream, dimension_stream


def _land_by_day(df, folder):
    """Write one Parquet file per day, named so the day order is the file order."""
    for (day,) in sorted(df.select("ymd").distinct().collect()):
        df.where(F.col("ymd") == F.lit(day)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{day}")


def _flat_copy(spark, src, dest, days=slice(None)):
    """Copy the per-day files into one landing folder, stamping each later day
    with a later modification time: a file stream picks files in arrival
    (modification time) order, as a landing folder fills day by day."""
    import glob
    import shutil
    import time

    os.makedirs(dest, exist_ok=True)
    start = time.time() - 100000
    for i, d in list(enumerate(sorted(glob.glob(f"{src}/*"))))[days]:
        for f in glob.glob(f"{d}/*.parquet"):
            target = f"{dest}/{os.path.basename(d)}-{os.path.basename(f)}"
            shutil.copy(f, target)
            os.utime(target, (start + 10 * i, start + 10 * i))


def test_stream_attribution_equals_batch_with_restart(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clicks = read_table(spark, base, "ad_clicks")
    callbacks = read_table(spark, base, "ad_callbacks")
    _land_by_day(clicks, str(tmp_path / "c_days"))
    _land_by_day(callbacks, str(tmp_path / "b_days"))
    land = lambda days: [_flat_copy(spark, str(tmp_path / a), str(tmp_path / b), days) for a, b in (("c_days", "clicks"), ("b_days", "callbacks"))]
    land(slice(25))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    # First run: stop after a few micro-batches.
    c_stream = attribution_stream.read_stream(spark, str(tmp_path / "clicks"), AD_CLICKS, files_per_batch=1)
    b_stream = attribution_stream.read_stream(spark, str(tmp_path / "callbacks"), AD_CALLBACKS, files_per_batch=1)
    q = (
        attribution_stream.attributed_stream(c_stream, b_stream)
        .writeStream.format("parquet")
        .option("path", f"{out}/stream")
        .option("checkpointLocation", ckpt)
        .trigger(processingTime="0 seconds")
        .start()
    )
    while q.lastProgress is None or q.lastProgress["batchId"] < 5:
        q.awaitTermination(0.5)
    q.stop()
    folders = str(tmp_path / "clicks"), str(tmp_path / "callbacks")
    attribution_stream.run(spark, *folders, out, ckpt, files_per_batch=5)
    # More days arrive, with callbacks of clicks that had none when the table was read.
    land(slice(25, None))
    got = attribution_stream.run(spark, *folders, out, ckpt, files_per_batch=5)
    want = attribution.attribute_conversions(clicks, callbacks).select(*attribution_stream.OUTPUT_COLUMNS)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_stream_dimension_counts_equal_batch(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clicks = read_table(spark, base, "ad_clicks")
    _land_by_day(clicks, str(tmp_path / "days"))
    _flat_copy(spark, str(tmp_path / "days"), str(tmp_path / "clicks"))
    got = dimension_stream.run(spark, str(tmp_path / "clicks"), str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=3)
    distinct = clicks.dropDuplicates(["click_id"])
    from clickyield.operators.profiling import unpivot_text
    from clickyield.schemas import STAT_DIMENSIONS

    want = (
        unpivot_text(distinct, STAT_DIMENSIONS, keep=["ymd"])
        .groupBy("ymd", F.col("column_name").alias("dim"), "value")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select("ymd", "dim", "value", "requests").collect()))


def test_stream_jobs_read_tables_of_many_files(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("ad_clicks", "ad_callbacks"):
        read_table(spark, base, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (stream_jobs.callback_stream_attribution, stream_jobs.click_stream_dimension_counts):
        one, many = (Counter(map(tuple, job(spark, str(folder)).collect())) for folder in (base, tmp_path))
        assert one and one == many


def test_streams_keep_their_state_in_few_partitions(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    read_table(spark, base, "ad_clicks").write.parquet(str(tmp_path / "clicks"))
    clicks = attribution_stream.read_stream(spark, str(tmp_path / "clicks"), AD_CLICKS)
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * cores))
    try:
        query = dimension_stream.start(clicks, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        query.awaitTermination()
        assert spark.conf.get(key) == str(4 * cores)
    finally:
        spark.conf.set(key, before)
    assert {s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]} == {cores}
