"""Laws of the jobs without an exact SQL answer: approximate counts, sampling,
round trips, file parts and the wide encoding."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from clickyield.operators import encoding, profiling, sampling
from clickyield.plans import features, file_jobs
from clickyield.schemas import AD_CLICKS
from clickyield.sources.tables import read_table


def _base(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _close(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_approx_cardinality_accuracy(spark):
    clicks = read_table(spark, _base(), "ad_clicks")
    cols = [f.name for f in AD_CLICKS.fields]
    est = {r.column_name: r.distinct_estimate for r in profiling.approx_cardinality(clicks, cols).collect()}
    exact = clicks.select(*[F.countDistinct(F.col(c).cast("string")).alias(c) for c in cols]).first().asDict()
    assert all(_close(est[c], exact[c]) for c in cols), {c: (est[c], exact[c]) for c in cols}


def test_bundle_reach_accuracy(spark):
    got = file_jobs.bundle_device_reach_approx(spark, _base())
    clicks = read_table(spark, _base(), "ad_clicks").dropDuplicates(["click_id"])
    exact = clicks.groupBy("media_bundle", "ymd").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("device_id").alias("d"))
    rows = got.join(exact, [got.media_bundle.eqNullSafe(exact.media_bundle), got.ymd == exact.ymd]).collect()
    assert len(rows) == exact.count() == got.count()
    assert all(r.clicks == r.n and _close(r.devices_estimate, r.d) for r in rows)


def test_negative_sampling_rate_within_four_sd(spark):
    df = spark.range(0, 200000).select(F.col("id").cast("string").alias("k"), F.lit(False).alias("pos"))
    kept = sampling.sample_negatives(df, 0.01, 1000, F.col("k"), F.col("pos")).count()
    n, p = 200000, 0.01
    assert abs(kept - n * p) <= 4 * (n * p * (1 - p)) ** 0.5


def test_sparse_text_round_trip(spark):
    rows = features.compact_rows(spark, _base())
    lines = encoding.sparse_lines(rows)
    back = encoding.parse_sparse_lines(lines)
    a = {r.line_id: (r.label, r.f) for r in rows.collect()}
    b = {r.line_id: (r.label, r.f) for r in back.collect()}
    assert a == b
    one_hot_zero = [ln for ln in lines.collect() if any(tok.startswith(f"{i}:0") and tok == f"{i}:0" for tok in ln.line.split() for i in range(1, 17))]
    assert not one_hot_zero


def test_decimal_text_has_no_exponent(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (1e-05,), (-0.6,), (0.0,), (123.25,)], "v double")
    got = [r.t for r in df.select(encoding.decimal_text(F.col("v")).alias("t")).collect()]
    assert got == ["1", "0.5", "0.00001", "-0.6", "0", "123.25"]


def test_text_parts_are_whole_and_bounded(spark, tmp_path):
    from clickyield.sources import sinks

    lines = read_table(spark, _base(), "click_export").select("line_id", "line")
    parts = lines.withColumn("part", (F.col("line_id") % 3).cast("int"))
    sinks.write_text_parts(parts, str(tmp_path), "part", "line_id")
    written = []
    for f in sorted(glob.glob(str(tmp_path / "part=*" / "*.txt"))):
        with open(f, encoding="utf-8", newline="") as fh:
            written += fh.read().split("\n")[:-1]
    assert sorted(written) == sorted(r.line for r in lines.collect())
    assert len(glob.glob(str(tmp_path / "part=*" / "*.txt"))) == 3


def test_catalog_snapshot_is_idempotent(spark):
    a = file_jobs.catalog_snapshot(spark, _base("odd"))
    b = file_jobs.catalog_snapshot(spark, _base("odd"))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert dict(a.dtypes)["file_size"] == "bigint"


def test_numeric_csv_round_trip(spark, tmp_path):
    rows = [(1, [1.5, None, 3.0], 1), (2, [0.0, 2.0, None], 0)]
    lines = ["1,1.5,,3.0,1", "2,0.0,2.0,,0", ""]
    path = tmp_path / "numeric.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    from clickyield.sources.tables import read_numeric_csv

    got = {r.row_id: (r.features, r.label) for r in read_numeric_csv(spark, str(path)).collect()}
    assert got == {i: ([v or 0.0 for v in f], y) for i, f, y in rows}


def test_shuffle_rows_is_repeatable_and_complete(spark):
    df = spark.range(0, 1000)
    a = [r.id for r in sampling.shuffle_rows(df, F.col("id").cast("string")).collect()]
    b = [r.id for r in sampling.shuffle_rows(df.repartition(3), F.col("id").cast("string")).collect()]
    assert a == b and sorted(a) == list(range(1000)) and a != list(range(1000))
