"""Small hand-built cases with answers worked out from the definitions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyield.functions import encoders
from clickyield.operators import attribution, cleaning, history, profiling, sampling
from clickyield.operators.numbering import Key, with_positions, with_prefix_sums
from clickyield.schemas import AD_CALLBACKS, AD_CLICKS
from clickyield.sources.export_text import read_delimited

D0 = dt.date(2026, 3, 1)


def _click(click_id, day, source=2):
    row = {f.name: None for f in AD_CLICKS.fields}
    row.update(click_id=click_id, source=source, ymd=day, h=0, ts=dt.datetime(2026, 3, 1), device_id="d")
    return tuple(row[f.name] for f in AD_CLICKS.fields)


def _callback(click_id, day, install=1, event=0, source=2):
    row = {f.name: None for f in AD_CALLBACKS.fields}
    row.update(
        click_id=click_id, click_source=source, ymd=day, h=0, install_conversion=install, event_conversion=event,
        revenue=1.0, click_time=dt.datetime(2026, 3, 1), active_time=dt.datetime(2026, 3, 2),
    )
    return tuple(row[f.name] for f in AD_CALLBACKS.fields)


def test_attribution_window_bounds(spark):
    clicks = spark.createDataFrame([_click(c, D0) for c in "abcd"], AD_CLICKS)
    offsets = {"a": -1, "b": 0, "c": 15, "d": 16}
    callbacks = spark.createDataFrame(
        [_callback(c, D0 + dt.timedelta(days=o)) for c, o in offsets.items()], AD_CALLBACKS
    )
    rows = {r.click_id: r.install_conversion for r in attribution.attribute_conversions(clicks, callbacks).collect()}
    assert rows == {"a": None, "b": 1, "c": 1, "d": None}


def test_attribution_several_callbacks_and_collapse(spark):
    clicks = spark.createDataFrame([_click("a", D0), _click("a", D0)], AD_CLICKS)
    callbacks = spark.createDataFrame(
        [_callback("a", D0, 1, 0), _callback("a", D0 + dt.timedelta(days=2), 0, 1), _callback("a", D0, 1, 0)],
        AD_CALLBACKS,
    )
    assert attribution.attribute_conversions(clicks, callbacks).count() == 2
    one = attribution.attribute_conversions(clicks, callbacks, collapse=True).collect()
    assert len(one) == 1 and one[0].install_conversion == 1 and one[0].event_conversion == 1


def test_filtered_sources_are_not_attributed(spark):
    clicks = spark.createDataFrame([_click("a", D0, source=1), _click("b", D0)], AD_CLICKS)
    callbacks = spark.createDataFrame([_callback("a", D0), _callback("b", D0, source=3)], AD_CALLBACKS)
    rows = attribution.attribute_conversions(clicks, callbacks).collect()
    assert [(r.click_id, r.install_conversion) for r in rows] == [("b", None)]
    reasons = {r.click_id: r.reason for r in attribution.unattributed_callbacks(clicks, callbacks).collect()}
    assert reasons == {"a": "filtered_source", "b": "filtered_source"}


def test_conversion_label_treats_null_as_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, None)], "install_conversion int, event_conversion int")
    got = [r.convert for r in attribution.label_conversions(df).collect()]
    assert got == [1, 1, 0]
    raw = [r.convert for r in attribution.label_conversions(df, binary=False).collect()]
    assert raw == [2, 1, 0]


def test_delimited_reader_keeps_exact_field_count(spark):
    lines = spark.createDataFrame(
        [(0, "f", "a\x01b\x01c"), (1, "f", "a\x01b"), (2, "f", "a\x01b\x01c\x01d"), (3, "f", " A\x01\x01\r\t")],
        "line_id long, file_name string, line string",
    )
    kept, bad = read_delimited(lines, ["x", "y", "z"])
    assert sorted(r.line_id for r in kept.collect()) == [0, 3]
    assert [tuple(r) for r in kept.where("line_id = 3").collect()] == [(3, "a", "", "")]
    assert sorted((r.line_id, r.n_fields) for r in bad.collect()) == [(1, 2), (2, 4)]


def test_megabytes_rounds_half_up(spark):
    df = spark.createDataFrame([(1500000,)], "b long")
    assert df.select(cleaning.megabytes(F.col("b").cast("double")).alias("mb")).first().mb == 1.43


def _segment(spark, rows):
    schema = "device_id string, ymd date, media_bundle string, app_id string, install_conversion int, event_conversion int"
    return spark.createDataFrame(rows, schema)


def test_trailing_stats_worked_example(spark):
    t = dt.date(2026, 3, 10)
    daily = spark.createDataFrame(
        [("brand", "x", t, 50, 5), ("brand", "x", t - dt.timedelta(days=1), 10, 1),
         ("brand", "x", t - dt.timedelta(days=3), 20, 4), ("brand", "x", t - dt.timedelta(days=6), 99, 9)],
        "dim string, value string, ymd date, req long, conv long",
    )
    r = history.trailing_stats(daily, [t]).first()
    assert (r.req, r.conv, r.conv_r, r.req_f, r.conv_f, r.conv_r_f) == (30, 5, 0.166667, 29.2, 4.44, 0.152055)


def test_device_history_worked_examples(spark):
    t = dt.date(2026, 3, 10)
    d4, d2 = t - dt.timedelta(days=4), t - dt.timedelta(days=2)
    rows = (
        [("dev", d4, "x", "a", 1, 0)] * 5 + [("dev", d4, "y", "q", 0, 0)] * 2
        + [("dev", d2, "x", "b", 0, 1)] * 3 + [("dev", d2, "z", "q", 0, 0)]
        + [("new", t, "x", "a", 0, 0)]
    )
    seg = _segment(spark, rows)
    label = (F.coalesce("install_conversion", F.lit(0)) + F.coalesce("event_conversion", F.lit(0))) > 0
    got = {r.device_id: r for r in history.device_history(seg, [t], label).collect()}
    dev = got["dev"]
    assert (dev.did_last, dev.did_cnt, dev.conv_apps) == (2, 2, ["a", "b"])
    assert dev.bundle_scores == pytest.approx({"x": 1.2, "y": 0.288, "z": 0.4})
    new = got["new"]
    assert (new.did_last, new.did_cnt, new.conv_apps, new.bundle_scores) == (7, 0, [], {})


def test_encoders_worked_values(spark):
    df = spark.createDataFrame([(h,) for h in [0, 1, 2, 23]], "h int")
    assert [r.s for r in df.select(encoders.hour_slot("h").alias("s")).collect()] == [0, 0, 1, 11]
    x = spark.createDataFrame([(v,) for v in [0.0, 4.0, 5.0]], "x double")
    scaled = x.select(encoders.midrange_scale("x", F.lit(0.0), F.lit(5.0)).alias("s")).collect()
    assert [r.s for r in scaled] == [-1.0, 0.6, 1.0]
    ranks = spark.createDataFrame([(v,) for v in [0, 1, 100, 200, 500]], "r int")
    scores = [r.s for r in ranks.select(encoders.rank_score("r").alias("s")).collect()]
    assert scores == [1.0, 0.9976, 0.56767, 0.13534, 0.00038]
    xs = [0, 4, 5, 9, 10, 49, 50, 100, 999, 1000]
    m = spark.createDataFrame([(float(v),) for v in xs], "x double")
    assert [r.b for r in m.select(encoders.magnitude_bucket("x").alias("b")).collect()] == [0, 0, 1, 1, 2, 2, 3, 4, 5, 6]
    c = spark.createDataFrame([(v,) for v in [0, 2, 6, 1, None]], "c int")
    assert [r.s for r in c.select(encoders.index_with_other("c", [0, 2, 6]).alias("s")).collect()] == [0, 1, 2, 3, 3]


def test_flags_of_numbers_and_text(spark):
    df = spark.createDataFrame([(2, "2"), (0, "0"), (-1, "-1.5"), (None, None), (1, "wifi"), (0, "")], "n int, s string")
    assert [tuple(r) for r in df.select(encoders.binarize("n"), encoders.binarize("s")).collect()] == [(1, 1), (0, 0), (0, 0), (0, 0), (1, 1), (0, 0)]


def test_negative_capping_keeps_first_negatives(spark):
    rows = [(i, D0, 1 if i < 2 else 0, "train") for i in range(152)] + [(1000 + i, D0 + dt.timedelta(days=1), 0, "test") for i in range(5)]
    df = spark.createDataFrame(rows, "line_id long, ymd date, convert int, split string")
    kept = sampling.cap_negatives(df)
    ids = sorted(r.line_id for r in kept.where("split = 'train'").collect())
    assert ids == list(range(102))
    assert kept.where("split = 'test'").count() == 5


def test_negative_capping_with_many_buckets(spark):
    rows = [(7 * i % 5000, D0 + dt.timedelta(days=i % 3), int(i % 3 < 2 and i % 500 < 2), "train") for i in range(5000)]
    kept = sampling.cap_negatives(spark.createDataFrame(rows, "line_id long, ymd date, convert int, split string"), ratio=20)
    expected = []
    for day in {r[1] for r in rows}:
        ones = [r[0] for r in rows if r[1] == day and r[2]]
        expected += ones + sorted(r[0] for r in rows if r[1] == day and not r[2])[: 20 * len(ones)]
    assert sorted(r.line_id for r in kept.collect()) == sorted(expected)


def test_cardinality_saturates_at_the_cap(spark):
    df = spark.range(5000).select("id", (F.col("id") % 50).alias("at_cap"), F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("few"), F.lit(1).alias("one"))
    found = {r.column_name: r.distinct for r in profiling.profile_cardinality(df, df.columns, cap=50).collect()}
    assert found == {"id": 50, "at_cap": 50, "few": 7, "one": 1}


def test_assisted_conversions_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    hours = [rng.randrange(0, 1000) for _ in range(400)]
    rows = [
        (str(i), rng.choice(["d1", "d2", "00-00", "", None]), rng.choice(["x", "y", None]), rng.choice(["a", "b", "c", None]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), rng.choice([1, 0, None]), None)
        for i, h in enumerate(hours)
    ]
    df = spark.createDataFrame(rows, "click_id string, device_id string, app_id string, media_bundle string, ts timestamp, install_conversion int, event_conversion int")
    named = [r for r in rows if r[1] in ("d1", "d2") and r[2]]
    assists = {(a[3], c[0]) for a in named for c in named if c[5] and a[1:3] == c[1:3] and a[3] != c[3] and dt.timedelta(0) < c[4] - a[4] <= dt.timedelta(days=15)}
    found = {r.media_bundle: (r.clicks, r.converted, r.assisted) for r in attribution.assisted_conversions(df).collect()}
    of = lambda b: [r for r in rows if r[3] == b]
    assert found == {b: (len(of(b)), sum(r[5] or 0 for r in of(b)), sum(x == b for x, _ in assists)) for b in ("a", "b", "c", None)}


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = with_positions(df, [Key("g", False), "k"], buckets=16).collect()
    got = sorted((r.pos, -r.g, r.k) for r in out)
    assert [p for p, _, _ in got] == list(range(5000))
    assert [(g, k) for _, g, k in got] == sorted((g, k) for _, g, k in got)


def test_prefix_sums_match_running_total(spark):
    df = spark.createDataFrame([(float(i % 17), i % 5) for i in range(300)], "p double, n long")
    out = sorted((r.p, r.n_before) for r in with_prefix_sums(df.groupBy("p").agg(F.sum("n").alias("n")), ["p"], ["n"], buckets=4).collect())
    running, expected = 0, []
    for p, n in sorted((r.p, r.n) for r in df.groupBy("p").agg(F.sum("n").alias("n")).collect()):
        expected.append((p, running))
        running += n
    assert out == expected


def test_hash_draws_repeat_and_have_uniform_rate(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("string").alias("k"))
    u = df.select(sampling.uniform_hash(F.col("k"), 7).alias("u"))
    share = u.where("u < 0.1").count() / 20000
    assert abs(share - 0.1) < 4 * (0.09 / 20000) ** 0.5
    again = df.repartition(7).select("k", sampling.uniform_hash(F.col("k"), 7).alias("u"))
    a = {r.k: r.u for r in df.select("k", sampling.uniform_hash(F.col("k"), 7).alias("u")).collect()}
    assert all(a[r.k] == r.u for r in again.collect())


def test_schema_of_attributed_rows(spark):
    clicks = spark.createDataFrame([_click("a", D0)], AD_CLICKS)
    callbacks = spark.createDataFrame([], AD_CALLBACKS)
    out = attribution.attribute_conversions(clicks, callbacks)
    assert out.columns == attribution.ATTRIBUTED_COLUMNS
    assert dict(out.dtypes)["revenue"] == "double" and dict(out.dtypes)["ymd"] == "date"
    assert isinstance(out.schema["install_conversion"].dataType, T.IntegerType)
