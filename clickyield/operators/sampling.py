"""Splits and samples of training rows.

Randomness is derived from a hash of a seed and a key, never from
``rand()``: the draw of a row is then the same on every rerun, whatever the
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.numbering import bucket_column, with_positions
from clickyield.session import materialize

NEGATIVE_RATIO = 50


def uniform_hash(key: Column, seed: int | str) -> Column:
    """A repeatable uniform number in [0, 1) from ``md5("seed:key")``:
    its first 8 hex digits over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def temporal_split(df: DataFrame, col: str = "ymd") -> DataFrame:
    """'test' for rows of the latest day, 'train' for every earlier day.

    The latest day is a one-row aggregate joined by broadcast.
    """
    last = df.agg(F.max(col).alias("_last"))
    return df.crossJoin(F.broadcast(last)).withColumn(
        "split", F.when(F.col(col) == F.col("_last"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_last")


def cap_negatives(
    df: DataFrame,
    ratio: int = NEGATIVE_RATIO,
    label: str = "convert",
    order: str = "line_id",
    day: str = "ymd",
    split: str = "split",
) -> DataFrame:
    """Per training day keep every positive and the first ``ratio`` negatives
    per positive in ``order``; test rows stay whole.

    Rows are filtered, not numbered: each day's last kept negative is looked for
    first, from one narrow pass over ``order``.  Negatives that share its ``order`` stay too.
    """
    one = F.col(label) == 1
    limits = _last_negatives(df.where(F.col(split) == "train").select(day, order, one.alias("_one")), ratio, order, day)
    # One row per day, which the calendar bounds.
    near = df.join(F.broadcast(limits), day, "left")
    return near.where((F.col(split) != "train") | one | (~one & (F.col(order) <= F.col("_last")))).select(*df.columns)


def _last_negatives(rows: DataFrame, ratio: int, order: str, day: str) -> DataFrame:
    """``day, _last``: the ``order`` of the last of each day's first ``ratio`` negatives per positive.

    Both classes are counted per day and bucket of ``order``, and only the
    bucket in which a day's negatives run out is sorted.
    """
    bucketed = rows.where("_one is not null").withColumn("_bucket", bucket_column(rows, [order]))
    counts = bucketed.groupBy(day, "_bucket").agg(
        F.count_if("_one").alias("_ones"), F.count_if(~F.col("_one")).alias("_others"), F.max(F.when(~F.col("_one"), F.col(order))).alias("_highest")
    )
    days = Window.partitionBy(day)
    until = F.sum("_others").over(days.orderBy("_bucket"))
    counts = counts.withColumn("_wanted", ratio * F.sum("_ones").over(days)).withColumn("_until", until)
    counts = materialize(counts, "negative-counts")
    whole = counts.where("_until <= _wanted").groupBy(day).agg(F.max("_highest").alias("_last"))
    place = F.col("_wanted") - F.col("_until") + F.col("_others")
    cut = counts.where((F.col("_until") > F.col("_wanted")) & (place > 0)).select(day, "_bucket", place.alias("_place"))
    numbered = bucketed.where("not _one").join(F.broadcast(cut), [day, "_bucket"])
    numbered = numbered.withColumn("_row", F.row_number().over(Window.partitionBy(day, "_bucket").orderBy(order)))
    inside = numbered.where("_row = _place").select(day, F.col(order).alias("_last"))
    return whole.unionByName(inside).groupBy(day).agg(F.max("_last").alias("_last"))


def sample_negatives(df: DataFrame, rate: float, seed: int, key: Column, label: Column) -> DataFrame:
    """Keep every positive and each other row with probability ``rate``,
    decided by a hash of the seed and ``key``."""
    return df.where(label | (uniform_hash(key, seed) < F.lit(rate)))


def random_split(df: DataFrame, key: str, test: float = 0.1, seed: int = 7) -> DataFrame:
    """'test' with probability ``test`` per key, decided by the key and seed only."""
    return df.select(key).distinct().withColumn(
        "split", F.when(uniform_hash(F.col(key), seed) < F.lit(test), F.lit("test")).otherwise(F.lit("train"))
    )


def shuffle_rows(df: DataFrame, key: Column, seed: int = 221, partitions: int | None = None) -> DataFrame:
    """Rows in a repeatable random order: a hash key ``r`` in [0, 1), range
    partitions on it and a sort inside each partition (no global sort into
    one task).  A new seed gives a new order, e.g. one per epoch."""
    keyed = df.withColumn("r", uniform_hash(key, seed))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(n, "r").sortWithinPartitions("r")


def normal_draws(key: Column, size: int, seed: int) -> Column:
    """``size`` independent standard normal numbers that depend on ``key``, place and seed only."""

    def uniform(i: Column, part: int) -> Column:
        # 53 bits of a hash, and half a step so that 0 never occurs.
        return (F.xxhash64(F.lit(seed), key, i, F.lit(part)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + 0.5) / float(1 << 53)

    # The Box-Muller transform of two uniform numbers.
    return F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.sqrt(-2 * F.log(uniform(i, 0))) * F.cos(2 * F.pi() * uniform(i, 1)))


def epoch_batches(rows: DataFrame, key: str, epochs: int, size: int, seed: int) -> DataFrame:
    """``epoch, batch, place`` and ``key``: all rows dealt into batches of ``size``, in an order of its own for each epoch.

    Orders depend on the keys and the seed only.  A last batch that isn't full is
    left out.  Rows are numbered over all epochs at once, in buckets.
    """
    n = rows.count()
    order = F.xxhash64(F.lit(seed), "epoch", F.col(key)).alias("_order")
    copies = rows.select(F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), key).select("epoch", order, key)
    at = F.col("_at") % max(n, 1)
    return (
        with_positions(copies, ["epoch", "_order", key], "_at")
        .where(at < n - n % size)
        .select("epoch", (F.floor(at / size) + 1).alias("batch"), (at % size + 1).cast("int").alias("place"), key)
    )
