"""Neighbours in a total order, without one task that sorts everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.numbering import bucket_column

BEFORE, OWN, AFTER = 0, 1, 2
# Buckets per shuffle partition: small ones even out the load that hashing deals out.
BUCKETS_PER_PARTITION = 3


def with_neighbours(
    df: DataFrame, key: str, before: dict[str, str] | None = None, after: dict[str, str] | None = None, wrap: bool = False
) -> DataFrame:
    """``df`` with values of the row before and the row after each row in order of ``key``.

    ``before`` and ``after`` map new column names to the columns they take from
    those rows; at the ends they are NULL, but with ``wrap`` the first row
    follows the last.  NULL keys sort first.  Rows of equal keys stand in no
    particular order, so the key should end with an id.

    Rows go to ordered buckets by bounds on their key, and each bucket is
    sorted by itself.  The rows at the seams are copied to the bucket beside,
    so that each row meets both neighbours.  Two keys per bucket reach the
    driver.
    """
    before, after = before or {}, after or {}
    spark = df.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = bucket_column(df, [key], buckets).cast("int")
    ends = (
        df.select(F.struct(key).alias("k"), bucket.alias("b"))
        .groupBy("b")
        .agg(F.min("k").alias("low"), F.max("k").alias("high"))
        .orderBy("b")
        .collect()
    )
    seams = [(last["high"][0], here["b"], BEFORE) for last, here in zip(ends, ends[1:])]
    seams += [(following["low"][0], here["b"], AFTER) for here, following in zip(ends, ends[1:]) if after]
    if wrap and ends:
        seams += [(ends[-1]["high"][0], ends[0]["b"], BEFORE), (ends[0]["low"][0], ends[-1]["b"], AFTER)]
    copies = (
        spark.createDataFrame(seams, f"_key {df.schema[key].dataType.simpleString()}, _bucket int, _side int")
        .groupBy("_key")
        .agg(F.collect_list(F.struct("_bucket", "_side")).alias("_copies"))
    )
    own = F.array(F.struct(bucket.alias("_bucket"), F.lit(OWN).alias("_side")))
    placed = df.join(F.broadcast(copies), F.col(key).eqNullSafe(F.col("_key")), "left").select(
        *df.columns, F.explode(F.when(F.col("_copies").isNull(), own).otherwise(F.concat(own, "_copies"))).alias("_at")
    )
    order = Window.partitionBy("_at._bucket").orderBy("_at._side", key)
    return (
        placed.select(
            *df.columns,
            F.col("_at._side").alias("_side"),
            *[F.lag(col).over(order).alias(name) for name, col in before.items()],
            *[F.lead(col).over(order).alias(name) for name, col in after.items()],
        )
        .where(F.col("_side") == OWN)
        .drop("_side")
    )
