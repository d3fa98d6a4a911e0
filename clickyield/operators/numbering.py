"""Distributed global numbering and running sums.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task.  Here the sort key is cut into ordered buckets by fixed bounds
taken from a sample, rows are numbered inside their bucket (a bounded
group), and each bucket is shifted by the row counts of the earlier buckets.

The bucket of a row is a pure expression of its key and the literal bounds,
so every evaluation of the plan (a retry after a lost executor included)
puts a row in the same bucket.  The per-bucket totals are one row per
bucket, a bound fixed by the bucket count, so they are safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_BUCKET = 40
# Buckets are sized to about this many rows (one task sorts one bucket), and
# their number is capped so the bucket expression stays a small search tree.
ROWS_PER_BUCKET = 5_000_000
MAX_BUCKETS = 4096


class Key:
    """One sort column: name, direction and where NULLs go."""

    def __init__(self, name: str, ascending: bool = True, nulls_last: bool | None = None):
        self.name = name
        self.ascending = ascending
        # Spark's default: NULLs first when ascending, last when descending.
        self.nulls_last = (not ascending) if nulls_last is None else nulls_last

    def order(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()
        return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()


def _keys(order: Sequence[Key | str]) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in order]


def _py_cmp(a, b, key: Key) -> int:
    """Compare two sampled values the way Spark orders them."""
    if a is None or b is None:
        if a is None and b is None:
            return 0
        a_first = (a is None) != key.nulls_last
        return -1 if a_first else 1
    if a == b:
        return 0
    less = a < b
    if not key.ascending:
        less = not less
    return -1 if less else 1


def _tuple_cmp(keys: list[Key]):
    def cmp(x, y):
        for i, k in enumerate(keys):
            c = _py_cmp(x[i], y[i], k)
            if c:
                return c
        return 0

    return cmp


def _lit(v):
    if isinstance(v, dt.datetime):
        return F.lit(v).cast("timestamp")
    if isinstance(v, dt.date):
        return F.lit(v.isoformat()).cast("date")
    return F.lit(v)


def _after(keys: list[Key], bound: tuple) -> Column:
    """True when a row's key sorts strictly after ``bound``."""
    expr = F.lit(False)
    for k, b in reversed(list(zip(keys, bound))):
        c = F.col(k.name)
        if b is None:
            greater = c.isNotNull() if not k.nulls_last else F.lit(False)
            equal = c.isNull()
        else:
            bl = _lit(b)
            strictly = (c > bl) if k.ascending else (c < bl)
            greater = (c.isNull() & F.lit(k.nulls_last)) | (c.isNotNull() & strictly)
            equal = c.isNotNull() & (c == bl)
        expr = greater | (equal & expr)
    return expr


def _bucket_expr(keys: list[Key], bounds: list[tuple]) -> Column:
    """Index of the bucket a key falls in: a binary search over the bounds."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_after(keys, bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds))


def _bounds(df: DataFrame, keys: list[Key], min_buckets: int) -> list[tuple]:
    """Up to ``buckets - 1`` distinct bound keys from a sample of bounded size;
    only that sample reaches the driver.  The bucket count grows with the row
    count so one bucket stays a task-sized group."""
    names = [k.name for k in keys]
    total = df.count()
    buckets = min(MAX_BUCKETS, max(min_buckets, -(-total // ROWS_PER_BUCKET)))
    if buckets <= 1 or total == 0:
        return []
    want = buckets * SAMPLE_PER_BUCKET
    keyed = df.select(*names)
    sample = keyed if total <= want else keyed.sample(False, min(1.0, 2.0 * want / total), 17)
    rows = [tuple(r) for r in sample.collect()]
    cmp = _tuple_cmp(keys)
    rows.sort(key=functools.cmp_to_key(cmp))
    out: list[tuple] = []
    for i in range(1, buckets):
        b = rows[min(len(rows) - 1, i * len(rows) // buckets)]
        if not out or cmp(out[-1], b) < 0:
            out.append(b)
    return out


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_buckets(df: DataFrame, order: Sequence[Key | str], buckets: int | None = None) -> tuple[DataFrame, list[Key]]:
    """Add ``_bucket``: ordered buckets of the sort key with fixed bounds."""
    keys = _keys(order)
    bounds = _bounds(df, keys, _bucket_count(df, buckets))
    return df.withColumn("_bucket", _bucket_expr(keys, bounds)), keys


def bucket_column(df: DataFrame, order: Sequence[Key | str], buckets: int | None = None) -> Column:
    """The ordered bucket of a sort key, as an expression for any table that has the key's columns.

    Only the key columns of ``df`` are read, so the bounds of a wide table can
    be found without moving its other columns.
    """
    keys = _keys(order)
    return _bucket_expr(keys, _bounds(df.select(*[k.name for k in keys]), keys, _bucket_count(df, buckets)))


def with_positions(
    df: DataFrame, order: Sequence[Key | str], name: str = "pos", buckets: int | None = None
) -> DataFrame:
    """Add a zero-based position in the total order given by ``order``.

    The order should be total (end with a unique column); ties get distinct
    positions in no particular order.
    """
    b, keys = with_buckets(df, order, buckets)
    w = Window.partitionBy("_bucket").orderBy(*[k.order() for k in keys])
    local = b.withColumn("_local", F.row_number().over(w) - 1)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def with_prefix_sums(
    df: DataFrame, order: Sequence[Key | str], cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over all rows earlier in ``order``."""
    b, keys = with_buckets(df, order, buckets)
    w = Window.partitionBy("_bucket").orderBy(*[k.order() for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_loc_{c}") for c in cols])
    totals = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    ow = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(ow), F.lit(0)).alias(f"_off_{c}") for c in cols]
    )
    joined = local.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns, *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"{c}_before") for c in cols]
    )
