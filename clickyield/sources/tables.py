"""Scans of the raw Parquet tables with declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_days(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None, col: str = "ymd") -> DataFrame:
    """Keep an inclusive day range; literal bounds prune day partitions."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df


# Stands for the latest day of a table without rows: no window around it has any.
NO_DAY = dt.date(1970, 1, 1)


def day_window(end: dt.date | None, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` calendar days ending on ``end``, both ends included.

    ``end`` is None for a table without rows, as ``latest_day`` returns it.
    """
    end = end or NO_DAY
    return end - dt.timedelta(days=days - 1), end


def latest_day(df: DataFrame, col: str = "ymd") -> dt.date | None:
    """The latest day present; a single aggregate row reaches the driver."""
    return df.agg(F.max(col)).first()[0]


def earliest_day(df: DataFrame, col: str = "ymd") -> dt.date | None:
    return df.agg(F.min(col)).first()[0]


def read_numeric_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless numeric CSV: the first column is the row id, the last the
    0/1 label, the ones between the features; blank cells become 0.

    The text is split by hand so every line keeps its own width and no
    reader mode drops lines depending on the selected columns.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    cells = F.split(F.col("value"), ",", -1)
    n = F.size(cells)

    def num(c):
        return F.coalesce(F.trim(c).try_cast("double"), F.lit(0.0))

    return lines.select(
        F.trim(cells[0]).try_cast("long").alias("row_id"),
        F.transform(F.slice(cells, 2, n - 2), num).alias("features"),
        num(F.element_at(cells, -1)).cast("int").alias("label"),
    )
