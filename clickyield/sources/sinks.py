"""Writers: partition overwrite, whole-table replace, CSV extracts and text parts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str], writers_per_partition: int | None = None, dealt: bool = False) -> None:
    """Rewrite only the partitions present in ``df`` and leave the others.

    Spark stages the files and swaps the touched partitions at job commit,
    so rerunning a day (or restarting after a stop) is idempotent.

    Rows are hash-partitioned on the partition keys plus a spread column, so
    each output partition is written by ``writers_per_partition`` tasks (one
    file each) instead of every task writing a small file into every
    partition.  By default the spread follows the shuffle-partition count
    (one writer per 256 shuffle partitions), which a cluster sizes to its
    data: a large run splits each hour over many writers, a small one keeps
    one writer per partition.

    Rows that are ``dealt`` already are not moved: each task writes what it has, a
    file per partition.  That suits few partitions that all tasks have rows of.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = writers_per_partition or max(1, tasks // 256)
    by = [F.col(k) for k in keys]
    if spread > 1:
        by.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread)))
    (
        (df if dealt else df.repartition(tasks, *by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, keys: Sequence[str], start: dt.date, end: dt.date, day: str = "ymd", dealt: bool = False) -> None:
    """Make the rows of ``df`` the whole content of the days from ``start`` to ``end`` in a stored table.

    Partitions of those days that ``df`` has no rows for are emptied, so nothing stays
    of rows that are gone.  Other days are neither written nor touched.  A rerun after a
    stop does all of it again.  ``df`` is computed twice if the table has such days
    already, so hand over a stored one where that is dear.  ``dealt`` is that of ``overwrite_partitions``.
    """
    spark = df.sparkSession
    inside = F.col(day).between(F.lit(start), F.lit(end))
    new = df.where(inside)
    try:
        stored = spark.read.schema(df.schema).parquet(path)
        old = {tuple(r) for r in stored.where(inside).select(*keys).distinct().collect()}
    except AnalysisException:
        old = set()
    gone = old - {tuple(r) for r in new.select(*keys).distinct().collect()} if old else old
    overwrite_partitions(new, path, keys, dealt=dealt)
    nothing = spark.createDataFrame([], StructType([f for f in df.schema.fields if f.name not in keys]))
    for values in sorted(gone, key=str):
        folder = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(keys, values)]
        nothing.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *folder]))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table with the result of a query."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, by: Sequence[str] = (), header: bool = False) -> None:
    """Comma-separated extract, one folder per value of ``by``."""
    writer = df.write.mode("overwrite").option("header", str(header).lower())
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def write_text_parts(df: DataFrame, path: str, part_col: str, order_col: str) -> None:
    """One text file per part, lines in ``order_col`` order, written unchanged.

    Each part is a bounded group, so it is moved whole to one task and
    written as a single file under ``<part_col>=<n>``.
    """
    (
        df.repartition(part_col)
        .sortWithinPartitions(part_col, order_col)
        .select(part_col, "line")
        .write.mode("overwrite")
        .partitionBy(part_col)
        .option("lineSep", "\n")
        .text(path)
    )


def write_lines(df: DataFrame, path: str, col: str = "line") -> None:
    df.select(col).write.mode("overwrite").text(path)


def save_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Persist small lookup tables (vocabularies, ranges, keys) between jobs."""
    for name, t in tables.items():
        t.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def load_tables(spark: SparkSession, path: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{path.rstrip('/')}/{n}") for n in names}


def lit_date(value) -> F.Column:
    return F.lit(str(value)).cast("date")
