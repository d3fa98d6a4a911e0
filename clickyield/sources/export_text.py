"""The attributed-click text export: one ``\\x01``-separated line per click.

Lines are read as text and split by hand rather than with the CSV reader:
the reader's malformed-line handling depends on which columns a query
selects, while a field-count check on the split line does not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.schemas import EXPORT_FIELDS, TOKEN_TO_EMPTY, TOKEN_TO_ZERO

FIELD_SEP = "\x01"
NULL_TOKEN = "null"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included
    (``trim`` alone removes only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def split_lines(
    lines: DataFrame,
    fields: Sequence[str] = EXPORT_FIELDS,
    sep: str = FIELD_SEP,
    lower: bool = True,
    line_col: str = "line",
) -> DataFrame:
    """Strip (and lower-case) each line and split it with no quoting.

    Adds ``n_fields`` and ``fields`` (the array of texts); empty trailing
    fields count, so an empty line has one field.
    """
    text = strip_ws(F.col(line_col))
    if lower:
        text = F.lower(text)
    parts = F.split(text, re.escape(sep), -1)
    return lines.withColumn("fields", parts).withColumn("n_fields", F.size("fields"))


def read_delimited(
    lines: DataFrame,
    fields: Sequence[str] = EXPORT_FIELDS,
    sep: str = FIELD_SEP,
    lower: bool = True,
    keep: Sequence[str] = ("line_id",),
) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into named text fields.

    Returns ``(kept, bad)``: kept lines have exactly ``len(fields)`` fields and
    come out as one string column per field (plus the ``keep`` columns); bad
    lines keep their id, file and field count for quarantine.
    """
    split = split_lines(lines, fields, sep, lower)
    good = split.where(F.col("n_fields") == len(fields))
    kept = good.select(*keep, *[F.col("fields")[i].alias(name) for i, name in enumerate(fields)])
    bad_cols = [c for c in ("line_id", "file_name") if c in lines.columns] + ["n_fields", "line"]
    bad = split.where(F.col("n_fields") != len(fields)).select(*bad_cols)
    return kept, bad


def line_counts(lines: DataFrame, fields: Sequence[str] = EXPORT_FIELDS, sep: str = FIELD_SEP) -> DataFrame:
    """Lines read, kept and dropped per file, in one aggregate."""
    split = split_lines(lines, fields, sep)
    ok = (F.col("n_fields") == len(fields)).cast("long")
    return split.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.sum(ok).alias("lines_kept"),
        F.sum(1 - ok).alias("lines_bad"),
    )


def fill_null_tokens(
    df: DataFrame,
    to_zero: Sequence[str] = TOKEN_TO_ZERO,
    to_empty: Sequence[str] = TOKEN_TO_EMPTY,
    token: str = NULL_TOKEN,
) -> DataFrame:
    """Replace the missing-value token (or a real NULL) by '0' or '' per column."""
    out = df
    for c in to_zero:
        out = out.withColumn(c, F.when(F.col(c).isNull() | (F.col(c) == token), F.lit("0")).otherwise(F.col(c)))
    for c in to_empty:
        out = out.withColumn(c, F.when(F.col(c).isNull() | (F.col(c) == token), F.lit("")).otherwise(F.col(c)))
    return out


def clean_value(col: Column) -> Column:
    """Strip a field and turn commas into dots, so the CSV extract needs no quoting."""
    return F.translate(strip_ws(col), ",", ".")
