"""Whiten embedding vectors, with exact covariances from the variances of sums of dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.session import materialize

# An entry c of a vector is worked on as the integer floor(1024 * c) + 100000.
SCALE, OFFSET = 1024, 100_000
LONG = 1 << 63


def whiten(vectors: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """The largest principal components of every vector, scaled to unit variance.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``, one row per vector and component, numbered from 1 by
    falling variance.  ``n`` counts the vectors that the components are fitted
    on, which are all; ``deviation`` is the exact sum over dimensions of
    (n * x - sum of x) squared, NULL beyond 64 bits; ``explained`` is the
    component's share of all variance.  ``identity_error`` is the largest
    difference between the covariance of ``whitened``, as measured, and the identity.

    Vectors that are NULL, or hold NULL, non-finite entries or ones too large for
    64 bits, are left out, and so are those that don't have the most common number of
    dimensions.  Rows that repeat a vec_id, or have none, each count and get rows.
    A component without variance, as where all vectors are equal, has NULL
    in ``whitened`` and no part in ``identity_error``.  Other columns are not used.
    """
    # Spark may work out entries before it leaves out those that are too large.
    entry = lambda c: F.try_add(F.floor(SCALE * c.cast("double")), F.lit(OFFSET))
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LONG / (4 * SCALE), F.lit(False)))
    whole = vectors.where(usable).select("vec_id", F.transform(column, entry).alias("x"))
    sums = whole.select(F.size("x").alias("width"), F.posexplode("x").alias("i", "x"))
    sums = sums.groupBy("width", "i").agg(F.count("x").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total"))
    by_width: dict[int, list] = {}
    for row in sums.orderBy("i").collect():
        by_width.setdefault(row["width"], []).append(row)
    if not by_width:
        return vectors.sparkSession.createDataFrame([], _schema(vectors))
    width = max(by_width, key=lambda w: (by_width[w][0]["n"], w))
    n, totals = by_width[width][0]["n"], [int(row["total"]) for row in by_width[width]]
    fitted = whole.where(F.size("x") == width)
    variances, axes = np.linalg.eigh(covariance(fitted, n, totals))
    trace = variances.sum()
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    varies = variances > width * np.finfo(float).eps * max(variances[0], 1e-9)
    scaled = axes[:, varies] / np.sqrt(variances[varies])
    found = materialize(fitted.select("vec_id", _project(n, totals, scaled)("x").alias("p")).select("vec_id", "p.*"), "whitened")
    pairs = [(i, j) for i in range(varies.sum()) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j)) for i, j in pairs]
    error = found.agg(F.array_max(F.array(*errors, F.lit(0.0)))).first()[0]
    shares = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(float(v / trace) if trace > 0 else 0.0).alias("explained")) for i, v in enumerate(variances)])
    return found.select("vec_id", "deviation", "whitened", F.explode(shares).alias("c")).select(
        "vec_id",
        "c.component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("c.component") - 1).alias("whitened"),
        "c.explained",
        F.lit(float(error)).alias("identity_error"),
    )


def _schema(vectors: DataFrame) -> str:
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def covariance(rows: DataFrame, n: int, totals: list[int]) -> np.ndarray:
    """The covariance matrix of the integer vectors ``x`` of ``rows``, each entry rounded once.

    The variance of a sum of two dimensions exceeds the sum of their variances
    by twice their covariance, so squares of single dimensions and of sums of two
    are all that is added up.  Values are centred at the integer below their
    mean before they are squared; what that leaves of the mean is taken off the
    totals.  All of this is exact.  Each task sends one number per pair of dimensions.
    """
    width = len(totals)
    centre = np.array([total // n for total in totals], np.int64)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width), object)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width) - centre
            if 4 * int(np.abs(x).max(initial=0)) ** 2 * len(x) >= LONG:
                x = x.astype(object)
            for i in range(width):
                pair = x[:, i:] + x[:, i : i + 1]
                pair[:, 0] = x[:, i]
                sums[i, i:] += (pair * pair).sum(axis=0)
        i, j = np.triu_indices(width)
        totals = pa.array([Decimal(int(s)) for s in sums[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), totals], ["i", "j", "total"])

    found = rows.select("x").mapInArrow(squares, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    rest = [total % n for total in totals]
    # n * n times the variance of each dimension and of each sum of two.
    spread = {(r["i"], r["j"]): n * int(r["total"]) - (rest[r["i"]] + (rest[r["j"]] if r["i"] != r["j"] else 0)) ** 2 for r in found.collect()}
    out = np.empty((width, width))
    for (i, j), both in spread.items():
        out[i, j] = out[j, i] = both / (n * n) if i == j else (both - spread[i, i] - spread[j, j]) / (2 * n * n)
    return out


def _project(n: int, totals: list[int], axes: np.ndarray) -> Column:
    """A column function: the exact deviation of each vector, and its centred product with ``axes``."""
    centre = np.array([total // n for total in totals], np.int64)
    rest = np.array([total % n for total in totals], np.int64)

    def project(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy()) - centre if len(vectors) else np.empty((0, len(centre)), np.int64)
        whitened = (x - rest / n) @ axes
        if (n * (int(np.abs(x).max(initial=0)) + 1)) ** 2 * len(centre) >= LONG:
            x = x.astype(object)
        apart = n * x - rest
        deviation = [d if d < LONG else None for d in (apart * apart).sum(axis=1).tolist()]
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": list(whitened)})

    return F.pandas_udf(project, "deviation long, whitened array<double>")
