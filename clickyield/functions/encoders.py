"""Column-level feature encoders.  All are built-in expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known connection types with their own one-hot slot; anything else shares the last.
CONNECTION_TYPES = [0, 2, 6]
HOUR_SLOTS = 12
RANK_CENTER = 100
RANK_SCALE = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize(c: Column | str) -> Column:
    """1 when the value is above 0, else 0; NULL gives 0.

    Text counts by the number it holds; other text gives 1, and empty text 0.
    """
    c = _col(c)
    number = c.try_cast("double")
    return F.when((number > 0) | (number.isNull() & (c.cast("string") != "")), F.lit(1)).otherwise(F.lit(0))


def one_hot(slot: Column | str, width: int) -> Column:
    """Array of ``width`` doubles with 1.0 at ``slot``; a NULL slot gives all zeros."""
    slot = _col(slot)
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def hour_slot(h: Column | str, hours: int = 2) -> Column:
    return F.floor(_col(h) / hours).cast("int")


def index_with_other(c: Column | str, known: Sequence[int]) -> Column:
    """Position of the value in ``known``, or ``len(known)`` for anything else (NULL too)."""
    c = _col(c)
    expr = F.lit(len(known))
    for i, v in reversed(list(enumerate(known))):
        expr = F.when(c == v, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def midrange_scale(x: Column | str, lo: Column, hi: Column, scale: float = 1.0, places: int = 5) -> Column:
    """Map ``[lo, hi]`` onto ``[-scale, scale]``; 0 for a constant range."""
    x = _col(x)
    scaled = (x - (hi + lo) / 2) / (hi - lo) * 2 * scale
    return F.when(hi == lo, F.lit(0.0)).otherwise(F.round(scaled, places))


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def rank_score(rank: Column | str, scale: float = 1.0, places: int = 5) -> Column:
    """Sigmoid of ``(100 - rank) / 50`` relative to the score of rank 0."""
    z = (F.lit(RANK_CENTER) - _col(rank)) / F.lit(RANK_SCALE)
    top = 1.0 / (1.0 + math.exp(-(RANK_CENTER / RANK_SCALE)))
    return F.round(_sigmoid(z) / F.lit(top) * scale, places)


def magnitude_bucket(x: Column | str, step: int = 5) -> Column:
    """Order of magnitude and leading-digit band of ``floor(x)``.

    ``e`` is the digit count minus one (0 below 10), and the bucket is
    ``e * ceil(10 / step) + floor(x / 10^e / step)``, in integer arithmetic.
    """
    n = F.floor(_col(x)).cast("long")
    e = F.when(n >= 10, F.length(n.cast("string")) - 1).otherwise(F.lit(0))
    per_decade = -(-10 // step)
    return (e * per_decade + F.floor(n / (F.pow(F.lit(10), e) * step))).cast("int")
