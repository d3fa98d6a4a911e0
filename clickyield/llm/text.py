"""Words, hashes and shingles of document texts, shared by the corpus operators.

A word is a longest run of characters other than space and the control
characters tab to carriage return.  ``bytes.split()`` cuts at exactly those,
and ``bytes.lower()`` folds A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def batch_function(schema: str) -> Callable:
    """Make a pandas UDF of a function when it is used, so that modules load without a session."""

    def decorate(function: Callable) -> Callable[..., Column]:
        @wraps(function)
        def apply(*columns: Column | str) -> Column:
            return F.pandas_udf(function, schema)(*columns)

        return apply

    return decorate


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def row_key(*cols: str) -> Column:
    """A 64-bit key of a document row from its id and text, never NULL.

    Rows that repeat both are one document to the operators that join on it.
    """
    return F.xxhash64(*(F.col(c) for c in (cols or ("doc_id", "text"))))


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text, optionally with A-Z in lower case."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring items, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n] + np.uint64(i + 1))
    return out


def shingles(text: str | None, width: int = 4) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs, A-Z in lower case.

    A text of fewer words is one run; one without words has none.
    """
    return shingle_sets([text], width)[0]


def shingle_sets(texts: list[str | None], width: int = 4) -> list[np.ndarray]:
    """The ``shingles`` of each text; all texts are hashed together, which short ones need to be quick."""
    tokens = [words(text, lower=True) for text in texts]
    hashes = word_hashes([token for own in tokens for token in own])
    runs = windows(hashes, width)
    out, end = [], 0
    for own in tokens:
        start, end = end, end + len(own)
        if len(own) < width:
            out.append(windows(hashes[start:end], len(own)) if own else hashes[:0])
            continue
        found = np.sort(runs[start : end - width + 1])
        out.append(found[np.append(True, found[1:] != found[:-1])])
    return out
