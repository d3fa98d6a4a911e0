"""Remove passages of three or more lines that the corpus has had before."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.text import SPACES, batch_function, row_key, windows
from clickyield.session import materialize

WINDOW = 3


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated line windows removed from ``text``, and ``n_lines``, ``n_removed``.

    Lines are cut at ``\\n`` and compared without white space at their ends;
    blank lines are skipped.  Every run of three lines is hashed.  A run that
    occurs again anywhere loses its later occurrences, in order of doc_id and
    position: the covered lines are merged and removed, with the blank lines
    that follow them.  The first occurrence stays whole, also where a later one
    overlaps it.  Texts of fewer than three lines, empty and NULL texts stay as
    they are (``n_lines`` is 0 without lines).  Rows that repeat both doc_id and
    text are one document and get the same result.  Columns named ``n_lines``
    and ``n_removed`` are replaced; ``_row`` and ``_lines`` are reserved.
    """
    keyed = docs.drop("n_lines", "n_removed").withColumn("_row", row_key())
    found = materialize(keyed.select("_row", "doc_id", F.posexplode(_line_windows("text")).alias("at", "hash")), "line-windows")
    place = F.struct("doc_id", "_row", "at")
    first = materialize(
        found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("hash", "first"),
        "repeated-windows",
    )
    start = F.when(F.col("first._row") == F.col("_row"), F.greatest("at", F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    covered = (
        found.join(first, "hash")
        .where(~F.struct("doc_id", "_row", "at").eqNullSafe(F.col("first")))
        .select("_row", start.alias("start"), (F.col("at") + WINDOW).alias("end"))
        .where("start < end")
        .groupBy("_row")
        .agg(F.collect_set(F.struct("start", "end")).alias("_lines"))
    )
    # The covered lines grow with the corpus, so they are never broadcast.
    cleaned = keyed.join(materialize(covered, "covered-lines").hint("shuffle_hash"), "_row", "left").withColumn("_lines", _without_covered("text", "_lines"))
    return cleaned.withColumns({"text": F.col("_lines.text"), "n_lines": F.col("_lines.n_lines"), "n_removed": F.col("_lines.n_removed")}).drop(
        "_row", "_lines"
    )


def _content(text: str | None) -> tuple[list[str], list[int]]:
    """All lines of a text, and which of them are not blank."""
    lines = (text or "").split("\n")
    return lines, [i for i, line in enumerate(lines) if line.strip(SPACES)]


@batch_function("array<long>")
def _line_windows(texts: pd.Series) -> pd.Series:
    """A hash of every three neighbouring lines."""

    def of(text: str | None) -> np.ndarray:
        lines, filled = _content(text)
        hashes = [xxhash.xxh3_64_intdigest(lines[i].strip(SPACES).encode("utf-8", "surrogatepass")) for i in filled]
        return windows(np.array(hashes, np.uint64), WINDOW).view(np.int64)

    return texts.map(of)


@batch_function("text string, n_lines long, n_removed long")
def _without_covered(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
    """Each text without the covered lines."""

    def of(text: str | None, spans: list | None) -> tuple[str | None, int, int]:
        lines, filled = _content(text)
        if spans is None:
            return text, len(filled), 0
        gone = np.zeros(len(filled), bool)
        for span in spans:
            gone[span["start"] : span["end"]] = True
        # A blank line shares the lot of the line before it.
        owner = np.searchsorted(filled, np.arange(len(lines)), "right") - 1
        return "\n".join(line for line, i in zip(lines, owner) if i < 0 or not gone[i]), len(filled), int(gone.sum())

    return pd.DataFrame([of(*x) for x in zip(texts, covered)], columns=["text", "n_lines", "n_removed"])
