"""Passages that the corpus has more than once, found with sparse suffix arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.ordering import with_neighbours
from clickyield.llm.text import batch_function, mix, row_key, windows, word_hashes, words
from clickyield.session import materialize

MIN_WORDS = 50
SEED = 8
# Every passage of MIN_WORDS words has so many seeds, and the least of them is kept.
SPAN = MIN_WORDS - SEED + 1
# Words kept on either side of a seed: enough to tell whether a passage is long enough.
SIDE = MIN_WORDS - SEED
SUFFIX_BYTES = 4 * (MIN_WORDS + SIDE)
BASE = 0x9E3779B97F4A7C15


def minimisers(seeds: np.ndarray) -> np.ndarray:
    """Positions whose seed is the least of some ``SPAN`` neighbours.

    Equal passages select equal positions.  Where one run of words follows
    itself at short distance, again and again, the first two and last two
    positions and one per span between them are enough.
    """
    if len(seeds) < SPAN:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(seeds, SPAN).argmin(axis=1) + np.arange(len(seeds) - SPAN + 1)
    at = np.unique(least)
    gaps, total = np.diff(at), np.cumsum(mix(seeds))
    between = total[at[1:]] - total[at[:-1]]
    near = (seeds[at[1:]] == seeds[at[:-1]]) & (gaps < SPAN)
    # Places whose seed alone recurs, with other words in between, are all kept.
    again = near[1:] & near[:-1] & (gaps[1:] == gaps[:-1]) & (between[1:] == between[:-1])
    new = np.r_[True, True, ~again][: len(at)]
    run, first = np.cumsum(new) - 1, np.flatnonzero(new)
    last = np.r_[first[1:], len(at)] - 1
    order = np.arange(len(at))
    step = (at - at[first[run]]) // SPAN
    return at[(order < first[run] + 2) | (order > last[run] - 2) | np.r_[True, step[1:] != step[:-1]]]


@batch_function("array<struct<at:int,seed:long>>")
def _seeds(texts: pd.Series) -> pd.Series:
    def of(text: str | None) -> list:
        seeds = windows(word_hashes(words(text)), SEED)
        at = minimisers(seeds)
        return [{"at": a, "seed": s} for a, s in zip(at.tolist(), seeds[at].view(np.int64).tolist())]

    return texts.map(of)


@batch_function("array<struct<at:int,gap:int,suffix:binary>>")
def _suffixes(texts: pd.Series, places: pd.Series) -> pd.Series:
    """From each place the words that follow, then those before it from right to left, as sortable bytes.

    ``gap`` is the distance from the place before.
    """

    def of(text: str | None, at: np.ndarray) -> list:
        own = word_hashes(words(text)).astype(">u4") | np.uint32(1)
        padded = np.concatenate([np.zeros(SIDE, ">u4"), own.astype(">u4"), np.zeros(SIDE, ">u4")])
        out, last = [], -MIN_WORDS
        for a in sorted(int(x) for x in at):
            middle = a + SIDE
            suffix = np.concatenate([padded[middle : middle + MIN_WORDS], padded[middle - SIDE : middle][::-1]])
            out.append({"at": a, "gap": a - last, "suffix": suffix.astype(">u4").tobytes()})
            last = a
        return out

    return pd.Series([of(*x) for x in zip(texts, places)])


def _table(suffixes: pd.Series) -> np.ndarray:
    """The word hashes of suffixes, one row each; zeros for none."""
    return np.frombuffer(b"".join(bytes(SUFFIX_BYTES) if x is None else x[:SUFFIX_BYTES] for x in suffixes), ">u4").reshape(-1, MIN_WORDS + SIDE)


@batch_function("b_before int, b_after int, a_before int, a_after int, more boolean, around array<long>")
def _compared(suffixes: pd.Series, before: pd.Series, after: pd.Series, gaps: pd.Series) -> pd.DataFrame:
    """Each suffix beside its two neighbours: the words it shares with them, whether it equals one, and the runs around it."""
    own, b, a = _table(suffixes), _table(before), _table(after)
    again, more = (own == b).all(axis=1), (own == a).all(axis=1)
    (b_before, b_after), (a_before, a_after) = _common(own, b), _common(own, a)
    # Of equal suffixes the first speaks for all.
    reach = np.where(again, 0, np.maximum(b_after, a_after))
    around = pd.Series(_passages(own, reach, gaps.to_numpy()), dtype=object)
    return pd.DataFrame(
        {"b_before": b_before, "b_after": b_after, "a_before": a_before, "a_after": a_after, "more": again | more, "around": around}
    )


def _common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that suffixes share before their places, and from them on; 0 without a common seed."""
    same = (a == b) & (a != 0)
    run = lambda part: np.cumprod(part, axis=1, dtype=np.int32).sum(axis=1, dtype=np.int32)
    after = run(same[:, :MIN_WORDS])
    return np.where(after >= SEED, run(same[:, MIN_WORDS:]), 0), np.where(after >= SEED, after, 0)


def _passages(table: np.ndarray, reach: np.ndarray, gaps: np.ndarray) -> list[np.ndarray]:
    """A hash of each run of ``MIN_WORDS`` words with 8, 9, ... ``reach`` words from the place on.

    It is 0 where the text is too short, and for runs that hold the place before, which has them already.
    """
    text = np.concatenate([table[:, MIN_WORDS:][:, ::-1], table[:, :MIN_WORDS]], axis=1)
    power = np.array([pow(BASE, i, 1 << 64) for i in range(text.shape[1])], np.uint64)
    inverse = np.array([pow(BASE, -i, 1 << 64) for i in range(SIDE + 1)], np.uint64)
    total = np.zeros((len(text), text.shape[1] + 1), np.uint64)
    np.cumsum(mix(text.astype(np.uint64)) * power, axis=1, out=total[:, 1:])
    hashes = mix((total[:, MIN_WORDS:] - total[:, : SIDE + 1]) * inverse)
    # Absent words stand at the ends only.
    hashes[(text[:, : SIDE + 1] == 0) | (text[:, MIN_WORDS - 1 :] == 0) | (SIDE - np.arange(SIDE + 1) >= gaps[:, None])] = 0
    return [row[: max(0, n - SEED + 1)] for row, n in zip(hashes.view(np.int64), reach)]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that stand elsewhere too: ``doc_id, start_word, n_words, other_id``.

    Words are compared as they are.  Of every 43 neighbouring eight-word seeds
    the least hash is kept, so two copies of a passage keep the same places.
    The suffixes at places whose seed occurs again are sorted; each is compared
    with its neighbours, and the match is extended to the right and to the
    left.  A neighbour has the longest match to the right, but a suffix further
    away may match more to the left; so the 50-word runs around each distinct
    suffix, as far as its neighbours match, are looked up among those of all others.

    Overlapping matches of a document are one passage; ``other_id`` is the
    smallest doc_id that a match was found in, which is its own for a text that
    repeats itself.  Where one run of words is repeated over and over at short
    distance, a few words at the ends of it can be missing.

    NULL, empty and shorter texts have no passages.  Rows that repeat doc_id and
    text count as copies of each other and share their rows in the result.
    """
    keyed = docs.select("doc_id", "text").withColumn("_row", row_key())
    seeds = materialize(keyed.select("_row", F.inline(_seeds("text"))), "seeds")
    again = materialize(seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"), "repeated-seeds")
    places = materialize(seeds.join(again, "seed").groupBy("_row").agg(F.collect_set("at").alias("_places")), "places")
    # The places grow with the corpus, so they are never broadcast.
    suffixes = materialize(
        keyed.join(places.hint("shuffle_hash"), "_row")
        .select("doc_id", "_row", F.inline(_suffixes("text", "_places")))
        # The row at the end tells equal suffixes apart, so that many of them can be dealt out.
        .withColumn("suffix", F.concat("suffix", F.unhex(F.lpad(F.hex("_row"), 16, "0")))),
        "suffixes",
    )
    beside = with_neighbours(
        suffixes, "suffix", before={"b_suffix": "suffix", "b_id": "doc_id"}, after={"a_suffix": "suffix", "a_id": "doc_id"}
    )
    pairs = materialize(
        beside.select("doc_id", "_row", "at", "b_id", "a_id", _compared("suffix", "b_suffix", "a_suffix", "gap").alias("c")).select("*", "c.*").drop("c"),
        "compared-suffixes",
    )
    match = lambda side: F.struct(
        (F.col("at") - F.col(f"{side}_before")).alias("start"), (F.col("at") + F.col(f"{side}_after")).alias("end"), F.col(f"{side}_id").alias("other")
    )
    beside = pairs.select("doc_id", "_row", F.explode(F.array(match("b"), match("a"))).alias("m")).select("doc_id", "_row", "m.*")
    found = beside.where(F.col("end") - F.col("start") >= MIN_WORDS).unionByName(_further_matches(pairs))
    order = Window.partitionBy("_row").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_row", "passage")
        .agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start_word"), F.max("end").alias("end"), F.min("other").alias("other_id"))
        .select("doc_id", F.col("start_word").cast("long"), (F.col("end") - F.col("start_word")).cast("long").alias("n_words"), "other_id")
    )


def _further_matches(pairs: DataFrame) -> DataFrame:
    """Matches of suffixes that equal no other: the runs of words around them that stand elsewhere too."""
    runs = pairs.select("doc_id", "_row", "at", "more", F.posexplode("around").alias("n", "hash")).where("hash != 0")
    runs = runs.withColumn("start", F.col("at") + F.col("n") - SIDE)
    place = F.xxhash64("_row", "start")
    shared = (
        runs.groupBy("hash")
        .agg(F.min(place).alias("one"), F.max(place).alias("two"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("one != two")
        .select("hash", "low", "high")
    )
    other = F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low"))
    return (
        runs.where("not more")
        .join(materialize(shared, "shared-passages"), "hash")
        .groupBy("doc_id", "_row", "at")
        .agg(F.min("start").alias("start"), (F.max("start") + MIN_WORDS).alias("end"), F.min(other).alias("other"))
        .drop("at")
    )
