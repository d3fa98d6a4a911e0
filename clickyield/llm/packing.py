"""Pack documents into training sequences of a fixed length, without related texts in one sequence."""

from __future__ import annotations

import bisect
import re
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.text import WORD, batch_function, row_key, words
from clickyield.session import materialize

SPREAD = 1 << 30
WORDS = re.compile(WORD)


@batch_function("words long, copies long")
def _measure(texts: pd.Series) -> pd.DataFrame:
    """The number of words of each text, and a hash of them that is blind to case and white space.

    Words take several times the memory of their text, so those of one text are held at a time.
    """
    counts, hashes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        found = words(text and text.lower())
        counts[i], hashes[i] = len(found), xxhash.xxh3_64_intdigest(b" ".join(found))
    return pd.DataFrame({"words": counts, "copies": hashes.view(np.int64)})


def pack(docs: DataFrame, capacity: int = 2048, block: int = 10_000, seed: int = 3, groups: DataFrame | None = None) -> DataFrame:
    """Assign every word of ``docs`` to a sequence of at most ``capacity`` words.

    Returns one row per piece: ``sequence, slot, doc_id, source, row`` (the
    ``row_key`` of its document), ``start_word, n_words, free`` (words left unused in its sequence).  Documents longer than
    a sequence are cut into full pieces and a rest.  A sequence holds at most
    one piece of a source and one of a group of copies (texts that differ in
    case and white space only).  ``groups`` has a ``group`` for the key of each
    ``row``, such as that of its near duplicates; a sequence holds at most one
    piece of each of these too.  Documents without words have no piece.  Each
    repeated row is packed by itself, apart from its copies.  Columns other than
    doc_id, text and source are not used; a NULL source is a source of its own.

    Pieces are dealt at random to blocks of about ``block`` pieces, so a source
    or copies of any number spread evenly, and each block is packed by best fit
    from the longest piece down.
    """
    # Ids and sources travel as text, which keeps NULLs and long integers exact in pandas.
    measured = docs.select(
        F.col("doc_id").cast("string"), F.col("source").cast("string"), _measure("text").alias("_m"), row_key().alias("row")
    ).select("doc_id", "source", "row", F.col("_m.words").alias("_words"), "_m.copies").where("_words > 0")
    if groups is not None:
        # Groups grow with the corpus, so they are never broadcast.
        measured = measured.join(groups.select("row", "group").hint("shuffle_hash"), "row", "left").withColumn("group", F.coalesce("group", "row"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_words") - 1, F.lit(capacity).cast("long")))
    pieces = materialize(
        measured.select("*", start.alias("start_word"))
        .withColumn("n_words", F.least(F.lit(capacity), F.col("_words") - F.col("start_word")))
        .withColumns({"capacity": F.lit(capacity), "block": (F.rand(seed) * SPREAD).cast("long")})
        .drop("_words"),
        "pieces",
    )
    blocks = max(1, -(-pieces.count() // block))
    packed = (
        pieces.withColumn("block", F.col("block") % blocks)
        .groupBy("block")
        .applyInPandas(_pack_block, "sequence string, slot int, doc_id string, source string, row long, start_word long, n_words long, free long")
    )
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))


def with_texts(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """``packed`` with the ``text`` of each piece, and without ``row``.

    The pieces of a document, one after the other, are its text with all its white
    space.  Each text is moved once, to where all pieces of it are cut.
    """
    pieces = packed.groupBy("row").agg(F.collect_list(F.struct(*packed.drop("row").columns)).alias("pieces"))
    texts = docs.select(row_key().alias("row"), "text").dropDuplicates(["row"])
    # The pieces grow with the corpus, so they are never broadcast.
    cut = texts.join(pieces.hint("shuffle_hash"), "row").select("pieces", _cut("text", "pieces.start_word", "pieces.n_words").alias("text"))
    return cut.select(F.explode(F.arrays_zip("pieces", "text")).alias("p")).select("p.pieces.*", "p.text")


@batch_function("array<string>")
def _cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
    out = []
    for text, begin, size in zip(texts, starts, sizes):
        # Nothing starts later, so the text is one piece.
        if not any(begin):
            out.append([text] * len(begin))
            continue
        ends = [0, *(m.end() for m in WORDS.finditer(text))]
        ends[-1] = len(text)
        out.append([text[ends[a] : ends[a + n]] for a, n in zip(begin, size)])
    return pd.Series(out)


def _pack_block(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["n_words", "doc_id", "start_word"], ascending=[False, True, True], kind="stable")
    block, capacity = pieces["block"].iloc[0], int(pieces["capacity"].iloc[0])
    kinds = [pd.factorize(pieces[c], use_na_sentinel=False)[0].tolist() for c in ("source", "copies", "group") if c in pieces]
    bins, free = best_fit(pieces["n_words"].tolist(), list(zip(*kinds)), capacity)
    out = pieces[["doc_id", "source", "row", "start_word", "n_words"]].assign(bin=bins)
    return out.assign(
        sequence=[f"{block}-{b}" for b in bins], slot=out.groupby("bin").cumcount(), free=[free[b] for b in bins]
    ).drop(columns="bin")


def best_fit(sizes: list[int], kinds: list[tuple[int, ...]], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item, and the room left in each bin.

    ``kinds`` has each item's source and its groups of related texts, one of each
    sort; a bin takes none of them twice.  Open bins are ordered by the room they have left.  An item goes up
    from the tightest bin that it fits until a bin's bitmap shares no bit with
    its own; if none is left, it opens a new bin.
    """
    groups = Counter(group for _, *related in kinds for group in enumerate(related))
    bits: dict[tuple, int] = {}
    open_bins: list[tuple[int, int]] = []
    holding: Counter[int] = Counter()  # open bins by bit: an item that conflicts with all of them needs no search
    held: list[list[int]] = []
    bitmaps: list[int] = []
    free: list[int] = []
    out = []
    for size, (source, *related) in zip(sizes, kinds):
        own = [1 << bits.setdefault(("source", source), len(bits))]
        own += [1 << bits.setdefault(("related", group), len(bits)) for group in enumerate(related) if groups[group] > 1]
        bitmap = sum(own)
        at = len(open_bins)
        if all(holding[b] < len(open_bins) for b in own):
            at = bisect.bisect_left(open_bins, (size, -1))
            while at < len(open_bins) and bitmaps[open_bins[at][1]] & bitmap:
                at += 1
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
            bitmaps.append(0)
            held.append([])
        free[chosen] = room - size
        bitmaps[chosen] |= bitmap
        if room > size:
            bisect.insort(open_bins, (room - size, chosen))
            holding.update(own)
            held[chosen] += own
        else:
            holding.subtract(held[chosen])
        out.append(chosen)
    return out, free
