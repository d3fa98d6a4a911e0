"""Groups of near-duplicate documents: SuperMinHash bands, links confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.components import connected_components
from clickyield.llm.text import batch_function, mix, row_key, shingle_sets, shingles
from clickyield.session import materialize

# 32 bands of 5 values: two texts of similarity 0.8 share no band once in 300,000 times.
BANDS, ROWS = 32, 5
STEP = np.uint64(0x9E3779B97F4A7C15)
# Characters of the texts whose signatures are made together, which takes about 30 MB.
SIGNED_AT_ONCE = 1_000_000
# Shingles compared in one task; larger groups are compared block by block.
BLOCK_SHINGLES = 4_000_000


def super_minhash(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """A signature of each set of hashes; two sets agree in a value as often as their similarity says.

    Each item visits all places in an order of its own, with a value that
    grows with every visit, and a place keeps its least value.  Once every place of a
    set has a value of the current visit or an earlier one, no later visit can
    lower any, so that set is done; large sets are after the first.  All sets make their
    visits together.
    """
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    items = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    orders = None
    for visit in range(size):
        draw = mix(items + np.uint64(int(STEP) * (visit + 1) % (1 << 64)))
        at = visit + ((draw >> np.uint64(32)) * np.uint64(size - visit) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(items))
        place = at if orders is None else orders[rows, at]
        np.minimum.at(out.reshape(-1), owner * size + place, (np.uint64(visit) << np.uint64(56)) | (mix(draw) >> np.uint64(8)))
        going = (out.max(axis=1) >= np.uint64((visit + 1) << 56))[owner]
        if not going.any():
            break
        items, owner, at = items[going], owner[going], at[going]
        orders = np.tile(np.arange(size, dtype=np.uint8), (len(items), 1)) if orders is None else orders[going]
        orders[np.arange(len(items)), at] = orders[:, visit]
    return out


@batch_function("n_shingles long, set_key long, bands array<long>")
def _profile(texts: pd.Series, widths: pd.Series) -> pd.DataFrame:
    out: list[tuple] = []
    texts, width = texts.tolist(), int(widths.iloc[0]) if len(widths) else 1
    # Parts of about equal length, by the characters before each text.
    part = np.cumsum([len(text or "") for text in texts]) // SIGNED_AT_ONCE
    for here in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
        sets = shingle_sets([texts[i] for i in here], width)
        values = super_minhash(sets).reshape(len(sets), BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
        for i in range(ROWS):
            bands = mix(bands * STEP + values[:, :, i])
        for items, own in zip(sets, bands.view(np.int64)):
            out.append((len(items), np.uint64(xxhash.xxh3_64_intdigest(items.tobytes())).view(np.int64), own))
    return pd.DataFrame(out, columns=["n_shingles", "set_key", "bands"])


def near_duplicates(docs: DataFrame, percent: int = 80, block_shingles: int = BLOCK_SHINGLES, width: int = 4) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    A document is the set of its distinct runs of ``width`` words, A-Z in lower
    case (one run if it has fewer words).  Two are linked if the runs they share are
    at least ``percent`` of all that either has; ``component_id`` is the
    smallest doc_id that links lead to, and that document is ``kept``.

    Equal sets are one node from the start.  Nodes that share a band of their
    signatures form loose groups; each group's sets are then compared in full,
    until every member is joined or has met all others.  A group too large for
    one task is cut into blocks, and every two blocks meet in a task.

    NULL and empty texts have no runs and are linked with nothing.  Rows that
    repeat a doc_id each get a row.  A row without doc_id never names a
    component, and is only linked through a text equal to its own.
    """
    profile = materialize(docs.select("doc_id", _profile("text", F.lit(width)).alias("p")).select("doc_id", "p.*"), "signatures")
    filled = profile.where("n_shingles > 0")
    sets = materialize(
        filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands")), "sets"
    )
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low != high")
    loose = connected_components(banded.join(materialize(shared.select("band", "low"), "shared-bands"), "band").select("set_key", "low"))
    members = materialize(sets.join(loose, F.col("set_key") == F.col("node")).select("set_key", "first_id", "n", "root"), "members")
    links, whole = _confirmed(docs, members, percent, block_shingles, width)
    roots = links if whole else connected_components(links)
    named = sets.select("set_key", "first_id").join(roots.toDF("set_key", "root"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    named = materialize(named, "roots")
    names = materialize(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "names")
    found = materialize(named.join(names, "root").select("set_key", "component_id"), "components")
    return (
        profile.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
        .join(found, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def group_rows(docs: DataFrame, width: int = 4) -> DataFrame:
    """``row, group``: for each distinct ``row_key`` that of the first row among its near duplicates.

    Rows are in order of doc_id, those without one last.  Texts that share a
    doc_id are told apart, which ``near_duplicates`` by itself can't do.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("row"))
    found = near_duplicates(docs.select(place.alias("doc_id"), "text"), width=width)
    return found.select("doc_id.row", F.col("component_id.row").alias("group")).distinct()


def _confirmed(docs: DataFrame, members: DataFrame, percent: int, block_shingles: int, width: int) -> tuple[DataFrame, bool]:
    """Links from each node to the first of its component, and whether each group was in one task."""
    blocks = materialize(members.groupBy("root").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks")), "blocks")
    part = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("filter(sequence(0, blocks - 1), x -> x != part)"))
    tasks = (
        members.join(blocks, "root")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select("set_key", F.col("first_id").alias("doc_id"), "root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    # One row per document, so that its text is joined and cut into shingles once.
    wanted = tasks.groupBy("doc_id", "set_key").agg(F.collect_list(F.struct("root", "i", "j")).alias("tasks"))
    # The wanted rows grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(materialize(wanted, "wanted").hint("shuffle_hash"), "doc_id")
    sets = texts.select("set_key", "tasks", _shingle_bytes("text", "set_key", F.lit(width)).alias("items")).where("items is not null")
    grouped = sets.select("set_key", "items", F.explode("tasks").alias("t")).select("t.*", "set_key", "items")
    links = (
        grouped.repartition("root", "i", "j")
        .sortWithinPartitions("root", "i", "j", "set_key")
        .mapInPandas(lambda batches: _link_groups(batches, percent), "set_key long, root long")
    )
    return materialize(links, "confirmed-links"), (blocks.agg(F.max("blocks")).first()[0] or 1) == 1


@batch_function("binary")
def _shingle_bytes(texts: pd.Series, keys: pd.Series, widths: pd.Series) -> pd.Series:
    """The shingle set of each text whose set has the given key; rows that repeat a doc_id may have others."""
    found = [shingles(text, width).tobytes() for text, width in zip(texts, widths)]
    return pd.Series([f if np.uint64(xxhash.xxh3_64_intdigest(f)).view(np.int64) == key else None for f, key in zip(found, keys)])


def _link_groups(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in zip(batch["root"], batch["i"], batch["j"], batch["set_key"], batch["items"]))
    keys: list[int] = []
    roots: list[int] = []
    for _, group in groupby(rows, key=lambda row: row[:3]):
        distinct = {row[3]: np.frombuffer(row[4], np.uint64) for row in group}
        names = list(distinct)
        keys += names
        roots += [names[i] for i in link_sets(list(distinct.values()), percent)]
        if len(keys) > 100_000:
            yield pd.DataFrame({"set_key": keys, "root": roots})
            keys, roots = [], []
    yield pd.DataFrame({"set_key": keys, "root": roots}, dtype="int64")


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first member of its component.

    A component grows from a first set: each of its members meets all sets
    that are still outside.  Copies of one text leave with the first few
    meetings, so only sets that stay apart meet everyone.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(ids), bool)
    out = np.arange(len(sets))
    outside, outer_ids = np.arange(1, len(sets)), ids[sizes[0] :]
    queue, first = [0], 0
    while len(outside):
        if not queue:
            first = int(outside[0])
            queue, outside, outer_ids = [first], outside[1:], outer_ids[sizes[first] :]
            continue
        one = queue.pop()
        own = ids[starts[one] : starts[one] + sizes[one]]
        marked[own] = True
        shared = np.add.reduceat(marked[outer_ids], np.cumsum(sizes[outside]) - sizes[outside], dtype=np.int64)
        marked[own] = False
        linked = 100 * shared >= percent * (sizes[outside] + sizes[one] - shared)
        if linked.any():
            out[outside[linked]] = first
            queue += outside[linked].tolist()
            outer_ids = outer_ids[np.repeat(~linked, sizes[outside])]
            outside = outside[~linked]
    return out.tolist()
