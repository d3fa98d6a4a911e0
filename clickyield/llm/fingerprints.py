"""Fingerprints of documents from their improbable byte windows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.ordering import with_neighbours

WIDTH = 32  # bytes in a window
LEVELS = 256  # steps of entropy
NEAR = 16  # a feature is the rarest window among this many on either side
FILTER_BITS, BITS_PER_FEATURE, FEATURES_PER_FILTER = 2048, 5, 160
# c * log2(c) in whole steps, so that running sums are exact
_TERMS = np.array([0] + [round(c * np.log2(c) * 4096) for c in range(1, WIDTH + 1)], np.int64)
_GAINS = np.diff(_TERMS)  # by one more of the same byte
_TOP = WIDTH * int(np.log2(WIDTH)) * 4096


def entropies(data: bytes) -> np.ndarray:
    """The byte entropy of every window of ``WIDTH`` bytes, in ``LEVELS`` steps."""
    x = np.frombuffer(data, np.uint8)
    if len(x) < WIDTH:
        return np.empty(0, np.int64)
    # How often a byte occurred in the window before it, and will in the one after it.
    seen, coming = np.zeros(len(x), np.uint8), np.zeros(len(x), np.uint8)
    for gap in range(1, WIDTH):
        same = (x[gap:] == x[:-gap]).view(np.uint8)
        seen[gap:] += same
        coming[:-gap] += same
    repeated = np.cumsum(_GAINS[seen])
    repeated[WIDTH:] -= np.cumsum(_GAINS[coming[:-WIDTH]])
    return (_TOP - repeated[WIDTH - 1 :]) * (LEVELS - 1) // _TOP


def entropies_after_edit(before: np.ndarray, edited: bytes, same: int) -> np.ndarray:
    """``entropies(edited)``, given those of a text that has the same first ``same`` bytes."""
    kept = max(0, same - WIDTH + 1)
    return np.concatenate([before[:kept], entropies(edited[kept:])])


def entropy_counts(docs: DataFrame) -> np.ndarray:
    """How many byte windows of the corpus have each entropy, from all texts.

    Each batch of rows is summed where it is read; one row per level reaches the driver.
    """

    def count(batches):
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(entropies(_bytes(text)), minlength=LEVELS)
        yield pd.DataFrame({"level": np.arange(LEVELS), "windows": total})

    out = np.zeros(LEVELS, np.int64)
    for level, n in docs.select("text").mapInPandas(count, "level int, windows long").groupBy("level").sum("windows").collect():
        out[level] = n
    return out


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


class Digest:
    """Bloom filters chained in text order, each of up to ``FEATURES_PER_FILTER`` features."""

    def __init__(self, filters: np.ndarray):
        self.filters = filters

    @classmethod
    def of(cls, data: bytes, rarity: np.ndarray, levels: np.ndarray | None = None) -> Digest:
        """The digest of a text: its windows that are the rarest around, by the entropy ranks ``rarity``.

        ``levels`` are the text's ``entropies``, if known.  A text shorter than a
        window is one feature; an empty one has none.
        """
        ranks = rarity[entropies(data) if levels is None else levels]
        if len(ranks):
            rarest = np.flatnonzero(ranks == _least_around(ranks))
            # Of neighbouring windows with equal ranks, only the first.
            rarest = rarest[np.r_[True, np.diff(rarest) > 1]]
            features = dict.fromkeys(data[i : i + WIDTH] for i in rarest.tolist())
        else:
            features = dict.fromkeys([data] if data else [])
        hashes = np.array([xxhash.xxh3_64_intdigest(f) for f in features], np.uint64)
        filters = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), bool)
        owner = np.arange(len(hashes)) // FEATURES_PER_FILTER
        for i in range(BITS_PER_FEATURE):
            filters[owner, ((hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
        return cls(np.packbits(filters, axis=1) if len(filters) else np.zeros((0, FILTER_BITS // 8), np.uint8))

    def text(self) -> str:
        return base64.b64encode(self.filters.tobytes()).decode()

    @classmethod
    def parse(cls, text: str) -> Digest:
        return cls(np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BITS // 8))

    def likeness(self, other: Digest) -> float:
        """Between 0 and 1: the bits shared beyond chance, of those that could be.

        Each filter is held against its best match in the other digest; the
        mean over both digests weighs filters by their bits.  Two empty digests
        are alike, an empty one and another are not.
        """
        if not len(self.filters) or not len(other.filters):
            return float(len(self.filters) == len(other.filters))
        a, b = (np.unpackbits(d.filters, axis=1).astype(np.float32) for d in (self, other))
        ones_a, ones_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
        chance = ones_a * ones_b / FILTER_BITS
        score = np.clip((a @ b.T - chance) / np.maximum(np.maximum(ones_a, ones_b) - chance, 1e-6), 0, 1)
        ours, theirs = (score.max(axis=1) * ones_a[:, 0]).sum(), (score.max(axis=0) * ones_b[0]).sum()
        return float(min(1.0, (ours + theirs) / (ones_a.sum() + ones_b.sum())))


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy level, the rarest first; levels of equal counts by level."""
    ranks = np.empty(LEVELS, np.uint8)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def _least_around(ranks: np.ndarray) -> np.ndarray:
    """The least rank among each position and ``NEAR`` on either side, by doubling widths."""
    least, width = np.pad(ranks, NEAR, constant_values=LEVELS - 1), 1
    while width < 2 * NEAR:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:-1], least[1:])


def fingerprint_edits(docs: DataFrame, counts: np.ndarray | None = None) -> DataFrame:
    """Fingerprint each text and an edited copy of it, and measure how near they are.

    The edit replaces the last third of a text by the beginning of the next
    document in descending order of doc_id; the first follows the last.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Fingerprints can be compared if they were made with the same ``counts``
    (see ``entropy_counts``), by default those of ``docs``.  NULL texts count
    as empty, and empty texts have an empty fingerprint.  Equal texts have equal
    fingerprints.  Rows that repeat a doc_id follow each other in any order.
    """
    rarity = rarity_ranks(entropy_counts(docs) if counts is None else counts)

    @F.pandas_udf(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    def compare(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        out = []
        last: tuple[str | None, Digest | None] = (None, None)
        for text, after in zip(texts.fillna(""), following.fillna("")):
            third = len(text) // 3
            data, start = _bytes(text), _bytes(text[: len(text) - third])
            edited = start + _bytes(after[:third])
            # Rows come in order, so the text that follows is mostly the one before.
            beside = last[1] if last[0] == after else Digest.of(_bytes(after), rarity)
            levels = entropies(data)
            own = Digest.of(data, rarity, levels)
            changed = Digest.of(edited, rarity, entropies_after_edit(levels, edited, len(start)))
            last = (text, own)
            out.append(
                (len(text), hashlib.sha256(edited).hexdigest(), own.text(), changed.text(), own.likeness(changed), own.likeness(beside))
            )
        return pd.DataFrame(out, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    beside = with_neighbours(docs.select("doc_id", "text"), "doc_id", before={"following": "text"}, wrap=True)
    return beside.select("doc_id", compare("text", "following").alias("f")).select("doc_id", "f.*")
