"""Pack token ids into training windows as documents come in, by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickyield.llm.token_files import shared_encoder
from clickyield.session import materialize

# Open windows that a task holds at most (about 70 MB of ids); beyond it they are closed and the task starts anew.
OPEN_WINDOWS = 8192
ROWS_AT_ONCE = 20_000
COUNTS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Levels:
    """Fill levels of partially filled windows, with how many windows stand at each."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)

    def choose(self, size: int) -> int:
        """The level to place ``size`` ids at, 0 for a new window.

        A window that moves from one level to another changes the sum of the
        squared counts by twice the difference of the two counts, and one more for each
        level that counts; new and full windows are at levels that don't.  Of
        equal changes that of the fullest window is taken.
        """
        here, there = self.count[: self.capacity - size + 1], self.count[size:]
        change = 2 * (there - here) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def move(self, level: int, size: int) -> None:
        if level:
            self.count[level] -= 1
        if level + size < self.capacity:
            self.count[level + size] += 1


class Packer:
    """Packs the documents of one task; finished sequences become rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.rows: list[tuple] = []
        self._reset()

    def _reset(self) -> None:
        self.levels = Levels(self.capacity)
        # The open windows by level; a piece is (doc_id, start, ids, tokens of the document).
        self.windows: dict[int, list[list[tuple]]] = {}
        self.open = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Whole windows are cut off a long document, and the rest is placed."""
        rest = len(ids) - len(ids) % self.capacity
        for start in range(0, rest, self.capacity):
            self._close([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if rest == len(ids):
            return
        size = len(ids) - rest
        level = self.levels.choose(size)
        self.levels.move(level, size)
        window = self.windows[level].pop() if level else []
        # A copy, so that the window doesn't hold on to the ids of the whole batch.
        window.append((doc_id, rest, ids[rest:].copy(), len(ids)))
        self.open += (level == 0) - (level + size == self.capacity)
        if level + size == self.capacity:
            self._close(window)
        else:
            self.windows.setdefault(level + size, []).append(window)
        if self.open > OPEN_WINDOWS:
            self.finish()

    def finish(self) -> None:
        """Join what is left in open windows, and cut it so that nothing needs padding.

        All sequences but the last few are full; those have falling powers of two as lengths.
        """
        left = [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]
        total = sum(len(ids) for _, _, ids, _ in left)
        lengths = [self.capacity] * (total // self.capacity)
        lengths += [1 << bit for bit in reversed(range(self.capacity.bit_length())) if total % self.capacity >> bit & 1]
        left.reverse()
        for length in lengths:
            window = []
            while length:
                doc_id, start, ids, tokens = left.pop()
                if len(ids) > length:
                    left.append((doc_id, start + length, ids[length:], tokens))
                    ids = ids[:length]
                window.append((doc_id, start, ids, tokens))
                length -= len(ids)
            self._close(window)
        self._reset()

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in window:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1


def pack_tokens(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Assign the token ids of ``docs`` to sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: ``doc_id, start`` (ids of the document
    before the piece), ``length, ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens, sequence_id, offset`` (place in the sequence).  Each document's ids
    are followed by ``end_id``; a NULL text is an empty one and consists of it.  Rows
    that repeat a doc_id, or have none, are packed one by one.  Other columns are not used.

    Each task packs the documents that it reads, as they come: a document goes to the
    fill level that keeps the counts of partially filled windows, squared and
    summed, lowest, which keeps windows of many levels at hand, so that most
    documents find one that they fill.  Documents longer than a window are cut.
    What is left open at the end of a task is joined and cut into full sequences
    and at most one of each smaller power of two, lengths that need no padding.

    The result is a written table, so sequences stay as they are if a lost task runs again.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            ids, sizes = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            at = 0
            for doc_id, size in zip(batch.column("doc_id").to_pylist(), sizes.tolist()):
                packer.add(doc_id, np.append(ids[at : at + size], encoder.dtype.type(end_id)))
                at += size
                if len(packer.rows) >= ROWS_AT_ONCE:
                    yield _table(packer, kind)
        packer.finish()
        if packer.rows:
            yield _table(packer, kind)

    return materialize(docs.select("doc_id", "text").mapInArrow(pack, schema), "packed-tokens")


def _table(packer: Packer, kind: pa.DataType) -> pa.RecordBatch:
    doc_ids, *counts = zip(*packer.rows)
    packer.rows = []
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, kind), *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", *COUNTS])
