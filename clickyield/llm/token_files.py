"""Token-id files: concatenated ids with Elias-Fano coded document boundaries."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 256
# Ids gathered in one block (one row of a file); a longer document has a block of its own.
BLOCK_IDS = 2_000_000
# Distinct words handed to the tokenizer at once.
WORDS_AT_ONCE = 20_000
# Words whose ids an encoder remembers (about 100 MB).
KNOWN_WORDS = 600_000
# A character that is no white space in any sense, and the space after it.
WORD_END = r"([^\s\p{Z}\x0b\x{85}\x1c-\x1f]) "
# Letters that every version of Unicode knows as such, and marks that are none.
LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
PLAIN = re.compile(rf"([A-Za-z{LATIN}]+)([.,;:!?]*)")
SCHEMA = "block string, first_doc long, part int, doc_ids array<string>, n_ids long, width int, ids binary, low_bits int, low binary, high binary, samples binary"


class EliasFano:
    """A rising sequence of integers in near-minimal space, with access to each.

    The low bits of each value are stored as they are.  The high bits are a
    bit string with one 1 per value, at its high part plus its index; the place
    of every ``SAMPLE``-th 1 is listed, so ``select`` scans a few bytes only.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(np.log2(max(1, int(values[-1]) // n))))
        low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, low_bits, pack(low), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Value ``i``."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        byte, left = at // 8, i % SAMPLE
        bits = self.high[byte] >> at % 8 << at % 8
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        high = 8 * byte + (bits & -bits).bit_length() - 1 - i
        start = i * self.low_bits
        low = int.from_bytes(self.low[start // 8 : (start + self.low_bits) // 8 + 1], "little") >> start % 8
        return (high << self.low_bits) | (low & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All values."""
        bits = lambda data: np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")
        low = bits(self.low)[: self.n * self.low_bits].reshape(self.n, self.low_bits).astype(np.int64)
        return ((np.flatnonzero(bits(self.high)) - np.arange(self.n)) << self.low_bits) | (low << np.arange(self.low_bits)).sum(axis=1)


class TextEncoder:
    """Encodes many texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins a character and the space after it, so texts
    can be cut there, and a word's ids are the same wherever it stands.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        n = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if n <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        # How the model writes a space and letters outside ASCII.
        written = lambda text: "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        self.space = written(" ")
        self.letters = {ord(c): written(c) for c in LATIN}
        self.bytes_of = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(n)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each."""
        column = pa.array(texts, pa.large_string())
        # The mark that replaces the space can't also stand in the text.
        marked = pc.match_substring(column, "\0").to_numpy(zero_copy_only=False)
        whole = [texts[i] for i in np.flatnonzero(marked)]
        column = pc.if_else(pa.array(marked), pa.scalar("", pa.large_string()), column)
        cut = pc.split_pattern(pc.replace_substring_regex(column, WORD_END, "\\1\0"), "\0")
        first = cut.offsets.to_numpy()[:-1]
        pieces = cut.values.dictionary_encode()
        index = pieces.indices.to_numpy().astype(np.int64)
        # The first piece of a text has no space before it.
        heads = pc.take(cut.values, pa.array(first)).to_pylist()
        heads = [whole.pop(0) if m else h for m, h in zip(marked, heads)]
        distinct = {h: len(pieces.dictionary) + i for i, h in enumerate(dict.fromkeys(heads))}
        index[first] = [distinct[h] for h in heads]
        inner, starts, ends = self._encode_words(pieces.dictionary)
        own = [e.ids for e in self.tokenizer.encode_batch(list(distinct), add_special_tokens=False)]
        pool = np.concatenate([inner, *(np.array(x, self.dtype) for x in own)])
        sizes = np.concatenate([ends - starts, np.array([len(x) for x in own], np.int64)])
        starts = np.concatenate([starts, len(inner) + np.cumsum([0, *map(len, own)])[:-1]])
        length = sizes[index]
        ends = np.cumsum(length)
        ids = pool[np.repeat(starts[index] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.add.reduceat(length, first) if len(first) else np.zeros(0, np.int64)

    def _encode_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words with a space before them, and where each word's ids start and end.

        Letters, and marks behind them, are parts of their own to the tokenizer,
        so words of that form go straight to its model; the others take the
        whole way.
        """
        words = distinct.to_pylist()
        starts, ends = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        ids, bounds, plain, others = bytearray(), array("q", [0]), array("q"), array("q")
        for i, word in enumerate(words):
            parts = PLAIN.fullmatch(word)
            if parts is None:
                others.append(i)
                continue
            letters, marks = parts.groups()
            ids += self.known.get(letters) or self._model_ids(letters, self.space)
            if marks:
                ids += self.known.get(marks) or self._model_ids(marks, "")
            bounds.append(len(ids))
            plain.append(i)
        size = self.dtype.itemsize
        starts[plain], ends[plain] = np.array(bounds[:-1]) // size, np.array(bounds[1:]) // size
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at : at + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([" " + " ".join(words[i] for i in some)], add_special_tokens=False)[0].ids
            lengths = [len(words[i].encode()) + 1 for i in some]
            cuts = np.searchsorted(np.cumsum(self.bytes_of[found]), np.cumsum(lengths)) + 1
            starts[some], ends[some] = len(ids) // size + np.r_[0, cuts[:-1]], len(ids) // size + cuts
            ids += np.array(found, self.dtype).tobytes()
        return np.frombuffer(bytes(ids), self.dtype), starts, ends

    def _model_ids(self, part: str, before: str) -> bytes:
        """Ids of letters or of marks, remembered for later texts while there is room."""
        written = part if part.isascii() else part.translate(self.letters)
        out = np.array([t.id for t in self.tokenizer.model.tokenize(before + written)], self.dtype).tobytes()
        if len(self.known) < KNOWN_WORDS:
            self.known[part] = out
        return out


@lru_cache(1)
def shared_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, with the words it knows."""
    return TextEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` to ``path``, in ascending order of doc_id.

    Each document's ids are followed by ``end_id``.  The files are Parquet, so
    Spark writes them to any store and commits whole tasks: a row is a block of
    consecutive documents with their ids in 16 bits (32 for larger
    vocabularies) and the Elias-Fano code of their ends.  NULL texts count as
    empty and consist of the end id.  NULL ids come first; rows that repeat a
    doc_id follow each other in any order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(definition.value)
        names: list[str | None] = []
        parts: list[np.ndarray] = []
        ends: list[int] = []
        total, part = 0, 0
        for batch in batches:
            ids, sizes = encoder.encode(batch["text"].fillna("").tolist())
            at = 0
            for name, size in zip(batch["doc_id"], sizes.tolist()):
                if total and total + size >= BLOCK_IDS:
                    yield _block(names, parts, ends, part, encoder.dtype)
                    names, parts, ends, total, part = [], [], [], 0, part + 1
                parts += [ids[at : at + size], np.array([end_id], encoder.dtype)]
                at, total = at + size, total + size + 1
                names.append(name)
                ends.append(total)
        if names:
            yield _block(names, parts, ends, part, encoder.dtype)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, SCHEMA).write.parquet(path)


def _block(names: list, parts: list[np.ndarray], ends: list[int], part: int, dtype: np.dtype) -> pd.DataFrame:
    code = EliasFano.encode(np.array(ends))
    first = None if names[0] is None else int(names[0])
    row = (f"{first}-{part}", first, part, names, ends[-1], dtype.itemsize, np.concatenate(parts).tobytes())
    return pd.DataFrame([(*row, code.low_bits, code.low, code.high, code.samples)], columns=[x.split()[0] for x in SCHEMA.split(", ")])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian 32-bit integers.
    """

    def describe(ids: np.ndarray, start: int) -> dict:
        return {"start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}

    return map_documents(spark, path, describe, "start long, n_tokens long, ids_crc32 long")


def map_documents(spark: SparkSession, path: str, function: Callable[[np.ndarray, int], dict], schema: str) -> DataFrame:
    """``doc_id`` and the columns that ``function`` makes of each document's ids and its start."""

    @F.pandas_udf(f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")
    def apply(blocks: pd.DataFrame) -> pd.Series:
        out = []
        for b in blocks.itertuples(index=False):
            ids = np.frombuffer(b.ids, f"<u{b.width}")
            ends = EliasFano(len(b.doc_ids), b.low_bits, b.low, b.high, b.samples).values().tolist()
            out.append([function(ids[i:j], b.before + i) for i, j in zip([0, *ends], ends)])
        return pd.Series(out)

    blocks = spark.read.parquet(path)
    # One light row per block.
    before = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    found = blocks.join(starts, "block").select("doc_ids", apply(F.struct("doc_ids", "before", "width", "ids", "low_bits", "low", "high", "samples")).alias("found"))
    return found.select(F.explode(F.arrays_zip("doc_ids", "found")).alias("d")).select(F.col("d.doc_ids").cast("long").alias("doc_id"), "d.found.*")
