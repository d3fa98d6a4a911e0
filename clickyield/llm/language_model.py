"""Score texts with a hidden Markov language model trained on the corpus itself."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.text import mix, row_key, word_hashes, words
from clickyield.session import materialize

STATES = 8
# The most frequent words are symbols of their own; the others share one per ending.
OWN_SYMBOLS, ENDINGS = 8192, 2048
END = OWN_SYMBOLS + ENDINGS
# Words whose counts travel with the tasks; the others' are joined.
FREQUENT = 1 << 17
# Symbols that one backward pass holds in memory; only longer texts are trained on in parts.
SYMBOLS_AT_ONCE = 1 << 18
# Training ends when a round raises the mean log10 probability of a token by less, or after so many rounds.
SETTLED, ROUNDS = 0.001, 8


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _endings(tokens: list[bytes]) -> np.ndarray:
    """The group of each word by its last three bytes."""
    last = np.frombuffer(b"".join(t[-3:].rjust(4, b" ") for t in tokens), "<u4").astype(np.uint64)
    return (mix(last) % np.uint64(ENDINGS)).astype(np.int64)


@dataclass
class Vocabulary:
    """Counts of the training tokens, in a form of bounded size."""

    total: int  # all tokens, ends included
    distinct: int
    documents: int
    hashes: np.ndarray  # the frequent words, sorted by hash
    counts: np.ndarray
    symbols: np.ndarray  # their own symbol, or -1
    ending_mass: np.ndarray  # per ending: log10 of its words' counts, distinct words and one

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, counts (-1 if not frequent) and symbols of words."""
        hashes = word_hashes(tokens)
        if not len(self.hashes) or not len(tokens):
            return hashes, np.full(len(hashes), -1), OWN_SYMBOLS + _endings(tokens) if len(tokens) else np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        own = np.where(known, self.symbols[at], -1)
        return hashes, np.where(known, self.counts[at], -1), np.where(own >= 0, own, OWN_SYMBOLS + _endings(tokens))


def count_words(training: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """The count of every training word, and the vocabulary made of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [t for text in batch["text"] for t in words(text, lower=True)]
            if tokens:
                hashes, first, n = np.unique(word_hashes(tokens), return_index=True, return_counts=True)
                yield pd.DataFrame({"word": hashes.view(np.int64), "ending": _endings([tokens[i] for i in first]), "n": n})

    found = training.select("text").mapInPandas(count, "word long, ending int, n long")
    counts = materialize(found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    documents = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    # The least count, in steps of a fifth, that at most FREQUENT words reach.
    steps = sorted({int(1.2**i) for i in range(220)})
    reached = counts.agg(*[F.count_if(F.col("n") >= n) for n in steps]).first()
    least = next(n for n, found in zip(steps, reached) if found <= FREQUENT)
    top = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = np.where(np.arange(len(top)) < OWN_SYMBOLS, np.arange(len(top)), -1)
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    mass = np.ones(ENDINGS)
    for ending, n, kinds in counts.groupBy("ending").agg(F.sum("n"), F.count("n")).collect():
        mass[ending] += n + kinds
    np.subtract.at(mass, top["ending"].to_numpy(np.int64)[:OWN_SYMBOLS], top["n"].to_numpy(np.int64)[:OWN_SYMBOLS] + 1)
    vocabulary = Vocabulary(
        total + documents, distinct + (documents > 0), documents, top["word"].to_numpy(np.int64).view(np.uint64)[order], top["n"].to_numpy(np.int64)[order], own[order], np.log10(mass)
    )
    return counts, vocabulary


@dataclass
class Model:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row per symbol

    @classmethod
    def of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        """From expected counts.  Every state keeps a little of the overall symbol distribution, so nothing is impossible."""
        overall = emit.sum(axis=1) + 0.1
        emit = emit + 20.0 * (overall / overall.sum())[:, None]
        start, move = start + 0.1, move + 0.1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _by_length(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest sequences first, and how many are still running at each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(lengths.max(initial=0))
    return order, np.searchsorted(-lengths[order], -steps, "left")


def log_likelihood(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence, by the scaled forward recursion; all have a symbol."""
    order, running = _by_length(lengths)
    begin, out = starts[order], np.zeros(len(lengths))
    state = None
    for step, n in enumerate(running.tolist()):
        seen = model.emit[symbols[begin[:n] + step]]
        state = seen * (model.start if state is None else state[:n] @ model.move)
        scale = state.sum(axis=1)
        out[:n] += np.log10(scale)
        state /= scale[:, None]
    back = np.empty(len(out))
    back[order] = out
    return back


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions (one Baum-Welch pass) over the given sequences, and their log10 probability.

    The rows of a step follow those of the step before it, so that all but the
    recursions themselves is done for all steps at once.
    """
    order, running = _by_length(lengths)
    if not len(running):
        return np.zeros(STATES), np.zeros_like(model.move), np.zeros_like(model.emit), 0.0
    ends = np.cumsum(running)
    begins = ends - running
    step = np.repeat(np.arange(len(running)), running)
    symbol = symbols[starts[order][np.arange(ends[-1]) - begins[step]] + step]
    seen = model.emit[symbol]
    state, scale, one = np.empty_like(seen), np.empty(len(seen)), np.ones(STATES)
    spans = list(zip(begins.tolist(), ends.tolist()))
    for i, (a, b) in enumerate(spans):
        now = state[a:b]
        if i:
            before = spans[i - 1][0]
            np.matmul(state[before : before + b - a], model.move, out=now)
        else:
            now[:] = model.start
        now *= seen[a:b]
        np.matmul(now, one, out=scale[a:b])
        now /= scale[a:b, None]
    ahead = seen / scale[:, None]
    back, backwards = np.ones_like(seen), np.ascontiguousarray(model.move.T)
    for i in range(len(spans) - 1, 0, -1):
        (a, b), before = spans[i], spans[i - 1][0]
        ahead[a:b] *= back[a:b]
        np.matmul(ahead[a:b], backwards, out=back[before : before + b - a])
    first = running[0]
    came_from = np.arange(first, len(seen)) - running[step[first:] - 1]
    move = model.move * (state[came_from].T @ ahead[first:])
    state *= back
    emit = np.stack([np.bincount(symbol, share, minlength=len(model.emit)) for share in state.T], axis=1)
    return state[:first].sum(axis=0), move, emit, np.log10(scale).sum()


def _batches(encoded: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols, starts and lengths of all texts, those of like length together and at most ``SYMBOLS_AT_ONCE`` at once."""
    sequences = [np.frombuffer(data, "<u2") for data in encoded]
    parts = [s[at : at + SYMBOLS_AT_ONCE] for s in sequences for at in range(0, len(s), SYMBOLS_AT_ONCE)]
    parts.sort(key=len, reverse=True)
    while parts:
        lengths = np.array([len(part) for part in parts])
        n = max(1, int(np.searchsorted(np.cumsum(lengths), SYMBOLS_AT_ONCE, "right")))
        yield np.concatenate(parts[:n]), np.cumsum(lengths[:n]) - lengths[:n], lengths[:n]
        parts = parts[n:]


def _sum_tables(training: DataFrame, count: Callable[[pd.Series], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the tables that ``count`` makes of all batches of ``symbols``; Spark adds them up row by row."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for rows in batches:
            total += count(rows["symbols"])
        used = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"row": used, **{f"s{i}": total[used, i] for i in range(shape[1])}})

    columns = [f"s{i}" for i in range(shape[1])]
    found = training.select("symbols").mapInPandas(add, "row int, " + ", ".join(f"{c} double" for c in columns))
    found = found.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    table = np.zeros(shape)
    table[found["row"].to_numpy(np.int64)] = found[columns].to_numpy()
    return table


def _drawn_emissions(encoded: pd.Series) -> np.ndarray:
    """A starting point: each text deals its symbols to the states by shares of its own, which a checksum of it draws."""
    shares = np.stack([np.random.default_rng(zlib.crc32(data)).dirichlet(np.full(STATES, 0.3)) for data in encoded])
    symbols = np.frombuffer(b"".join(encoded), "<u2")
    lengths = encoded.map(len).to_numpy() // 2
    return np.stack([np.bincount(symbols, np.repeat(share, lengths), minlength=END + 1) for share in shares.T], axis=1)


def train(training: DataFrame) -> tuple[Model, list[float]]:
    """Fit the model by Baum-Welch; also returns the log10 probability of all texts before each round.

    ``training`` has ``symbols``, the texts as 16-bit integers.  Every round, and the
    starting point, covers all of them whole.  Tasks sum
    expected counts over their documents, and Spark adds them up by symbol, so what
    reaches the driver has a fixed size.
    """
    emit = _sum_tables(training, _drawn_emissions, (END + 1, STATES))
    model = Model.of(np.ones(STATES), np.ones((STATES, STATES)) + 50 * np.eye(STATES), emit)
    found: list[float] = []
    for _ in range(ROUNDS):
        now = training.sparkSession.sparkContext.broadcast(model)

        def expect(encoded: pd.Series, now=now) -> np.ndarray:
            table = np.zeros((END + 3 + STATES, STATES))
            for batch in _batches(encoded):
                start, move, emit, total = expected_counts(now.value, *batch)
                table += np.vstack([emit, move, start, [total, *[0.0] * (STATES - 1)]])
            return table

        table = _sum_tables(training, expect, (END + 3 + STATES, STATES))
        tokens = table[: END + 1].sum()
        found.append(table[-1, 0])
        model = Model.of(table[-2], table[END + 1 : -2], table[: END + 1])
        if not tokens or len(found) > 1 and found[-1] - found[-2] < SETTLED * tokens:
            break
    return model, found


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are words, A-Z in lower case, and an end.  ``base_score`` is the log10
    probability by word counts alone, with one added to each; ``score`` is that
    of the hidden Markov model.  A state emits a frequent word, or the ending
    that a rarer word shares with others; the word itself then follows from the
    counts among those, where unseen words together count as one more.

    Both learn from the documents that are not ``held_out``.  NULL and empty
    texts consist of the end.  A row without doc_id is a training row.  Rows
    that repeat doc_id and text each get a row, with equal scores.
    """
    docs = docs.select("doc_id", "text")
    counts, vocabulary = count_words(docs.where(~held_out()))
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, n_known long, frequent double, own double, symbols binary, rare array<long>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            hashes, n, symbols = known.value.look_up(words(text, lower=True))
            common, shared = n >= 0, symbols >= OWN_SYMBOLS
            logs = np.log10(np.where(common, n, 0) + 1.0)
            inside = logs[shared].sum() - known.value.ending_mass[symbols[shared] - OWN_SYMBOLS].sum()
            ends = known.value.documents
            counted = (len(n) + 1, common.sum() + (ends > 0), logs.sum() + np.log10(ends + 1), inside)
            out.append((*counted, np.append(symbols, END).astype("<u2").tobytes(), hashes[~common].view(np.int64)))
        return pd.DataFrame(out, columns=["n_tokens", "n_known", "frequent", "own", "symbols", "rare"])

    encoded = materialize(docs.select("doc_id", row_key().alias("row"), encode("text").alias("s")).select("doc_id", "row", "s.*"), "symbols")
    model = docs.sparkSession.sparkContext.broadcast(train(encoded.where(~held_out()))[0])

    @F.pandas_udf("double")
    def likelihood(encoded: pd.Series) -> pd.Series:
        lengths = encoded.map(len).to_numpy(np.int64) // 2
        if not len(lengths):
            return pd.Series([], dtype="float64")
        return pd.Series(log_likelihood(model.value, np.frombuffer(b"".join(encoded), "<u2"), np.cumsum(lengths) - lengths, lengths))

    rare = encoded.where(F.size("rare") > 0).select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    # Repeated rows have the same words, so means over copies of a row are sums over one.
    logs = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("n").alias("seen"))
    copies = encoded.where(F.size("rare") > 0).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    logs = logs.join(copies, "row").select("row", (F.col("logs") / F.col("copies")).alias("logs"), (F.col("seen") / F.col("copies")).cast("long").alias("seen"))
    rest = F.coalesce("logs", F.lit(0.0))
    scored = encoded.withColumn("model", likelihood("symbols")).drop("rare", "symbols")
    return scored.join(logs, "row", "left").select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("frequent") + rest - F.col("n_tokens") * float(np.log10(vocabulary.total + vocabulary.distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("own") + rest).alias("score"),
    )
