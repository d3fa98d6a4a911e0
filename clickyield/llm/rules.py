"""Quality rules for documents: text statistics, and a decision list learned from labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.text import SPACES, batch_function, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?"
DIGITS = b"0123456789"
REPEAT_WIDTH = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_lines"]
# What the rules may test, as ratios of the counts; all are NULL-free for documents with words.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


@batch_function(", ".join(f"{c} long" for c in COUNTS))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Counts over the whole of each text; all 0 for NULL and for texts without words.

    ``word_chars``: code points in words; ``n_symbols``, ``n_upper``,
    ``n_marks``, ``n_digits``: characters of those kinds; ``n_lines``: lines
    with a word; ``n_dup_lines``: those equal to an earlier one;
    ``n_repeat_words``: words inside any run of eight words that the text has
    more than once, the first occurrence included.
    """
    return pd.DataFrame([_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def _counts(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode("utf-8", "surrogatepass")
    tokens = data.split()
    if not tokens:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    of = lambda kind: len(data) - len(data.translate(None, kind))
    return (
        len(tokens),
        len(text) - of(SPACES.encode()),
        of(SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(tokens),
        of(UPPER),
        of(MARKS),
        of(DIGITS),
        len(lines),
    )


def _repeated_words(tokens: list[bytes]) -> int:
    found = windows(word_hashes(tokens), REPEAT_WIDTH)
    order = np.sort(found)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(found, twice))
    step = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + REPEAT_WIDTH, -1)
    return int(np.count_nonzero(np.cumsum(step)))


def features(counts: str) -> list[Column]:
    """The features of a struct of counts, 0 where a ratio has no base."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(f"{counts}.{a}").cast("double"), F.col(f"{counts}.{b}")), F.lit(0.0))
    return [share(a, b).alias(name) for name, (a, b) in FEATURES.items()]


@dataclass(frozen=True)
class Condition:
    """One threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        value = table[self.feature].to_numpy()
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def verdict(rules: list[Rule]) -> Column:
    """Whether a document with the feature columns is kept: the first rule that holds rejects it."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        out = F.when(holds, False).otherwise(out)
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, min_precision: float = 0.97, seed: int = 5) -> list[Rule]:
    """Learn rules that find the documents labelled ``quality`` 0.

    The rules are fitted to a sample of at most ``max_labels`` labelled
    documents, taken by a hash of doc_id; only their features reach the driver.
    Without labels of both classes there are no rules, and all documents pass.
    """
    sample = labels.where("doc_id is not null and quality is not null").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_labels)
    sample = sample.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").withColumn("_counts", text_counts("text"))
    table = labelled.select("doc_id", F.col("_counts.n_words"), F.col("quality").cast("int").alias("quality"), *features("_counts")).toPandas()
    # Filtered here: Spark would count the words of all documents to filter before the join.
    table = table[table["n_words"] > 0].sort_values("doc_id")
    return learn(table, table["quality"].to_numpy() == 0, min_precision, seed)


def learn(table: pd.DataFrame, target: np.ndarray, min_precision: float = 0.97, seed: int = 5) -> list[Rule]:
    """Sequential covering: grow a rule, prune it, keep it, drop what it covers, and go on.

    A rule grows on two thirds of the rows by the condition that gains the most
    information about ``target``, loses its last conditions as long as that
    helps on the other third, and is kept if it is precise on both parts.
    """
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(table)) < 2 / 3
    left = np.ones(len(table), bool)
    while (left & target & growing).any() and (left & target & ~growing).any():
        rule = _prune(_grow(table[left & growing], target[left & growing]), table[left & ~growing], target[left & ~growing])
        if not rule:
            break
        hit = left & _covers(rule, table)
        precise = all((target & hit & part).sum() >= min_precision * max(1, (hit & part).sum()) for part in (growing, ~growing))
        if not precise:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(table), bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _grow(table: pd.DataFrame, target: np.ndarray) -> Rule:
    """Add the condition of the greatest information gain until only targets are covered."""
    rule: Rule = ()
    while target.any() and not target.all():
        base, best = np.log2(target.mean()), (1e-9, None)
        for name in FEATURES:
            value = table[name].to_numpy()
            order = np.argsort(value, kind="stable")
            ranked, hits = value[order], np.cumsum(target[order])
            cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
            for above in (True, False):
                found = hits[-1] - hits[cuts] if above else hits[cuts]
                size = len(ranked) - cuts - 1 if above else cuts + 1
                gain = np.where(found > 0, found * (np.log2(np.maximum(found, 1) / size) - base), 0.0)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), Condition(name, above, float((ranked[at] + ranked[at + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        hit = best[1].holds(table)
        table, target = table[hit], target[hit]
    return rule


def _prune(rule: Rule, table: pd.DataFrame, target: np.ndarray) -> Rule:
    """The beginning of the rule that separates the held-back rows best; the shortest of equals."""

    def worth(part: Rule) -> float:
        hit = _covers(part, table)
        return (2 * (target & hit).sum() - hit.sum()) / max(1, hit.sum())

    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(parts, key=worth, default=())


def judge(docs: DataFrame, rules: list[Rule], min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` with the counts, ``base_failed`` and ``kept``.

    A document fails the base check with fewer than ``min_words`` words, or if
    more than ``max_repeat_percent`` of them stand in repeated runs.  One that
    passes is kept unless a rule rejects it.  NULL and empty texts fail.  Each
    row is judged by itself, so repeated rows get equal verdicts.  Columns of
    ``docs`` named like the added ones are replaced; ``_counts`` and
    ``_features`` are reserved.
    """
    counted = docs.withColumn("_counts", text_counts("text")).withColumn("_features", F.struct(*features("_counts")))
    failed = (F.col("_counts.n_words") < min_words) | (100 * F.col("_counts.n_repeat_words") > max_repeat_percent * F.col("_counts.n_words"))
    rules = [tuple(Condition(f"_features.{c.feature}", c.above, c.threshold) for c in rule) for rule in rules]
    added = {c: F.col(f"_counts.{c}") for c in COUNTS} | {"base_failed": failed, "kept": ~failed & verdict(rules)}
    return counted.withColumns(added).drop("_counts", "_features")
