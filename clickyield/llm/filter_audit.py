"""What each of several document filters removes, in every order that they can run in."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.text import batch_function

# Filters by letter; bit i of a failure mask stands for letter i.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


@batch_function("failed int, digest binary")
def _text_failures(texts: pd.Series) -> pd.DataFrame:
    """Mask of the filters A to D that each text fails, and a 128-bit hash of the text."""
    out = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        fails = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text or ""),
            len(data.translate(None, SYMBOLS)) < len(data),
        )
        out.append((sum(fail << i for i, fail in enumerate(fails)), xxhash.xxh3_128_digest(data)))
    return pd.DataFrame(out, columns=["failed", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents per language and set of filters that they fail.

    The filters: A fewer than 100 words; B fewer than 80 % of the words distinct;
    C more than 10 % capitals A-Z; D any of ``#$%&*|``; E a text that a smaller
    doc_id has too, anywhere in the table.  ``good`` and ``toxic`` count the documents
    labelled so; a NULL label is none, and an id labelled twice is good or toxic if
    one of its labels says so.

    A NULL text is an empty one, and a NULL language is ''.  Of rows that repeat
    the smallest doc_id of a text none fails E.  A row without doc_id never fails E,
    makes no other fail it, and has no label.

    Copies are counted per text before they are compared, so a text that a third
    of all rows share is a few rows where its smallest doc_id is looked for.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")])
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _text_failures("text").alias("t")).join(marks, "doc_id", "left")
    marked = [F.coalesce(F.col(c), F.lit(False)).cast("long").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    kind = ["digest", "failed", "part", "good", "toxic"]
    same_id = rows.select("doc_id", "part", "t.*", *marked).groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    copies = same_id.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("low"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
    )
    first = F.min("low.doc_id").over(Window.partitionBy("digest"))
    passing = copies.withColumn("first", first).withColumn("pass", F.col("unnamed") + F.when(F.col("low.doc_id") == F.col("first"), F.col("low.n")).otherwise(0))
    masks = F.array(F.struct("failed", F.col("pass").alias("n")), F.struct((F.col("failed") + (1 << COPY)).alias("failed"), (F.col("n") - F.col("pass")).alias("n")))
    split = passing.select("part", "good", "toxic", F.explode(masks).alias("m"))
    return split.groupBy("part", "m.failed").agg(
        F.sum("m.n").alias("n"), F.sum(F.col("m.n") * F.col("good")).alias("good"), F.sum(F.col("m.n") * F.col("toxic")).alias("toxic")
    )


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``counts`` is as ``failure_counts`` returns it, with bit i of ``failed`` for
    letter i of ``filters``.  Returns ``part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley``: documents left after
    the step, removed by it, removed before though they fail its filter too, failing
    no other filter, labelled ones among the removed, and what the filter removes in all
    orders together.  Each part is a group of at most one row per set of filters.
    A table without rows has no parts.
    """

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        weights = dict(zip(part["failed"].tolist(), zip(*(part[c].tolist() for c in ("n", "good", "toxic")))))
        diagram = Diagram(weights, len(filters))
        rows = [row for order in diagram.orders() for row in _steps(order, diagram, filters)]
        out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
        by_filter = out.groupby("filter")["removed"]
        # A filter that runs first removes all that fail it, and the last one what no other does.
        out["redundant"] = by_filter.transform("max") - out["removed"]
        out["unique_fails"] = by_filter.transform("min")
        out["shapley"] = by_filter.transform("sum")
        return out.drop(columns="filter").assign(part=part["part"].iloc[0])

    counted = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {counted}")


def _steps(order: list[int], diagram: Diagram, filters: str) -> list[tuple]:
    name = "".join(filters[i] for i in order)
    return [(name, step + 1, name[step], kept[0], *removed) for step, (kept, removed) in enumerate(diagram.all_pass_path())]


class Diagram:
    """A decision diagram of failure masks whose leaves hold counts.

    Level k asks whether a document fails filter ``order[k]``.  A node is a pair
    of nodes of the next level, for passing and for failing; equal nodes of a level
    are one.  ``sums[k]`` has the counts below each node of level k.
    """

    def __init__(self, weights: dict[int, tuple[int, ...]], size: int):
        self.order = list(range(size))
        none = (0,) * len(next(iter(weights.values())))
        leaves: dict[tuple, int] = {}
        # Node of each mask of the filters above the level; the last filter is the highest bit.
        at = [leaves.setdefault(tuple(weights.get(mask, none)), len(leaves)) for mask in range(1 << size)]
        self.levels: list[list[tuple[int, int]]] = [[] for _ in self.order]
        self.sums = [[] for _ in self.order] + [list(leaves)]
        for k in reversed(self.order):
            nodes: dict[tuple[int, int], int] = {}
            half = 1 << k
            at = [nodes.setdefault(pair, len(nodes)) for pair in zip(at[:half], at[half:])]
            self._set_level(k, list(nodes))

    def _set_level(self, k: int, nodes: list[tuple[int, int]]) -> None:
        self.levels[k] = nodes
        self.sums[k] = [tuple(map(sum, zip(self.sums[k + 1][a], self.sums[k + 1][b]))) for a, b in nodes]

    def swap(self, k: int) -> None:
        """Exchange the filters of levels k and k + 1; all other levels stay as they are."""
        below = self.levels[k + 1]
        nodes: dict[tuple[int, int], int] = {}
        above = [tuple(nodes.setdefault(pair, len(nodes)) for pair in zip(below[a], below[b])) for a, b in self.levels[k]]
        self._set_level(k + 1, list(nodes))
        self.levels[k] = above
        self.order[k], self.order[k + 1] = self.order[k + 1], self.order[k]

    def orders(self):
        """Bring the diagram into every order of its filters, one swap apart, and yield each."""
        yield self.order
        for k in plain_changes(len(self.order)):
            self.swap(k)
            yield self.order

    def all_pass_path(self):
        """The counts that pass and that fail at each level, among those that passed all above."""
        node = 0
        for k, nodes in enumerate(self.levels):
            passed, failed = nodes[node]
            yield self.sums[k + 1][passed], self.sums[k + 1][failed]
            node = passed


def plain_changes(n: int) -> list[int]:
    """Places to swap with the next one, in turn, so that n items take each order once."""
    moves: list[int] = []
    for size in range(2, n + 1):
        # The new item sweeps through the others between any two of their moves.
        down = list(range(size - 2, -1, -1))
        wider = list(down)
        for i, at in enumerate(moves):
            front = i % 2 == 0
            wider += [at + front, *(reversed(down) if front else down)]
        moves = wider
    return moves
