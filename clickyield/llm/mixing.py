"""Mix sources to target weights, none beyond a number of passes over its words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.text import word_count
from clickyield.session import materialize

DRAW_BITS = 63
BIN_BITS = 12


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 11, size: Column | None = None
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``weights`` has ``source, weight``.  The mix aims at ``share`` of all words.
    Sources get words in proportion to their weights; one that would need more
    than ``max_epochs`` passes stops there, and the others share the rest by
    weight, until none is above.  Each document is taken for the whole passes,
    and once more if its seeded draw lies below its source's cut, which is set
    so that the source ends within one document of its target.

    A source that is NULL is a source of its own; one without weight gets
    nothing.  A document without words is taken as often as its draw says and
    adds nothing.  Equal rows get equal copies.  Every row is returned once;
    ``size`` etc. replace columns of those names, and ``_source`` and ``_draw``
    are reserved.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << DRAW_BITS) - 1))
    sized = docs.drop("source_size", "target", "copies").withColumns(
        {"_source": _source_key("source"), "size": word_count() if size is None else size, "_draw": draw}
    )
    sizes = materialize(sized.select("_source", "size", "_draw"), "sizes")
    targets = source_targets(
        sizes.groupBy("_source").agg(F.sum("size").alias("source_size")),
        weights.select(_source_key("source").alias("_source"), F.col("weight").cast("double")),
        share,
        max_epochs,
    )
    cuts = materialize(_draw_cuts(sizes, targets), "cuts")
    return (
        sized.join(cuts, "_source", "left")
        .withColumn("copies", (F.col("_whole") + F.when(F.col("_draw") <= F.col("_cut"), 1).otherwise(0)).cast("int"))
        .drop("_source", "_draw", "_whole", "_cut")
    )


def source_targets(sources: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` with ``target``: words per source after capped sharing by weight.

    One water level, in words per unit of weight, rises until the words that
    full sources leave over are dealt out.  Only two sums a round reach the driver.
    """
    sources = materialize(sources.join(weights, "_source", "left").fillna({"weight": 0.0}), "sources")
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, cap = share * (total or 0), max_epochs * F.col("source_size")
    level, full = (budget / free if free else 0.0), -1
    while True:
        above = F.lit(level) * F.col("weight") >= cap
        now, held, free = sources.agg(F.count_if(above), F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        if now == full or not free:
            break
        full, level = now, (budget - (held or 0.0)) / free
    return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), cap))


def _source_key(name: str) -> Column:
    """The source as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def _draw_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and the highest draw that gets one more.

    Words are summed per source and slice of the draws first, so only the one
    slice in which a source's target falls is sorted.
    """
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("_whole", F.floor(passes)).withColumn("_extra", F.col("target") - F.col("_whole") * F.col("source_size"))
    slice_of = F.shiftright("_draw", DRAW_BITS - BIN_BITS)
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        sizes.groupBy("_source", slice_of.alias("_slice"))
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(targets.select("_source", "_extra"), "_source")
        .where("_before < _extra and _extra <= _before + _words")
    )
    upto = Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0)
    inside = (
        sizes.withColumn("_slice", slice_of)
        .join(edge, ["_source", "_slice"])
        .withColumn("_middle", F.col("_before") + F.sum("size").over(upto) - F.col("size") / 2)
        .groupBy("_source")
        .agg(F.max(F.when(F.col("_middle") <= F.col("_extra"), F.col("_draw"))).alias("_last"), F.first("_slice").alias("_slice"))
    )
    start = F.shiftleft(F.col("_slice").cast("long"), DRAW_BITS - BIN_BITS) - 1
    return targets.join(inside, "_source", "left").select(
        "_source", "source_size", "target", "_whole", F.coalesce("_last", start, F.lit(-1).cast("long")).alias("_cut")
    )
