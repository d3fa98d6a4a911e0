"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, root``: every linked node with the smallest node it can reach.

    ``links`` has two columns of node ids (long).  Each pass turns the
    neighbours of a node towards its smallest neighbour, first the larger ones
    and then the smaller ones (the alternating star method), which ends after
    a logarithmic number of passes.  Each pass is a written table, so a lost
    executor repeats one pass at most.  Nodes without links are not returned.
    """
    a, b = links.columns
    edges = materialize(_directed(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _directed(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(_directed(small.select("e.u", "e.v")), "links")
        now = _state(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A digest of the link table: equal before and after a pass only when nothing moved."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
