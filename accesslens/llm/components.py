"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.frames import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one among them and itself.

    ``larger`` moves the neighbours above the node; otherwise the node and its
    neighbours below it move.  Minima are aggregated before the shuffle, so a
    node with many edges costs no more than its rows.
    """
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        linked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        linked = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = linked.union(least.select("a", F.col("m").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node but the roots.

    ``edges`` has two columns of one orderable type; direction, order and
    repeats don't matter.  Each round is written to shared storage, and only
    its row count and checksum reach the driver.
    """
    a, b = edges.columns
    edges = saved(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")), "edges")
    before = None
    while True:
        edges = saved(_stars(_stars(edges, larger=True), larger=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
