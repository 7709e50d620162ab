"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgauge.llm.common import reliable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node with a link.

    ``links`` has the columns ``a`` and ``b``, in either direction; NULLs and
    links to oneself are ignored.  Every pass ties all neighbours of a node to
    the smallest of them, first the larger neighbours and then the smaller
    ones, until only stars are left.  Their number of passes grows with the
    logarithm of the longest chain.  Nothing but two checksums per pass
    reaches the driver.
    """
    edges = reliable(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))).distinct())
        edges = reliable(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
