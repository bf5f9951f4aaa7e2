"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.session import write_and_reread


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps: every node links its larger neighbours, then
    its smaller ones, to the smallest node it knows, until only stars remain. The number of
    rounds grows with the logarithm of a component's size. Each round is written out, so lineage
    stays short and a lost executor repeats one round at most. Self-links are ignored.
    """
    known = Window.partitionBy("a")
    links = write_and_reread(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .filter("a <> b").distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.withColumn("low", F.least("a", F.min("b").over(known))).filter("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        low = F.min("b").over(known)
        small = large.filter("a <> b").distinct().withColumn("low", low).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.*").filter("a <> b").distinct()
        links = write_and_reread(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
