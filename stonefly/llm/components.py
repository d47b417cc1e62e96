"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stonefly.session import cut_lineage, cut_lineage_observed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node that can be reached from it.

    Every round hangs the larger neighbours of a node, then its smaller ones,
    on the smallest neighbour, so trees flatten to stars in few rounds however
    long the chains are. A round is written to the shared folder, which keeps
    plans short and lets lost tasks start from it; its own write tells whether
    anything changed. Minima are combined before each shuffle and joins carry
    one row per node on one side, so a node with very many links can be split.

    Links to NULL and from a node to itself are ignored. Returns ``node`` and
    ``component``; an empty table of links gives no rows.
    """
    rows = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = cut_lineage(rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        large = cut_lineage(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        hung = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        small = hung.union(least.select("a", "root")).distinct()
        marks = {"n": F.count(F.lit(1)), "sum": F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))}
        edges, after = cut_lineage_observed(small, "links", marks)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
