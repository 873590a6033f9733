"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import store


def _to_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Point the neighbours (`b`) of each node (`a`) at the smallest node among them and `a`."""
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("low"))
    moved = edges.join(store(smallest, "smallest-neighbours"), F.col("a") == F.col("node"))
    near = F.col("b") < F.col("a") if keep_smaller else F.col("b") > F.col("a")
    # The node itself moves too when its smaller neighbours do.
    points = moved.where(near).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_smaller:
        points = points.unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return points.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node`, `component` for every node of an edge: the smallest node it is connected with.

    `edges` has two id columns. Alternately each node's larger neighbours, then its smaller
    ones, are pointed at the smallest node of the neighbourhood, until only stars are left.
    The number of passes grows with the logarithm of the number of nodes, and no pass makes
    more edges than there are. Each pass is written to the shared scratch folder.
    """
    a, b = edges.columns
    now = store(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "edges")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("mark")
    before = None
    while (state := now.agg(mark).first()[0]) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = store(_to_smallest(both, keep_smaller=False), "large-stars")
        now = store(_to_smallest(large, keep_smaller=True), "small-stars")
    # Each node now points at its component's smallest, which itself is on the right only.
    low = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(low)
