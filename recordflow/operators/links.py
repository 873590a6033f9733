"""Ranking the nodes of a weighted link graph by where its links lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.sources.sinks import written


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """`id, score` for every row of `nodes` (`id`): its share of the visits of an endless walk.

    A walk follows a link of its node (`source, target, weight`, one row per pair) in proportion
    to its weight; with probability 1 - `damping`, and from nodes without links always, it goes on
    at any node. Scores sum to 1. They are computed in passes until one changes them by no more
    than `tolerance` in all; each pass brings them closer by at least the damping factor.

    Only nodes with links of their own pass anything on. So the passes work on these alone, and
    the others, often most, get their score once at the end. Each pass is written out, which
    keeps lost executors from repeating earlier ones.
    """
    n = nodes.count()
    total = written(links.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("total")), "link-totals")
    shares = written(
        links.join(total, F.col("source") == F.col("of")).select("source", "target", (F.col("weight") / F.col("total")).alias("share")),
        "link-shares")
    linking = total.select(F.col("of").alias("id"))
    inner = written(shares.join(linking, F.col("target") == F.col("id"), "left_semi"), "inner-links")

    def passed_on(scores: DataFrame, over: DataFrame, to: DataFrame, held: float) -> DataFrame:
        """Scores of the nodes `to`, given the scores of all linking nodes, which sum to `held`."""
        gained = over.join(scores.withColumnRenamed("id", "from"), F.col("source") == F.col("from")).groupBy(
            F.col("target").alias("gains")).agg(F.sum(F.col("score") * F.col("share")).alias("gained"))
        anywhere = (1 - damping) / n + damping * (1 - held) / n
        return to.join(gained, F.col("id") == F.col("gains"), "left").select(
            "id", (F.lit(anywhere) + damping * F.coalesce("gained", F.lit(0.0))).alias("score"))

    if not n:
        return nodes.select("id", F.lit(0.0).alias("score"))
    scores, held, change = linking.withColumn("score", F.lit(1 / n)), linking.count() / n, 1.0
    while change > tolerance:
        after = passed_on(scores, inner, linking, held)
        both = after.join(scores.select(F.col("id").alias("same"), F.col("score").alias("before")), F.col("id") == F.col("same"))
        seen = Observation("link rank")
        sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in (("held", F.col("score")), ("change", F.abs(F.col("score") - F.col("before"))))]
        scores = written(both.observe(seen, *sums).select("id", "score"), "link-scores")
        held, change = seen.get["held"], seen.get["change"]
    return passed_on(scores, shares, nodes.select("id"), held)
