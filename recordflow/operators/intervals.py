"""How many of many intervals are open at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.sinks import written


def most_open(intervals: DataFrame, start: str, end: str, width: int = 3600) -> DataFrame:
    """`slot, peak, peak_at` for every slot of `width` whole steps in which any interval is open.

    Intervals hold every whole number from `start` to `end`, both included. `slot` is the number
    of the slot, `peak` the most intervals open at one step of it, and `peak_at` the first such step.

    Openings and closings are summed per step on every task first, so what is put in order has a
    row per step, however many intervals there are. Slots are swept apart from each other: each
    starts from what the slots before it leave open.
    """
    changes = intervals.select(
        F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("by")), F.struct((F.col(end) + 1).alias("at"), F.lit(-1).alias("by")))).alias("c"))
    steps = written(changes.groupBy("c.at").agg(F.sum("c.by").alias("by")), "openings")
    slot = F.floor(F.col("at") / width).alias("slot")

    in_order = Window.orderBy("slot")  # one row per slot
    slots = steps.groupBy(slot).agg(F.sum("by").alias("by")).select(
        "slot", (F.sum("by").over(in_order) - F.col("by")).alias("open"), F.sum("by").over(in_order).alias("left"),
        F.lead("slot").over(in_order).alias("next"))
    # Slots without a change of their own are as the last one before them leaves them.
    later = F.when((F.col("left") > 0) & (F.col("next") > F.col("slot") + 1), F.sequence(F.col("slot") + 1, F.col("next") - 1))
    between = slots.select(F.explode(later).alias("slot"), F.col("left").alias("open"))
    starts = slots.select("slot", "open").unionByName(between)

    # Every slot begins with what is open there, as a change at its first step.
    events = steps.select(slot, "at", "by").unionByName(starts.select("slot", (F.col("slot") * width).alias("at"), F.col("open").alias("by")))
    so_far = Window.partitionBy("slot").orderBy("at")
    counted = events.groupBy("slot", "at").agg(F.sum("by").alias("by")).withColumn("open", F.sum("by").over(so_far))
    best = counted.groupBy("slot").agg(F.max(F.struct("open", -F.col("at"))).alias("best"))
    return best.where("best.open > 0").select("slot", F.col("best.open").alias("peak"), (-F.col("best.col2")).alias("peak_at"))
