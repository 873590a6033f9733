"""Exact quantiles per group, without sorting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.sinks import written

# Parts into which each pass cuts the range that still holds a quantile.
PARTS = 1024


def exact_quantiles(df: DataFrame, group: str, value: str, percents: dict[str, int], parts: int = PARTS) -> DataFrame:
    """`group`, `rows` and a column for each name in `percents`: the value at that percentage of the ranks.

    `value` holds whole numbers (up to DECIMAL(28,0)), none null. The value for p percent is the
    one at the smallest whole rank that is not below p percent of the rows, counted from 1; it
    always occurs. A null group is a group like any other.

    Equal values are counted first. Then each pass cuts the range in which a quantile lies into
    equal parts, counts what lies in each, and goes on with the part that holds its rank. So a
    group with most of the rows is counted on all tasks, and no task sorts it. The number of
    passes grows with the logarithm of the values' range.
    """
    # In a struct, a null group equals another in joins.
    whole, key = "decimal(38,0)", F.struct(F.col(group).alias("value")).alias("key")
    counts = written(df.groupBy(key, F.col(value).cast(whole).alias("v")).agg(F.count(F.lit(1)).alias("n")), "value-counts")
    ranks = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.floor((F.col("rows") * p + 99) / 100).alias("rank")) for name, p in percents.items()]))
    ranges = counts.groupBy("key").agg(F.sum("n").alias("rows"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranges = written(
        ranges.select("key", "rows", ranks.alias("r"), "low", "high").select(F.col("key").alias("of"), "rows", "r.*", "low", "high"), "value-ranges")

    while not ranges.where("low < high").isEmpty():
        width = F.floor((F.col("high") - F.col("low")) / parts).cast(whole) + 1
        inside = (F.col("key") == F.col("of")) & F.col("v").between(F.col("low"), F.col("high"))
        # Whole division: a rounded quotient could fall into the next part.
        cut = counts.join(ranges.where("low < high").withColumn("width", width), inside).withColumn("part", F.expr("cast((v - low) div width AS INT)"))
        sums = cut.groupBy("of", "name", "rows", "rank", "low", "high", "width", "part").agg(F.sum("n").alias("n"))
        # At most `parts` rows per quantile meet here.
        held = sums.groupBy("of", "name", "rows", "rank", "low", "high", "width").agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("held"))
        nothing = F.struct(F.lit(0).cast("long").alias("before"), F.lit(None).cast("int").alias("part"), F.lit(0).cast("long").alias("skipped"))
        found = F.aggregate("held", nothing, lambda a, x: F.struct(
            (a["before"] + x["n"]).alias("before"),
            F.when(a["part"].isNull() & (a["before"] + x["n"] >= F.col("rank")), x["part"]).otherwise(a["part"]).alias("part"),
            F.when(a["part"].isNull(), a["before"]).otherwise(a["skipped"]).alias("skipped")))
        start = (F.col("low") + F.col("found.part") * F.col("width")).cast(whole)
        narrowed = held.withColumn("found", found).select(
            "of", "rows", "name", (F.col("rank") - F.col("found.skipped")).alias("rank"), start.alias("low"),
            F.least("high", (start + F.col("width") - 1).cast(whole)).alias("high"))
        ranges = written(ranges.where("low = high").unionByName(narrowed), "value-ranges")
    return ranges.groupBy("of").agg(
        F.max("rows").alias("rows"), *[F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in percents]
    ).select(F.col("of.value").alias(group), "rows", *percents)
