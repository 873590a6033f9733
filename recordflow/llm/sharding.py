"""Sharding by longest-processing-time scheduling: groups that stay together, largest first,
each go to the shard with the least data so far.

Only groups that are large against a shard are scheduled one by one. The rest are gathered
by hash into bundles that are scheduled like groups. Both numbers are bounded by a parameter
whatever the input, so the heap holds a bounded number of items.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, running_total, text_of, without

# Bundles of small groups per shard, and the share of a shard from which a group is scheduled
# on its own: a thousandth, so shards differ by about a thousandth of their size at most,
# unless one group is larger than a shard.
ITEMS_PER_SHARD = 1000


def schedule(sizes: dict, shards: int) -> dict:
    """The shard of each item: items from the largest down go to the least-loaded shard.

    Ties between sizes go by the item's name and ties between loads by shard number, so
    the schedule depends on the items alone.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def place_in_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """`docs` with its shard, in shards of nearly equal bytes that never part equal texts.

    Added columns (columns of `docs` with these names are replaced): `size` (UTF-8 bytes of
    the text plus 1), `text_crc32`, `law` ('bytes'), `shard`, `slot` (position in the shard,
    from 0 without gaps) and `grown_shard` (null: a further shard means a new schedule). A
    null text counts as empty and goes where empty texts go; repeated rows and rows without
    an id are placed like any other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    added = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    work = ["shard_group", "shard_item", "shard_key", "shard_one"]
    text = text_of(docs[text_col])
    rows = docs.select(
        *[docs[f"`{c}`"] for c in without(docs, added).columns],
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("shard_group"),
    )
    groups = rows.groupBy("shard_group").agg(F.sum("size").alias("group_bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("group_bytes") > F.lit(total / (shards * items_per_shard))
    bundle = F.pmod(F.xxhash64("shard_group"), F.lit(shards * items_per_shard)).cast("string")
    # At most shards * items_per_shard groups can be large, and there are as many bundles.
    items = (
        groups.select(F.when(large, F.col("shard_group")).otherwise(bundle).alias("item"), "group_bytes")
        .groupBy("item").agg(F.sum("group_bytes").alias("bytes")).collect()
    )
    placed = schedule({r["item"]: r["bytes"] for r in items}, shards)
    where = spark.createDataFrame(list(placed.items()), "shard_item STRING, shard INT")
    alone = where.where(F.length("shard_item") == 32).select(
        F.col("shard_item").alias("shard_alone"), F.col("shard").alias("own_shard"))
    # Both tables are small by the bound above.
    rows = rows.join(F.broadcast(alone), F.col("shard_group") == F.col("shard_alone"), "left").withColumn(
        "shard_item", F.when(F.col("own_shard").isNull(), bundle))
    rows = rows.join(F.broadcast(where), "shard_item", "left").withColumn(
        "in_shard", F.coalesce("own_shard", "shard")).drop("shard", "own_shard", "shard_alone")
    rows = rows.withColumnRenamed("in_shard", "shard").withColumns({
        "shard_key": F.xxhash64(F.col(id_col), F.col("shard_group")), "shard_one": F.lit(1),
        "law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int"),
    })
    numbered = running_total(rows, ["shard"], "shard_key", [id_col, "size"], "shard_one", "slot")
    return numbered.drop(*work)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in 16 shards of nearly equal bytes."""
    return place_in_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
