"""Total, secondary and range-bucketed sorts whose order survives into written files.

A sorted result is range-partitioned and sorted within partitions, so partition i holds
rows that come before those of partition i+1, and part files read in name order give
the whole order. Positions (`pos`) are computed without a single-task window: a row's
position is the number of rows in earlier parts plus its index in its own part, taken
either from the written files (one count per file split) or from a checkpoint (one
count per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.sinks import written as stored

# Fixed value ranges of the bucketed integer sort: bucket 0 below 10000 (negatives too),
# bucket 1 from 10000 to 19999, bucket 2 from 20000 up.
DEFAULT_BUCKET_BOUNDS = (10000, 20000)


def total_sort(df: DataFrame, order: list[str | Column]) -> DataFrame:
    """Globally sorted `df` (range-partitioned on the whole sort key, then sorted)."""
    return df.orderBy(*order)


def secondary_sort(
    df: DataFrame, keys: list[str], values: list[str | Column], partitions: int | None = None
) -> DataFrame:
    """Sorted by `keys` then `values`, with every key wholly inside one partition.

    Range partitioning on the keys alone keeps each key in one task and one output file,
    while the partitions still follow key order. `partitions` sets their number (default:
    the session's shuffle partitions, coalesced by adaptive execution).
    """
    placed = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return placed.sortWithinPartitions(*keys, *values)


def bucket_of(value: str | Column, bounds: tuple[int, ...] = DEFAULT_BUCKET_BOUNDS) -> Column:
    """Bucket number of `value`: 0 below bounds[0], i below bounds[i], len(bounds) from the last."""
    c = F.col(value) if isinstance(value, str) else value
    expr = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        expr = F.when(c < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def range_bucket_sort(
    df: DataFrame,
    value: str,
    bounds: tuple[int, ...] = DEFAULT_BUCKET_BOUNDS,
    tiebreak: list[str] = (),
) -> DataFrame:
    """Rows with a `bucket` column, globally sorted by (bucket, value, *tiebreak).

    The bucket is data, not a partition number: a large bucket spans many tasks, and a
    value repeated very often is split across tasks by the tie-breaking columns.
    """
    with_bucket = df.withColumn("bucket", bucket_of(value, bounds))
    return with_bucket.orderBy("bucket", value, *tiebreak)


def positions_in_files(written: DataFrame, group: list[str] = (), pos: str = "pos") -> DataFrame:
    """Add 1-based positions to rows read back from ordered part files.

    `written` must come straight from a file source over files whose names follow the
    order (part files of one ordered write). Each file split is read in order, so a row's
    position is the number of rows in earlier files and splits plus its index in its
    split. Positions restart for each `group` (for example a partition folder). The count
    table has one row of two numbers and a hash per file split. It is written first, so that
    Spark knows its size and broadcasts it; the rows themselves then stay where they are read.
    """
    tagged = written.select(
        "*",
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_idx"),
    )
    place = F.struct("_metadata.file_path", "_metadata.file_block_start")
    counts = tagged.groupBy(*group, "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"), F.min(place).alias("_place")
    )
    before = Window.partitionBy(*group).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    skipped = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    offsets = stored(counts.select(F.col("_split").alias("_in"), skipped.alias("_offset")), "split-offsets")
    joined = tagged.join(offsets, F.col("_split") == F.col("_in"))
    return joined.select((F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias(pos), *written.columns)


def checkpoint_sorted(ordered: DataFrame) -> DataFrame:
    """Materialise a partitioned and sorted DataFrame in the shared checkpoint folder.

    The result keeps its partitions and their order, so it can be written to files and
    numbered by `with_positions` without sorting again, and a lost executor recomputes
    nothing before it.
    """
    return ordered.checkpoint(eager=True)


def with_positions(staged: DataFrame, group: list[str] = (), pos: str = "pos") -> DataFrame:
    """Add 1-based positions to `staged`, a checkpointed DataFrame in global order.

    With `group`, positions restart at 1 for each group (groups must be contiguous in the
    order). The per-partition count table has at most (partitions x groups) rows and is
    broadcast; the data itself is never moved to one task.
    """
    tagged = staged.withColumn("_pid", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(F.broadcast(offsets), on=["_pid", *group])
    return joined.select(
        (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint").alias(pos), *staged.columns
    )
