"""Helpers shared by the corpus operators: text columns, stored intermediates, running totals."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import new_scratch_dir

# ASCII white space: the characters that separate words.
SPACES = "[\\x20\\x09-\\x0D]+"

# Rows per range of a running total: small enough for one task to sort, large enough that
# the table of range totals stays a few millionths of the input.
ROWS_PER_RANGE = 50_000


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str | Column) -> Column:
    """The text of a column, null counting as empty."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("string"), F.lit(""))


def word_total(column: str | Column) -> Column:
    """Number of words (runs of characters other than ASCII white space) of a text, as a long."""
    text = text_of(column)
    # A space at either end gives an empty part there.
    ends = sum(F.rlike(end(text, F.lit(1)), F.lit(SPACES)).cast("int") for end in (F.left, F.right))
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, SPACES)) - ends).cast("long")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared scratch folder and read it back.

    The written table survives lost executors, is computed once however often it is read,
    and has a known size, from which Spark chooses how to join it.
    """
    location = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def in_parts(batches: Iterator, rows: int = 1000) -> Iterator:
    """Arrow batches (frames or series) in smaller parts, so that what is made of one part is freed before the next."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """`df` less the columns that a result is about to add under the same (case-blind) names."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def running_total(
    df: DataFrame, group: list[str], key: str, ties: list[str], value: str, out: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """`df` with `out`: the sum of `value` over the rows that come before a row in its group.

    Rows of a group are ordered by `key`, a hash that spreads over all 64-bit numbers, then
    by `ties`. The key's range is cut into equal parts of about `rows_per_range` rows each; a
    part is summed as a whole first, and each row then adds what its own part holds before
    it. So a group with most of the rows is still spread over many tasks.
    """
    ranges = max(1, -(-df.count() // rows_per_range))
    # The top 31 bits of the key, as a share of their range.
    part = (F.shiftrightunsigned(F.col(key), 33) * F.lit(ranges) / F.lit(2**31)).cast("long")
    df = df.withColumn("range_part", part)
    totals = df.groupBy(*group, "range_part").agg(F.sum(value).alias("range_total"))
    before = Window.partitionBy(*group).orderBy("range_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(g).alias(f"start_{g}") for g in group], F.col("range_part").alias("start_part"),
        F.coalesce(F.sum("range_total").over(before), F.lit(0)).alias("range_start"),
    )
    same = F.col("range_part") == F.col("start_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"start_{g}"))
    # Negative keys come last, as in the parts: their top bit is set.
    inside = Window.partitionBy(*group, "range_part").orderBy(F.col(key) < 0, key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("range_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        summed.join(store(starts, "range-starts"), same)
        .withColumn(out, (F.col("range_start") + F.col("range_inside")).cast("long"))
        .drop("range_part", "range_inside", "start_part", "range_start", *[f"start_{g}" for g in group])
    )
