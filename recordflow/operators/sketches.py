"""Mergeable sketches: distinct-value estimates (HLL) and quantiles (KLL).

Every task builds one fixed-size sketch per key. Sending them all to the key's reducer
would put (tasks x sketch size) into one task, so sketches are merged in two levels:
first per key and group of tasks (task number modulo `SKETCH_SPREAD`), then the group
sketches of each key once more. Memory and shuffle per task stay bounded however large
the input and however often one value repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size parameter of the KLL sketches: larger is more accurate (rank error about 1/k).
KLL_K = 4000

# Sketches of one key are first merged in this many groups of tasks, then once more.
SKETCH_SPREAD = 1024


def approx_distinct(column: str, lg_k: int = 16) -> Column:
    """Estimated number of distinct values of `column` as DOUBLE (an aggregate expression).

    Uses a DataSketches HLL sketch with 2^lg_k buckets: relative standard error about
    1.04 / sqrt(2^lg_k), 0.4% for the default, so a 2% bound lies five errors away. For
    large inputs prefer `approx_distinct_by`, which merges the per-task sketches in two
    levels.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_by(
    df: DataFrame,
    keys: list,
    column: str,
    out: str,
    extra: dict[str, Column] | None = None,
    lg_k: int = 16,
    spread: int = SKETCH_SPREAD,
) -> DataFrame:
    """Per key (or over all rows when `keys` is empty): estimated distinct `column` values.

    Every task builds one sketch per key; sending them all to the key's single reducer
    would put (tasks x sketch size) into one task. Sketches are therefore first merged per
    key and group of tasks (task number modulo `spread`), and the at most `spread` group
    sketches of each key are unioned at the end. `extra` holds further aggregates as
    name -> aggregate: each is computed per group of tasks and summed per key.
    """
    extra = extra or {}
    group = (F.spark_partition_id() % F.lit(spread)).alias("_group")
    first = df.groupBy(*keys, group).agg(
        F.hll_sketch_agg(column, lg_k).alias("_sketch"), *[c.alias(name) for name, c in extra.items()]
    )
    key_cols = [F.col(n) for n in first.columns if n not in ("_group", "_sketch", *extra)]
    merged = first.groupBy(*key_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(out),
        *[F.sum(name).cast("bigint").alias(name) for name in extra],
    )
    return merged


def quantiles(df: DataFrame, column: str, probabilities: tuple[float, ...], k: int = KLL_K, kind: str = "bigint") -> DataFrame:
    """One row per probability: `p` and an approximate quantile `value` (BIGINT) of `column`.

    `column` must be integral, or be read as DOUBLE with `kind="double"`. The value returned for p is an item of the column whose
    rank is within the sketch's rank error of p times the row count.
    """
    sketch, merge, get = {
        "bigint": (F.kll_sketch_agg_bigint, F.kll_merge_agg_bigint, F.kll_sketch_get_quantile_bigint),
        "double": (F.kll_sketch_agg_double, F.kll_merge_agg_double, F.kll_sketch_get_quantile_double),
    }[kind]
    group = (F.spark_partition_id() % F.lit(SKETCH_SPREAD)).alias("_group")
    per_group = df.groupBy(group).agg(sketch(F.col(column).cast(kind), k).alias("_sketch"))
    merged = per_group.agg(merge("_sketch").alias("_sketch"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = merged.select(get("_sketch", probs).alias("q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("value"))).alias("r")).select(
        "r.p", "r.value"
    )


def range_bounds(df: DataFrame, column: str, ranges: int = 8, k: int = KLL_K) -> DataFrame:
    """Split values cutting `column` into `ranges` ranges of nearly equal size: `i, bound`."""
    probs = tuple(i / ranges for i in range(1, ranges))
    q = quantiles(df, column, probs, k)
    return q.select(F.round(F.col("p") * ranges).cast("int").alias("i"), F.col("value").cast("int").alias("bound"))
