"""Lookup joins of a fact table to a dimension with one row per key.

The dimension is first reduced to one row per key (`one_row_per_key`), so a join never
multiplies fact rows. The default strategy leaves the choice to Spark: adaptive execution
measures the dimension after its aggregation and broadcasts it only when it is below the
broadcast threshold; otherwise it runs a sort-merge join. Its skewed fact partitions (a customer with a tenth of
all orders) are split when the dimension was written first (see `sinks.written`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest `order_by` values (then other columns).

    Planned as `max(struct(...))` per key, a map-side partial aggregate, so a key with
    very many rows is reduced on every task before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*order_by, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "inner",
    strategy: str = "auto",
    order_by: list[str] | None = None,
) -> DataFrame:
    """Join `fact` to a one-row-per-key `dim` on the `on` columns.

    strategy: "auto" lets adaptive execution pick broadcast or sort-merge from measured
    sizes; "merge" forces a sort-merge join.
    With `order_by`, the result is globally sorted on those columns (ties kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if strategy == "merge":
        right = dim.hint("merge")
    elif strategy == "auto":
        right = dim
    else:
        raise ValueError("strategy must be 'auto' or 'merge'")
    joined = fact.join(right, on=on, how=how)
    return joined.orderBy(*order_by) if order_by else joined


def unmatched(fact: DataFrame, dim: DataFrame, on: list[str]) -> DataFrame:
    """Fact rows whose key has no row in `dim` (the rows an inner join drops)."""
    # Repeated keys in `dim` do no harm, and without an aggregation Spark can split hot keys.
    return fact.join(dim.select(*on), on=on, how="left_anti")
