"""A small filter of many keys, which tells most rows without a match before they are shuffled to a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest filter, 32 MB, and the 64-bit words in each of its rows.
FILTER_BITS, SLOT_WORDS = 2**28, 16


def with_possible_match(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """`rows` with `possible_match`: true where `column` is in `key` of `keys`, and for a few in a hundred of the others.

    Both columns have the same type. `keys` is read twice, so it should be stored. A Bloom filter
    of the keys goes to every task. It has 16 bits for each key, and `FILTER_BITS` at most; with
    more keys than that allows for, it only lets more of the others pass.
    """
    slots = min(FILTER_BITS, 16 * keys.count()) // (64 * SLOT_WORDS) + 1

    def hashed(df: DataFrame, of: str) -> DataFrame:
        def bit(start: int) -> Column:
            place = F.shiftrightunsigned("filter_hash", start).bitwiseAND(F.lit(63)).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), place)

        return df.withColumn("filter_hash", F.xxhash64(of)).withColumns({
            "filter_slot": F.pmod("filter_hash", F.lit(slots)),
            "filter_word": (F.shiftrightunsigned("filter_hash", 58) % SLOT_WORDS).cast("int"),
            "filter_mask": bit(40).bitwiseOR(bit(46)).bitwiseOR(bit(52))})

    words = [F.coalesce(F.bit_or(F.when(F.col("filter_word") == i, F.col("filter_mask"))), F.lit(0).cast("long")) for i in range(SLOT_WORDS)]
    known = hashed(keys, key).groupBy(F.col("filter_slot").alias("known_slot")).agg(F.array(*words).alias("known_words"))
    passes = F.get("known_words", F.col("filter_word")).bitwiseAND(F.col("filter_mask")) == F.col("filter_mask")
    joined = hashed(rows, column).join(F.broadcast(known), F.col("filter_slot") == F.col("known_slot"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(passes, F.lit(False)).alias("possible_match"))
