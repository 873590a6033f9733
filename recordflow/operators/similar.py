"""Pairs of short texts that differ by few edits for their length."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.sources.sinks import written

# One edit is allowed for each five characters of the longer text.
PER_EDIT = 5

# Texts with more edits than this are cut in pieces, as their shortened forms would be too many.
MOST_DELETED = 2


def _shortened(word: Column, times: int) -> Column:
    """The distinct texts left when up to `times` characters are deleted."""
    one = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(w.substr(F.lit(1), i - 1), w.substr(i + 1, F.length(w))))
    forms = F.array(word)
    for _ in range(times):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, one))))
    return forms


def _keys(tag: str, forms: Column) -> Column:
    return F.transform(forms, lambda form: F.concat(F.lit(f"{tag}:"), form))


def _parts(word: Column, n: int) -> Column:
    """All runs of `n` characters of a text."""
    return F.transform(F.sequence(F.lit(1), F.length(word) - n + 1), lambda i: word.substr(i, F.lit(n)))


def _keys_as_longer(word: Column) -> Column:
    """What a text is found by among texts that are no longer than it."""
    size, edits = F.length(word), F.floor(F.length(word) / PER_EDIT).cast("int")
    keys = F.when(edits == 0, _keys("0", F.array(word)))
    for n in range(1, MOST_DELETED + 1):
        keys = keys.when(edits == n, _keys(str(n), _shortened(word, n)))
    # Of one more piece than there are edits, one is left as it was.
    start = lambda i: F.floor(i * size / (edits + 1)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), edits), lambda i: word.substr(start(i) + 1, start(i + 1) - start(i)))
    return keys.otherwise(_keys("piece", F.array_distinct(pieces)))


def _keys_as_shorter(word: Column) -> Column:
    """What a text looks for among texts that are no shorter than it."""
    own = F.length(word)
    none = F.array().cast("array<string>")
    keys = [F.when(own < PER_EDIT, _keys("0", F.array(word))).otherwise(none)]
    for n in range(1, MOST_DELETED + 1):
        fits = own.between((PER_EDIT - 1) * n, PER_EDIT * (n + 1) - 1)
        keys.append(F.when(fits, _keys(str(n), _shortened(word, n))).otherwise(none))

    # Pieces of longer texts have three to five characters.
    parts = [_parts(word, n) for n in range(3, PER_EDIT + 1)]
    least = (PER_EDIT - 1) * (MOST_DELETED + 1)
    keys.append(F.when(own >= least, _keys("piece", F.array_distinct(F.concat(*parts)))).otherwise(none))
    return F.concat(*keys)


def similar_names(names: DataFrame) -> DataFrame:
    """`name_a, name_b, distance, rows_a, rows_b`: distinct names that nearly match, each pair once.

    `names` has a column `name`; null names are left out. The distance is the number of
    characters to insert, delete or replace, A to Z counting as a to z. A pair matches when the
    longer name has at least five characters for each edit; `name_a` comes first in byte order.

    Names up to two edits apart meet in a text that both become by deleting as many characters;
    longer ones by an unchanged piece. Both find every pair; the distance is then checked.
    """
    low = F.translate("name", ascii_uppercase, ascii_lowercase)
    counted = written(names.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("rows")).withColumn("low", low), "names")
    lows = written(counted.select("low").distinct(), "distinct-names")
    longer = written(lows.select(F.col("low").alias("long"), F.explode(_keys_as_longer(F.col("low"))).alias("key")), "name-keys")
    shorter = lows.select(F.col("low").alias("short"), F.explode(_keys_as_shorter(F.col("low"))).alias("key"))
    size = {side: F.length(side) for side in ("long", "short")}
    once = (size["long"] > size["short"]) | ((size["long"] == size["short"]) & (F.col("long") < F.col("short")))
    close = (size["long"] - size["short"]) * PER_EDIT <= size["long"]
    met = longer.join(shorter, "key").where(once & close).select("long", "short", F.levenshtein("long", "short").alias("distance"))
    near = met.where(F.col("distance") * PER_EDIT <= size["long"]).distinct()
    pairs = near.unionByName(lows.select(F.col("low").alias("long"), F.col("low").alias("short"), F.lit(0).alias("distance")))

    side = lambda of, n: counted.select(F.col("low").alias(of), F.col("name").alias(f"name_{n}"), F.col("rows").alias(f"rows_{n}"))
    both = pairs.join(side("long", 1), "long").join(side("short", 2), "short")
    both = both.where("long <> short OR name_1 < name_2")
    first, second = (F.struct(F.col(f"name_{n}").alias("name"), F.col(f"rows_{n}").alias("rows")) for n in (1, 2))
    ahead = F.col("name_1") < F.col("name_2")
    ordered = both.select("distance", F.when(ahead, first).otherwise(second).alias("a"), F.when(ahead, second).otherwise(first).alias("b"))
    return ordered.select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "distance", F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"))
