"""Mixing sources to target weights, each cut at its exact word budget.

Documents get hash-random keys and are range-sorted by them within their source. Distributed
prefix sums of word counts give each document its place in the source's stream of words. A
source is taken whole as often as its budget holds it, and once more up to the word at which
the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import SPACES, documents, running_total, without, word_total

# Weights given in turn to the sources in the order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
# A source is repeated this often at most.
MAX_EPOCHS = 3


def budgets(sizes: dict, weights: dict, total: float, max_epochs: float = MAX_EPOCHS) -> dict:
    """Words to take from each source: `total` shared by weight, no source above its cap.

    A source whose share exceeds `max_epochs` times its size is held at that cap, and the
    excess is shared by weight among the others until none is above. If every source ends
    at its cap, the mix is smaller than `total`.
    """
    capped: dict = {}
    while True:
        free = {s: weights[s] for s in sizes if s not in capped}
        left, weight = total - sum(capped.values()), sum(free.values())
        share = {s: left * w / weight for s, w in free.items()} if weight else dict.fromkeys(free, 0.0)
        above = {s: float(max_epochs * sizes[s]) for s in share if share[s] > max_epochs * sizes[s]}
        if not above:
            return capped | share
        capped |= above


def mix_sources(
    docs: DataFrame, weights: dict | tuple = WEIGHTS, share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = 1,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """`docs` with how much the mix takes of each row.

    `weights` maps source names to weights (a source it doesn't name weighs 0), or lists
    weights given in turn to the sources sorted by code point, null last. `share` is the
    size of the mix against all words. Added columns (columns of `docs` with these names are
    replaced): `size` (words), `source_size`, `target`, `copies` (whole copies), `part` (words
    of one further copy) and `taken` (all words taken). Only the document in which a budget
    ends has a part below its size. A null or empty text has no words; it is copied as often
    as its source is taken whole. Rows without a source form a source of their own. The keys
    depend on id, text and seed only, so reruns agree. An empty table gives an empty result.

    One row per source comes to the driver, where the weights are.
    """
    spark = docs.sparkSession
    added = ["size", "source_size", "target", "copies", "part", "taken"]
    rows = without(docs, added).withColumns({
        "size": word_total(docs[text_col]), "mix_source": F.col(source_col).cast("string"),
    })
    rows = rows.withColumn("mix_key", F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
    sizes = {r[0]: r[1] for r in rows.groupBy("mix_source").agg(F.sum("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, dict):
        weights = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    weights = {s: float(weights.get(s, 0)) for s in order}
    targets = budgets(sizes, weights, share * sum(sizes.values()), max_epochs)
    plan = []
    for s in order:
        whole = min(int(targets[s] // sizes[s]), max_epochs) if sizes[s] else 0
        plan.append((s, sizes[s], float(targets[s]), whole, round(targets[s] - whole * sizes[s])))
    table = spark.createDataFrame(
        plan, "plan_source STRING, source_size LONG, target DOUBLE, copies INT, plan_rest LONG")

    placed = running_total(rows, ["mix_source"], "mix_key", [id_col, "size"], "size", "mix_start")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("plan_rest") - F.col("mix_start")))
    return (
        placed.join(F.broadcast(table), F.col("mix_source").eqNullSafe(F.col("plan_source")))
        .withColumn("part", part.cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .drop("mix_source", "mix_key", "mix_start", "plan_source", "plan_rest")
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to and with its word number `count` and the space after it."""
    space = SPACES.rstrip("+")
    pieces = F.split(text, f"(?<={space})(?!{space})")
    leading = F.rlike(F.left(text, F.lit(1)), F.lit(space)).cast("int")
    return F.array_join(F.slice(pieces, F.lit(1), (count + leading).cast("int")), "")


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each row of `docs` as often as `mix_sources` takes it, columns unchanged.

    The document in which a source's budget ends is cut after its last word taken.
    """
    carried = docs.withColumn("mix_document", F.struct(*[docs[f"`{c}`"] for c in docs.columns]))
    mixed = mix_sources(carried, text_col=text_col, **options)
    copies = F.col("copies") + (F.col("part") > 0).cast("int")
    each = mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    cut = (F.col("copy") > F.col("copies")) & (F.col("part") < F.col("size"))
    whole = F.col("mix_document").getField(text_col)
    return each.select(*[
        F.when(cut, first_words(whole, F.col("part"))).otherwise(whole).alias(c) if c == text_col
        else F.col("mix_document").getField(c).alias(c)
        for c in docs.columns
    ])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words a mix of all sources, weighing 5, 2 and 1 in turn, takes of it."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
