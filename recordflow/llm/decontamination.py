"""Benchmark decontamination: find documents that hold a passage of a benchmark item.

1. Where a document shares a run of words with an item, it gets a window of the item's size,
   laid as the item lies around that run. A passage similar enough to an item always shares
   such a run, so no other place needs a window.
2. Windows and items get SimHash fingerprints. These are cut into more blocks than bits may
   differ, so two fingerprints within the radius agree in at least one block, and a join on
   size and block finds all of them.
3. Each pair found is confirmed by the exact weighted similarity of its word shingles.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, store, text_of

# Fingerprints differ in at most RADIUS of 64 bits; 32 blocks of 2 bits leave one untouched.
# Where a ninth of the words differ, as a similarity of 0.8 allows, about 10 bits do, and more
# than 24 in none of 200,000 simulated passages.
RADIUS, BLOCKS, BLOCK_BITS = 24, 32, 2


def words_of(text: Column) -> Column:
    """The text's runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text_of(text)), "[^\\p{L}\\p{N}]+"), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """A hash of each run of `size` words, in order."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(words) - (size - 1)))


def sim_hash(words: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes of the words.

    A word's hash depends on how often it came before, so that a repeated word weighs no more
    than as many different ones.
    """
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.size(F.filter(F.slice(words, F.lit(1), i), lambda x: x == w))))

    def with_bit(fingerprint: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.shiftleft(fingerprint, 1).bitwiseOR((ones * 2 > F.size(words)).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def blocks_of(fingerprint: Column) -> Column:
    """The fingerprint's blocks, each with its number in front."""
    return F.array(*[
        F.shiftrightunsigned(fingerprint, BLOCK_BITS * b).bitwiseAND(F.lit(2**BLOCK_BITS - 1)) + (b << BLOCK_BITS)
        for b in range(BLOCKS)
    ])


def shingles(words: Column, size: int) -> Column:
    """Each run of `size` words, in order."""
    runs = F.transform(words, lambda w, i: F.array_join(F.slice(words, i + 1, F.lit(size)), " "))
    return F.slice(runs, F.lit(1), F.greatest(F.lit(0), F.size(words) - (size - 1)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shingles in common over all shingles of two arrays, each as often as it occurs."""

    def count(of: Column, value: Column) -> Column:
        return F.size(F.filter(of, lambda x: x == value))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return common / F.greatest(F.lit(1), F.size(a) + F.size(b) - common)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", words: int = 5, threshold: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item of which the document holds a passage.

    Columns: the document's id, the item's id, `similarity` (the best window's weighted
    similarity of shingles of `words` words, at least `threshold`), `first_word` and `n_words`
    (where that window lies). Words are runs of letters and digits without regard to case.
    Null and empty texts match nothing, nor do items with fewer than `words` words. Repeated
    rows count once; rows without an id share a null id. Other columns are not read, and
    documents without a match have no row.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words_of(benchmark[item_text_col]).alias("item_words"))
    items = store(
        items.where(F.size("item_words") >= words).distinct()
        .withColumns({
            "n_words": F.size("item_words"), "item_print": sim_hash(F.col("item_words")),
            "item_shingles": shingles(F.col("item_words"), words)}),
        "benchmark-items",
    )
    runs = items.select("n_words", F.posexplode(shingle_hashes(F.col("item_words"), words)).alias("item_at", "run"))
    runs = store(runs.distinct(), "benchmark-runs")

    texts = docs.select(F.col(id_col).alias("doc"), words_of(docs[text_col]).alias("doc_words"))
    places = texts.select("doc", F.posexplode(shingle_hashes(F.col("doc_words"), words)).alias("at", "doc_run"))
    start = F.greatest(F.lit(0), F.col("at") - F.col("item_at")).alias("first_word")
    windows = store(
        places.join(runs, F.col("doc_run") == F.col("run")).select(F.col("doc").alias("in_doc"), start, "n_words").distinct(),
        "benchmark-windows",
    )
    cut = F.slice("doc_words", F.col("first_word") + 1, F.col("n_words"))
    printed = store(
        texts.join(windows, F.col("doc").eqNullSafe(F.col("in_doc")))
        .select("doc", "first_word", "n_words", cut.alias("window_words")).distinct()
        .withColumns({
            "window_print": sim_hash(F.col("window_words")), "window_shingles": shingles(F.col("window_words"), words)}),
        "window-fingerprints",
    )
    left = printed.withColumn("block", F.explode(blocks_of(F.col("window_print"))))
    right = items.withColumn("block", F.explode(blocks_of(F.col("item_print"))))
    within = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    # Of the blocks in which two fingerprints agree, the first one stands for the pair.
    agreed = F.array_min(F.array_intersect(blocks_of(F.col("window_print")), blocks_of(F.col("item_print"))))
    found = left.join(right, ["n_words", "block"]).where(within & (F.col("block") == agreed)).drop("block")
    similarity = weighted_similarity(F.col("window_shingles"), F.col("item_shingles"))
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best")
    return (
        found.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)
        .groupBy("doc", "item").agg(best)
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), F.col("best.similarity").alias("similarity"),
                (-F.col("best.col2")).alias("first_word"), F.col("best.n_words").alias("n_words"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with the items."""
    return contaminated(documents(spark, data_dir), documents(spark, data_dir, "benchmark"))
