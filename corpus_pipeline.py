"""From raw documents to training shards: the corpus operators applied one after the other.

`STAGES` lists the steps. Each takes (spark, docs, data_dir), where docs is what the step
before it kept and data_dir holds the further tables, and returns a DataFrame. `run` writes
each step's result as Parquet to the shared scratch folder and reads it back, so a lost
executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, store, text_of
from recordflow.llm.decontamination import contaminated
from recordflow.llm.language import UNDETERMINED, language_column
from recordflow.llm.mixing import mixed_documents
from recordflow.llm.near_dedup import near_duplicates
from recordflow.llm.sharding import place_in_shards
from recordflow.operators.key_filter import with_possible_match

# A text mostly in one of the known languages has a higher share of its words in it.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: no letters, or no language for half of the words.

    The languages are learned from the labelled documents themselves. If none is labelled,
    nothing is known of languages and only texts without letters go.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    if labelled.isEmpty():
        return docs.where(F.rlike(F.coalesce("text", F.lit("")), F.lit("\\p{L}")))
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")
    found = docs.select(whole, language_column(labelled, docs["text"]).alias("language"))
    sure = (F.col("language.lang") != UNDETERMINED) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).select("document.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat both id and text one stays; rows that repeat only the id are documents of their own. Rows without an id have no group; they
    only lose their exact repeats.
    """
    groups = near_duplicates(docs).groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
    dropped = store(groups.agg(F.bool_or("kept").alias("kept")).where("NOT kept").drop("kept"), "near-duplicates")
    repeats = docs.groupBy(F.col("doc_id").alias("repeated_id"), F.md5("text").alias("repeated_hash")).count()
    repeats = store(repeats.where("count > 1").drop("count"), "repeated-rows")
    again = docs["doc_id"].eqNullSafe(F.col("repeated_id")) & F.md5(docs["text"]).eqNullSafe(F.col("repeated_hash"))
    once = docs.join(repeats, again, "left_semi").dropDuplicates(["doc_id", "text"])
    rows = docs.join(repeats, again, "left_anti").unionByName(once)
    # Only documents whose text may be a dropped one are shuffled to meet the dropped ones.
    rows = with_possible_match(rows.withColumn("own_hash", F.xxhash64(text_of("text"))), "own_hash", dropped, "dropped_hash")
    same = (F.col("doc_id") == F.col("dropped_id")) & (F.col("own_hash") == F.col("dropped_hash"))
    left = rows.where("possible_match").join(dropped, same, "left_anti")
    return rows.where("NOT possible_match").unionByName(left).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Documents are told apart by their text, so rows without an id are judged like any other.
    """
    texts = docs.select(F.md5("text").alias("text_hash"), "text")
    found = contaminated(texts, documents(spark, data_dir, "benchmark"), id_col="text_hash")
    leaks = store(found.select(F.col("text_hash").alias("leak")).distinct(), "benchmark-leaks")
    return docs.join(leaks, F.md5(docs["text"]) == F.col("leak"), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources, weighing 5, 2 and 1 in turn, to as many words as there are.

    Documents of a source below its budget are repeated, three times at most.
    """
    mixed = mixed_documents(docs)
    if "n_chars" in mixed.columns:  # a document may be cut where a budget ends
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in 16 shards of nearly equal bytes."""
    return place_in_shards(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
