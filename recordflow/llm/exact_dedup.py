"""Exact deduplication: one document stays of all that have the same content.

Documents are grouped by a 128-bit hash of their content. The distinct contents behind each
hash are then compared byte for byte, and a hash shared by different contents is split by
the content itself, so a collision never merges two texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import SPACES, documents, store, text_of


def without_spaces(text: Column) -> Column:
    """The text less all ASCII white space."""
    return F.regexp_replace(text, SPACES, "")


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    content: Callable[[Column], Column] = without_spaces, content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of `docs`: which document of its group of equal contents stays.

    Columns: the id, `keep_id`, `group_size`, `kept`, `text_sha256` (of the content, UTF-8).
    Of a group the row with the longest original text stays, then the one with the smallest
    id; rows without an id come last, and of fully repeated rows exactly one stays. A null
    text counts as empty, and empty texts form a group like any other. Other columns are
    not read, so their names don't matter; an empty table gives an empty result.
    """
    text = text_of(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_points"), content(text).alias("content"))
    texts = texts.withColumn("hash", content_hash(F.col("content")))

    # distinct() compares the bytes of contents, already on each task before the shuffle.
    contents = texts.select("hash", "content").distinct().groupBy("hash").count()
    collided = store(contents.where("count > 1").select(F.col("hash").alias("collided_hash")), "collided-hashes")
    rows = store(
        texts.join(collided, F.col("hash") == F.col("collided_hash"), "left").select(
            "id", "n_points", "hash",
            F.when(F.col("collided_hash").isNotNull(), F.col("content")).alias("told_apart_by"),
            F.sha2("content", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "content-hashes",
    )

    first = F.min(F.struct(-F.col("n_points"), F.col("id").isNull(), "id", "row")).alias("first")
    groups = rows.groupBy("hash", "told_apart_by").agg(F.count(F.lit(1)).alias("group_size"), first)
    repeated = store(
        groups.where("group_size > 1").select(
            F.col("hash").alias("group_hash"), F.col("told_apart_by").alias("group_content"), "group_size",
            F.col("first.id").alias("first_id"), F.col("first.row").alias("first_row"),
        ),
        "repeated-contents",
    )
    same = (F.col("hash") == F.col("group_hash")) & F.col("told_apart_by").eqNullSafe(F.col("group_content"))
    single = F.col("group_hash").isNull()
    return rows.join(repeated, same, "left").select(
        F.col("id").alias(id_col),
        F.when(single, F.col("id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("first_row"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents equal to it but for white space."""
    return duplicate_groups(documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS content FROM documents),
g AS (
  SELECT *, count(*) OVER (PARTITION BY content) AS group_size,
         first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id FROM t)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM g
"""
