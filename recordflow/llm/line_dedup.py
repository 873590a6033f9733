"""Line deduplication: of lines that are equal but for one character, the earliest stays.

Lines within the edit bound are found through their deletion neighbourhood. Every line emits
hashes of itself and of itself less each character; lines a substitution apart agree in such a
variant and its place, and a line with one more character has the shorter one as a variant.

Only lines that could have such a neighbour need variants: one edit leaves one half of a line
as it is, so a neighbour shares the first or the last half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, store, text_of
from recordflow.llm.hashing import mix

_BASE = 0x9E3779B97F4A7C15


def half_keys(line: Column) -> Column:
    """Hashes of the line's first and last halves.

    Lines whose lengths differ by one must cut at the same place, so a line is cut both as its
    own length asks and as that of a line shorter by one does.
    """
    n = F.length(line)
    own, shorter = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    # A mark in front tells first halves from last ones.
    return F.array_distinct(F.array(
        F.xxhash64(F.lit(1), F.left(line, own)), F.xxhash64(F.lit(1), F.left(line, shorter)),
        F.xxhash64(F.lit(2), F.right(line, n - own)), F.xxhash64(F.lit(2), F.right(line, n - 1 - shorter)),
    ))


def deletion_variants(line: str) -> tuple[int, np.ndarray]:
    """A hash of the line, and of the line less each of its characters."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
        ahead = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
        # What follows a deleted character moves one place to the left.
        moved = (ahead[-1] - ahead[1:]) * np.uint64(pow(_BASE, -1, 2**64))
        return int(mix(ahead[-1:]).view(np.int64)[0]), mix(ahead[:-1] + moved).view(np.int64)


def emit_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of `key` and `place` for each line: place -1 for the line itself, else the character left out."""
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.iloc[start : start + 200]
            found = [deletion_variants(line) for line in part["line"]]
            sizes = [len(v) + 1 for _, v in found]
            yield pd.DataFrame({
                "doc": np.repeat(part["doc"].to_numpy(), sizes),
                "at": np.repeat(part["at"].to_numpy(), sizes),
                "key": np.concatenate([np.append(v, w) for w, v in found]),
                "place": np.concatenate([np.append(np.arange(len(v)), -1) for _, v in found]),
            })


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line that an earlier line repeats: `doc`, `at`, `first_doc`, `first_at`, `edits`.

    Lines end at line feeds and are numbered from 0 in their document; documents are in order
    of their integer ids, rows without an id first. A line repeats an earlier one if the two
    are equal or one inserted, deleted or replaced character apart; the earliest such line is
    named. Lines of white space alone are never repeats. Other columns are not read, and of
    rows that repeat an id and text only one is looked at.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("doc"), text_of(docs[text_col]).alias("text"))
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.rlike("line", F.lit("\\S")))
    first = F.min(F.struct("doc", "at")).alias("first")

    # Equal lines: a hash stands for the line, so that texts stay where they are.
    hashed = lines.select("doc", "at", F.xxhash64("line").alias("low"), F.crc32("line").alias("high"))
    equal = hashed.groupBy("low", "high").agg(first, F.max(F.struct("doc", "at")).alias("last")).where("first <> last")
    equal = store(equal.select(F.col("low").alias("l"), F.col("high").alias("h"), "first"), "equal-lines")
    copies = hashed.join(equal, (F.col("low") == F.col("l")) & (F.col("high") == F.col("h"))).where(
        F.struct("doc", "at") > F.col("first"))
    copies = copies.select("doc", "at", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"), F.lit(0).alias("edits"))

    # Lines that share a half with a different line, each where it stands first.
    halves = lines.select("doc", "at", F.xxhash64("line").alias("hash"), F.explode(half_keys(F.col("line"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b")
    shared = store(shared.select(F.col("half").alias("shared_half")), "shared-halves")
    suspects = halves.join(shared, F.col("half") == F.col("shared_half"), "left_semi").groupBy("hash").agg(first)
    places = store(
        suspects.groupBy(F.col("first.doc").alias("in_doc")).agg(F.collect_set("first.at").alias("places")), "suspect-lines")
    suspect = store(
        texts.join(places, F.col("doc") == F.col("in_doc"))
        .select("doc", F.explode("places").alias("at"), F.split("text", "\n").alias("lines"))
        .select("doc", "at", F.get("lines", F.col("at")).alias("line")).dropDuplicates(["doc", "at"]),
        "suspect-texts",
    )

    variants = store(suspect.mapInPandas(emit_variants, "doc LONG, at INT, key LONG, place INT"), "line-variants")
    own = F.struct("doc", "at")
    # A substitution: the same variant with the same character left out.
    replaced = variants.where("place >= 0").groupBy("key", "place").agg(first, F.max(own).alias("last")).where("first <> last")
    replaced = replaced.select(F.col("key").alias("k"), F.col("place").alias("p"), "first")
    links = variants.join(replaced, (F.col("key") == F.col("k")) & (F.col("place") == F.col("p"))).select(own.alias("line"), "first")
    # One more character: the variant of one line is the other line.
    longer = variants.groupBy("key").agg(
        F.min(F.when(F.col("place") < 0, own)).alias("whole"), F.min(F.when(F.col("place") >= 0, own)).alias("longer"))
    longer = longer.where("whole IS NOT NULL AND longer IS NOT NULL").withColumnRenamed("key", "k")
    inserted = variants.join(longer, F.col("key") == F.col("k")).select(
        own.alias("line"), F.when(F.col("place") < 0, F.col("longer")).otherwise(F.col("whole")).alias("first"))
    links = links.unionByName(inserted).where("first < line").distinct()

    def text_at(name: str) -> DataFrame:
        return suspect.select(own.alias(f"{name}_at"), F.col("line").alias(f"{name}_text"))

    near = (
        links.join(text_at("own"), F.col("line") == F.col("own_at")).join(text_at("first"), F.col("first") == F.col("first_at"))
        .where(F.levenshtein("own_text", "first_text", 1) == 1)
        .groupBy("line").agg(F.min("first").alias("first"))
        .select("line.doc", "line.at", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"), F.lit(1).alias("edits"))
    )
    return copies.unionByName(near)


def without_lines(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the lines that `repeats` (from `duplicate_lines`) names taken out of the texts."""
    gone = repeats.groupBy(F.col("doc").alias("gone_doc")).agg(F.collect_set("at").alias("gone_at"))
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    kept = F.filter(lines, lambda x: ~F.array_contains("gone_at", x["i"]))
    text = F.when(F.col("gone_at").isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    joined = docs.join(store(gone, "repeated-lines"), F.coalesce(docs[id_col].cast("long"), F.lit(-(2**63))) == F.col("gone_doc"), "left")
    return joined.withColumn(text_col, text).drop("gone_doc", "gone_at")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with that line's place."""
    found = duplicate_lines(documents(spark, data_dir))
    return found.select(
        F.col("doc").alias("doc_id"), F.col("at").alias("line_no"), F.col("first_doc").alias("first_doc_id"),
        F.col("first_at").alias("first_line_no"), "edits")
