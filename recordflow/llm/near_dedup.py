"""Near-duplicate documents: word-shingle sets with a Jaccard similarity of at least a threshold.

1. Each distinct shingle set gets MinHash samples, joined into bands. Sets that agree in a
   band are tied to the smallest document of that band, and connected ties make families:
   similar sets are in one family, with a probability of a miss near one in 50,000.
2. Families are worked through in blocks of bounded size. Within and between blocks, odd
   sketches (bitmaps in which each MinHash sample flips one bit) estimate the similarity of
   two sets from the population count of their XOR, and pairs that may reach the threshold
   are confirmed on the full sets.
3. Connected links make the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, in_parts, store, text_of
from recordflow.llm.components import components
from recordflow.llm.hashing import mix, piece_hashes

BANDS, BAND_ROWS = 60, 8
SKETCH_BITS = 2048
# Sets of one block; two blocks are compared in one task.
BLOCK = 512
# Bytes of text that are split into words at once; a longer text is handled alone, whole.
BYTES_AT_ONCE = 250_000

_draw = np.random.default_rng(2024)
FACTORS = _draw.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _draw.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
IS_SPACE = np.zeros(256, np.int8)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = 1


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer than `size`
    words has all of them as its only shingle; one without words has none.
    """
    begin = 0
    while begin < len(texts):
        end, total = begin, 0
        while end < len(texts) and (end == begin or total + len(texts[end]) <= BYTES_AT_ONCE):
            total += len(texts[end])
            end += 1
        some, begin = texts[begin:end], end
        codes = np.frombuffer(b" " + b" ".join(some).lower() + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[codes]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        words = piece_hashes(codes, starts, ends)
        lasts = np.cumsum([len(t) + 1 for t in some])
        bounds = np.searchsorted(starts, np.concatenate([[0], lasts + 1]))
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            n = min(size, last - first)
            if not n:
                yield np.empty(0, np.uint64)
                continue
            shingles = np.full(last - first - n + 1, n, np.uint64)
            for i in range(n):
                shingles = mix(shingles ^ words[first + i : first + i + len(shingles)] + np.uint64(i))
            yield np.unique(shingles)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the random functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 1024):
        each = FACTORS[:, None] * values[None, i : i + 1024] + SHIFTS[:, None]
        np.minimum(lowest, each.min(1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band of MinHash samples (along the last axis)."""
    bands = samples.reshape(*samples.shape[:-1], BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:-1])
    for i in range(BAND_ROWS):
        keys = mix(keys + bands[..., i] * np.uint64(0x9E3779B97F4A7C15))
    return keys


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which each MinHash sample flips the bit that its number and value choose."""
    place = mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    odd = np.bincount((place % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def most_odd_bits(threshold: float) -> float:
    """How many bits the sketches of two sets with a similarity of `threshold` differ in at most.

    Of n samples a share of 1 - threshold differs, and each of these flips two bits. Five
    standard deviations are allowed for both the samples and the bits that meet.
    """
    n = BANDS * BAND_ROWS
    differing = n * (1 - threshold) + 5 * np.sqrt(n * threshold * (1 - threshold)) + 1
    bits = SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS))
    return bits + 5 * np.sqrt(2 * differing * differing / SKETCH_BITS) + 1


def linked(sets: list[np.ndarray], sketches: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with at least `threshold` similarity do.

    A pair is confirmed on the full sets, unless it is connected already or the sketches
    rule it out.
    """
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    # Whole percents are compared as integers, free of rounding.
    percent = round(threshold * 100)
    links, most = [], most_odd_bits(threshold)

    def confirm(i: int, others: np.ndarray) -> None:
        if not len(others):
            return
        own = sets[i]
        counts = sizes[others]
        at = np.arange(counts.sum()) + np.repeat(starts[others] - (np.cumsum(counts) - counts), counts)
        values = flat[at]
        found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        shared = np.add.reduceat(found, np.cumsum(counts) - counts, dtype=np.int64)
        for j in others[100 * shared >= percent * (counts + len(own) - shared)].tolist():
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]

    def near(i: int) -> np.ndarray:
        fits = (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])) & (group != group[i])
        some = np.flatnonzero(fits)
        bits = np.bitwise_count(sketches[some] ^ sketches[i]).sum(1)
        return some[bits <= most][np.argsort(bits[bits <= most], kind="stable")]

    for i in range(len(sets)):  # the likeliest partner of each set joins most of them
        confirm(i, near(i)[:1])
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero(group != largest).tolist():  # a link that is left has an end outside the largest group
        confirm(i, near(i))
    return links


def shingle_signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """`id`, `text_hash`, `n_shingles`, `set_hash` and band `keys` of each document's shingle set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            sets = list(shingle_sets(batch["text"].tolist(), words))
            samples = np.stack([min_hashes(s) for s in sets]) if sets else np.empty((0, len(FACTORS)), np.uint32)
            yield pd.DataFrame({
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(s) for s in sets],
                "set_hash": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "keys": [k if len(s) else None for k, s in zip(band_keys(samples).view(np.int64), sets, strict=True)],
            })

    return texts_of(docs, id_col, text_col).mapInPandas(sign, "id LONG, text_hash LONG, n_shingles LONG, set_hash BINARY, keys ARRAY<LONG>")


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`id`, `text` and `text_hash` of each row."""
    text = text_of(docs[text_col])
    return docs.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("text"), F.xxhash64(text).alias("text_hash"))


def with_nodes(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """`rows` with `node`, which stands for a document in the graph.

    That is its id, or for `repeated` ids, which have several texts, a hash of id and text.
    """
    node = F.when(F.col("repeated_id").isNull(), F.col("id")).otherwise(F.xxhash64("id", "text_hash"))
    return rows.join(repeated, F.col("id") == F.col("repeated_id"), "left").withColumn("node", node).drop("repeated_id")


def family_links(texts: DataFrame, families: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (`left`, `right`) between the documents (`node`, `text`) of each family (`node`, `component`)."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            sets = list(shingle_sets(batch["text"].tolist(), words))
            yield batch.drop(columns="text").assign(
                shingles=[s.tobytes() for s in sets], sketch=[odd_sketch(min_hashes(s)).tobytes() for s in sets])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node").drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sketches = np.stack([np.frombuffer(s, np.uint64) for s in rows["sketch"]])
        ids = rows["node"].to_numpy()
        found = linked(sets, sketches, threshold)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["left", "right"], dtype="int64")

    counts = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = store(families.join(counts, "component"), "families")
    described = (
        texts.join(members, "node").select("node", "component", "blocks", "text")
        .mapInPandas(describe, "node LONG, component LONG, blocks INT, shingles BINARY, sketch BINARY")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = described.withColumn("block", block).withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "shingles", "sketch")
    return pairs.groupBy("component", "low", "high").applyInPandas(link, "left LONG, right LONG")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per row of `docs` with its group of near-duplicates.

    Columns: the id, `text_hash` (xxhash64 of the text), `n_shingles` (distinct shingles of
    `words` words), `component_id` (the smallest id that links of at least `threshold`
    similarity reach) and `kept`: one text of each group, with that id. A text that is null or has
    no words has no shingles and no links. Ids are integers. Rows that repeat an id each count
    by their own text; rows that repeat the text too have the same result. A row without an id is kept and has no group. Other columns are not
    read. An empty table gives an empty result.
    """
    signed = store(shingle_signatures(docs, id_col, text_col, words), "signatures")
    repeated = signed.groupBy("id").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a <> b")
    repeated = store(repeated.select(F.col("id").alias("repeated_id")), "repeated-ids")
    rows = with_nodes(signed, repeated)
    known = rows.where("set_hash IS NOT NULL AND id IS NOT NULL")
    # Equal sets are one: the smallest id stands for them.
    same = known.groupBy("set_hash").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    same = store(same.select(F.col("set_hash").alias("same_set"), "first"), "equal-sets")
    single = known.join(same, F.col("set_hash") == F.col("same_set"), "left").where("first IS NULL OR node = first")

    banded = single.select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    shared = store(shared.select(F.col("key").alias("shared_key"), "hub"), "shared-bands")
    ties = banded.join(shared, F.col("key") == F.col("shared_key")).select("node", "hub")
    texts = with_nodes(texts_of(docs, id_col, text_col), repeated)
    links = family_links(texts, components(ties), words, threshold)
    copies = known.join(same, F.col("set_hash") == F.col("same_set")).select(F.col("node").alias("left"), F.col("first").alias("right"))
    groups = store(components(links.unionByName(copies)), "near-duplicate-groups")
    # Of each group the smallest id stays. Only nodes of repeated ids have to look theirs up.
    hashed = signed.join(repeated, F.col("id") == F.col("repeated_id")).select(F.xxhash64("id", "text_hash").alias("hashed"), "id").distinct()
    own = groups.join(store(hashed, "hashed-nodes"), F.col("node") == F.col("hashed"), "left").withColumn("id", F.coalesce("id", "node"))
    lowest = store(own.groupBy(F.col("component").alias("of")).agg(F.min(F.struct("id", "node")).alias("lowest")), "lowest-ids")
    members = store(groups.join(lowest, F.col("component") == F.col("of")).select(
        F.col("node").alias("member"), F.col("lowest.id").alias("low_id"), F.col("lowest.node").alias("low_node")), "group-members")
    return rows.join(members, F.col("node") == F.col("member"), "left").select(
        F.col("id").alias(id_col), "text_hash", "n_shingles", F.coalesce("low_id", "id").alias("component_id"),
        F.coalesce(F.col("low_node") == F.col("node"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group, by pairs of words and a similarity of 0.8."""
    return near_duplicates(documents(spark, data_dir), words=2).drop("text_hash")
