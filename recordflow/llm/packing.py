"""Packing documents into training sequences of a fixed number of tokens, with few gaps.

Documents longer than a sequence are cut into full ones and a shorter first piece. How the
pieces are packed depends only on how many there are of each length, so a table with one count
per length describes all of them, however many documents there are:

1. Linear grouping: the large lengths, in order, are cut into groups of equal cardinality, and
   each is rounded up to the largest of its group.
2. With the few sizes that are left, the configurations of a sequence are optimised by a linear
   program: each is a set of sizes that fit together. New configurations come from a knapsack.
3. The actual pieces take the places of the rounded ones. The last place in a sequence goes to
   the longest that fits, as the others leave gaps.
4. Small pieces, and the few large ones that the rounding of the program leaves over, are put
   where they fit best, the longest first.

Each document then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, running_total, store, text_of

SEQUENCE = 2048
# Groups of rounded lengths: as many sizes as the linear program has.
GROUPS = 40
# Pieces above such a share of a sequence are large. Which share is best depends on the lengths,
# so each is tried, and the plan with the fewest sequences stands.
LARGE = (1 / 4, 1 / 3, 1 / 2)

# How the vocabulary's texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def fill_values(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size is in the set of most worth that fits (a size may repeat)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        each = best[room - sizes[fits]] + worth[fits]
        i = int(each.argmax())
        best[room], last[room] = each[i], fits[i]
        if best[room - 1] >= best[room]:
            best[room], last[room] = best[room - 1], -1
    found, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            found[last[room]] += 1
            room -= sizes[last[room]]
    return found


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Sets of sizes (as columns) and how often to use each, for the fewest sequences in all.

    The linear program starts with one size per set and takes in the set that saves most until
    none does. It holds after every step, so the bound on steps costs sequences, never pieces.
    """
    sets = np.diag(np.floor(capacity / sizes))
    inverse = np.diag(1 / np.diag(sets))
    for _ in range(rounds):
        worth = inverse.sum(0)
        new = fill_values(sizes, worth, capacity)
        if worth @ new <= 1 + 1e-9:
            break
        used, change = inverse @ counts, inverse @ new
        rising = change > 1e-10
        leaving = int(np.where(rising, used / np.where(rising, change, 1), np.inf).argmin())
        sets[:, leaving] = new
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    return sets, np.maximum(0, np.linalg.solve(sets, counts))


class Sequences:
    """Sequences by the room that is left in them, and where the pieces of each length went."""

    def __init__(self, capacity: int):
        self.capacity, self.total = capacity, 0
        self.with_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: first sequence and number
        self.placed: dict[int, int] = defaultdict(int)
        self.places: list[tuple[int, int, int, int, int, int]] = []

    def place(self, length: int, each: int, first: int, number: int, room: int) -> int:
        """Put `each` pieces of a length into every one of `number` sequences; the room left in them."""
        start = self.placed[length]
        self.places.append((length, start, start + each * number, each, first, self.capacity - room))
        self.placed[length] += each * number
        return room - each * length

    def fill(self, slots: list[int], number: int, rest: np.ndarray, members: list[np.ndarray]) -> None:
        """Open `number` sequences of one configuration and put actual pieces in the slots of its groups.

        `rest` has how many pieces of each length are left, `members` the lengths of each group.
        As pieces are shorter than their groups say, the last slot may have room for a longer one,
        and takes the longest that fits.
        """
        runs = [(self.total, number, self.capacity)] if number else []
        self.total += number
        for i, g in enumerate(slots):
            usable = members[g] if i < len(slots) - 1 else np.concatenate(members)
            after = []
            for first, left, room in runs:
                for length in usable[(usable <= room) & (rest[usable] > 0)].tolist():
                    some = min(left, int(rest[length]))
                    after.append((first, some, self.place(length, 1, first, some, room)))
                    rest[length] -= some
                    first, left = first + some, left - some
                    if not left:
                        break
                else:
                    after.append((first, left, room))
            runs = after
        for first, left, room in runs:
            self.with_room[room].append((first, left))

    def best_fit(self, length: int, count: int) -> None:
        """Put `count` pieces of a length into the fullest sequences that have room for them."""
        rooms = iter(sorted(r for r in self.with_room if r >= length and self.with_room[r]))
        while count:
            room = next(rooms, None)
            if room is None:
                each = self.capacity // length
                self.with_room[self.capacity].append((self.total, -(-count // each)))
                self.total += -(-count // each)
                room = self.capacity
            while count and self.with_room[room]:
                first, number = self.with_room[room].pop()
                each = min(room // length, count)
                full = min(number, count // each)
                if full < number:
                    self.with_room[room].append((first + full, number - full))
                left = self.place(length, each, first, full, room)
                self.with_room[left].append((first, full))
                count -= each * full


def plan(counts: np.ndarray, capacity: int = SEQUENCE, groups: int = GROUPS, large: tuple = LARGE) -> list[tuple]:
    """Places for `counts[n]` pieces of each length n.

    Rows of length, first and end (of the pieces' numbers within their length), pieces in each
    sequence, first sequence, and offset there. Takes time and room by the number of lengths,
    whatever the counts are.
    """
    counts = np.asarray(counts, np.int64)
    return min((pack(counts, capacity, groups, share) for share in large), key=lambda packed: packed.total).places


def pack(counts: np.ndarray, capacity: int, groups: int, large: float) -> Sequences:
    """Sequences that hold `counts[n]` pieces of each length n, those above a share of the capacity by configurations."""
    packed = Sequences(capacity)
    rest = counts.copy()
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > capacity * large][::-1]
    if len(lengths):
        # The group of a length is that of its longest piece: equal lengths are never rounded apart.
        ahead = np.cumsum(counts[lengths]) - counts[lengths]
        group = np.unique(ahead * groups // counts[lengths].sum(), return_inverse=True)[1]
        sizes = lengths[np.searchsorted(group, np.arange(group.max() + 1))]
        sets, used = configurations(sizes, np.bincount(group, counts[lengths]).astype(float), capacity)
        for column, number in zip(sets.T.astype(int), np.floor(used + 1e-6).astype(int).tolist(), strict=True):
            packed.fill(np.repeat(np.arange(len(sizes)), column).tolist(), number, rest, [lengths[group == g] for g in range(len(sizes))])
    for length in np.flatnonzero(rest)[::-1].tolist():
        packed.best_fit(length, int(rest[length]))
    return packed


def read_ranks(path: str) -> bytes:
    """A vocabulary of byte pairs as lines of base64 and rank, from such a file or a tokenizer's JSON."""
    with open(path, "rb") as file:
        content = file.read()
    if not path.endswith(".json"):
        return content
    # The JSON writes bytes as printable characters: those that are none follow from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    read = json.loads(content)
    special = {t["content"] for t in read.get("added_tokens", ())}
    words = {bytes(byte[c] for c in w): i for w, i in read["model"]["vocab"].items() if w not in special}
    return b"\n".join(base64.b64encode(w) + b" %d" % i for w, i in words.items())


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})


def token_pieces(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE, end_id: int = 0
) -> DataFrame:
    """The pieces of each document: its id, `piece`, `start`, `length` and `ids_crc32`.

    A document's tokens end with `end_id`. The checksum is that of the ids as little-endian
    32-bit numbers.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.array([*encode(text), end_id], "<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [
                    (key, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))
                ]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_of(docs[text_col]).alias("text"))
    return texts.mapInPandas(cut, f"id {kind}, piece INT, start LONG, length LONG, ids_crc32 LONG")


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE,
    groups: int = GROUPS, end_id: int = 0,
) -> DataFrame:
    """Every piece of every document with its place: `sequence_id` and `offset`.

    `vocabulary` is the path of a file of byte-pair ranks, or of a byte-level tokenizer's JSON.
    Further columns are those of `token_pieces`. Null and empty texts have one piece, of the end
    token alone. Strings that look like control tokens are ordinary text. Repeated rows are packed
    each; rows without an id keep a null id. Other columns are not read. An empty table gives an
    empty result. One count per length comes to the driver, where the plan is made.
    """
    spark = docs.sparkSession
    pieces = store(token_pieces(docs, read_ranks(vocabulary), id_col, text_col, capacity, end_id), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    places = spark.createDataFrame(
        plan(counts, capacity, groups),
        "place_length LONG, place_first LONG, place_end LONG, place_each LONG, place_sequence LONG, place_offset LONG")
    keyed = pieces.withColumns({"order": F.xxhash64("id", "piece", "ids_crc32"), "one": F.lit(1)})
    numbered = running_total(keyed, ["length"], "order", ["id", "piece"], "one", "number")
    here = F.col("number") - F.col("place_first")
    fits = (F.col("length") == F.col("place_length")) & (here >= 0) & (F.col("number") < F.col("place_end"))
    return numbered.join(F.broadcast(places), fits).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("place_sequence") + F.floor(here / F.col("place_each"))).alias("sequence_id"),
        (F.col("place_offset") + here % F.col("place_each") * F.col("length")).alias("offset"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
