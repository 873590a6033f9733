"""Packing: every piece has its place, nothing overlaps, and few sequences are used."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.common import documents
from recordflow.llm.packing import encoding, pack, pack_documents, packed_sequences, plan, read_ranks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences_of(places) -> dict[int, list[tuple[int, int]]]:
    """Offset and length of each piece, by sequence."""
    found = defaultdict(list)
    for length, start, end, each, first, offset in places:
        for i in range(end - start):
            found[first + i // each].append((offset + i % each * length, length))
    return found


def assert_gapless(found: dict, capacity: int) -> None:
    for pieces in found.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


@pytest.mark.parametrize("low,high", [(1, 100), (30, 37), (26, 60), (51, 100), (100, 100), (1, 3)])
def test_every_length_is_placed(low, high):
    counts = np.bincount(np.random.default_rng(low).integers(low, high + 1, 3000), minlength=101)
    found = sequences_of(plan(counts, 100, groups=10))
    assert_gapless(found, 100)
    assert np.array_equal(np.bincount([length for pieces in found.values() for _, length in pieces], minlength=101), counts)


def test_configurations_save_sequences():
    """Three fit into a sequence only if they are chosen together."""
    counts = np.bincount(np.random.default_rng(5).integers(600, 760, 20_000), minlength=2049)
    total = (counts * np.arange(2049)).sum() / 2048
    best_fit_alone = pack(counts, 2048, 40, 1.0).total
    assert len(sequences_of(plan(counts))) < min(1.03 * total, 0.95 * best_fit_alone)


def test_the_plan_does_not_grow_with_the_counts():
    counts = np.bincount(np.random.default_rng(6).integers(1, 2049, 5000), minlength=2049)
    assert len(plan(counts * 1_000_000)) < 3 * len(plan(counts))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_are_packed_whole(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    want = {}
    for row in documents(spark, folder).collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            want[row.doc_id, i] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    rows = packed_sequences(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.length))
    assert_gapless(found, 2048)
    assert len(found) <= 1.005 * sum(r.length for r in rows) / 2048 + 1


def test_odd_rows(spark):
    texts = [(1, None, 5), (2, "", 5), (None, "a b", 5), (3, "a b", 5), (3, "a b", 5), (4, "<|endoftext|>", 5), (5, "long words " * 100_000, 5), (6, "x" * 200_000, 5)]
    docs = spark.createDataFrame(texts, "doc_id LONG, text STRING, length LONG")
    rows = pack_documents(docs, VOCABULARY, capacity=100).collect()
    ends = {(r.doc_id, r.length) for r in rows if r.doc_id in (1, 2)}
    assert ends == {(1, 1), (2, 1)} and sum(r.doc_id == 3 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 1
    assert sum(r.length for r in rows if r.doc_id == 4) > 2
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.length))
    assert_gapless(found, 100)
    assert pack_documents(docs.where("doc_id = 0"), VOCABULARY).count() == 0


def test_both_vocabulary_files_say_the_same():
    ranks = encoding(read_ranks(VOCABULARY.replace(".json", ".tiktoken")))
    text = "Ça va? It's 12,000  words\n\n\t日本語 \U0001f600 end "
    assert ranks.encode_ordinary(text) == encoding(read_ranks(VOCABULARY)).encode_ordinary(text)
