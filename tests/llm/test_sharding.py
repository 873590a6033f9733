"""Shards: equal texts together, sizes near equal, slots without gaps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from recordflow.llm.sharding import document_shards, place_in_shards, schedule


def check(rows, shards):
    slots, loads, places = defaultdict(list), [0] * shards, defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        places[(r.size, r.text_crc32)].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    return loads


def test_documents_fill_shards_evenly(spark):
    loads = check(document_shards(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect(), 16)
    assert max(loads) < 1.01 * min(loads)


def test_schedule_stays_within_the_known_bound():
    draw = random.Random(3)
    for _ in range(20):
        sizes = {i: draw.randint(1, 100) for i in range(draw.randint(1, 60))}
        loads = [0] * 4
        for item, shard in schedule(sizes, 4).items():
            loads[shard] += sizes[item]
        best = max(max(sizes.values()), sum(sizes.values()) / 4)
        assert max(loads) <= best * 4 / 3 + max(sizes.values()) / 3


def test_a_hot_text_nulls_repeats_and_clashing_names(spark):
    rows = [(i, "the same text", "s", 9) for i in range(300)] + [(i, f"text {i}", "t", 9) for i in range(300, 900)]
    rows += [(1000, None, None, None), (1001, "", None, None), (None, "é" * 5000, None, None)] + [(7, "again", "u", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, law STRING, slot INT")
    got = place_in_shards(docs, shards=4, items_per_shard=20)
    assert sorted(got.columns) == sorted(
        ["doc_id", "text", "size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    rows_out = got.collect()
    assert len(rows_out) == len(rows) and {r.law for r in rows_out} == {"bytes"}
    check(rows_out, 4)
    assert {r.size for r in rows_out if r.doc_id is None} == {10001}
    assert len({r.shard for r in rows_out if not r.text}) == 1


def test_empty_table(spark):
    assert place_in_shards(spark.createDataFrame([], "doc_id LONG, text STRING")).collect() == []
