"""Near-duplicates against comparing all pairs, components against a union of sets."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from recordflow.llm import common, near_dedup
from recordflow.llm.components import components


def joined(nodes, pairs):
    """The smallest node connected with each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def brute_force(texts: dict, words: int) -> dict:
    sets = {}
    for i, text in texts.items():
        own = (text or "").encode().lower().split()
        n = min(words, len(own))
        sets[i] = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
    full = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    pairs = []
    for k, a in enumerate(full):
        for b in full[k + 1 :]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                pairs.append((a, b))
    return joined(texts, pairs)


def test_documents_equal_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text for r in common.documents(spark, folder).collect()}
    rows = near_dedup.document_groups(spark, folder).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force(texts, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_family_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    texts = {}
    for i in range(150):
        own = list(base)
        for k in draw.sample(range(80), draw.choice([0, 1, 2, 4, 6, 9])):
            own[k] = f"x{draw.randint(0, 30)}"
        texts[1000 - i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    got = near_dedup.near_duplicates(docs, words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(texts, 2)


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, None, "x"), (2, " \t\n", "x"), (3, "One", "x"), (4, "one ", "x"), (5, "one two", None), (5, "one two", None),
            (None, "one two", None), (6, "long " * 200_000 + "end", None), (7, "É é", None), (8, "é é", None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, component STRING")
    got = sorted(near_dedup.near_duplicates(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, not r.kept))
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got] == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 3, False), (5, 1, 5, True), (5, 1, 5, True),
        (6, 2, 6, True), (7, 1, 7, True), (8, 1, 8, True), (None, 1, None, True)]
    assert near_dedup.near_duplicates(docs.where("false")).collect() == []


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_rows_that_repeat_an_id_count_by_their_own_text(spark, order):
    text = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(text)), (2, " ".join([*text[:-1], "x"])), (2, "a text of its own")]
    docs = spark.createDataFrame([rows[i] for i in order], "doc_id LONG, text STRING").coalesce(1)
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {(1, 56): (1, True), (2, 56): (1, False), (2, 1): (2, True)}


def test_sketches_do_not_rule_out_similar_sets():
    draw = np.random.default_rng(1)
    most = near_dedup.most_odd_bits(0.8)
    far = 0
    for _ in range(200):
        values = draw.integers(0, 2**63, 330, dtype=np.uint64)
        a, b, c = values[:270], values[30:300], values[150:330]  # a and b share 240 of 300
        sketch = [near_dedup.odd_sketch(near_dedup.min_hashes(s)) for s in (a, b, c)]
        assert np.bitwise_count(sketch[0] ^ sketch[1]).sum() <= most
        far += np.bitwise_count(sketch[0] ^ sketch[2]).sum() > most
    assert far == 200


@pytest.mark.parametrize("shape", ["path", "random", "none"])
def test_components(spark, shape):
    draw = random.Random(7)
    nodes = draw.sample(range(10_000), 60)
    pairs = {"path": list(itertools.pairwise(nodes)), "none": [],
             "random": [tuple(draw.sample(nodes, 2)) for _ in range(45)] + [(nodes[0], nodes[0])]}[shape]
    got = components(spark.createDataFrame(pairs, "left LONG, right LONG")).collect()
    touched = {n for a, b in pairs if a != b for n in (a, b)}
    want = joined(nodes, pairs)
    assert sorted((r.node, r.component) for r in got) == sorted((n, want[n]) for n in touched)
