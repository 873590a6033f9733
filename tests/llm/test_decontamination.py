"""Benchmark leaks against comparing every window of every document."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from recordflow.llm import common, decontamination


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def runs(own):
    return Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))


def brute_force(docs, items):
    found = {}
    for doc_id, text in docs:
        own = words(text)
        for item_id, item in items:
            want = runs(words(item))
            if not want or not want.keys() & runs(own).keys():
                continue
            n = len(words(item))
            for start in range(max(1, len(own) - 4)):
                have = runs(own[start : start + n])
                both = (have & want).total()
                score = both / (have.total() + want.total() - both)
                if score >= 0.8:
                    found[doc_id, item_id] = max(score, found.get((doc_id, item_id), 0))
    return found


def test_leaks_equal_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = [tuple(r) for r in common.documents(spark, folder).select("doc_id", "text").collect()]
    items = [tuple(r) for r in common.documents(spark, folder, "benchmark").select("item_id", "text").collect()]
    got = decontamination.benchmark_leaks(spark, folder).collect()
    assert got and {(r.doc_id, r.item_id): r.similarity for r in got} == brute_force(docs, items)


def test_changed_passages_odd_rows_and_clashing_names(spark):
    item = [f"word{i}" for i in range(30)]
    noise = [f"other{i}" for i in range(40)]
    texts = {
        1: noise + item + noise, 2: noise + ["X"] + item[1:] + noise, 3: noise + item[:15] + ["X"] + item[16:],
        4: item[:15], 5: noise, 6: [w.upper() + "," for w in item], 7: noise * 5000 + item,
        8: noise + item[:29] + ["extra"] + item[29:]}
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(9, None, None), (10, "", None), (1, " ".join(texts[1]), "x"),
                                                               (None, " ".join(item), None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, item STRING")
    items = [(1, " ".join(item)), (2, "too short"), (3, None), (None, "one two three four five six")]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    got = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == brute_force([r[:2] for r in rows], items)
    assert {r.doc_id for r in got} == {1, 2, 6, 7, 8, None} and len(got) == 6
    assert [(r.first_word, r.n_words) for r in got if r.doc_id == 1] == [(40, 30)]
    assert decontamination.contaminated(docs.where("false"), benchmark).collect() == []
    assert decontamination.contaminated(docs, benchmark.where("false")).collect() == []


def test_edited_passages_equal_brute_force(spark):
    draw = random.Random(3)

    def made_up(n):
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    items, docs = [], []
    for i in range(50):
        item = made_up(draw.randint(40, 120))
        items.append((i, " ".join(item)))
        most = (len(item) - 4) // 9  # words that may differ at an end
        for k in range(10):
            own = item[:-most] + (["again"] * most if k == 0 else made_up(most))
            if k > 7:  # a word more or less in the middle
                own = item[:20] + made_up(k - 8) + item[21 - (k - 8):]
            docs.append((10 * i + k, " ".join(made_up(9) + own + made_up(9))))
    got = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id LONG, text STRING"), spark.createDataFrame(items, "item_id LONG, text STRING")).collect()
    want = brute_force(docs, items)
    assert len(want) >= 450 and {(r.doc_id, r.item_id): r.similarity for r in got} == want


def test_blocks_guarantee_the_radius():
    assert decontamination.BLOCKS > decontamination.RADIUS
    assert decontamination.BLOCKS * decontamination.BLOCK_BITS == 64
