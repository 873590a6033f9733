"""Source mixes: budgets, exact cuts, repeats, and the rows of the mix."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from recordflow.llm import common
from recordflow.llm.mixing import budgets, mix_sources, mixed_documents, source_mix


def test_budgets_share_by_weight_below_the_caps():
    got = budgets({"a": 10, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 2010)
    assert got == {"a": 30.0, "b": pytest.approx(1320), "c": pytest.approx(660)}
    assert budgets({"a": 0, "b": 4}, {"a": 5, "b": 1}, 4) == {"a": 0.0, "b": 4.0}
    assert budgets({}, {}, 0) == {}


def test_every_source_meets_its_target_and_reruns_agree(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = source_mix(spark, folder).collect()
    source = {r.doc_id: (r.source, r.text) for r in common.documents(spark, folder).collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len((source[r.doc_id][1] or "").split()) and r.taken <= 3 * r.size
        taken[source[r.doc_id][0]] += r.taken
        target[source[r.doc_id][0]] = r.target
    assert len(rows) == len(source)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows) == sorted(source_mix(spark, folder).collect())


def test_the_mix_repeats_and_cuts_rows(spark):
    rows = [(i, f" w{i} x  y\nz", "small", 1) for i in range(3)] + [(i, "a b c d e", "big", 2) for i in range(3, 40)]
    rows += [(50, None, None, None), (51, "", "big", None), (52, "\t", None, None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, size INT")
    weights = {"small": 1, "big": 1}
    plan = {r.doc_id: r for r in mix_sources(docs, weights).collect()}
    mixed = mixed_documents(docs, weights=weights)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").split())
        assert dict((x[0], x[1] or "") for x in rows)[r.doc_id].startswith(r.text or "")
    assert all(words[i] == plan[i].taken for i in plan)
    assert sum(words[i] for i in range(3)) == 36


def test_ranges_do_not_change_running_totals(spark):
    docs = spark.createDataFrame([(i % 50, i, "g" if i % 3 else None) for i in range(500)], "k LONG, v LONG, g STRING")
    docs = docs.selectExpr("xxhash64(k) AS key", "v", "g")
    one, many = (
        sorted(common.running_total(docs, ["g"], "key", ["v"], "v", "before", n).select("v", "before").collect())
        for n in (1000, 7))
    assert one == many


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING, source STRING")
    assert mix_sources(docs).collect() == [] and mixed_documents(docs).collect() == []
