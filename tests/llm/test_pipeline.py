"""The whole pipeline and each stage's decisions, on small and odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from recordflow.llm import common
from recordflow.llm.near_dedup import near_duplicates


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = common.documents(spark, folder)
    columns = docs.columns
    kept = {}
    for stage, function in pipeline.STAGES[:-1]:
        docs = common.store(function(spark, docs, folder), stage)
        assert docs.columns == columns
        kept[stage] = docs.count()
    assert kept["language"] >= 0.9 * common.documents(spark, folder).count()
    assert kept["near-duplicates"] < kept["language"] and kept["decontamination"] <= kept["near-duplicates"]
    last = pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count() and set(columns) < set(last.columns)


def test_filters_on_odd_rows(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id LONG, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [" ".join(f"{w}{i}" for w in "abcdefgh") for i in range(4)]
    rows = [(1, clean[0], "en"), (2, clean[0], "en"), (3, None, None), (3, None, None), (4, "", None), (5, clean[1], None),
            (5, clean[1], None), (None, clean[2], None), (None, clean[2], None), (None, clean[3], None), (None, item, None), (6, item, None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    once = pipeline.one_of_near_duplicates(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in once.collect()) == Counter(set(r[:2] for r in rows) - {(2, clean[0])})
    left = pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if r.text != item)
    assert all(r.kept for r in near_duplicates(once).collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_a_unique_text_under_a_repeated_id_stays(spark, tmp_path, order):
    text = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(text)), (2, " ".join([*text[:-1], "x"])), (2, "a text of its own")]
    docs = spark.createDataFrame([rows[i] for i in order], "doc_id LONG, text STRING")
    left = pipeline.one_of_near_duplicates(spark, docs, str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2]}


def test_empty_table(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = common.documents(spark, folder).where("false")
    for _, function in pipeline.STAGES:
        docs = function(spark, docs, folder)
    assert docs.collect() == []


def test_texts_that_stay_do_not_meet_the_dropped_ones(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "a text of its own")], "doc_id LONG, text STRING")
    left = pipeline.one_of_near_duplicates(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {1, 3}
    node = left._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.children().apply(0)
    assert node.nodeName() == "Union" and "= dropped_id" not in node.children().apply(0).toString()
