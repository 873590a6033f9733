"""Quality scores: held-out accuracy and odd texts."""

from __future__ import annotations

import os

from recordflow.llm import common, quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r.doc_id: r.quality for r in common.documents(spark, folder, "labels").collect()}
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == common.documents(spark, folder).count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    test = [r for r in rows if r.held_out and r.doc_id in truth]
    bad = [r for r in test if truth[r.doc_id] == 0]
    assert sum(r.predicted == truth[r.doc_id] for r in test) >= 0.97 * len(test)
    assert sum(r.predicted == 0 for r in bad) >= 0.9 * len(bad)


def test_odd_texts_and_clashing_names(spark):
    # Texts made up for the test: prose against rows of signs.
    good = [(i, f"the house number {i} stands near the old river and the mill", "a") for i in range(40)]
    bad = [(i, f"$$$ %%% {i} $$$ &&& %%% $$$ ### {i * 7} %%% $$$ &&&", "b") for i in range(40, 80)]
    odd = [(100, None, None), (101, "", None), (None, "the old mill " * 20_000, None), (1, good[1][1], None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id LONG, text STRING, score STRING")
    labels = spark.createDataFrame(
        [(i, int(i < 40)) for i in range(80)] + [(3, None), (None, 1), (5, 1)], "doc_id LONG, quality INT")
    got = quality.score_quality(docs, docs, labels).collect()
    assert len(got) == 84 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == int(r.doc_id < 40) for r in got[:80]) >= 78
    assert got[80].score == got[81].score


def test_one_label_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id LONG, quality INT")
    assert {r.predicted for r in quality.score_quality(docs, docs, labels).collect()} == {1}
    assert len(quality.score_quality(docs, docs, labels.where("false")).collect()) == 2
    assert quality.score_quality(docs.where("false"), docs, labels).collect() == []
