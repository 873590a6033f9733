"""Exact deduplication against SQL, with forced hash collisions and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.llm.exact_dedup import EXACT_DUPLICATES_SQL, duplicate_groups, exact_duplicates
from oracle import assert_same_rows

SCHEMA = "doc_id LONG, text STRING, hash STRING, id STRING"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_equal_the_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same_rows(exact_duplicates(spark, folder), EXACT_DUPLICATES_SQL, folder, ["documents"])


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, "a b", "x", "y"), (2, "a  b", None, None), (3, None, None, None), (4, " \t", None, None),
            (5, "ab", "x", "y"), (5, "ab", "x", "y"), (None, "ab", None, None), (6, "a b", None, None)]
    got = duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    kept = {(r.doc_id, r.keep_id, r.group_size) for r in got if r.kept}
    assert kept == {(2, 2, 5), (4, 4, 2), (6, 6, 1)}


def test_fully_repeated_rows_keep_one(spark):
    got = duplicate_groups(spark.createDataFrame([(5, "ab", None, None)] * 3, SCHEMA)).collect()
    assert [r.kept for r in got].count(True) == 1 and {r.group_size for r in got} == {3}


def test_a_collision_does_not_merge_texts(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(["ab", "a b", "cd", "c d", "ef"])], SCHEMA)
    got = duplicate_groups(docs, content_hash=lambda content: F.lit("same")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(0, 1, 2), (1, 1, 2), (2, 3, 2), (3, 3, 2), (4, 4, 1)}


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
