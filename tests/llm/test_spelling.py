"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import itertools
import random

import pytest

from recordflow.llm.spelling import count_words, last_forms, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def words_of(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word STRING")


@pytest.mark.parametrize("kinds", [1, 2, 8])
def test_near_words_equal_all_pairs(spark, kinds):
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abcé", k=draw.randint(1, 5))) for _ in range(150)} | {"x" * 40, "x" * 41, "日本", "日本語"})
    want = {(a, b) for a, b in itertools.permutations(words, 2) if one_edit(a, b)}
    got = [tuple(r) for r in near_words(words_of(spark, [*words, ""]), kinds).collect()]
    assert len(got) == len(want) and set(got) == want


def test_forms_are_followed_to_the_last(spark):
    counts = {"colour": 1000, "colou": 100, "colo": 9, "color": 100, "colours": 200, "colourss": 40, "other": 7, "others": 6, "rare": 2}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word STRING, n LONG"), least_length=4).collect()
    found = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in rows}
    assert found == {
        "colour": (None, "colour", 3, None), "colou": ("colour", "colour", 3, 1000), "colo": ("color", "colour", 2, 100),
        "color": ("colour", "colour", 3, 1000), "colours": ("colour", "colour", 2, 1000), "colourss": ("colours", "colour", 1, 200),
        "other": (None, "other", 1, None), "others": (None, "others", 1, None)}


def test_a_long_chain_of_forms(spark):
    forms = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(20)], "word STRING, form STRING")
    assert {r.root for r in last_forms(forms).collect()} == {"w20"}


def test_counts_of_odd_texts(spark):
    texts = [("Été ÉTÉ été", 1), (None, 2), ("", 3), ("a-b A1b\n" * 1000, 4), ("a-b A1b\n" * 1000, 4), ("z" * 300_000, 5)]
    docs = spark.createDataFrame(texts, "text STRING, word LONG")
    found = {r.word: r.n for r in count_words(docs).collect()}
    assert found == {"Été": 1, "ÉtÉ": 1, "été": 1, "a": 4000, "b": 4000, "z" * 300_000: 1}


def test_empty_tables(spark):
    assert spelling_variants(count_words(spark.createDataFrame([], "text STRING"))).count() == 0


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word STRING, n LONG"), times=1)
