"""Repeated lines against the edit distance of all pairs, and the texts that remain."""

from __future__ import annotations

import os
import random

from recordflow.llm import common, line_dedup


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(rows):
    seen, found = {}, {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        for at, line in enumerate((text or "").split("\n")):
            if not line.strip():
                continue
            place = (-(2**63) if doc is None else doc, at)
            if line in seen:
                if seen[line] != place:
                    found[place] = (*seen[line], 0)
                continue
            near = [p for other, p in seen.items() if within_one_edit(other, line)]
            if near:
                found[place] = (*min(near), 1)
            seen[line] = place
    return found


def found_by(docs):
    return {(r.doc, r.at): (r.first_doc, r.first_at, r.edits) for r in line_dedup.duplicate_lines(docs).collect()}


def test_documents_equal_brute_force(spark):
    docs = common.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert found_by(docs) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_short_random_lines_and_odd_rows(spark):
    draw = random.Random(11)
    rows = [(i, "\n".join("".join(draw.choices("abé ", k=draw.randint(0, 7))) for _ in range(4)), "x") for i in range(60)]
    rows += [(100, None, None), (101, "", None), (None, "abab\n\nzzz", None), (102, "q" * 100_000 + "\n" + "q" * 99_999, "x"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, line STRING")
    want = brute_force([r[:2] for r in rows[:-1]])
    assert found_by(docs) == want and {w[2] for w in want.values()} == {0, 1}
    assert line_dedup.duplicate_lines(docs.where("false")).collect() == []


def test_lines_of_any_length_have_the_same_bound(spark):
    draw = random.Random(5)
    rows = []
    for i in range(60):
        line = "".join(draw.choices("abcdefgh ij", k=draw.randint(5, 60)))
        rows.append((10 * i, line))
        for k in range(1, 8):
            own = list(line)
            for _ in range(draw.randint(1, 2)):
                at = draw.randrange(len(own))
                own[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é"])
            rows.append((10 * i + k, "".join(own)))
    want = brute_force(rows)
    assert found_by(spark.createDataFrame(rows, "doc_id LONG, text STRING")) == want
    assert sum(w[2] for w in want.values()) > 200


def test_repeats_are_taken_out(spark):
    docs = spark.createDataFrame([(1, "Page 1\nstory\n"), (2, "Page 2\n\nother\nstory"), (3, None), (4, "new")], "doc_id LONG, text STRING")
    left = line_dedup.without_lines(docs, line_dedup.duplicate_lines(docs))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "Page 1\nstory\n", 2: "\nother", 3: None, 4: "new"}
