"""Link ranks, open intervals, exact quantiles and earlier values on small made-up tables."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from conftest import data_dir
from recordflow.operators import cells as C
from recordflow.operators.intervals import most_open
from recordflow.operators.links import link_rank
from recordflow.operators.selection import exact_quantiles
from recordflow.plans import log_jobs


def solved(nodes: int, links: dict, damping: float = 0.85) -> np.ndarray:
    """Scores as the solution of their equations."""
    move = np.full((nodes, nodes), 1 / nodes)
    for source in {s for s, _ in links}:
        own = np.array([links.get((source, t), 0) for t in range(nodes)], float)
        move[:, source] = own / own.sum()
    return np.linalg.solve(np.eye(nodes) - damping * move, np.full(nodes, (1 - damping) / nodes))


@pytest.mark.parametrize("pairs", [60, 8, 0])
def test_link_rank_solves_its_equations(spark, pairs):
    draw = random.Random(pairs)
    links = {(draw.randrange(15), draw.randrange(20)): draw.randint(1, 9) for _ in range(pairs)}
    table = spark.createDataFrame([(s, t, w) for (s, t), w in links.items()], "source LONG, target LONG, weight LONG")
    scores = {r["id"]: r["score"] for r in link_rank(spark.range(20), table).collect()}
    assert np.allclose([scores[i] for i in range(20)], solved(20, links), rtol=1e-9)


def test_pages_of_the_log_are_ranked(spark):
    folder = data_dir("odd")
    links, clicks, site = {}, {}, log_jobs.SITE
    for r in spark.read.parquet(f"{folder}/access_log.parquet").collect():
        fields = (r.request or "").split(" ")
        if len(fields) > 1 and fields[1].startswith("/"):
            page = (site + fields[1]).split("#")[0]
            clicks.setdefault(page, 0)
            if (r.referer or "").startswith(("http://", "https://")):
                source = r.referer.split("#")[0]
                clicks.setdefault(source, 0)
                clicks[page] += 1
                links[source, page] = links.get((source, page), 0) + 1
    number = {p: i for i, p in enumerate(clicks)}
    want = solved(len(number), {(number[s], number[t]): w for (s, t), w in links.items()})
    rows = log_jobs.log_page_rank(spark, folder).collect()
    assert {r.page: r.clicks for r in rows} == clicks and len(rows) == len(clicks)
    assert np.allclose([r.score for r in rows], [want[number[r.page]] for r in rows], rtol=1e-9)


def test_most_open_equals_counting_every_step(spark):
    draw = random.Random(2)
    intervals = [(s, s + draw.choice([0, 0, 3, 25, 40])) for s in (draw.randint(-100, 200) for _ in range(60))]
    want = {}
    for step in range(-110, 260):
        n = sum(s <= step <= e for s, e in intervals)
        if n > want.get(step // 10, (0, 0))[0]:
            want[step // 10] = (n, step)
    rows = most_open(spark.createDataFrame(intervals, "s LONG, e LONG"), "s", "e", width=10).collect()
    assert {r.slot: (r.peak, r.peak_at) for r in rows} == want and len(rows) == len(want)


def test_exact_quantiles_of_very_large_and_repeated_values(spark):
    draw = random.Random(3)
    groups = {"a": [draw.randint(-(10**20), 10**20) for _ in range(200)], "b": [7] * 50, None: [5, 1], "c": [draw.randint(0, 9) for _ in range(99)]}
    rows = [(g, Decimal(v)) for g, values in groups.items() for v in values]
    found = exact_quantiles(spark.createDataFrame(rows, "g STRING, v DECIMAL(28,0)"), "g", "v", {"low": 1, "half": 50, "most": 100}, parts=10)
    want = {g: [len(v), *(sorted(v)[-(-len(v) * p // 100) - 1] for p in (1, 50, 100))] for g, v in groups.items()}
    assert {r.g: [r.rows, int(r.low), int(r.half), int(r.most)] for r in found.collect()} == want


def test_values_before_cross_time_buckets(spark):
    cells = spark.createDataFrame([("k", "f", "q", t, str(t)) for t in (1, 5, 5, 30)] + [("k", "f", "r", 2, "")], C.CELL_SCHEMA)
    asked = [(i, "k", "f", q, t) for i, (q, t) in enumerate([("q", 1), ("q", 5), ("q", 6), ("q", 99), ("r", 50), (None, 9), ("q", None), ("none", 9)])]
    requests = spark.createDataFrame(asked, "op_id LONG, row_key STRING, family STRING, qualifier STRING, ts LONG")
    rows = C.values_before(cells, requests, bucket_ms=10).collect()
    assert {r.op_id: (r.old_ts, r.old_value) for r in rows} == {
        0: (None, None), 1: (1, "1"), 2: (5, "5"), 3: (30, "30"), 4: (2, ""), 5: (None, None), 6: (None, None), 7: (None, None)}
