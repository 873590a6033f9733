"""Phrases, frequent routes and similar names against plain Python over all rows."""

from __future__ import annotations

import random

from conftest import data_dir, make_lines
from oracle import duck_rows
from recordflow.operators import key_filter
from recordflow.operators.phrases import collocations, find_phrases, write_phrase_index
from recordflow.operators.routes import frequent_routes
from recordflow.operators.similar import similar_names
from recordflow.plans import ledger_jobs, log_jobs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def lower(name: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in name)


def near_pairs(names: list[str]) -> dict:
    counts = {n: names.count(n) for n in names if n is not None}
    distinct, found = sorted(counts, key=lambda n: n.encode()), {}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            most = max(len(a), len(b)) // 5
            if abs(len(a) - len(b)) <= most and (d := distance(lower(a), lower(b))) <= most:
                found[a, b] = (d, counts[a], counts[b])
    return found


def test_similar_names_of_all_lengths(spark):
    draw = random.Random(5)
    names = ["", None, "a", "A", "anna", "Anna", "ANNA", "Ñandu", "ñandu", "x" * 300]
    for size in [*range(3, 32), 60]:
        for _ in range(5):
            name = "".join(draw.choice("abÉ山") for _ in range(size))
            names.append(name)
            for edits in range(1, size // 5 + 2):  # one more than is allowed
                changed = list(name)
                for _ in range(edits):
                    at = draw.randrange(len(changed))
                    changed[at:at + draw.randint(0, 1)] = draw.choice(["", "b", "Z"])
                names.append("".join(changed))
    rows = similar_names(spark.createDataFrame([(n,) for n in names], "name STRING")).collect()
    want = near_pairs(names)
    assert {(r.name_a, r.name_b): (r.distance, r.rows_a, r.rows_b) for r in rows} == want and len(rows) == len(want)


def test_similar_customer_names(spark):
    folder = data_dir("odd")
    names = [r.name for r in ledger_jobs.buyer_current(spark, folder).collect()]
    rows = ledger_jobs.similar_customer_names(spark, folder).collect()
    assert {(r.name_a, r.name_b): (r.distance, r.customers_a, r.customers_b) for r in rows} == near_pairs(names)


def shared_routes(visits: list[list[str]]) -> dict:
    enough = max(2, -(-sum(len(v) > 1 for v in visits) // 100))
    found, length = {}, 2
    while True:
        counts = {}
        for pages in visits:
            for route in {tuple(pages[i:i + length]) for i in range(len(pages) - length + 1)}:
                counts[route] = counts.get(route, 0) + 1
        kept = {" ".join(route): (length, n) for route, n in counts.items() if n >= enough}
        if not kept:
            return found
        found |= kept
        length += 1


def test_routes_with_repeated_pages(spark):
    visits = [list("aaaa"), list("aaab"), list("babab"), ["a"], list("cbabab")]
    steps = [(str(v), i + 1, p) for v, pages in enumerate(visits) for i, p in enumerate(pages)]
    rows = frequent_routes(spark.createDataFrame(steps, "visit STRING, place LONG, page STRING")).collect()
    assert {r.route: (r.length, r.visits) for r in rows} == shared_routes(visits) and rows
    assert frequent_routes(spark.createDataFrame([], "visit STRING, place LONG, page STRING")).count() == 0


def test_routes_of_the_log(spark, tables):
    visits = {}
    for addr, session, request in duck_rows(log_jobs.VISIT_REQUESTS_SQL, tables, ["access_log"]):
        fields = request.split(" ")
        if len(fields) > 1 and (page := fields[1].split("?")[0]):
            visits.setdefault((addr, session), []).append(page)
    rows = log_jobs.log_frequent_routes(spark, tables).collect()
    assert {r.route: (r.length, r.visits) for r in rows} == shared_routes(list(visits.values())) and rows


def test_phrases_and_their_places(spark, tmp_path):
    lines = make_lines(spark, ["* * *", "red fox, red fox", "red  fox", "Red fox", "", "   ", " red fox "])
    write_phrase_index(lines, f"{tmp_path}/index")
    phrases = spark.createDataFrame([("* *",), ("red fox",), ("red fox",), ("fox",), ("no such",)], "phrase STRING")
    found = {(r.phrase, r.line_id): r.hits for r in find_phrases(spark, f"{tmp_path}/index", phrases).collect()}
    assert found == {("* *", 1): 2, ("red fox", 2): 1, ("red fox", 7): 1, ("fox", 2): 1, ("fox", 3): 1, ("fox", 4): 1, ("fox", 7): 1}
    assert find_phrases(spark, f"{tmp_path}/index", phrases.limit(0)).count() == 0


def test_runs_that_are_no_phrase_are_dropped_before_the_shuffle(spark, tmp_path, monkeypatch):
    runs = spark.range(50_000).selectExpr("id", "concat('word ', id) AS phrase")
    wanted = runs.where("id % 50 = 7").select("phrase")
    left = {r.id for r in key_filter.with_possible_match(runs, "phrase", wanted, "phrase").where("possible_match").collect()}
    assert left >= set(range(7, 50_000, 50)) and len(left) < 3_500
    monkeypatch.setattr(key_filter, "FILTER_BITS", 64)  # with far too small a filter the result is the same
    write_phrase_index(runs.selectExpr("id AS line_id", "'f.txt' AS path", "phrase AS line"), f"{tmp_path}/index")
    found = find_phrases(spark, f"{tmp_path}/index", wanted).collect()
    assert sorted((r.line_id, r.phrase, r.hits) for r in found) == [(i, f"word {i}", 1) for i in range(7, 50_000, 50)]


def test_no_pairs_no_collocations(spark):
    assert collocations(make_lines(spark, ["", "one", " x"])).count() == 0


def test_order_table_is_replaced_and_divided_by_day(spark, tmp_path):
    folder = data_dir("odd")
    places = [f"{folder}/{name}.parquet" for name in ("purchase_lines", "dated_purchase_lines", "buyer_lines")]
    first = ledger_jobs.load_order_table(spark, *places, f"{tmp_path}/orders", f"{tmp_path}/rejects").collect()
    again = ledger_jobs.load_order_table(spark, *places, f"{tmp_path}/orders", f"{tmp_path}/rejects").collect()
    assert sorted(first, key=lambda r: r.order_id) == sorted(again, key=lambda r: r.order_id)
    assert any(p.name.startswith("day=2") for p in (tmp_path / "orders").iterdir())
    assert spark.read.parquet(f"{tmp_path}/rejects/dated-order").count() > 0
