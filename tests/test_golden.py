"""Small made-up inputs with known results, covering the edge rules of each job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import make_lines, read_parts_in_order, write_table
from recordflow.functions import fields, tokens
from recordflow.operators import cells as C
from recordflow.operators import records as R
from recordflow.plans import order_jobs, roster_jobs, text_jobs
from recordflow.sources.warehouse import leading_columns, read_table, register_table


def test_tokens_and_fields_edge_cases(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b ",), (" x",)], "line STRING")
    got = df.select("line", tokens("line").alias("t"), fields("line").alias("f")).collect()
    assert [r["t"] for r in got] == [[""], [], ["a", "", "b"], ["", "x"]]
    assert [r["f"] for r in got] == [[""], [""], ["a", "", "b"], ["", "x"]]


def test_order_enrichment_files(spark, tmp_path):
    customers = make_lines(spark, ["1 Ann Oslo 111", "3 Cy Lima 333", "2 Bo Rome 222"], "cust")
    orders = make_lines(spark, ["10 1 12.50", "9 1 7", "11 2 3 extra", "12 99 1", "9 1 7"], "orders")
    c = write_table(customers, tmp_path, "customers")
    o = write_table(orders, tmp_path, "orders")
    out = str(tmp_path / "report")
    rows = order_jobs.order_enrichment_files(spark, o, c, out, rejects=str(tmp_path / "rejects"))
    want = ["1\t9\t7 Ann Oslo 111", "1\t9\t7 Ann Oslo 111", "1\t10\t12.50 Ann Oslo 111", "2\t11\t3 Bo Rome 222"]
    assert read_parts_in_order(out) == want
    assert sorted(r["line"] for r in rows.collect()) == sorted(want)
    # A rerun replaces the earlier output.
    order_jobs.order_enrichment_files(spark, o, c, out)
    assert read_parts_in_order(out) == want


@pytest.mark.parametrize("bad", ["13 x 5", "13 1"])
def test_strict_order_enrichment_fails_on_a_malformed_order(spark, tmp_path, bad):
    customers = make_lines(spark, ["1 Ann Oslo 111"], "cust")
    orders = make_lines(spark, ["10 1 12.50", bad], "orders")
    c = write_table(customers, tmp_path, "customers")
    o = write_table(orders, tmp_path, "orders")
    with pytest.raises(Exception, match="malformed order line 2"):
        order_jobs.order_enrichment_files(spark, o, c, str(tmp_path / "out"), on_error="fail")
    lenient = order_jobs.order_enrichment_files(spark, o, c, str(tmp_path / "out2"))
    assert lenient.count() == 1


def test_latest_customer_line_wins_and_ids_compare_as_numbers(spark):
    lines = make_lines(spark, ["042 Old Oslo 1", "42 New Rome 2", "x1 Bad Lima 3", "7 Short 9", "+7 Ok Kyiv 4 extra"])
    current = order_jobs.current_customers(order_jobs.customers(lines))
    got = {r["cust_id"]: (r["line_id"], r["name"]) for r in current.collect()}
    assert got == {42: (2, "New"), 7: (5, "Ok")}


def test_customer_totals_skip_malformed_amounts(spark):
    enriched = spark.createDataFrame(
        [(1, "Ann", "12.50"), (1, "Ann", "N/A"), (1, "Ann", "-4.00"), (2, "Bo", "3.555"), (2, "Bo", "7")],
        "cust_id BIGINT, name STRING, amount STRING",
    )
    rows = {r["cust_id"]: r for r in order_jobs.customer_order_totals_of(enriched).collect()}
    assert str(rows[1]["total"]) == "8.50" and rows[1]["bad_amounts"] == 1 and rows[1]["orders"] == 3
    assert str(rows[2]["total"]) == "7.00" and rows[2]["bad_amounts"] == 1


def test_user_city_files(spark, tmp_path):
    lines = make_lines(
        spark, ["1 Oslo ", "7 Lima", "7 Rome", "9 Kyiv", "u1 Ann 1", "u2 Bo 07", "u3 Cy 8", "junk", "a b c d", "5 New York"]
    )
    src = write_table(lines, tmp_path, "roster")
    out = str(tmp_path / "report")
    rows = roster_jobs.user_city_files(spark, src, out)
    want = ["1\tuserIDu1,userNameAnn,cityNameOslo", "7\tuserIDu2,userNameBo,cityNameRome"]
    assert sorted(read_parts_in_order(out)) == want
    assert sorted(r["line"] for r in rows.collect()) == want
    left = roster_jobs.users_with_city(roster_jobs.users(lines), roster_jobs.current_cities(roster_jobs.cities(lines)), "left")
    assert {r["user_id"]: r["city_name"] for r in left.collect()} == {"u1": "Oslo", "u2": "Rome", "u3": None}


def test_number_line_validity(spark):
    lines = make_lines(spark, [" 12", "5 6", "12 ", "12,000", "", "2147483648", "007", "+7", "-2147483648"])
    assert [r["line"] for r in R.rejected_number_lines(lines).orderBy("line_id").collect()] == [
        " 12", "5 6", "12 ", "12,000", "", "2147483648",
    ]
    assert [r["value"] for r in R.valid_numbers(lines).orderBy("line_id").collect()] == [7, 7, -2147483648]


# Six cell versions; the visible ones are 2 to 6.
CELLS = [
    ("k1", "f1", "age", 1, "20"),
    ("k1", "f1", "age", 2, "21"),
    ("k1", "basicinfo", "name", 1, "Ann"),
    ("k10", "f1", "name", 1, "Bo"),
    ("k2", "basicinfo", "name", 3, "Cy"),
    ("k3", "basicinfo", "Name", 1, "Di"),
]


@pytest.fixture
def cells(spark):
    return spark.createDataFrame(CELLS + [CELLS[2]], C.CELL_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*C.CELL_COLUMNS).collect())


def _visible(*numbers):
    return sorted(CELLS[n - 1] for n in numbers)


def test_cells_reads(spark, cells):
    assert _rows(C.latest_cells(cells)) == _visible(2, 3, 4, 5, 6)
    gets = spark.createDataFrame([(1, "k1", "f1", "age"), (2, "k9", "f1", "age"), (3, "k1", "basicinfo", None)],
                                 "op_id BIGINT, row_key STRING, family STRING, qualifier STRING")
    got = sorted(tuple(r) for r in C.get_cells(cells, gets).collect())
    assert got == [(1, *CELLS[1]), (3, *CELLS[2])]
    assert _rows(C.range_scan(cells, "k1", "k2")) == _visible(2, 3, 4)
    assert _rows(C.latest_cells(C.select_columns(cells, [("basicinfo", "name")]))) == _visible(3, 5)


def test_cells_changes(spark, cells):
    put = spark.createDataFrame([(9, "k1", "f1", "age", 2, "30")], "op_id BIGINT, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")
    after = C.latest_cells(C.put_cells(cells, put))
    assert _rows(after) == sorted([*_visible(3, 4, 5, 6), ("k1", "f1", "age", 2, "30")])
    old = put.withColumn("ts", F.lit(0).cast("bigint")).withColumn("value", F.lit("19"))
    assert _rows(C.latest_cells(C.put_cells(cells, old))) == _visible(2, 3, 4, 5, 6)
    delete = spark.createDataFrame([("k1", "f1", "age", None)], "row_key STRING, family STRING, qualifier STRING, ts BIGINT")
    assert _rows(C.latest_cells(C.delete_cells(cells, delete))) == _visible(3, 4, 5, 6)
    bounded = delete.withColumn("ts", F.lit(1).cast("bigint"))
    assert _rows(C.delete_cells(cells, bounded)) == _visible(2, 3, 4, 5, 6)


def test_cells_to_named_rows_and_maps(spark, cells):
    named = C.named_columns(cells, {"name": ("basicinfo", "name"), "age": ("f1", "age")})
    assert sorted(tuple(r) for r in named.collect()) == [
        ("k1", "Ann", "21"), ("k10", None, None), ("k2", "Cy", None), ("k3", None, None),
    ]
    maps = {r["row_key"]: r["cells"] for r in C.cells_to_rows(cells).collect()}
    assert maps["k1"] == {"f1:age": "21", "basicinfo:name": "Ann"}
    assert maps["k3"] == {"basicinfo:Name": "Di"}


def test_copy_columns_keeps_versions_and_replaces_equal_ts(spark, cells):
    target = spark.createDataFrame(
        [("k1", "basicinfo", "name", 1, "Old"), ("k1", "basicinfo", "name", 0, "Older"), ("k9", "info", "class", 5, "A")],
        C.CELL_SCHEMA,
    )
    merged = _rows(C.copy_columns(cells, target, [("basicinfo", "name")]))
    assert merged == sorted([
        ("k1", "basicinfo", "name", 0, "Older"), ("k1", "basicinfo", "name", 1, "Ann"),
        ("k2", "basicinfo", "name", 3, "Cy"), ("k9", "info", "class", 5, "A"),
    ])


# Pairs of raw log time text and its normalised form.
LOG_TIMES = [
    ("31/Aug/2015:00:04:37", "2015-08-31 00:04:37"),
    ('"31/Aug/2015:00:04:37 +0800"', "2015-08-31 00:04:37"),
    ("1/aug/2015:0:4:7", "2015-08-01 00:04:07"),
    ("31/August/2015:00:04:37", "2015-08-31 00:04:37"),
    ("31/Feb/2015:00:00:00", "2015-03-03 00:00:00"),
    ("31/Dec/2015:24:00:00", "2016-01-01 00:00:00"),
    ("10/Mar/2024:02:30:00", "2024-03-10 02:30:00"),
    (" \t5/mar/2024:1:2:3 +0800", "2024-03-05 01:02:03"),
    (None, None), ("", None), (" ", None), ('""', None), ("junk", None),
    ("[31/Aug/2015:00:04:37 +0800]", None), ("31/Aug/2015:00:04:378", None), ("31/Sept/2015:00:04:37", None),
    ("2024-03-05T10:00:00", None), ("-", None),
]


def test_warehouse_leading_columns(spark, tmp_path):
    student = spark.createDataFrame([(1, "Ann", 20), (2, None, 21), (2, None, 21)], "id BIGINT, name STRING, age INT")
    register_table(spark, "student_fixture", write_table(student, tmp_path, "student"))
    got = sorted(tuple(r) for r in leading_columns(read_table(spark, "student_fixture")).collect())
    assert got == [("1", "Ann"), ("2", None), ("2", None)]


def test_text_files_roundtrip_keeps_bytes(spark, tmp_path):
    # Made-up lines with tabs, trailing spaces, non-ASCII text and empty lines.
    lines = make_lines(spark, ["a\tb ", "", "  ", "été  x", "", "last"], "dir/one.txt")
    out = tmp_path / "files"
    counts = text_jobs.roundtrip_line_files(spark, lines, str(out))
    got = {(r["path"], r["line"]): r["n"] for r in counts.collect()}
    assert got == {("dir/one.txt", "a\tb "): 1, ("dir/one.txt", ""): 2, ("dir/one.txt", "  "): 1,
                   ("dir/one.txt", "été  x"): 1, ("dir/one.txt", "last"): 1}
    folder = out / os.listdir(out)[0] if len([d for d in os.listdir(out) if d.startswith("path=")]) == 1 else None
    assert folder is not None and read_parts_in_order(folder) == ["a\tb ", "", "  ", "été  x", "", "last"]


@pytest.mark.parametrize("job", [order_jobs.strict_order_validation])
def test_strict_runs_report_the_failing_line(spark, job):
    from conftest import data_dir

    row = job(spark, data_dir("sf0.01")).first()
    assert row["mode"] == "strict" and row["outcome"] == "failed" and row["rows"] is None
    assert row["error"].startswith("malformed ")


@pytest.mark.parametrize("one_file", [True, False])
def test_line_files_layout(spark, tmp_path, one_file):
    from recordflow.sources.sinks import write_line_files

    # Made-up lines of two files, one of them much longer than the other.
    rows = [(i, "big.txt", f"line {i}") for i in range(1, 3001)] + [(5000, "small.txt", "only")]
    lines = spark.createDataFrame(rows, "line_id BIGINT, path STRING, line STRING").repartition(6)
    out = tmp_path / "files"
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        write_line_files(lines, str(out), one_file_per_path=one_file)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    big = out / "path=big.txt"
    parts = [f for f in os.listdir(big) if f.startswith("part-")]
    assert (len(parts) == 1) if one_file else (len(parts) >= 1)
    assert read_parts_in_order(big) == [f"line {i}" for i in range(1, 3001)]
    assert read_parts_in_order(out / "path=small.txt") == ["only"]


def test_set_aside_counts_what_it_writes(spark, tmp_path):
    from recordflow.sources.sinks import set_aside

    lines = make_lines(spark, ["1 Ann Oslo 111", "junk", "", "x Bo Rome 2"])
    counts = set_aside({"customer": R.rejected_lines(lines, R.CUSTOMER)}, str(tmp_path / "rej"))
    assert counts == {"customer": 3}
    assert spark.read.parquet(str(tmp_path / "rej" / "customer")).count() == 3
    with pytest.raises(Exception):
        set_aside({"customer": R.rejected_lines(lines, R.CUSTOMER)}, str(tmp_path / "rej"))


def test_cells_api_variants(spark, cells):
    puts = spark.createDataFrame([("k1", "f1", "age", "30"), ("k1", "f1", "age", "31")],
                                 "row_key STRING, family STRING, qualifier STRING, value STRING")
    after = C.put_cells(cells, puts, order_by=None, ts=5)
    assert ("k1", "f1", "age", 5, "31") in _rows(after)
    with pytest.raises(ValueError):
        C.put_cells(cells, puts)
    deletes = spark.createDataFrame([("k1", "f1", "age")], "row_key STRING, family STRING, qualifier STRING")
    assert _rows(C.delete_cells(cells, deletes)) == _visible(3, 4, 5, 6)
    got = sorted(tuple(r) for r in C.get_cells(cells, [("k1", "f1", "age"), ("k2", "basicinfo", None)]).collect())
    assert got == [(1, *CELLS[1]), (2, *CELLS[4])]


def test_range_scan_with_columns_and_sorted_lookup(spark, cells):
    got = _rows(C.range_scan(cells, "k1", "k2", columns=[("basicinfo", "name")]))
    assert got == _visible(3)
    from recordflow.operators.joins import lookup_join

    fact = spark.createDataFrame([(2, 9), (1, 5), (2, 1)], "k INT, v INT")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, name STRING")
    rows = lookup_join(fact, dim, ["k"], order_by=["k", "v"]).collect()
    assert [(r["k"], r["v"], r["name"]) for r in rows] == [(1, 5, "a"), (2, 1, "b"), (2, 9, "b")]


def test_copy_columns_without_target(spark, cells):
    assert _rows(C.copy_columns(cells, None, [("basicinfo", "name")])) == _visible(3, 5)


def test_text_reader_line_breaks_and_hidden_files(spark, tmp_path):
    from recordflow.sources.lines import read_text_lines

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"one\r\ntwo\rthree\n\nfour")
    (folder / "_SUCCESS").write_bytes(b"skip\n")
    (folder / ".hidden").write_bytes(b"skip\n")
    got = sorted(r["line"] for r in read_text_lines(spark, str(folder)).collect())
    assert got == ["", "four", "one", "three", "two"]


def test_cells_to_rows_with_named_columns_and_report_line(spark, cells):
    flat = C.cells_to_rows(cells, {"name": ("basicinfo", "name")})
    assert sorted(tuple(r) for r in flat.collect()) == [("k1", "Ann"), ("k10", None), ("k2", "Cy"), ("k3", None)]
    line = C.latest_cells(cells).where("row_key = 'k2'").select(C.report_line()).first()[0]
    assert line == "basicinfo *** name *** Cy *** 3"
