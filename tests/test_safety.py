"""Jobs never destroy their input, can be run again, and report only what they validate."""

from __future__ import annotations

import os

import pytest
from conftest import make_lines, write_table
from pyspark.sql import functions as F

from recordflow.operators import cells
from recordflow.plans import order_jobs
from recordflow.plans.common import strict_outcome
from recordflow.sources.sinks import check_output_is_not_input


@pytest.mark.parametrize("shape", ["{0}/my input", "{0}/x/../my input", "file:{0}/my input", "{0}"])
def test_an_output_that_holds_an_input_is_refused(spark, tmp_path, shape):
    source = f"{tmp_path}/my input"
    spark.createDataFrame([("a",)], "value STRING").write.text(source)
    with pytest.raises(ValueError, match="holds input file"):
        check_output_is_not_input(spark.read.text(source), shape.format(tmp_path))
    check_output_is_not_input(spark.read.text(source), f"{tmp_path}/my input 2")


def test_enrichment_runs_twice_with_the_same_arguments(spark, tmp_path):
    orders = write_table(make_lines(spark, ["1 7 5.00", "broken"]), tmp_path, "orders")
    customers = write_table(make_lines(spark, ["7 Ann Road 555", "x"]), tmp_path, "customers")
    for _ in range(2):
        rows = order_jobs.order_enrichment_files(spark, orders, customers, f"{tmp_path}/out", f"{tmp_path}/rejects")
        assert rows.count() == 1
    assert spark.read.parquet(f"{tmp_path}/rejects/order").count() == 1


def test_strict_runs_report_whole_lines_and_raise_other_errors(spark, tmp_path):
    line = "x" * 3000 + " SQLSTATE y"

    def fail():
        raise RuntimeError(f"[USER] malformed order line 3: {line} SQLSTATE: P0001\n at somewhere")

    assert strict_outcome(spark, fail).first().error == f"malformed order line 3: {line}"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        strict_outcome(spark, lambda: spark.read.parquet(os.path.join(tmp_path, "none")).count())


def test_only_a_delete_of_all_versions_reaches_one_without_a_ts(spark):
    ops = [(1, "put", "a", None, "v"), (2, "delete", "a", None, None), (3, "put", "b", None, "v"), (4, "delete", "b", 10, None)]
    log = spark.createDataFrame(
        [(i, op, key, "f", "q", ts, value) for i, op, key, ts, value in ops],
        "op_id LONG, op STRING, row_key STRING, family STRING, qualifier STRING, ts LONG, value STRING")
    stored = spark.createDataFrame([], cells.CELL_SCHEMA)
    assert [(r.row_key, r.ts, r.value) for r in cells.apply_ops(stored, log).collect()] == [("b", None, "v")]


def test_strict_enrichment_names_the_first_malformed_line_and_writes_nothing(spark, tmp_path):
    lines = make_lines(spark, ["1 7 5.00", "2 x 1.00", "broken"]).orderBy(F.desc("line_id")).repartition(3)
    orders = write_table(lines, tmp_path, "orders")
    customers = write_table(make_lines(spark, ["7 Ann Road 555"]), tmp_path, "customers")
    with pytest.raises(ValueError, match="malformed order line 2: 2 x 1.00"):
        order_jobs.order_enrichment_files(spark, orders, customers, f"{tmp_path}/out", on_error="fail")
    assert not os.path.exists(f"{tmp_path}/out")


def test_a_delete_in_a_later_time_bucket_reaches_cells_without_a_qualifier(spark):
    log = spark.createDataFrame(
        [(1, "put", "a", "f", None, 5, "v"), (2, "delete", "a", "f", None, 10**9, None), (3, "put", "a", "f", None, 7, "w")],
        "op_id LONG, op STRING, row_key STRING, family STRING, qualifier STRING, ts LONG, value STRING")
    left = cells.apply_ops(spark.createDataFrame([], cells.CELL_SCHEMA), log)
    assert [(r.ts, r.value) for r in left.collect()] == [(7, "w")]


def test_hot_keys_are_split_in_lookup_joins(spark, tmp_path):
    """With broadcasts off, the partition of a customer with most orders is split."""
    n = F.col("id")
    key = F.when(n % 10 < 8, F.lit(7)).otherwise(n % 500)
    orders = spark.range(0, 40_000, 1, 8).select(
        n.alias("line_id"), F.lit("f").alias("path"), F.concat_ws(" ", n, key, F.md5(n.cast("string"))).alias("line"))
    customers = spark.range(500).select(n.alias("line_id"), F.lit("f").alias("path"), F.concat_ws(" ", n, F.lit("a b c")).alias("line"))
    write_table(orders, tmp_path, "purchase_lines")
    write_table(customers, tmp_path, "buyer_lines")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.files.maxPartitionBytes": "300k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for job in (order_jobs.order_enrichment_left, order_jobs.orders_unknown_customer):
            joined = job(spark, str(tmp_path))
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
