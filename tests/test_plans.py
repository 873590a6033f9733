"""Physical plans have the intended shape: filters reach the scan, only needed columns are
read, aggregations are partial, join strategies follow the request, and no Python runs
per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from recordflow.operators.joins import lookup_join
from recordflow.plans import cell_jobs, log_jobs, order_jobs, roster_jobs, text_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf():
    return data_dir("sf0.01")


def test_range_scan_bounds_are_pushed_into_the_scan(spark, sf):
    plan = plan_of(cell_jobs.cells_range_scan(spark, sf))
    assert "GreaterThanOrEqual(row_key,20240301)" in plan and "LessThan(row_key,20240401)" in plan


def test_word_count_reads_one_column_and_aggregates_partially(spark, sf):
    plan = plan_of(text_jobs.word_count(spark, sf))
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_visible_cells_use_a_partial_aggregate_not_a_window(spark, sf):
    plan = plan_of(cell_jobs.cells_to_named_rows(spark, sf))
    assert "partial_max" in plan and "Window" not in plan


def test_lookup_join_strategies(spark, sf):
    orders = order_jobs.orders(spark.read.parquet(f"{sf}/purchase_lines.parquet"))
    current = order_jobs.current_customers(order_jobs.customers(spark.read.parquet(f"{sf}/buyer_lines.parquet")))
    dim = current.select("cust_id", "name")
    assert "SortMergeJoin" in plan_of(lookup_join(orders, dim, ["cust_id"], strategy="merge"))


@pytest.mark.parametrize(
    "job",
    [
        text_jobs.word_count, text_jobs.tokenize_lines, text_jobs.top_words, order_jobs.customer_order_totals,
        order_jobs.order_enrichment_left, roster_jobs.city_user_counts,
        cell_jobs.cells_bulk_get, cell_jobs.cells_to_rows, log_jobs.log_requests_per_hour,
        log_jobs.approx_distinct_addrs_per_day, log_jobs.log_time_sql_function,
    ],
)
def test_no_python_evaluation(spark, sf, job):
    plan = plan_of(job(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_apply_ops_plan_has_no_single_partition_exchange(spark, sf):
    from recordflow.operators import cells as C

    cells = spark.read.parquet(f"{sf}/student_cells.parquet")
    ops = spark.read.parquet(f"{sf}/cell_ops.parquet")
    plan = plan_of(C.apply_ops(cells, ops))
    assert "SinglePartition" not in plan


def test_filters_on_cell_reads_reach_the_scan(spark, sf):
    from recordflow.sources.cells import read_cells

    visible = read_cells(spark, f"{sf}/student_cells.parquet").where(F.col("family") == "basicinfo")
    assert "EqualTo(family,basicinfo)" in plan_of(visible)


def test_cluster_settings_size_partitions_from_input():
    from recordflow.session import cluster_settings

    big = cluster_settings(100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(cluster_settings(1)["spark.sql.shuffle.partitions"]) == 200


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    from recordflow.session import new_scratch_dir, scratch_root

    root = spark.conf.get("spark.checkpoint.dir")
    # Spark keeps checkpoints in a per-application folder inside the configured one.
    assert root.rstrip("/").split(":")[-1] + "/" in scratch_root(spark)
    first, second = new_scratch_dir(spark, "x"), new_scratch_dir(spark, "x")
    assert first != second and first.startswith(scratch_root(spark))
