"""Helpers shared by the query plans: table locations inside a data folder, strict-run outcomes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.lines import read_line_table


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` stored as `<data_dir>/<name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The line table `name` (line_id, path, line) of the data folder."""
    return read_line_table(spark, table_path(data_dir, name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any Parquet table `name` of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def strict_outcome(spark: SparkSession, run) -> DataFrame:
    """Run a strict job and report its outcome as one row.

    Columns: `mode`, `outcome` ('ok' or 'failed'), `rows` written when it succeeded, and
    `error`, the failure message naming the malformed line that stopped the job.
    """
    schema = "mode STRING, outcome STRING, rows BIGINT, error STRING"
    try:
        rows = run()
        return spark.createDataFrame([("strict", "ok", rows, None)], schema)
    except Exception as exc:
        found = re.search(r"malformed [^\n]*", str(exc))
        if not found:  # only a malformed line is an outcome of the validation
            raise
        message = re.sub(r" SQLSTATE: \w+$", "", found[0])
        return spark.createDataFrame([("strict", "failed", None, message)], schema)
