"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd table sets.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("recordflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(checkpoints))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    """A folder of tables: the sf0.01 set and the small set with nulls and repeated rows."""
    return data_dir(request.param)


def make_lines(spark, lines: list[str], path: str = "f.txt"):
    """A line table (line_id, path, line) from the given lines, numbered from 1."""
    rows = [(i + 1, path, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, path STRING, line STRING")


def write_table(df, folder, name: str) -> str:
    """Store `df` as `<folder>/<name>.parquet` and return that location."""
    location = os.path.join(str(folder), f"{name}.parquet")
    df.write.parquet(location)
    return location


def read_parts_in_order(folder) -> list[str]:
    """All lines of the part files under `folder`, files taken in name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out
