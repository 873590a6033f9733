"""Cell table source: Parquet exports of versioned wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.cells import CELL_COLUMNS, latest_cells


def read_cells(spark: SparkSession, location: str, latest: bool = True) -> DataFrame:
    """Read a cell table; with `latest`, only the visible version of each coordinate.

    Filters on row_key, family or qualifier applied to the result still reach the scan,
    since they commute with the newest-version aggregation. Load with `latest=False`
    before a change that must keep older versions.
    """
    cells = spark.read.parquet(location).select(*CELL_COLUMNS)
    return latest_cells(cells) if latest else cells
