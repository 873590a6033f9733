"""Line sources: stored line tables and plain text files.

A line table holds text files as their jobs read them, one row per line:
`line_id BIGINT` (ascending within a file), `path STRING` and `line STRING`.
Plain text files are read with Spark's text source, which splits on LF, CR and CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLE_SCHEMA = "line_id BIGINT, path STRING, line STRING"


def read_line_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored line table (Parquet) with columns line_id, path and line."""
    return spark.read.parquet(location).select("line_id", "path", "line")


def read_text_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read plain text files (a file, a folder, or a list of them) as `path, line` rows.

    Files and folders whose names start with `_` or `.` are skipped, as Spark file sources do.
    """
    paths = [location] if isinstance(location, str) else list(location)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def read_line_files(spark: SparkSession, location: str) -> DataFrame:
    """Read back files written by `write_line_files`: `path, line` with the original path."""
    return spark.read.schema("value STRING, path STRING").text(location).select(
        "path", F.col("value").alias("line")
    )
