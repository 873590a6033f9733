"""Warehouse tables: read through the session catalog or a JDBC connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Make the files at `location` visible in the session catalog as table `name`."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt} OPTIONS (path '{location}')")


def read_table(
    spark: SparkSession,
    name: str,
    jdbc_url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read all of table `name`, from the catalog or, with `jdbc_url`, over JDBC.

    A JDBC read with a numeric `partition_column` and bounds is split into
    `num_partitions` parallel range queries instead of one connection reading everything.
    """
    if jdbc_url is None:
        return spark.table(name)
    if partition_column is None:
        return spark.read.jdbc(jdbc_url, name, properties=properties or {})
    return spark.read.jdbc(
        jdbc_url,
        name,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def leading_columns(df: DataFrame, n: int = 2, prefix: str = "col") -> DataFrame:
    """The first `n` columns as text, named col1..coln; numbers in plain decimal, null kept."""
    return df.select(*[F.col(c).cast("string").alias(f"{prefix}{i + 1}") for i, c in enumerate(df.columns[:n])])
