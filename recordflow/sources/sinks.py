"""Text and table sinks, with a guard against overwriting a job's own input.

Overwriting a folder that a job is reading destroys the input before it is read, so
every writer first refuses a destination that holds any of the DataFrame's input files.
Text is written with the plain text writer (not CSV), so empty strings, quotes and
spaces pass through unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_scratch_dir

log = logging.getLogger("recordflow")


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The full name of a path: with its file system, `..` resolved, nothing encoded."""
    jvm = spark._jvm
    parsed = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    file_system = parsed.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    uri = file_system.makeQualified(parsed).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def check_output_is_not_input(df: DataFrame, destination: str, *more: DataFrame) -> None:
    """Raise ValueError when `destination` holds one of the input files of `df` (or of `more`).

    Call it with the job's source DataFrames before any checkpoint: a checkpointed
    DataFrame no longer lists the files it came from.
    """
    spark = df.sparkSession
    out = _qualified(spark, destination)
    folders = {f.rpartition("/")[0]: f for frame in (df, *more) for f in frame.inputFiles()}
    for folder, f in folders.items():
        held = _qualified(spark, folder, encoded=True)
        if f"{held}/".startswith(f"{out}/") or _qualified(spark, f, encoded=True) == out:
            raise ValueError(f"output folder {destination} holds input file {f}")


def check_output_is_new(spark: SparkSession, destination: str) -> None:
    """Raise FileExistsError when `destination` exists.

    For jobs that never replace output: called before they write anything, a refused run leaves
    nothing behind that would be in the way of the next one.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(destination)
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        raise FileExistsError(f"output folder {destination} exists already")


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to the shared scratch folder and read back.

    An aggregated lookup side should pass through here before a join: Spark splits a hot key
    only where both sides of the join come straight from a shuffle, and it then also knows
    the side's size when it decides whether to broadcast it.
    """
    location = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def as_text(c: str | Column) -> Column:
    """Render a value as report text: numbers in plain decimal, null as `null`."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def format_records(df: DataFrame, template: str, columns: list[str], out: str = "value") -> DataFrame:
    """One report line per row: `template` (a printf-style format) filled with `columns`.

    Values are rendered with `as_text` first, so numbers are plain decimal and nulls print
    as `null`; use `%s` for every placeholder.
    """
    return df.select(F.format_string(template, *[as_text(c) for c in columns]).alias(out))


def write_text(df: DataFrame, destination: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write the single string column of `df` (plus partition columns) as text lines.

    Row order within each partition is kept, so part files read in name order follow the
    order of the partitions. `mode="overwrite"` replaces earlier output of a rerun.
    """
    check_output_is_not_input(df, destination)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(destination)


def write_line_files(
    lines: DataFrame, destination: str, mode: str = "errorifexists", one_file_per_path: bool = False
) -> None:
    """Write a line table as text files, one folder per `path`, lines in `line_id` order.

    By default lines are range-partitioned on (path, line_id), so a very large file is
    written by several tasks as consecutive part files of its folder; reading a folder's
    part files in name order gives the lines in order. With `one_file_per_path` every
    path is written by exactly one task as exactly one file, which puts a path holding a
    large share of all lines into a single task. Values are written byte for byte.
    """
    if one_file_per_path:
        placed = lines.repartition("path")
    else:
        placed = lines.repartitionByRange("path", "line_id")
    ordered = placed.sortWithinPartitions("path", "line_id")
    write_text(ordered.select("line", "path"), destination, mode=mode, partition_by=["path"])


def set_aside(rejects: dict[str, DataFrame], location: str | None, replace: bool = False) -> dict[str, int]:
    """Write each kind's rejected lines under `location/<kind>` and return their counts.

    `location/<kind>` must not exist yet, unless `replace` is set, as jobs do that replace
    their output on a rerun; a location that holds an input is refused. The count is
    observed while the lines are written, so they are computed once. With no location the
    lines are only counted.
    """
    counts = {}
    for kind, df in rejects.items():
        if location is None:
            counts[kind] = df.count()
        else:
            seen = Observation(f"rejected {kind} lines")
            mode = "overwrite" if replace else "errorifexists"
            check_output_is_not_input(df, f"{location}/{kind}")
            df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(f"{location}/{kind}")
            counts[kind] = seen.get["n"]
        log.info("set aside %d invalid %s lines", counts[kind], kind)
    return counts
