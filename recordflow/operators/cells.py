"""Versioned wide-column cells as a long table: `row_key, family, qualifier, ts, value`.

`(row_key, family, qualifier)` is a coordinate; coordinate plus `ts` is one stored
version, and rows equal on those four are copies. A read sees the visible version of each
coordinate: the one with the greatest `ts`. Changes (put, delete, column copy, replay of
an operation log) are batch DataFrame-to-DataFrame operations whose result is written to a
new location, so the input table is never modified.

Skew: one row may hold a large share of all versions. Visible versions are found with a
map-side partial aggregate (`max(struct(ts, value))`) rather than a window, joins are on
coordinate plus `ts` where possible, and the operation-log replay splits every coordinate
into time buckets so that no single coordinate has to be processed by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.sources.sinks import check_output_is_not_input, written

COORDINATE = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"

# Largest BIGINT: the bound of a delete that removes every version.
MAX_TS = 9223372036854775807

# Width, in milliseconds of `ts`, of the time buckets used by `apply_ops` (one hour).
DEFAULT_BUCKET_MS = 3_600_000


def versions(cells: DataFrame) -> DataFrame:
    """Every stored version once: exact repeated rows collapse into one."""
    return cells.select(*CELL_COLUMNS).distinct()


def latest_cells(cells: DataFrame) -> DataFrame:
    """The visible version of each coordinate (greatest `ts`)."""
    newest = F.max(F.struct("ts", "value")).alias("_v")
    return cells.groupBy(*COORDINATE).agg(newest).select(*COORDINATE, "_v.ts", "_v.value")


def select_columns(cells: DataFrame, columns: list[tuple[str, str | None]]) -> DataFrame:
    """Cells of the given (family, qualifier) columns; a qualifier of None selects the family."""
    cond = F.lit(False)
    for family, qualifier in columns:
        c = F.col("family") == F.lit(family)
        if qualifier is not None:
            c = c & (F.col("qualifier") == F.lit(qualifier))
        cond = cond | c
    return cells.where(cond)


def range_scan(
    cells: DataFrame,
    start: str | None = None,
    stop: str | None = None,
    columns: list[tuple[str, str | None]] | None = None,
) -> DataFrame:
    """Visible cells of rows with `start <= row_key < stop` (None or '' means unbounded).

    The bounds (and the column selection, when given) are plain comparisons, so they reach
    the Parquet scan and skip row groups of a table stored in row-key order.
    """
    k = F.col("row_key")
    if start:
        cells = cells.where(k >= F.lit(start))
    if stop:
        cells = cells.where(k < F.lit(stop))
    if columns:
        cells = select_columns(cells, columns)
    return latest_cells(cells)


def get_cells(cells: DataFrame, requests: DataFrame | list[tuple[str, str, str | None]]) -> DataFrame:
    """Answer get requests (`op_id, row_key, family, qualifier`; null qualifier = whole family).

    `requests` may also be a list of (row_key, family, qualifier) tuples, numbered from 1.
    Cells are first narrowed to the requested (row_key, family) pairs with a semi join,
    so only requested rows are aggregated. Returns `op_id` with the matching visible cells.
    """
    if isinstance(requests, list):
        rows = [(i + 1, *r) for i, r in enumerate(requests)]
        requests = cells.sparkSession.createDataFrame(
            rows, "op_id BIGINT, row_key STRING, family STRING, qualifier STRING"
        )
    wanted = requests.select("row_key", "family")
    # Written first, so that Spark can split a row or column that very many requests ask for.
    visible = written(latest_cells(cells.join(wanted, ["row_key", "family"], "left_semi")), "requested-cells")
    by_column = requests.where(F.col("qualifier").isNotNull()).join(visible, COORDINATE)
    by_family = requests.where(F.col("qualifier").isNull()).drop("qualifier").join(visible, ["row_key", "family"])
    cols = ["op_id", *CELL_COLUMNS]
    return by_column.select(*cols).unionByName(by_family.select(*cols))


def values_before(cells: DataFrame, requests: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """`requests` (cells with further columns) with `old_ts, old_value`: what each cell's column held just before its ts.

    That is the stored version with the greatest lower ts; both are null where there is none, or
    where the request lacks a qualifier or ts. Versions and requests are put in order inside time
    buckets, and one row per bucket carries over the newest version before it, so a coordinate
    with a large share of all versions is spread over many tasks.
    """
    bucket, stored = [*COORDINATE, "b"], F.struct("ts", "value")
    versions_at = cells.select(*COORDINATE, _bucket(F.col("ts"), bucket_ms).alias("b"), "ts", stored.alias("version"))
    asked = requests.select(*COORDINATE, _bucket(F.col("ts"), bucket_ms).alias("b"), "ts", F.struct(*requests.columns).alias("request"))

    newest = versions_at.groupBy(*bucket).agg(F.max("version").alias("version"))
    marks = newest.unionByName(asked.select(*bucket).distinct(), allowMissingColumns=True).groupBy(*bucket).agg(F.max("version").alias("version"))
    earlier = Window.partitionBy(*COORDINATE).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = written(
        marks.select(*[F.col(c).alias(f"in_{c}") for c in bucket], F.max("version").over(earlier).alias("carried")).where("carried IS NOT NULL"),
        "versions-before")

    # A request stands before a version of the same ts, which is not before it.
    events = versions_at.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*bucket).orderBy("ts", F.col("version").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = events.withColumn("own", F.max("version").over(so_far)).where("request IS NOT NULL")
    same = [F.col(c) == F.col(f"in_{c}") for c in bucket]
    old = F.coalesce("own", "carried")
    return answered.join(carried, same, "left").select("request.*", old["ts"].alias("old_ts"), old["value"].alias("old_value"))


# Order of a stored version against changes: below every change, so any change wins.
_STORED = -(2**63)


def last_writes(writes: DataFrame, order: str = "_order") -> DataFrame:
    """One version per coordinate and ts: the write with the greatest `order` wins.

    A single aggregation per (coordinate, ts); exact copies and replaced versions collapse
    on the way, with a map-side partial aggregate.
    """
    last = F.max(F.struct(order, "value")).alias("_w")
    return writes.groupBy(*COORDINATE, "ts").agg(last).select(*COORDINATE, "ts", "_w.value")


def put_cells(cells: DataFrame, puts: DataFrame, order_by: str | None = "op_id", ts: int | None = None) -> DataFrame:
    """Upsert cell versions: a put replaces the stored version with its coordinate and ts.

    Puts without a `ts` column take the version `ts`. Among puts of one coordinate and ts,
    the greatest `order_by` wins (with `order_by=None`, the greatest value). Returns every
    version of the resulting table.
    """
    if "ts" not in puts.columns:
        if ts is None:
            raise ValueError("puts need a ts column or a ts argument")
        puts = puts.withColumn("ts", F.lit(ts).cast("bigint"))
    order = F.col(order_by).cast("bigint") if order_by else F.lit(0).cast("bigint")
    stored = cells.select(*CELL_COLUMNS, F.lit(_STORED).cast("bigint").alias("_order"))
    changes = puts.select(*CELL_COLUMNS, order.alias("_order"))
    return last_writes(stored.unionByName(changes))


def delete_bounds(deletes: DataFrame) -> DataFrame:
    """Per coordinate, the greatest version a batch of deletes removes (null or no ts = all)."""
    if "ts" not in deletes.columns:
        deletes = deletes.withColumn("ts", F.lit(None).cast("bigint"))
    any_all = F.count(F.when(F.col("ts").isNull(), True)) > 0
    return deletes.groupBy(*COORDINATE).agg(
        F.when(any_all, F.lit(MAX_TS)).otherwise(F.max("ts")).alias("bound")
    )


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove, per delete, every stored version of its coordinate with ts at most its ts.

    A null ts removes all versions. No marker is kept, so cells written later are not
    hidden. Returns every remaining version.
    """
    bounds = written(delete_bounds(deletes), "delete-bounds")
    v = versions(cells).alias("c")
    b = bounds.alias("d")
    cond = [F.col(f"c.{k}") == F.col(f"d.{k}") for k in COORDINATE] + [F.col("c.ts") <= F.col("d.bound")]
    return v.join(b, cond, "left_anti").select(*[F.col(f"c.{c}").alias(c) for c in CELL_COLUMNS])


def _bucket(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width)).cast("bigint")


def apply_ops(cells: DataFrame, ops: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Replay an operation log (`op_id, op, row_key, family, qualifier, ts, value`) in op_id order.

    A put stores a version, a delete removes the versions of its coordinate with ts at most
    its bound (all for a null bound) that are stored at that moment, a get changes nothing.
    Sequential replay is equivalent to: a version survives when its last write (a put, or
    the initial table as a write before every request) comes after the last delete that
    reaches its ts. "Last delete reaching ts" is a suffix maximum of delete op_ids over the
    delete bounds. It is computed per coordinate and time bucket with a running window,
    plus a carry from later buckets computed over one row per bucket. All writes and
    deletes are shuffled once, by coordinate and bucket; the window, the choice of the last
    write per version and the join with the carry reuse that partitioning. No coordinate,
    however hot, is handled by one task, and no version is paired with another bucket's
    deletes. Returns every stored version at the end.
    """
    # Inside a struct, a null qualifier equals another in joins.
    cells, ops = (df.withColumn("qualifier", F.struct("qualifier")) for df in (cells, ops))
    stored = cells.select(*COORDINATE, "ts", "value", F.lit(-1).cast("bigint").alias("op_id"))
    puts = ops.where(F.col("op") == "put").select(*COORDINATE, "ts", "value", "op_id")
    # A version without a ts stands last: only a delete of all versions reaches it.
    writes = stored.unionByName(puts).withColumn("at", F.coalesce("ts", F.lit(MAX_TS)))
    dels = ops.where(F.col("op") == "delete").select(
        *COORDINATE, F.coalesce("ts", F.lit(MAX_TS)).alias("bound"), "op_id"
    )

    # Deletes reaching a version from a later bucket: suffix max over per-bucket maxima,
    # computed on keys only (one row per coordinate and bucket).
    del_buckets = dels.groupBy(*COORDINATE, _bucket(F.col("bound"), bucket_ms).alias("b")).agg(
        F.max("op_id").alias("m")
    )
    write_buckets = writes.select(*COORDINATE, _bucket(F.col("at"), bucket_ms).alias("b")).distinct()
    marks = write_buckets.select(*COORDINATE, "b", F.lit(None).cast("bigint").alias("m")).unionByName(del_buckets)
    later = Window.partitionBy(*COORDINATE).orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        marks.groupBy(*COORDINATE, "b")
        .agg(F.max("m").alias("m"))
        .select(*COORDINATE, "b", F.max("m").over(later).alias("carry"))
    )

    # Deletes reaching a version from its own bucket: running max in descending position,
    # deletes before writes at an equal position since a bound reaches its own ts.
    events = (
        writes.select(*COORDINATE, "at", "ts", F.lit(1).alias("kind"), "op_id", "value")
        .unionByName(
            dels.select(
                *COORDINATE, F.col("bound").alias("at"), F.lit(None).cast("bigint").alias("ts"), F.lit(0).alias("kind"), "op_id",
                F.lit(None).cast("string").alias("value"),
            )
        )
        .withColumn("b", _bucket(F.col("at"), bucket_ms))
        .repartition(*COORDINATE, "b")
    )
    within = Window.partitionBy(*COORDINATE, "b").orderBy(F.col("at").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = events.withColumn("own", F.max(F.when(F.col("kind") == 0, F.col("op_id"))).over(within))
    last = (
        reached.where(F.col("kind") == 1)
        .groupBy(*COORDINATE, "b", "ts")
        .agg(F.max(F.struct("op_id", "value", "own")).alias("_w"))
        .select(*COORDINATE, "b", "ts", "_w.op_id", "_w.value", "_w.own")
    )

    decided = last.join(carry, [*COORDINATE, "b"], "left")
    last_delete = F.greatest("own", "carry")
    return decided.where(last_delete.isNull() | (F.col("op_id") > last_delete)).select(
        "row_key", "family", "qualifier.qualifier", "ts", "value")


def copy_columns(
    source: DataFrame, target: DataFrame | None, columns: list[tuple[str, str | None]]
) -> DataFrame:
    """Copy the visible cells of `columns` of every source row into `target`.

    Row key and version are kept; a copied cell replaces the target version with the same
    coordinate and ts, other target versions stay. Rows without the column contribute
    nothing. Returns every version of the merged target, or only the copied cells when
    `target` is None.
    """
    copied = latest_cells(select_columns(source, columns)).select(*CELL_COLUMNS, F.lit(1).cast("bigint").alias("_order"))
    if target is None:
        return copied.drop("_order")
    kept = target.select(*CELL_COLUMNS, F.lit(0).cast("bigint").alias("_order"))
    return last_writes(kept.unionByName(copied))


def compare_column(source: DataFrame, target: DataFrame, column: tuple[str, str]) -> DataFrame:
    """Rows whose visible cell of `column` differs between two tables.

    `row_key, status, source_ts, source_value, target_ts, target_value`, with status
    'missing' (only in the source), 'extra' (only in the target) or 'different'. Both tables
    go through one aggregation per row key, so a row with very many versions is reduced on
    every task.
    """
    cell, none = F.struct("ts", "value"), F.lit(None).cast("struct<ts: bigint, value: string>")
    sides = select_columns(source, [column]).select("row_key", cell.alias("s"), none.alias("t")).unionByName(
        select_columns(target, [column]).select("row_key", none.alias("s"), cell.alias("t")))
    visible = sides.groupBy("row_key").agg(F.max("s").alias("s"), F.max("t").alias("t"))
    status = F.when(F.col("t").isNull(), "missing").when(F.col("s").isNull(), "extra").otherwise("different")
    return visible.where(~F.col("s").eqNullSafe(F.col("t"))).select(
        "row_key", status.alias("status"), F.col("s.ts").alias("source_ts"), F.col("s.value").alias("source_value"),
        F.col("t.ts").alias("target_ts"), F.col("t.value").alias("target_value"))


def value_history(cells: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Periods in which a coordinate held one value: `valid_from, valid_to, value, versions`.

    Neighbouring versions of equal value form one period; `valid_to` is the start of the next
    one, null for the last. Versions are compared inside time buckets, and one row per bucket
    carries over what the buckets before and after hold, so a coordinate with a large share of
    all versions is spread over many tasks.
    """
    bucket = [*COORDINATE, "b"]
    v = versions(cells).withColumn("b", _bucket(F.col("ts"), bucket_ms))
    buckets = Window.partitionBy(*COORDINATE).orderBy("b")
    inside = Window.partitionBy(*bucket).orderBy("ts")

    ends = v.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("ts", "value")).alias("last"))
    ahead = ends.select(
        *bucket, F.lag("last").over(buckets).alias("before"),
        F.coalesce(F.sum("n").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skipped"),
        F.sum("n").over(Window.partitionBy(*COORDINATE)).alias("total"))
    placed = v.join(written(ahead, "versions-before"), bucket).select(
        *bucket, "ts", "value", "total", (F.col("skipped") + F.row_number().over(inside)).alias("pos"),
        F.coalesce(F.lag(F.struct("ts", "value")).over(inside), "before").alias("previous"))
    changed = F.col("previous").isNull() | ~F.col("previous.value").eqNullSafe(F.col("value"))
    starts = written(placed.where(changed).drop("previous"), "period-starts")

    firsts = starts.groupBy(*bucket).agg(F.min(F.struct("ts", "pos")).alias("first"))
    later = written(firsts.select(*bucket, F.lead("first").over(buckets).alias("later")), "periods-after")
    following = F.coalesce(F.lead(F.struct("ts", "pos")).over(inside), "later")
    return starts.join(later, bucket).withColumn("next", following).select(
        *COORDINATE, F.col("ts").alias("valid_from"), F.col("next.ts").alias("valid_to"), "value",
        (F.coalesce("next.pos", F.col("total") + 1) - F.col("pos")).alias("versions"))


def records_to_cells(records: DataFrame, key: str, columns: dict[str, tuple[str, str]], ts: int) -> DataFrame:
    """One cell of version `ts` per row key and filled column of a flat table.

    `columns` maps a column to its (family, qualifier). Where rows of one key disagree, the
    greatest value of each column stands; null keys and values give no cell.
    """
    one = records.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("row_key")).agg(
        *[F.max(name).cast("string").alias(name) for name in columns])
    held = F.array(*[
        F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), F.col(name).alias("value"))
        for name, (family, qualifier) in columns.items()])
    return one.select("row_key", F.inline(held)).where("value IS NOT NULL").select(
        *COORDINATE, F.lit(ts).cast("bigint").alias("ts"), "value")


def report_line() -> Column:
    """Printed form of a cell: family *** qualifier *** value *** ts (ts in plain decimal)."""
    return F.concat_ws(" *** ", "family", "qualifier", "value", F.col("ts").cast("string"))


def cells_to_rows(cells: DataFrame, columns: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One record per row key: `row_key, cells` mapping `family:qualifier` to the visible value.

    With `columns` (output name -> (family, qualifier)) the record is flat instead, one
    column per name, as `named_columns`.
    """
    if columns:
        return named_columns(cells, columns)
    visible = latest_cells(cells)
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return visible.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


def named_columns(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One flat record per row key with the visible value of each named (family, qualifier).

    A single aggregation per row key: each output column keeps the newest version of its
    coordinate, with a map-side partial aggregate, so a hot row is reduced on every task.
    """
    aggs = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
        aggs.append(F.max(F.when(hit, F.struct("ts", "value")))["value"].alias(name))
    return cells.groupBy("row_key").agg(*aggs)


def write_cells(cells: DataFrame, destination: str, mode: str = "errorifexists") -> None:
    """Store cells as Parquet in row-key order across files (files in name order ascend).

    Range partitioning on the full (row_key, family, qualifier, ts) key spreads a row with
    very many versions over several files while keeping the order, so row-key ranges can
    skip files and row groups.
    """
    check_output_is_not_input(cells, destination)
    ordered = cells.repartitionByRange(*COORDINATE, "ts").sortWithinPartitions(*COORDINATE, "ts")
    ordered.write.mode(mode).parquet(destination)
