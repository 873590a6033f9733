"""Jobs over the student cell table (`student_cells`), its operation log (`cell_ops`) and the
column-copy target (`target_cells`).

Reads return visible cells; changes write a new table (in row-key order) and leave their
input unchanged, returning what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import cells as C
from recordflow.operators.sorts import checkpoint_sorted, with_positions
from recordflow.operators.words import top_k
from recordflow.plans.common import table, table_path
from recordflow.session import new_scratch_dir

# The student's name and age columns, read by the named-row and name-copy jobs.
NAME_COLUMN = ("basicinfo", "name")
AGE_COLUMN = ("f1", "age")

# Row keys of students registered in March 2024 (start included, stop excluded).
MARCH_2024 = ("20240301", "20240401")

# Version given to cells loaded from the student warehouse table: 2025-01-01, in milliseconds.
LOAD_TS = 1735689600000

STUDENT_CELLS_LOAD_SQL = f"""
WITH s AS (SELECT CAST(id AS VARCHAR) AS row_key, max(name) AS name, CAST(max(age) AS VARCHAR) AS age
           FROM student WHERE id IS NOT NULL GROUP BY id)
SELECT row_key, 'basicinfo' AS family, 'name' AS qualifier, {LOAD_TS} AS ts, name AS value FROM s WHERE name IS NOT NULL
UNION ALL SELECT row_key, 'f1', 'age', {LOAD_TS}, age FROM s WHERE age IS NOT NULL
"""

CELLS_COPY_CHECK_SQL = """
WITH s AS (SELECT row_key, max(ts) AS ts, arg_max(value, ts) AS value FROM student_cells
           WHERE family = 'basicinfo' AND qualifier = 'name' GROUP BY row_key),
t AS (SELECT row_key, max(ts) AS ts, arg_max(value, ts) AS value FROM target_cells
      WHERE family = 'basicinfo' AND qualifier = 'name' GROUP BY row_key)
SELECT coalesce(s.row_key, t.row_key) AS row_key,
       CASE WHEN t.row_key IS NULL THEN 'missing' WHEN s.row_key IS NULL THEN 'extra' ELSE 'different' END AS status,
       s.ts AS source_ts, s.value AS source_value, t.ts AS target_ts, t.value AS target_value
FROM s FULL JOIN t ON s.row_key = t.row_key
WHERE s.ts IS DISTINCT FROM t.ts OR s.value IS DISTINCT FROM t.value
"""

CELLS_VALUE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM student_cells),
c AS (SELECT *, CASE WHEN lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts) = value
                THEN 0 ELSE 1 END AS change FROM v),
p AS (SELECT *, sum(change) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts) AS period FROM c)
SELECT row_key, family, qualifier, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY row_key, family, qualifier ORDER BY period) AS valid_to,
       any_value(value) AS value, count(*) AS versions
FROM p GROUP BY row_key, family, qualifier, period
"""

CELLS_VALUE_AS_OF_SQL = """
WITH p AS (SELECT * FROM cell_ops WHERE op = 'put'),
o AS (SELECT p.op_id, max(c.ts) AS old_ts, arg_max(c.value, c.ts) AS old_value
      FROM p JOIN student_cells c ON c.row_key = p.row_key AND c.family = p.family AND c.qualifier = p.qualifier AND c.ts < p.ts
      GROUP BY p.op_id)
SELECT op_id, row_key, family, qualifier, ts, value, old_ts, old_value FROM p LEFT JOIN o USING (op_id)
"""

VISIBLE_SQL = """
cell_versions AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM student_cells),
visible AS (
  SELECT row_key, family, qualifier, ts, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1)
"""

CELLS_SCAN_REPORT_SQL = f"""
WITH {VISIBLE_SQL}
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS pos, row_key, family, qualifier, ts, value,
       family || ' *** ' || qualifier || ' *** ' || value || ' *** ' || CAST(ts AS VARCHAR) AS line
FROM visible
"""

CELLS_RANGE_SCAN_SQL = f"""
WITH {VISIBLE_SQL}
SELECT * FROM visible WHERE row_key >= '{MARCH_2024[0]}' AND row_key < '{MARCH_2024[1]}'
"""

CELLS_RANGE_SCAN_COLUMNS_SQL = f"""
WITH {VISIBLE_SQL}
SELECT * FROM visible WHERE row_key >= '{MARCH_2024[0]}' AND row_key < '{MARCH_2024[1]}'
  AND (family, qualifier) IN (('basicinfo', 'name'), ('f1', 'age'))
"""

CELLS_BULK_GET_SQL = f"""
WITH {VISIBLE_SQL}
SELECT g.op_id, v.row_key, v.family, v.qualifier, v.ts, v.value
FROM cell_ops g JOIN visible v
  ON g.row_key = v.row_key AND g.family = v.family AND (g.qualifier IS NULL OR g.qualifier = v.qualifier)
WHERE g.op = 'get'
"""

CELLS_BULK_PUT_SQL = f"""
WITH {VISIBLE_SQL},
puts AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, op_id) AS value
  FROM cell_ops WHERE op = 'put' GROUP BY row_key, family, qualifier, ts)
SELECT * FROM cell_versions c
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.row_key = c.row_key AND p.family = c.family
                  AND p.qualifier = c.qualifier AND p.ts = c.ts)
UNION ALL SELECT * FROM puts
"""

CELLS_BULK_DELETE_SQL = f"""
WITH {VISIBLE_SQL}
SELECT * FROM cell_versions c
WHERE NOT EXISTS (SELECT 1 FROM cell_ops d WHERE d.op = 'delete' AND d.row_key = c.row_key
                  AND d.family = c.family AND d.qualifier = c.qualifier AND (d.ts IS NULL OR c.ts <= d.ts))
"""

CELLS_APPLY_OPS_SQL = f"""
WITH {VISIBLE_SQL},
writes AS (
  SELECT row_key, family, qualifier, ts, arg_max(value, op_id) AS value, max(op_id) AS put_op
  FROM (SELECT *, CAST(-1 AS BIGINT) AS op_id FROM cell_versions
        UNION ALL
        SELECT row_key, family, qualifier, ts, value, op_id FROM cell_ops WHERE op = 'put')
  GROUP BY row_key, family, qualifier, ts)
SELECT row_key, family, qualifier, ts, value FROM writes w
WHERE w.put_op > coalesce((
  SELECT max(d.op_id) FROM cell_ops d
  WHERE d.op = 'delete' AND d.row_key = w.row_key AND d.family = w.family AND d.qualifier = w.qualifier
    AND (d.ts IS NULL OR d.ts >= w.ts)), -2)
"""

CELLS_TO_ROWS_SQL = f"""
WITH {VISIBLE_SQL}
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value))) AS cells
FROM visible GROUP BY row_key
"""

CELLS_TO_NAMED_ROWS_SQL = f"""
WITH {VISIBLE_SQL}
SELECT row_key,
       max(value) FILTER (WHERE family = '{NAME_COLUMN[0]}' AND qualifier = '{NAME_COLUMN[1]}') AS name,
       max(value) FILTER (WHERE family = '{AGE_COLUMN[0]}' AND qualifier = '{AGE_COLUMN[1]}') AS age
FROM visible GROUP BY row_key
"""

CELLS_COMPACTION_SQL = f"WITH {VISIBLE_SQL} SELECT * FROM visible"

CELLS_COLUMN_CENSUS_SQL = """
WITH v AS (SELECT DISTINCT family, qualifier, row_key, ts FROM student_cells)
SELECT family, qualifier, count(DISTINCT row_key) AS rows, count(*) AS versions FROM v GROUP BY family, qualifier
"""

CELLS_ROWS_PER_DAY_SQL = """
SELECT substr(row_key, 1, 8) AS day, count(DISTINCT row_key) AS rows FROM student_cells GROUP BY 1
"""

CELLS_ROWS_WITHOUT_NAME_SQL = f"""
WITH v AS (SELECT DISTINCT row_key, family, qualifier, ts FROM student_cells)
SELECT row_key, count(*) AS cells FROM v GROUP BY row_key
HAVING NOT bool_or(family = '{NAME_COLUMN[0]}' AND qualifier = '{NAME_COLUMN[1]}')
"""

CELLS_HOT_ROWS_SQL = """
WITH v AS (SELECT DISTINCT row_key, family, qualifier, ts FROM student_cells),
per_row AS (SELECT row_key, count(*) AS versions, count(DISTINCT (family, qualifier)) AS columns
            FROM v GROUP BY row_key)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, row_key) AS INTEGER) AS rank, row_key, versions, columns
FROM per_row ORDER BY versions DESC, row_key LIMIT 100
"""

CELLS_COPY_NAME_SQL = f"""
WITH {VISIBLE_SQL},
copied AS (SELECT * FROM visible WHERE family = '{NAME_COLUMN[0]}' AND qualifier = '{NAME_COLUMN[1]}'),
target AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM target_cells)
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM copied c WHERE c.row_key = t.row_key AND c.family = t.family
                  AND c.qualifier = t.qualifier AND c.ts = t.ts)
UNION ALL SELECT * FROM copied
"""


def _stored(spark: SparkSession, cells: DataFrame, destination: str) -> DataFrame:
    C.write_cells(cells, destination)
    return spark.read.parquet(destination).select(*C.CELL_COLUMNS)


def _ops(spark: SparkSession, location: str, op: str) -> DataFrame:
    return spark.read.parquet(location).where(F.col("op") == op)


# Jobs over storage locations.


def compact_cells(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Write only the visible version of each coordinate, in row-key order; return it."""
    return _stored(spark, C.latest_cells(spark.read.parquet(source)), destination)


def put_cells_job(spark: SparkSession, cells: str, ops: str, destination: str) -> DataFrame:
    """Apply every put of the operation log as one batch upsert; write and return all versions."""
    return _stored(spark, C.put_cells(spark.read.parquet(cells), _ops(spark, ops, "put")), destination)


def delete_cells_job(spark: SparkSession, cells: str, ops: str, destination: str) -> DataFrame:
    """Apply every delete of the operation log as one batch; write and return the remaining versions."""
    return _stored(spark, C.delete_cells(spark.read.parquet(cells), _ops(spark, ops, "delete")), destination)


def apply_ops_job(spark: SparkSession, cells: str, ops: str, destination: str) -> DataFrame:
    """Replay the whole operation log in op_id order; write and return the final versions."""
    return _stored(spark, C.apply_ops(spark.read.parquet(cells), spark.read.parquet(ops)), destination)


def copy_columns_job(
    spark: SparkSession, source: str, target: str, columns: list[tuple[str, str | None]], destination: str
) -> DataFrame:
    """Copy the visible `columns` of every source row into the target; write the merged target."""
    merged = C.copy_columns(spark.read.parquet(source), spark.read.parquet(target), columns)
    return _stored(spark, merged, destination)


# Queries over a data folder.


def _student(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "student_cells")


def cells_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible cell in scan order with its position and printed report line."""
    visible = C.latest_cells(_student(spark, data_dir))
    staged = checkpoint_sorted(visible.orderBy(*C.COORDINATE))
    return with_positions(staged).select("pos", *C.CELL_COLUMNS, C.report_line().alias("line"))


def cells_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible cells of the students registered in March 2024."""
    return C.range_scan(_student(spark, data_dir), *MARCH_2024)


def cells_range_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible names and ages of the students registered in March 2024."""
    return C.range_scan(_student(spark, data_dir), *MARCH_2024, columns=[("basicinfo", "name"), ("f1", "age")])


def cells_bulk_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every get request of the log answered with the visible cells it names."""
    gets = _ops(spark, table_path(data_dir, "cell_ops"), "get").select("op_id", "row_key", "family", "qualifier")
    return C.get_cells(_student(spark, data_dir), gets)


def cells_bulk_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """All puts of the log applied as one batch; every resulting version."""
    return put_cells_job(
        spark, table_path(data_dir, "student_cells"), table_path(data_dir, "cell_ops"), new_scratch_dir(spark, "cells-put")
    )


def cells_bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deletes of the log applied as one batch; every remaining version."""
    return delete_cells_job(
        spark, table_path(data_dir, "student_cells"), table_path(data_dir, "cell_ops"),
        new_scratch_dir(spark, "cells-delete"),
    )


def cells_apply_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log replayed in arrival order; every final version."""
    return apply_ops_job(
        spark, table_path(data_dir, "student_cells"), table_path(data_dir, "cell_ops"),
        new_scratch_dir(spark, "cells-replay"),
    )


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as a map from column name to visible value."""
    return C.cells_to_rows(_student(spark, data_dir))


def cells_to_named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as a flat record of its name and age."""
    return C.named_columns(_student(spark, data_dir), {"name": NAME_COLUMN, "age": AGE_COLUMN})


def cells_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table rewritten with only visible versions, in row-key order."""
    return compact_cells(spark, table_path(data_dir, "student_cells"), new_scratch_dir(spark, "cells-compacted"))


def cells_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column name: rows carrying it and versions stored."""
    v = _student(spark, data_dir).select("family", "qualifier", "row_key", "ts").distinct()
    per_row = v.groupBy("family", "qualifier", "row_key").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("bigint").alias("versions")
    )


def cells_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows per registration date (first eight characters of the row key)."""
    keys = _student(spark, data_dir).select("row_key").distinct()
    return keys.groupBy(F.substring("row_key", 1, 8).alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def cells_rows_without_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no basicinfo:name column, with their number of stored versions."""
    v = _student(spark, data_dir).select("row_key", "family", "qualifier", "ts").distinct()
    is_name = (F.col("family") == NAME_COLUMN[0]) & (F.col("qualifier") == NAME_COLUMN[1])
    per_row = v.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("cells"), F.max(is_name.cast("int")).alias("_has_name")
    )
    return per_row.where(F.col("_has_name") == 0).select("row_key", "cells")


def cells_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred rows storing the most cell versions, with their number of columns.

    Rows that hold a large share of all versions concentrate reads and writes on one
    place of a row-key ordered table; this report finds them. `rank, row_key, versions,
    columns`, ordered by versions descending, then row key.
    """
    v = _student(spark, data_dir).select("row_key", "family", "qualifier", "ts").distinct()
    per_column = v.groupBy("row_key", "family", "qualifier").agg(F.count(F.lit(1)).alias("n"))
    per_row = per_column.groupBy("row_key").agg(
        F.sum("n").cast("bigint").alias("versions"), F.count(F.lit(1)).alias("columns")
    )
    return top_k(per_row, 100, [F.col("versions").desc(), F.col("row_key").asc()])


def cells_copy_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible basicinfo:name of every student row merged into the target table."""
    return copy_columns_job(
        spark, table_path(data_dir, "student_cells"), table_path(data_dir, "target_cells"), [NAME_COLUMN],
        new_scratch_dir(spark, "cells-copy"),
    )


def student_cells_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student warehouse table stored as cells: a name and an age per student id."""
    loaded = C.records_to_cells(table(spark, data_dir, "student"), "id", {"name": NAME_COLUMN, "age": AGE_COLUMN}, LOAD_TS)
    return _stored(spark, loaded, new_scratch_dir(spark, "student-cells"))


def cells_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose visible name differs between the student table and the copy's target."""
    return C.compare_column(_student(spark, data_dir), table(spark, data_dir, "target_cells"), NAME_COLUMN)


def cells_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value every column of every student row held from when until when."""
    return C.value_history(_student(spark, data_dir))


def cells_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every put request with the value that its column held just before the put's version."""
    puts = _ops(spark, table_path(data_dir, "cell_ops"), "put").select("op_id", *C.CELL_COLUMNS)
    return C.values_before(_student(spark, data_dir), puts)
