"""How many lines of each loaded record file are valid, and how many were rejected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.fields import int32_or_null
from recordflow.operators import records as R
from recordflow.plans.common import line_table

# What makes a line of each table valid; an integer file holds one number per line.
RECORDS = {
    "buyer_lines": [R.CUSTOMER],
    "purchase_lines": [R.ORDER],
    "dated_purchase_lines": [R.DATED_ORDER],
    "roster_lines": [R.CITY, R.USER],
    "pair_lines": [R.PAIR],
    "number_lines": None,
}

_VALID = {
    "buyer_lines": "len(f) >= 4 AND a IS NOT NULL",
    "purchase_lines": "len(f) >= 3 AND a IS NOT NULL AND b IS NOT NULL",
    "dated_purchase_lines": "len(f) >= 3 AND a IS NOT NULL AND b IS NOT NULL",
    "roster_lines": "(len(f) = 2 AND a IS NOT NULL) OR (len(f) = 3 AND c IS NOT NULL)",
    "pair_lines": "len(f) = 2 AND b BETWEEN -2147483648 AND 2147483647",
    "number_lines": "regexp_full_match(line, '[+-]?[0-9]+') AND a BETWEEN -2147483648 AND 2147483647",
}

RECORD_LOAD_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS source, path, count(*) AS lines, count(*) FILTER (WHERE coalesce({valid}, false)) AS valid,
       count(*) FILTER (WHERE NOT coalesce({valid}, false)) AS rejected
FROM (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS a,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS b,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS c
      FROM (SELECT path, line, string_split(rtrim(line, ' '), ' ') AS f FROM {name}))
GROUP BY path""" for name, valid in _VALID.items())


def load_counts(lines: DataFrame, kinds: list[R.RecordKind] | None) -> DataFrame:
    """Per path, the number of lines, valid lines and rejected lines of a line table."""
    valid = R.is_record(kinds) if kinds else int32_or_null("line").isNotNull()
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("rejected"))


def record_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid lines and rejected lines of every record file."""
    reports = [
        load_counts(line_table(spark, data_dir, name), kinds).select(F.lit(name).alias("source"), "*")
        for name, kinds in RECORDS.items()
    ]
    return reduce(DataFrame.unionByName, reports)
