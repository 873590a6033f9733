"""Run SQL in DuckDB over Parquet tables and compare its rows with a Spark DataFrame."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb


def duck_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("float", round(v, 6)) if not math.isnan(v) else ("float", "nan")
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, tables: list[str]) -> None:
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(duck_rows(sql, data_dir, tables))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
