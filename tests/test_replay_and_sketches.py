"""Operation-log replay against a one-at-a-time replay, and approximate summaries against
exact answers computed from the same rows."""

from __future__ import annotations

import random

import duckdb
import pytest

from recordflow.operators import cells as C
from recordflow.operators.sorts import with_positions, checkpoint_sorted
from recordflow.plans import text_jobs

OPS_SCHEMA = "op_id BIGINT, op STRING, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"


def replay(cells, ops):
    """Apply requests one at a time to a dict of stored versions."""
    store = {(r[0], r[1], r[2], r[3]): r[4] for r in cells}
    for op_id, op, row, fam, qual, ts, value in sorted(ops):
        if op == "put":
            store[(row, fam, qual, ts)] = value
        elif op == "delete":
            for key in [k for k in store if k[:3] == (row, fam, qual) and (ts is None or k[3] <= ts)]:
                del store[key]
    return sorted((*k, v) for k, v in store.items())


def random_log(seed: int):
    rng = random.Random(seed)
    coords = [("hot", "f1", "visits")] * 6 + [("r1", "f1", "age"), ("r2", "basicinfo", "name"), ("r3", "f1", "sex")]
    cells = []
    for _ in range(60):
        row, fam, qual = rng.choice(coords)
        ts = rng.randrange(0, 200)
        cells.append((row, fam, qual, ts, f"v{ts}"))
    cells += cells[:5]  # exact repeats
    ops = []
    for op_id in range(1, 120):
        row, fam, qual = rng.choice(coords)
        kind = rng.choice(["put", "put", "delete", "get"])
        if kind == "put":
            ts = rng.randrange(0, 220)
            ops.append((op_id, "put", row, fam, qual, ts, f"p{op_id}"))
        elif kind == "delete":
            ts = None if rng.random() < 0.2 else rng.randrange(0, 220)
            ops.append((op_id, "delete", row, fam, qual, ts, None))
        else:
            ops.append((op_id, "get", row, fam, None, None, None))
    return cells, ops


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
@pytest.mark.parametrize("bucket_ms", [7, 50, 1_000_000])
def test_apply_ops_equals_one_at_a_time_replay(spark, seed, bucket_ms):
    cells, ops = random_log(seed)
    got = C.apply_ops(spark.createDataFrame(cells, C.CELL_SCHEMA), spark.createDataFrame(ops, OPS_SCHEMA), bucket_ms)
    assert sorted(tuple(r) for r in got.collect()) == replay(cells, ops)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_batch_put_and_delete_equal_replays_of_only_puts_or_deletes(spark, seed):
    cells, ops = random_log(seed)
    stored = spark.createDataFrame(cells, C.CELL_SCHEMA)
    log = spark.createDataFrame(ops, OPS_SCHEMA)
    puts = [o for o in ops if o[1] == "put"]
    deletes = [o for o in ops if o[1] == "delete"]
    got_put = sorted(tuple(r) for r in C.put_cells(stored, log.where("op = 'put'")).collect())
    assert got_put == replay(cells, puts)
    got_delete = sorted(tuple(r) for r in C.delete_cells(stored, log.where("op = 'delete'")).collect())
    assert got_delete == replay(cells, deletes)


def test_positions_follow_the_order_across_partitions(spark):
    df = spark.range(0, 5000).selectExpr("CAST(id % 97 AS INT) AS v", "id")
    staged = checkpoint_sorted(df.repartition(7).orderBy("v", "id"))
    rows = with_positions(staged).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 5001))
    assert [(r["v"], r["id"]) for r in rows] == sorted((r["v"], r["id"]) for r in rows)


def _exact_word_counts(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{data_dir}/text_lines.parquet')")
    return dict(con.sql(text_jobs.WORD_COUNT_SQL).fetchall())


def test_approx_distinct_words_within_two_percent(spark, tables):
    exact = _exact_word_counts(tables)
    row = text_jobs.approx_distinct_words(spark, tables).first()
    assert abs(row["distinct_words"] - len(exact)) <= 0.02 * len(exact)
    assert row["tokens"] == sum(exact.values())


def test_frequent_words_meet_the_support_bounds(spark, tables):
    exact = _exact_word_counts(tables)
    n = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in text_jobs.approx_frequent_words(spark, tables).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0009 * n and abs(got[w] - exact[w]) <= 0.01 * exact[w] for w in got)


def _ranks_ok(values, answers, tolerance):
    values = sorted(values)
    n = len(values)
    for p, v in answers:
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= tolerance * n, (p, v)


def test_approx_distinct_addresses_per_day(spark, tables):
    from recordflow.plans import log_jobs

    con = duckdb.connect()
    con.execute(f"CREATE VIEW access_log AS SELECT * FROM read_parquet('{tables}/access_log.parquet')")
    exact = {d: (n, a) for d, n, a in con.sql(
        f"WITH {log_jobs.NORMALIZED_SQL} SELECT substr(time_norm, 1, 10), count(*), count(DISTINCT remote_addr) "
        "FROM normalized WHERE time_norm IS NOT NULL GROUP BY 1").fetchall()}
    got = {r["day"]: (r["requests"], r["addrs"]) for r in log_jobs.approx_distinct_addrs_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (n, addrs) in got.items():
        assert n == exact[day][0] and abs(addrs - exact[day][1]) <= 0.02 * exact[day][1]
