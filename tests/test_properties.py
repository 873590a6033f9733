"""Random inputs checked against plain Python statements of the parsing rules.

Each property draws a batch of values and checks them in one Spark job.
"""

from __future__ import annotations

import calendar
import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.functions import fields, int32_or_null, int64_or_null, money_or_null, tokens

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Characters that matter to the rules: spaces, tabs, no-break spaces, signs, digits, letters.
LINE_CHARS = st.sampled_from([" ", " ", " ", "\t", " ", "a", "B", "é", ",", "-", "+", "0", "7", "9"])
lines = st.lists(st.text(LINE_CHARS, max_size=12), min_size=1, max_size=60)


def python_tokens(line: str) -> list[str]:
    stripped = line.rstrip(" ")
    if line != "" and stripped == "":
        return []
    return stripped.split(" ")


def python_int(text: str | None, bits: int):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


@SETTINGS
@given(lines)
def test_tokens_and_fields_follow_the_split_rule(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i INT, line STRING")
    got = df.select("i", tokens("line").alias("t"), fields("line").alias("f")).orderBy("i").collect()
    assert [r["t"] for r in got] == [python_tokens(x) for x in batch]
    assert [r["f"] for r in got] == [x.rstrip(" ").split(" ") for x in batch]


NUMBER_TEXT = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers(min_value=-(2**40), max_value=2**40).map(lambda n: ("+" if n >= 0 else "") + str(n)),
    st.integers(min_value=0, max_value=10**6).map(lambda n: "000" + str(n)),
    st.text(st.sampled_from(list("0123456789+- .,e\t")), max_size=12),
)


@SETTINGS
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=80))
def test_integer_parsing_is_strict(spark, batch):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i INT, s STRING")
    got = df.select("i", int32_or_null("s").alias("a"), int64_or_null("s").alias("b")).orderBy("i").collect()
    assert [r["a"] for r in got] == [python_int(x, 32) for x in batch]
    assert [r["b"] for r in got] == [python_int(x, 64) for x in batch]


MONEY_TEXT = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False).map(str),
    st.text(st.sampled_from(list("0123456789-.N/A ")), max_size=8),
)


@SETTINGS
@given(st.lists(MONEY_TEXT, min_size=1, max_size=60))
def test_money_parsing(spark, batch):
    from decimal import Decimal

    df = spark.createDataFrame([(i, x) for i, x in enumerate(batch)], "i INT, s STRING")
    got = [r["m"] for r in df.select("i", money_or_null("s").alias("m")).orderBy("i").collect()]
    want = [Decimal(x) if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", x) else None for x in batch]
    assert got == want


MONTH_NAMES = [m for i in range(1, 13) for m in (calendar.month_abbr[i], calendar.month_name[i])]


def python_log_time(text: str | None):
    if text is None:
        return None
    m = re.match(r"[ \t]*([0-9]{1,2})/([A-Za-z]+)/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?![0-9])",
                 text.replace('"', ""))
    if not m:
        return None
    names = {n.lower(): i for i in range(1, 13) for n in (calendar.month_abbr[i], calendar.month_name[i])}
    month = names.get(m.group(2).lower())
    year = int(m.group(3))
    if month is None or year < 1:
        return None
    day, hour, minute, second = (int(m.group(k)) for k in (1, 4, 5, 6))
    t = datetime(year, month, 1) + timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second)
    return f"{t.year:04d}-{t.month:02d}-{t.day:02d} {t.hour:02d}:{t.minute:02d}:{t.second:02d}"


LOG_TIME = st.builds(
    lambda lead, d, mon, y, h, mi, s, tail, quote: f'{quote}{lead}{d}/{mon}/{y}:{h}:{mi}:{s}{tail}{quote}',
    st.sampled_from(["", " ", "\t ", "["]),
    st.integers(0, 99).map(str) | st.sampled_from(["01", "7", "123"]),
    st.sampled_from(MONTH_NAMES + ["SEP", "sept", "Marc", "jan"]),
    st.integers(1000, 9999).map(str) | st.sampled_from(["24", "02024"]),
    st.integers(0, 99).map(str),
    st.integers(0, 99).map(str),
    st.integers(0, 99).map(str) | st.sampled_from(["07", "1x", "123"]),
    st.sampled_from(["", " +0800", "]", "Z", "5"]),
    st.sampled_from(["", '"']),
)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 100)), min_size=1, max_size=40),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 100), st.text("ab", max_size=2)), max_size=20),
)
def test_lookup_join_never_adds_fact_rows(spark, facts, dims):
    from recordflow.operators.joins import lookup_join, one_row_per_key

    fact = spark.createDataFrame(facts, "k INT, v INT")
    dim = one_row_per_key(spark.createDataFrame(dims, "k INT, seq INT, name STRING"), ["k"], ["seq"])
    assert lookup_join(fact, dim.drop("seq"), ["k"], how="left").count() == len(facts)
    assert lookup_join(fact, dim.drop("seq"), ["k"]).count() == sum(1 for k, _ in facts if k in {d[0] for d in dims})


CELL = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["f"]), st.sampled_from(["a", "b"]),
                 st.integers(0, 20), st.sampled_from(["x", "y", ""]))


@SETTINGS
@given(st.lists(CELL, max_size=30), st.lists(CELL, min_size=1, max_size=5), st.integers(0, 20))
def test_put_then_get_returns_the_put_and_deletes_uncover_nothing(spark, stored, puts, bound):
    from recordflow.operators import cells as C

    # Copies must agree: keep one value per coordinate and version, as the tables promise.
    stored = list({c[:4]: c for c in stored}.values())
    table = spark.createDataFrame(stored, C.CELL_SCHEMA)
    newest = [(r, f, q, 100 + i, v) for i, (r, f, q, _, v) in enumerate(puts)]
    put = spark.createDataFrame([(i, *c) for i, c in enumerate(newest)], "op_id BIGINT, " + C.CELL_SCHEMA)
    visible = {(r["row_key"], r["family"], r["qualifier"]): (r["ts"], r["value"])
               for r in C.latest_cells(C.put_cells(table, put)).collect()}
    last = {}
    for r, f, q, ts, v in newest:
        last[(r, f, q)] = (ts, v)
    for coordinate, version in last.items():
        assert visible[coordinate] == version
    deletes = spark.createDataFrame([(r, f, q, bound) for r, f, q, _, _ in stored],
                                    "row_key STRING, family STRING, qualifier STRING, ts BIGINT")
    left = C.delete_cells(table, deletes).collect()
    assert all(r["ts"] > bound for r in left)
    assert len(left) == sum(1 for c in stored if c[3] > bound)
