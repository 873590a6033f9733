"""Typed records from space-delimited lines, with quarantine of lines that do not parse.

A record kind names its fields by position and the number of fields it accepts. Parsing
adds the typed columns and a `valid` flag in one projection; valid rows and rejected lines
are two filters of the same plan, so invalid lines can be set aside with a count instead
of failing the job. Strict mode turns the first invalid line into a job failure.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.fields import field, fields, int32_or_null, int64_or_null, INTEGER_PATTERN


@dataclass(frozen=True)
class RecordKind:
    """Fields by position as (name, type) with type one of string, int32 or int64.

    A line belongs to the kind when its field count lies in [min_fields, max_fields]
    (no upper bound when max_fields is None) and every numeric field parses.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    min_fields: int
    max_fields: int | None = None


CUSTOMER = RecordKind(
    "customer",
    (("cust_id", "int64"), ("name", "string"), ("address", "string"), ("phone", "string")),
    min_fields=4,
)
ORDER = RecordKind("order", (("order_id", "int64"), ("cust_id", "int64"), ("amount", "string")), min_fields=3)
DATED_ORDER = RecordKind("dated order", (*ORDER.columns, ("order_date", "string")), min_fields=3)
CITY = RecordKind("city", (("city_id", "int64"), ("city_name", "string")), min_fields=2, max_fields=2)
USER = RecordKind(
    "user", (("user_id", "string"), ("user_name", "string"), ("city_id", "int64")), min_fields=3, max_fields=3
)
PAIR = RecordKind("pair", (("key", "string"), ("value", "int32")), min_fields=2, max_fields=2)

_PARSERS = {"string": lambda c: c, "int32": int32_or_null, "int64": int64_or_null}


def _width_ok(n: Column, kind: RecordKind) -> Column:
    ok = n >= F.lit(kind.min_fields)
    if kind.max_fields is not None:
        ok = ok & (n <= F.lit(kind.max_fields))
    return ok


def _checks(parts: Column, kind: RecordKind) -> Column:
    """Whether a field array has an accepted width and every numeric field parses."""
    ok = _width_ok(F.size(parts), kind)
    for i, (_, t) in enumerate(kind.columns):
        if t != "string":
            ok = ok & _PARSERS[t](field(parts, i)).isNotNull()
    return ok


def parse_records(lines: DataFrame, kind: RecordKind, line: str = "line") -> DataFrame:
    """All columns of `lines`, the typed fields of `kind`, `fits` (field count accepted) and `valid`.

    `valid` binds the split line once inside a lambda: Catalyst moves filters on it into
    the scan stage, where each reference to the fields would otherwise split the line again.
    """
    parts = fields(line)
    typed = [_PARSERS[t](field(parts, i)).alias(name) for i, (name, t) in enumerate(kind.columns)]
    fits = _width_ok(F.size(parts), kind)
    valid = F.exists(F.array(parts), lambda p: _checks(p, kind))
    return lines.select(*lines.columns, *typed, fits.alias("fits"), valid.alias("valid"))


def valid_records(lines: DataFrame, kind: RecordKind, keep: tuple[str, ...] = ("line_id",), on_error: str = "drop") -> DataFrame:
    """Rows of the lines that form valid `kind` records: `keep` columns, then the fields.

    `on_error="fail"` fails the job on the first line that is not a valid record.
    `on_error="fail_fitting"` fails only on lines of an accepted field count whose numbers
    do not parse, and drops the others.
    """
    parsed = parse_records(lines, kind)
    names = [n for n, _ in kind.columns]
    if on_error == "drop":
        kept = parsed.where("valid")
    elif on_error in ("fail", "fail_fitting"):
        bad = ~F.col("valid") if on_error == "fail" else (F.col("fits") & ~F.col("valid"))
        message = F.concat(F.lit(f"malformed {kind.name} line "), F.col("line_id").cast("string"), F.lit(": "), F.col("line"))
        # The check sits in a filter so that it can never be pruned away with an unused column.
        kept = parsed.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).where("valid")
    else:
        raise ValueError("on_error must be 'drop', 'fail' or 'fail_fitting'")
    return kept.select(*keep, *names)


def rejected_lines(lines: DataFrame, kind: RecordKind, only_fitting: bool = False) -> DataFrame:
    """Lines that are not valid `kind` records, as stored: `line_id, path, line`.

    With `only_fitting`, only lines of an accepted field count are listed (lines of other
    widths are dropped silently by the jobs that use this kind).
    """
    parsed = parse_records(lines, kind)
    cond = ~F.col("valid")
    if only_fitting:
        cond = cond & F.col("fits")
    return parsed.where(cond).select("line_id", "path", "line")


def is_record(kinds: list[RecordKind], line: str = "line") -> Column:
    """Whether a line is a valid record of any of the `kinds`."""
    return F.exists(F.array(fields(line)), lambda parts: reduce(or_, [_checks(parts, kind) for kind in kinds]))


def require_records(lines: DataFrame, kind: RecordKind, only_fitting: bool = False) -> None:
    """Raise ValueError naming the first line, by line_id, that is not a valid `kind` record.

    With `only_fitting`, lines of other field counts are no errors.
    """
    bad = rejected_lines(lines, kind, only_fitting).agg(F.min(F.struct("line_id", "line")).alias("first")).first()["first"]
    if bad:
        raise ValueError(f"malformed {kind.name} line {bad['line_id']}: {bad['line']}")


def filter_field_count(lines: DataFrame, n: int, line: str = "line") -> DataFrame:
    """Lines with exactly `n` space-separated fields; others are dropped silently."""
    return lines.where(F.size(fields(line)) == F.lit(n))


def route_records(lines: DataFrame, kinds: list[RecordKind], keep: tuple[str, ...] = ("line_id",)) -> dict[str, DataFrame]:
    """Valid records of each kind, routed out of one mixed input by field count.

    Kinds must accept disjoint field counts, since a line is routed by its width alone.
    Returns a DataFrame per kind name; lines of no kind are dropped.
    """
    widths = []
    for kind in kinds:
        if kind.max_fields is None:
            raise ValueError(f"kind {kind.name} needs a fixed width to be routed")
        widths.append(set(range(kind.min_fields, kind.max_fields + 1)))
    for i in range(len(widths)):
        for j in range(i + 1, len(widths)):
            if widths[i] & widths[j]:
                raise ValueError(f"kinds {kinds[i].name} and {kinds[j].name} accept the same field count")
    return {kind.name: valid_records(lines, kind, keep=keep) for kind in kinds}


def parse_number_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines with `value INT` when the whole line is a signed 32-bit integer, else null."""
    return lines.select("*", int32_or_null(line).alias("value"))


def valid_numbers(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """`keep` columns and `value` of the lines that are exactly one 32-bit integer."""
    return parse_number_lines(lines).where(F.col("value").isNotNull()).select(*keep, "value")


def rejected_number_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one 32-bit integer: `line_id, path, line`."""
    return parse_number_lines(lines).where(F.col("value").isNull()).select("line_id", "path", "line")


def is_integer_text(c: Column) -> Column:
    """True where the text is an optional sign followed by ASCII digits (any length)."""
    return c.rlike(INTEGER_PATTERN)
