"""Splitting lines into fields and tokens, and strict parsing of numeric fields.

The rules follow plain Java-style `line.split(" ")`: trailing U+0020 spaces are dropped,
then the line is cut at every single U+0020, so leading or doubled spaces give empty
fields. Tabs and U+00A0 are ordinary characters. Numbers are parsed strictly: a field is
an integer only when it is an optional sign followed by ASCII digits and fits the type;
`try_cast` alone would also accept surrounding whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns. \A and \z anchor the entire value (Java's $ would allow a final
# line terminator).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
MONEY_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: str | Column) -> Column:
    """Array of the space-separated fields of `line` (trailing spaces removed first)."""
    return F.split(F.rtrim(_col(line)), " ", -1)


def tokens(line: str | Column) -> Column:
    """Array of word tokens of `line`.

    Like `fields`, except that a non-empty line made only of spaces has no token at all,
    while an empty line has one token, the empty word.
    """
    c = _col(line)
    return F.when((c != F.lit("")) & (F.rtrim(c) == F.lit("")), F.array().cast("array<string>")).otherwise(
        fields(c)
    )


def field(parts: str | Column, index: int) -> Column:
    """0-based element of a field array, or null past its end (never an error)."""
    return F.get(_col(parts), index)


def int64_or_null(value: str | Column) -> Column:
    """The field as BIGINT when it is a signed ASCII integer within 64 bits, else null."""
    c = _col(value)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def int32_or_null(value: str | Column) -> Column:
    """The field as INT when it is a signed ASCII integer within 32 bits, else null."""
    c = _col(value)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def money_or_null(value: str | Column, precision: int = 38) -> Column:
    """Money text (optional '-', digits, optional '.' and one or two digits) as DECIMAL(p, 2)."""
    c = _col(value)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(f"decimal({precision},2)"))
