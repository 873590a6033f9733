"""Column expressions shared by the jobs: field splitting, number parsing, log times."""

from recordflow.functions.fields import (
    fields,
    field,
    int32_or_null,
    int64_or_null,
    money_or_null,
    tokens,
)

__all__ = [
    "fields",
    "field",
    "tokens",
    "int32_or_null",
    "int64_or_null",
    "money_or_null",
]
