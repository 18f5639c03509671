"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None

# The dollar sign is escaped because Spark substitutes ${...} even inside quotes.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_literal(values: Iterable[Scalar]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into ``rows``, each a mapping of column name to expression."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def sort_columns(*names: str) -> list[Column]:
    """Build sort keys with nulls last. Prefix a name with ``-`` for descending order."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in names
    ]
