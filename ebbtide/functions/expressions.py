"""Helpers for quoting and aliasing SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Escape and quote a string as an SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``values`` is empty."""
    literals = ", ".join(text(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def lookup_expr(expression: str, sql_by_key: Mapping[str, str]) -> str:
    """Build a map lookup keyed by the string ``expression``, which is evaluated only once."""
    entries = ", ".join(f"{text(key)}, {sql}" for key, sql in sql_by_key.items())
    return f"try_element_at(map({entries}), {expression})"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that all columns are non-null. A partially null join key never matches."""
    return (
        "(" + " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) + ")"
    )


def total(expression: str, where: str | None = None) -> str:
    """Build an optionally filtered sum that returns 0 instead of null when there are no values."""
    operand = f"CASE WHEN {where} THEN {expression} END" if where else expression
    return f"coalesce(sum({operand}), 0)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL text"`` pairs."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
