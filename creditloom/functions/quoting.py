"""Quoting helpers for generated SQL.

Wide projections are written as SQL strings, because building a thousand ``Column`` objects one
call at a time takes longer than running the query.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Build a SQL string literal from an arbitrary data value.

    The value is hex-encoded so that quotes, backslashes and ``${...}`` in a category cannot
    break the statement or trigger Spark's variable substitution.
    """
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_array(expressions: Iterable[str]) -> str:
    """Build an array of doubles from zero or more numeric expressions."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)"
