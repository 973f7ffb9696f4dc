"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def exprs(*expressions: str) -> list[Column]:
    """Convert expression strings to Columns, for methods such as `agg` that don't accept SQL strings."""
    return [expr(expression) for expression in expressions]


def quoted(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Check whether the expression is in `values`. A null input gives null, unless `values` is empty."""
    literals = ", ".join(map(quoted, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def is_null_or_not_in(expression: str, values: Iterable[str]) -> str:
    """Check whether the expression is null or not in `values`."""
    return f"({is_in(expression, values)} IS NOT TRUE)"


def matches(expression: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    anchored_pattern = quoted(rf"^(?:{pattern})\z")
    return f"({expression} RLIKE {anchored_pattern})"


def trim_whitespace(expression: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({expression}, ' \t\n\v\f\r')"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs. The first true condition determines the result."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def struct(fields: Iterable[str]) -> str:
    """Build a struct expression. Structs compare field by field; nulls sort first and compare equal."""
    return f"struct({', '.join(fields)})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def evaluate_once(struct_expr: str) -> str:
    """Expand a struct's fields into columns, evaluating the struct only once per row.

    Predicate pushdown copies an ordinary column's expression into every filter on it. A generator blocks
    that, which matters for expensive expressions such as JSON parsing or regular expressions.
    """
    return f"inline(array({struct_expr}))"


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"
