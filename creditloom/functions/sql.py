"""Helpers for safely embedding identifiers and literals in SQL expressions."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as an SQL string, hex-encoding it if needed to bypass escape handling and variable substitution."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w +:.-]*", text, re.ASCII)
        else f"string(X'{text.encode().hex()}')"
    )


def string_array(values: Iterable[str]) -> str:
    """Format strings as an SQL array."""
    return f"array({', '.join(map(text_literal, values))})"


def double_literal(number: float | None) -> str:
    """Format a number as an SQL double that round-trips exactly."""
    return "double(null)" if number is None else f"double('{float(number)!r}')"


def literal(value: str | int | float | None) -> str:
    """Format a Python scalar, such as a fitted parameter, as an SQL literal."""
    if isinstance(value, str):
        return text_literal(value)
    if isinstance(value, float):
        return double_literal(value)
    return "null" if value is None else str(value)


def named_columns(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in exprs.items()]


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
