"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | date | datetime


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="expression"` arguments."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sql_literal(value: Scalar) -> str:
    """Format a Python value as an escaped SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value!r}D"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` or `array(...)`."""
    return ", ".join(sql_literal(value) for value in values)


def first_match(rules: Mapping[str, str]) -> str:
    """Build a CASE expression returning the label of the first matching rule, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {sql_literal(label)}"
        for label, condition in rules.items()
    )
    return f"CASE {branches} END"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Round `scale * numerator / denominator` to the nearest integer, with ties away from zero.

    Both operands are integers and only integer arithmetic is used, so ties are exact. Decimals are
    slow and used only where 64-bit integers could overflow. A zero denominator returns null.
    """

    def divide_half_up(num: str, denom: str) -> str:
        return f"(({2 * scale} * {num} + {denom}) DIV (2 * {denom}))"

    num, denom = f"({numerator})", f"({denominator})"
    overflow_limit = 2**63 // (2 * scale + 2)
    bigint_ratio = divide_half_up(f"bigint{num}", f"bigint{denom}")
    decimal_ratio = divide_half_up(
        *(f"abs(CAST({operand} AS DECIMAL(30, 0)))" for operand in (num, denom))
    )
    return f"""CASE
        WHEN {num} >= 0 AND {denom} > 0 AND greatest({num}, {denom}) < {overflow_limit} THEN {bigint_ratio}
        WHEN {denom} <> 0 THEN int(sign{num} * sign{denom}) * {decimal_ratio}
    END"""
