"""Strict conversion of source strings to numbers and dates.

Spark's built-in casts accept values such as `2026-09` and, outside ANSI mode, turn invalid values
into nulls. These conversions accept a single format per type, regardless of session settings.
"""

from dataclasses import dataclass

from callsheet.functions.expressions import sql_literal


@dataclass(frozen=True)
class TextFormat:
    """A SQL type and the regex that source values must match to be cast to it."""

    sql_type: str
    pattern: str

    def attempt(self, text: str) -> str:
        """The typed value of trimmed text, or null if it does not convert."""
        anchored_pattern = sql_literal(rf"\A{self.pattern}\z")
        return f"IF({text} RLIKE {anchored_pattern}, try_cast({text} AS {self.sql_type}), NULL)"

    def rejects(self, text: str) -> str:
        """Whether trimmed text is filled in but does not convert."""
        return f"({text} IS NOT NULL AND {self.attempt(text)} IS NULL)"

    def convert(self, column: str) -> str:
        """The typed value of a trimmed column; a value that does not convert fails the job."""
        error_prefix = sql_literal(f"{column} does not convert to {self.sql_type}: ")
        error_expr = f"raise_error(concat({error_prefix}, {column}))"
        return f"IF({column} IS NULL, NULL, coalesce({self.attempt(column)}, {error_expr}))"


WHOLE_NUMBER = TextFormat("BIGINT", r"[+-]?[0-9]+")
MONEY = TextFormat("DECIMAL(18, 2)", r"[+-]?[0-9]+(?:\.[0-9]+)?")
ISO_DATE = TextFormat("DATE", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
