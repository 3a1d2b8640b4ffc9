"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(statement: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        rows = result.fetchall()
    return [
        (name, SQL_TO_SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
    ], rows


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Assert that the schema and rows match the SQL result, within floating-point tolerance."""
    expected_dtypes, expected_rows = run_sql(statement, folder)
    assert result.dtypes == expected_dtypes
    assert_same_rows([tuple(row) for row in result.collect()], expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
