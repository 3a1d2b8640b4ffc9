"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from callsheet.functions.expressions import Scalar, sql_literals


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Build a small DataFrame of literals, such as report categories that must appear even if empty."""
    values = ", ".join(f"({sql_literals(row)})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def nullify_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the given columns with typed nulls, so Spark does not compute or shuffle their values."""
    return df.withColumns({c: lit(None).cast(df.schema[c].dataType) for c in columns})


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that columns are evaluated before any downstream filter.

    Spark pushes a filter below a projection by copying the projected expressions into it. For
    parsed or hashed columns that prunes nothing and repeats the computation. A generator blocks
    pushdown, but also blocks column pruning: use this only where every column is needed.
    """
    return df.selectExpr("inline(array(struct(*)))")
