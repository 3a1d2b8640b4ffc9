"""Helpers for building test input rows. All companies and people in the tests are fictional."""

import re
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from callsheet import Market, Params
from callsheet.operators.skew import ROWS_PER_SALT_SETTING
from callsheet.operators.staging import STAGING_FUNCTIONS
from callsheet.params import DEFAULT_PARAMS
from callsheet.sources.schemas import TABLE_SCHEMAS

HOME_VENDOR = DEFAULT_PARAMS.home_vendor

# Settings that exercise the large-table code paths on small inputs: salted keys, no partition
# coalescing, and no automatic broadcast joins.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_SALT_SETTING: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted fields are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in re.findall(r"(\w+) (\w+)", schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. `schema` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_input_file(folder: Path, table: str, rows: list) -> None:
    """Append rows to an input table as one new Parquet file."""
    table_path = folder / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table], rows),
        table_path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        append_input_file(folder, table, tables.get(table, []))
    return str(folder)


def make_market(
    spark: SparkSession, params: Params = DEFAULT_PARAMS, **extracts: list
) -> Market:
    """Build a `Market` from raw rows. Omitted extracts are empty."""
    return Market(
        lambda name: STAGING_FUNCTIONS[name](
            make_df(spark, name, extracts.get(name, []))
        ),
        params,
    )


def app(
    app_id: str,
    publisher_id: str = "P",
    name: str | None = None,
    domain: str | None = None,
) -> dict:
    return {
        "app_id": app_id,
        "publisher_id": publisher_id,
        "publisher_name": name,
        "publisher_domain": domain,
    }


def account(
    crm_id: str, name: str | None = None, website: str | None = None, **fields: str
) -> dict:
    return {"crm_id": crm_id, "account_name": name, "website": website, **fields}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with dates cast to strings."""
    selected = df.select(*columns or ["*"])
    select_exprs = (
        f"string({name})" if dtype == "date" else name
        for name, dtype in selected.dtypes
    )
    rows = map(tuple, selected.selectExpr(*select_exprs).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
