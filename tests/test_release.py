"""End-to-end tests for the build, release and CLI, starting from CSV files."""

import csv
import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from callsheet.cli import main
from callsheet.operators import history
from callsheet.plans import queries
from callsheet.plans.warehouse import Warehouse, build_warehouse
from callsheet.sources.csv_files import MissingColumnError
from callsheet.sources.tables import KeyedTable
from tests.builders import account, app, make_df, collect_sorted_rows, write_tables
from tests.tidy_sources import write_sources

# Stub CRM client that accepts every batch.
CLIENT = SimpleNamespace(send=lambda batch_id, records, attempt: True)


@pytest.fixture
def crm(spark, tmp_path):
    accounts = KeyedTable(spark, str(tmp_path / "crm"), ["id"])
    accounts.replace(make_df(spark, "crm_sync_target", [("001",), ("002",), ("003",)]))
    return accounts


def read_exported_records(warehouse, export_name, *columns):
    records = []
    for path in sorted(Path(*warehouse.exports[export_name].folders()).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                tuple(map(record.get, columns)) for record in csv.DictReader(file)
            ]
    return records


def test_rebuild_after_failure_produces_same_tables_and_sorted_exports(spark, tmp_path):
    source_dir = tmp_path / "sources"
    output_dir = str(tmp_path / "warehouse")
    expected_counts = collect_sorted_rows(
        build_warehouse(spark, write_sources(source_dir), output_dir).row_counts()
    )

    # Each input is intentionally corrupted. The first build fails only after staging is written.
    write_sources(source_dir, app_performance=[("a1", "iOS", str(2**63 - 1), "1", "1")])
    with pytest.raises(Exception, match="OVERFLOW"):
        build_warehouse(spark, str(source_dir), output_dir)
    write_sources(
        source_dir,
        sdk_installs=[("a1", "Alpha", "yesterday")],
        app_category=[("x", "y")],
    )
    with pytest.raises(SparkRuntimeException, match="install_date does not convert"):
        build_warehouse(spark, str(source_dir), output_dir)
    (source_dir / "sdk_installs.csv").write_text("app_id,vendor,install_date\n")
    with pytest.raises(MissingColumnError, match="mmp"):
        build_warehouse(spark, str(source_dir), output_dir)
    assert (
        collect_sorted_rows(Warehouse(spark, output_dir).row_counts())
        == expected_counts
    )

    warehouse = build_warehouse(spark, write_sources(source_dir), output_dir)
    assert collect_sorted_rows(warehouse.row_counts()) == expected_counts
    assert read_exported_records(
        warehouse, "golden_apps", "app_id", "app_name", "crm_id"
    ) == [
        ("a1", "Two\nlines", "001"),
        ("a2", 'Chess, "the" game ♞', "001"),
        ("b1", "Maps", "002"),
        ("a0", "Notes", ""),
    ]
    assert read_exported_records(
        warehouse, "publisher_opportunities", "rank", "publisher_id"
    ) == [
        ("1", "P2"),
        ("2", "P1"),
        ("3", "P3"),
    ]


@pytest.mark.parametrize(
    "unused_row",
    [
        {"app_performance": [(None, "iOS", "1,200")]},
        {"crm_accounts": [account("1", active_arr="lots")]},
    ],
)
def test_golden_apps_rejects_invalid_value_in_unused_row(spark, tmp_path, unused_row):
    input_dir = write_tables(tmp_path, app_identification=[app("a")], **unused_row)
    with pytest.raises(SparkRuntimeException, match="does not convert"):
        queries.golden_apps(spark, input_dir)


def test_freshness_command_fails_on_stale_source(spark, awkward):
    assert main(["freshness", awkward, "--at", "2026-09-07T12:00"], spark) == 0
    assert main(["freshness", awkward, "--at", "2027-01-01"], spark) == 1
