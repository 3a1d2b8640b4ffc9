"""Tests that incremental loads and snapshots are idempotent across reruns and restarts."""

from datetime import date, datetime

import pytest

from callsheet import Market
from callsheet.plans.refresh import INCREMENTAL_SOURCES, refresh_warehouse
from callsheet.plans.snapshots import SNAPSHOT_COLUMNS, CallListHistory
from callsheet.plans.warehouse import TABLE_NAMES, Warehouse, build_warehouse
from tests.builders import account, app, make_df, make_market, collect_sorted_rows
from tests.tidy_sources import write_sources

WATERMARK = datetime(2026, 9, 15)
LATER = datetime(2026, 9, 16)
LATEST = datetime(2026, 9, 17, microsecond=1)


def test_refresh_is_atomic_idempotent_and_matches_full_rebuild(spark, tmp_path):
    def make_delivery(file_id, delivered_at, line):
        text = f"app_id,system,downloads,users,revenue\n{line}"
        return file_id, "app_performance", delivered_at, text

    def run_refresh(warehouse, files):
        tables = (
            make_df(spark, *table)
            for table in zip(INCREMENTAL_SOURCES, (changes, reports, files))
        )
        changed_df = refresh_warehouse(warehouse, *tables, WATERMARK)
        return {row[1]: row[2:4] for row in collect_sorted_rows(changed_df)}

    def collect_tables(path):
        return [
            collect_sorted_rows(Warehouse(spark, path).read(name))
            for name in TABLE_NAMES
        ]

    def interrupt_commit(*_, **__):
        raise InterruptedError

    changes = [account("002", change_id=1, change_kind="delete", updated_at=LATER)]
    reports = [(1, "a0", "P3", "Beta", date(2025, 3, 1), LATER)]
    # The second file is intentionally invalid.
    files = [
        make_delivery(1, LATEST, "a0,iOS,7,7,7"),
        make_delivery(2, LATEST, "a1,iOS,many,1,1"),
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    failing_warehouse = build_warehouse(
        spark, write_sources(tmp_path / "sources"), warehouse_dir
    )
    initial_tables, failing_warehouse.commit = (
        collect_tables(warehouse_dir),
        interrupt_commit,
    )
    with pytest.raises(InterruptedError):
        run_refresh(failing_warehouse, files)
    assert collect_tables(warehouse_dir) == initial_tables

    changed_records = run_refresh(Warehouse(spark, warehouse_dir), files)
    assert {
        record_id: change_kind
        for record_id, (change_kind, _) in changed_records.items()
    } == {
        **dict.fromkeys(("a0", "b1", "P1", "P2"), "updated"),
        "P3": "deleted",
    }
    assert (
        changed_records["P1"][1]
        == "performance_score, revenue_percentile, volume_percentile"
    )
    assert (
        run_refresh(
            Warehouse(spark, warehouse_dir),
            [*files, make_delivery(3, LATER, "a0,iOS,1,1,1")],
        )
        == {}
    )
    Warehouse(spark, str(tmp_path / "rebuilt")).build(
        Warehouse(spark, warehouse_dir).market()
    )
    assert collect_tables(warehouse_dir) == collect_tables(str(tmp_path / "rebuilt"))


def test_backfill_adds_missing_dates_and_overwrites_only_requested_dates(
    spark, awkward, tmp_path
):
    first, middle, last = (date(2026, 9, day) for day in (13, 14, 15))
    market = Market.from_parquet(spark, awkward)
    history = CallListHistory(spark, str(tmp_path))
    assert history.backfill(market, middle, middle) == [middle]
    assert history.backfill(market, first, last) == [first, last]
    assert history.backfill(market, first, last) == []
    for day in (first, last):
        expected_df = market.as_of(day).call_list()
        assert collect_sorted_rows(history.read(day, day)) == collect_sorted_rows(
            expected_df, *SNAPSHOT_COLUMNS
        )

    unaffected_rows = collect_sorted_rows(
        history.read(first, last).filter(f"as_of_date <> '{middle}'")
    )
    history.backfill(make_market(spark), middle, middle, redo=True)
    assert collect_sorted_rows(history.read(first, last)) == unaffected_rows
    with pytest.raises(ValueError, match="before it starts"):
        history.backfill(market, last, first)
