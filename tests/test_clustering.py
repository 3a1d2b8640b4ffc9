"""Tests that apps are shuffled by publisher once and builds reuse stored results across dates."""

from datetime import date

import pytest

from callsheet.operators import duplicates
from callsheet.operators.skew import BucketedDataset, find_hot_keys
from callsheet.plans.warehouse import Warehouse
from tests.builders import (
    HOME_VENDOR,
    account,
    app,
    make_df,
    make_market,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_at_scale")

SOURCES = {
    "app_identification": [app("a", "P", "Acme"), app("b", "P", "Acme"), app("c", "Q")],
    "sdk_installs": [
        ("a", HOME_VENDOR, "2020-01-01"),
        ("a", "Beta", "2022-01-01"),
        ("b", HOME_VENDOR, "2021-05-01"),
    ],
    "crm_accounts": [account("1", "Acme"), account("2", "Acme Inc")],
}


def test_stored_apps_are_rolled_up_without_shuffle(spark, plan_of):
    market = make_market(spark, **SOURCES)
    market.store_app_facts()
    assert "Exchange" not in plan_of(market.rollup)
    assert collect_sorted_rows(
        market.rollup, "publisher_id", "app_count", "contract_starts"
    ) == [
        ("P", 2, {HOME_VENDOR: date(2020, 1, 1), "Beta": date(2022, 1, 1)}),
        ("Q", 1, {}),
    ]


def test_bucketing_distributes_hot_keys_and_leaves_catalog_unchanged(spark):
    members = [(f"m{n}", "big") for n in range(50)] + [("x", "small"), ("y", None)]
    df = make_df(spark, "id STRING, team STRING", members)
    tables_before = spark.catalog.listTables()
    (non_hot_df, _), (hot_df, _) = BucketedDataset(
        df, find_hot_keys(df, "team"), "id"
    ).parts()
    assert collect_sorted_rows(non_hot_df, "id", "team") == members[-2:]
    assert collect_sorted_rows(hot_df, "id", "team") == sorted(members[:-2])
    assert hot_df.selectExpr("input_file_name()").distinct().count() > 4
    assert spark.catalog.listTables() == tables_before


def test_build_from_stored_market_reuses_crm_links(spark, tmp_path, monkeypatch):
    market = make_market(spark, **SOURCES).stored()
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(
        duplicates, "publisher_crm", lambda *_: pytest.fail("linked again")
    )
    warehouse.build(market.as_of(date(2026, 9, 28)), ["int_publisher_crm"])
    links = collect_sorted_rows(
        warehouse.read("int_publisher_crm"), "crm_id", "crm_duplicate_ids"
    )
    assert links == [("1", "2"), (None, None)]
