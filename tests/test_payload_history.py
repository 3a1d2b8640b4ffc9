"""Tests for daily payloads over a date range, checked against hand-computed rows."""

from datetime import date

import pytest
from callsheet.operators.vendor_history import aggregate_daily_vendor_usage
from callsheet.sync.history import build_daily_payloads
from tests.builders import HOME_VENDOR, account, app, make_market, collect_sorted_rows

FIRST, LAST = date(2026, 9, 4), date(2026, 9, 7)


def install(app_id, mmp, install_date):
    return {"app_id": app_id, "mmp": mmp, "install_date": install_date}


def test_shared_account_reflects_daily_installs_of_both_publishers(spark):
    market = make_market(
        spark,
        app_identification=[
            app("a", "P", "Acme", "acme.test"),
            app("b", "Q", "Acme Labs", "acme.test"),
            app("c", "Q", "Acme Labs", "acme.test"),
        ],
        sdk_installs=[
            install("a", HOME_VENDOR, "2026-09-05"),
            install("b", "Beta", "2026-09-06"),
            install("c", "Gamma", "2026-09-06"),
            install("a", "Alpha", "2026-09-07"),
            install("a", "Later", "2026-09-08"),
        ],
        crm_accounts=[account("x", "Acme", "acme.test", type="Customer")],
    )
    columns = (
        "current_mmps",
        "app_count",
        "home_app_count",
        "signal",
        "crm_sdk_mismatch",
    )
    # The flag is per publisher, so Q's competitor SDKs set it while P still uses the home vendor.
    flag = "customer_without_home_sdk"
    assert collect_sorted_rows(
        build_daily_payloads(market, FIRST, LAST), "as_of_date", *columns
    ) == [
        ("2026-09-04", None, 3, 0, None, None),
        ("2026-09-05", HOME_VENDOR, 3, 1, None, None),
        ("2026-09-06", f"Beta, Gamma, {HOME_VENDOR}", 3, 1, None, flag),
        ("2026-09-07", "Alpha, Beta, Gamma", 3, 0, "left_home_sdk", flag),
    ]


def test_install_superseded_same_day_is_ignored_and_duplicate_counts_as_switch(spark):
    installs = [install("a", mmp, "2026-09-07") for mmp in ("Alpha", "Beta")]
    installs += [install("b", "Alpha", "2026-09-06")] * 2
    market = make_market(
        spark, app_identification=[app("a"), app("b")], sdk_installs=installs
    )
    vendor_usage = aggregate_daily_vendor_usage(
        market.spans, market.app_totals, FIRST, LAST, market.params
    )
    assert collect_sorted_rows(
        vendor_usage, "as_of_date", "mmp", "app_count", "last_switch_date"
    ) == [
        ("2026-09-06", "Alpha", 1, "2026-09-06"),
        ("2026-09-07", "Alpha", 2, "2026-09-07"),
    ]


def test_rejects_end_date_before_start_date(spark):
    with pytest.raises(ValueError, match="before it starts"):
        build_daily_payloads(make_market(spark), LAST, FIRST)
