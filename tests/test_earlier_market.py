"""Tests that stored app facts are reused for earlier dates without rejoining per-app sources."""

from datetime import date

import pytest

from callsheet import Params
from tests.builders import HOME_VENDOR, app, make_market, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")

SOURCES = {
    "app_identification": [
        app("switched"),
        app("late"),
        app("on_the_day"),
        app("bare", "Q"),
    ],
    "sdk_installs": [
        ("switched", HOME_VENDOR, "2020-01-01"),
        ("switched", "Beta", "2024-03-02"),
        ("late", "Beta", "2025-01-01"),
        ("on_the_day", "Beta", "2023-01-01"),
        ("on_the_day", HOME_VENDOR, "2024-03-01"),
    ],
}


def test_earlier_market_matches_fresh_build_without_shuffle(spark, plan_of):
    params = Params(date(2024, 3, 1), recent_switch_days=5)
    market = make_market(spark, **SOURCES)
    market.store_app_facts()
    earlier = market.earlier(params)
    fresh = make_market(spark, params, **SOURCES)
    assert "Exchange" not in plan_of(earlier.rollup)
    assert collect_sorted_rows(earlier.golden_apps()) == collect_sorted_rows(
        fresh.golden_apps()
    )


def test_rejects_later_as_of_date(spark):
    with pytest.raises(ValueError, match="is after"):
        make_market(spark).earlier(Params(date(2030, 1, 1)))
