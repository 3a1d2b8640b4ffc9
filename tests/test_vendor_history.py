"""Tests that vendor usage is exploded into daily rows only after the last shuffle."""

import re
from datetime import date

from callsheet.operators.vendor_history import (
    aggregate_daily_vendor_usage,
    summarize_daily_vendors,
)
from tests.builders import HOME_VENDOR, app, make_market, collect_sorted_rows


def test_daily_vendor_summary_does_not_shuffle_daily_rows(spark, as_at_scale, plan_of):
    installs = [("a", HOME_VENDOR, "2020-10-01"), ("a", "Beta", "2026-09-14")]
    market = make_market(spark, app_identification=[app("a")], sdk_installs=installs)
    date_range = date(2026, 9, 13), date(2026, 9, 14)
    vendors_df = summarize_daily_vendors(
        aggregate_daily_vendor_usage(
            market.spans, market.app_totals, *date_range, market.params
        )
    )
    assert not re.search(
        r"hashpartitioning\([^)]*(as_of_date|grouping)", plan_of(vendors_df)
    )
    assert collect_sorted_rows(vendors_df, "as_of_date", "main_mmp") == [
        ("2026-09-13", HOME_VENDOR),
        ("2026-09-14", "Beta"),
    ]
