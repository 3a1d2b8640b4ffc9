"""Tests for as-of CRM lookups of all publishers without listing every publisher-date pair."""

from datetime import date

from callsheet import Market
from callsheet.functions.expressions import sql_literals
from callsheet.operators.past_crm import lookup_crm_as_of, build_daily_versions
from callsheet.sources.inputs import read_table
from tests.builders import collect_sorted_rows


def test_lookup_by_date_list_matches_lookup_by_publisher_date_pairs(spark, awkward):
    days = [date(2000, 1, 1), date(2026, 1, 31), date(2026, 8, 31), date(2026, 9, 20)]
    feeds = (
        read_table(spark, awkward, f"crm_account_{name}")
        for name in ("archive", "changes")
    )
    versions_df = build_daily_versions(*feeds)
    keys_df = Market.from_parquet(spark, awkward).publisher_keys
    publisher_days_df = keys_df.selectExpr(
        "publisher_id", f"explode(array({sql_literals(days)})) AS day"
    )
    expected = collect_sorted_rows(
        lookup_crm_as_of(publisher_days_df, versions_df, keys_df)
    )
    assert {row[3] for row in expected} == {"domain", "name", "unmatched"}
    assert collect_sorted_rows(lookup_crm_as_of(days, versions_df, keys_df)) == expected
